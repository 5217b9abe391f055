"""Exact links of vectors that have too many near duplicates to list."""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, min_by

from fleetgauge.llm.arrays import split_batches_by_rows
from fleetgauge.llm.vectors import l2_normalize
from fleetgauge.operators.skew import join_lookup
from fleetgauge.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_and_clean_shuffle,
    release,
)

_EDGE_COUNTS_SCHEMA = (
    "node bigint, copies bigint, other bigint, returned bigint, outside boolean"
)
# The pivots that are sent to the tasks at a time; each such block scans the vectors once.
_PIVOT_BYTES = 32 << 20
# An angle that outweighs any rounding error.
_TOLERANCE = 1e-6


def count_in_groups(
    members: DataFrame,
    crowded: DataFrame,
    threshold: float,
    width: int,
    tile_rows: int = 1024,
) -> DataFrame:
    """Count the links of each `crowded` node with all `members (node, embedding, copies, root)`, of any root.

    Returns a scratch table whose rows `(node, copies)` add up to the vectors that a crowded node links with.
    A row with `other` names a vector that links with the crowd of `node` without being part of it, and tells if it
    lies `outside` that root's group. If it is not crowded itself, `returned` adds up to the crowded vectors that
    it links with. Runs jobs.

    The crowded nodes of one root are a crowd, and the smallest is its pivot. They are compared with everything
    within their radius plus the threshold angle of the pivot, beyond which nothing can link with them. Both sides
    are cut into tiles of about `tile_rows`, a task compares two tiles, and no pair is ever listed.

    Vectors within half the threshold angle of the pivot, its core, all link with one another. They are counted
    without being compared, so a mass of almost equal vectors costs no quadratic work. The others are its rim.
    """
    flagged = members.join(
        crowded.withColumn("crowded", lit(True)), "node", "left"
    ).fillna({"crowded": False})
    flagged = materialize_and_clean_shuffle(
        flagged.select("node", "embedding", "copies", "root", "crowded")
    )
    pivots, n_crowds = materialize_with_count(
        _select_pivots(flagged.filter("crowded"), width)
    )
    blocks = math.ceil(n_crowds * width * 8 / _PIVOT_BYTES)
    reached = []
    for block in range(blocks):
        some = pivots.filter(f"pmod(hash(crowd), {blocks}) = {block}").toArrow()
        reached.append(
            materialize(
                _find_cluster_candidates(flagged, some, threshold, width, tile_rows)
            )
        )
    if reached:
        counted = materialize_and_clean_shuffle(
            _count_candidate_edges(
                reduce(DataFrame.union, reached), threshold, width, tile_rows
            )
        )
    else:
        counted = members.sparkSession.createDataFrame([], _EDGE_COUNTS_SCHEMA).filter(
            "false"
        )
    release(flagged, pivots, *reached)
    return counted


def _select_pivots(crowded: DataFrame, width: int) -> DataFrame:
    """For each `root`: the pivot's node as `crowd`, its vector as `pivot`, and the crowd's angular `radius`."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cosines = (
                l2_normalize(batch["embedding"], width)
                * l2_normalize(batch["pivot"], width)
            ).sum(axis=1)
            yield pa.record_batch(
                {"root": batch["root"], "angle": np.arccos(np.clip(cosines, -1, 1))}
            )

    pivots = crowded.groupBy("root").agg(
        F.min("node").alias("crowd"), min_by("embedding", "node").alias("pivot")
    )
    angles = join_lookup(crowded, pivots, ["root"], "inner").mapInArrow(
        measure, "root bigint, angle double"
    )
    return pivots.join(
        angles.groupBy("root").agg(F.max("angle").alias("radius")), "root"
    )


def _find_cluster_candidates(
    flagged: DataFrame, pivots: pa.Table, threshold: float, width: int, tile_rows: int
) -> DataFrame:
    """Each vector once for every `crowd` that it might link with, and whether it lies `outside` or in the `core`."""
    crowds = pivots["crowd"].to_numpy()
    roots = pivots["root"].to_numpy()
    unit = l2_normalize(pivots["pivot"], width)
    angle = math.acos(threshold)
    reach = pivots["radius"].to_numpy() + angle + _TOLERANCE
    bars = np.where(reach < math.pi, np.cos(reach), -np.inf)
    core_bar = math.cos(angle / 2) + 1e-9

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches_by_rows(batches, tile_rows):
            vectors = l2_normalize(block["embedding"], width)
            for first in range(0, len(crowds), tile_rows):
                cosines = vectors @ unit[first : first + tile_rows].T
                rows, columns = np.nonzero(cosines >= bars[first : first + tile_rows])
                for start in range(0, len(rows), tile_rows):
                    i = rows[start : start + tile_rows]
                    j = columns[start : start + tile_rows]
                    near = block.take(i).append_column(
                        "crowd", pa.array(crowds[first + j])
                    )
                    near = near.append_column(
                        "outside", pa.array(near["root"].to_numpy() != roots[first + j])
                    )
                    yield near.append_column("core", pa.array(cosines[i, j] > core_bar))

    return flagged.mapInArrow(
        place,
        flagged.selectExpr(
            "*", "0L AS crowd", "true AS outside", "true AS core"
        ).schema,
    )


def _count_candidate_edges(
    reached: DataFrame, threshold: float, width: int, tile_rows: int
) -> DataFrame:
    """The counts between the nodes of each crowd, which ask, and all vectors within its reach."""

    def count(askers: pa.Table, others: pa.Table) -> pa.Table:
        cosines = (
            l2_normalize(askers["vector"], width)
            @ l2_normalize(others["embedding"], width).T
        )
        linked = (cosines >= threshold) & (
            askers["asker"].to_numpy()[:, None] != others["node"].to_numpy()
        )
        asked = pa.table(
            {"node": askers["asker"], "copies": linked @ others["copies"].to_numpy()}
        )
        answers = {
            "node": others["crowd"],
            "other": others["node"],
            "returned": np.where(
                others["crowded"].to_numpy(), 0, askers["weight"].to_numpy() @ linked
            ),
            "outside": others["outside"],
        }
        answered = pa.table(answers).filter(
            linked.any(axis=0) & ~others["asks"].to_numpy()
        )
        return pa.concat_tables([asked, answered], promote_options="default")

    def tiles(name: str, condition: str) -> list:
        parts = {"core": "core", "rim": "NOT core"}
        return [
            expr(
                f"ceil(count_if({condition} AND {parts[p]}) / {tile_rows}) AS {name}_{p}"
            )
            for p in parts
        ]

    def dealt(rows: DataFrame, own: str, opposite: str) -> DataFrame:
        # The core's tiles have negative numbers, and face only the rim's.
        tile = f"IF(core, -1 - pmod(hash(node), {own}_core), pmod(hash(node), {own}_rim)) AS tile"
        first = f"IF(core, 0, -{opposite}_core)"
        last = f"{opposite}_rim - 1"
        return rows.filter(f"{first} <= {last}").selectExpr(
            "*", tile, f"explode(sequence({first}, {last})) AS facing"
        )

    marked = reached.withColumn("asks", expr("crowded AND NOT outside"))
    sizes = marked.groupBy("crowd").agg(
        *tiles("asking", "asks"),
        *tiles("whole", "true"),
        expr("sum(IF(core, copies, 0)) AS core_copies"),
        expr("sum(IF(core AND asks, copies, 0)) AS asking_copies"),
    )
    sized = join_lookup(marked, sizes, ["crowd"], "inner")
    askers = dealt(sized.filter("asks"), "asking", "whole").selectExpr(
        "array(crowd, tile, facing) AS task",
        "node AS asker",
        "embedding AS vector",
        "copies AS weight",
    )
    others = dealt(sized, "whole", "asking").selectExpr(
        "array(crowd, facing, tile) AS task", *marked.columns
    )
    across = (
        askers.groupBy("task")
        .cogroup(others.groupBy("task"))
        .applyInArrow(count, _EDGE_COUNTS_SCHEMA)
    )
    asked = sized.filter("core AND asks").selectExpr(
        "node", "core_copies - copies", "NULL", "NULL", "NULL"
    )
    answered = sized.filter("core AND NOT asks").selectExpr(
        "crowd", "NULL", "node", "IF(crowded, 0, asking_copies)", "outside"
    )
    return across.union(asked).union(answered)
