"""Group embeddings that point nearly the same way, by refining a graph of nearest neighbors.

Random projection trees give each vector a first list of neighbors. Each pass then lets the neighbors of a vector
meet one another, since a neighbor's neighbor is likely a neighbor: see Dong, Charikar and Li, "Efficient
K-Nearest Neighbor Graph Construction for Generic Similarity Measures" (2011). A list that fills up with links
is doubled, and a vector that fills the longest list is compared exactly with all that could link with it. When a
pass finds hardly any new links, an audit of the resulting counts against brute force decides whether to stop.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    lit,
    row_number,
    size,
    struct,
    when,
)

from fleetgauge.llm.arrays import (
    lengths_to_offsets,
    split_batches_by_rows,
    find_run_boundaries,
)
from fleetgauge.llm.clusters import find_component_roots, contract_to_stars
from fleetgauge.llm.crowds import count_in_groups
from fleetgauge.llm.sampling import sample_by_key, uniform
from fleetgauge.llm.vectors import l2_normalize, filter_finite_vectors
from fleetgauge.operators.skew import join_lookup
from fleetgauge.sources.scratch import (
    materialize,
    materialize_and_clean_shuffle,
    release,
)

_log = logging.getLogger(__name__)

# A row with a cosine offers `neighbor` for the list of `node`. A row without says that links connect the two.
_CANDIDATE_SCHEMA = "node bigint, neighbor bigint, cosine double"
# Bars that every cosine clears, and that none does.
_OPEN, _CLOSED = -2.0, 2.0
# The graph has settled when a pass adds at most this share of links.
_CONVERGENCE_THRESHOLD = 0.001
_BLOCK_ROWS = 1024


@dataclass(frozen=True)
class NNDescentConfig:
    """The effort of the search. None of these settings can produce a link below the threshold."""

    neighbors: int = 8
    """The length at which lists start."""
    max_neighbors: int = 64
    """The length at which doubling stops. A vector with that many links has them all found exactly instead."""
    trees: int = 8
    """The trees that seed the graph; as many again are added after each failed audit."""
    leaf_size: int = 512
    """The vectors that are compared with one another in a tree's leaf."""
    meeting_size: int = 512
    """About the most neighbors of one vector that are compared at once. More of them take several meetings."""
    audit_size: int = 2000
    """The vectors that the audit draws at a time, to compare them with all others."""
    min_recall: float = 0.98
    """The mean share of their true links that the audited vectors must have."""
    max_passes: int = 40
    """The passes after which a search that still fails its audit raises an error."""
    audit_linked: int = 100
    """The audit keeps drawing until so many of its vectors have a link, or it has drawn all."""


def find_near_duplicate_groups(
    embeddings: DataFrame,
    threshold: float = 0.95,
    effort: NNDescentConfig = NNDescentConfig(),
) -> DataFrame:
    """Return `vec_id, n_links, component_id, kept, audited_recall` for each row of `(vec_id, embedding)`.

    Two vectors link if their cosine is at least `threshold`. `component_id` is the smallest id that links
    lead to, and that one is `kept`. `audited_recall` is the same in every row. Runs jobs.

    A vector that is null, empty or zero, or has a null or non-finite component, links with nothing, and so
    does a null id. Equal vectors link with each other but are searched as one. A repeated id counts once and
    gets a row each time. Shorter vectors are padded with zeros. An empty table gives no rows.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie strictly between 0 and 1")
    vectors = filter_finite_vectors(embeddings).filter("exists(embedding, x -> x != 0)")
    points = materialize(
        vectors.groupBy("embedding").agg(
            F.min("vec_id").alias("node"), F.count("*").alias("copies")
        )
    )
    space = _SearchParams(
        threshold, points.agg(F.max(size("embedding"))).first()[0] or 1, effort
    )
    counts, roots, recall = _run_nn_descent(points, space)
    of_points = _with_roots(points, roots).join(counts, "node", "left")
    of_vectors = join_lookup(vectors, of_points, ["embedding"], "inner")
    return join_lookup(
        embeddings.selectExpr("CAST(vec_id AS BIGINT) AS vec_id"),
        of_vectors,
        ["vec_id"],
    ).select(
        "vec_id",
        expr("coalesce(linked, 0) + coalesce(copies, 1) - 1 AS n_links"),
        expr("coalesce(root, vec_id) AS component_id"),
        expr("coalesce(root = vec_id, true) AS kept"),
        lit(recall).alias("audited_recall"),
    )


@dataclass(frozen=True)
class _SearchParams:
    """What tasks need to compare vectors: the cosine of a link, the number of dimensions and the list lengths."""

    threshold: float
    width: int
    effort: NNDescentConfig

    def offers(
        self, nodes: np.ndarray, vectors: pa.Array, bars: np.ndarray, bounds: np.ndarray
    ) -> pa.RecordBatch:
        """Offer each vector the best of its small group that clear its bar, and report what links connect."""
        unit = l2_normalize(vectors, self.width)
        offers, stars = [], []
        for first, end in pairwise(bounds):
            group = nodes[first:end]
            cosines = unit[first:end] @ unit[first:end].T
            np.fill_diagonal(cosines, -np.inf)
            room = min(self.effort.neighbors, len(group))
            if (linked := cosines >= self.threshold).any():
                room = np.clip(linked.sum(axis=1), room, self.effort.max_neighbors)
                a, b = contract_to_stars(*np.nonzero(np.triu(linked)))
                stars.append((group[a], group[b], np.full(len(a), np.nan)))
            last = np.sort(cosines, axis=1)[np.arange(len(group)), -room]
            i, j = np.nonzero(
                (cosines >= last[:, None]) & (cosines > bars[first:end, None])
            )
            offers.append((group[i], group[j], cosines[i, j]))
        node, neighbor, cosine = map(np.concatenate, zip(*offers, *stars))
        return pa.record_batch(
            {
                "node": node,
                "neighbor": neighbor,
                "cosine": pa.array(cosine, mask=np.isnan(cosine)),
            }
        )


def _run_nn_descent(
    points: DataFrame, space: _SearchParams
) -> tuple[DataFrame, DataFrame, float]:
    """From the different vectors `(embedding, node, copies)`: each linked node's count and root, and the recall.

    The graph has a row per list entry: `node, neighbor, cosine, fresh`, and the list's `links` and `capacity`.
    """
    effort = space.effort
    expected = materialize(_compute_exact_edge_counts(points, space))
    offers = [
        materialize_and_clean_shuffle(_generate_leaf_candidates(points, space, seed=0))
    ]
    graph, _ = _merge_candidates(offers[0], None, space)
    failed_audit = False
    for number in range(1, effort.max_passes + 1):
        met = _generate_local_join_candidates(graph, points, space, number)
        offers.append(
            materialize_and_clean_shuffle(
                met.union(_generate_leaf_candidates(points, space, number))
                if failed_audit
                else met
            )
        )
        earlier, (graph, settled) = graph, _merge_candidates(offers[-1], graph, space)
        release(earlier)
        if settled or number == effort.max_passes:
            connections = reduce(DataFrame.union, offers).filter("cosine IS NULL")
            counts, roots = _finalize_graph(
                graph,
                connections.selectExpr("node AS a", "neighbor AS b"),
                points,
                space,
            )
            recall = _estimate_recall(counts, expected)
            _log.info("Recall after pass %d: %.4f", number, recall)
            if recall >= effort.min_recall:
                release(expected, graph, *offers)
                return counts, roots, recall
            release(counts, roots)
        failed_audit = settled
    raise RuntimeError(
        f"Recall stayed below {effort.min_recall}; allow more trees or passes"
    )


def _generate_leaf_candidates(
    points: DataFrame, space: _SearchParams, seed: int
) -> DataFrame:
    """Compare the vectors in each leaf of new trees.

    A tree is the order of the vectors by their sides of random planes, and a leaf is a stretch of that order.
    So leaves stay small however many vectors lie close together.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = np.random.default_rng(seed).normal(
            size=(space.width, space.effort.trees * 64)
        )
        for block in split_batches_by_rows(batches, _BLOCK_ROWS):
            sides = np.packbits(
                l2_normalize(block["embedding"], space.width) @ planes > 0, axis=1
            )
            for tree, paths in enumerate(sides.view(">i8").astype(np.int64).T):
                yield block.append_column(
                    "tree", pa.repeat(tree, len(paths))
                ).append_column("path", pa.array(paths))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for leaf in split_batches_by_rows(batches, space.effort.leaf_size):
            by_tree = find_run_boundaries(leaf["tree"].to_numpy())
            yield space.offers(
                leaf["node"].to_numpy(),
                leaf["embedding"],
                np.full(len(leaf), _OPEN),
                by_tree,
            )

    vectors = points.select("node", "embedding")
    placed = vectors.mapInArrow(
        place, vectors.selectExpr("*", "0L AS tree", "0L AS path").schema
    )
    order = ("tree", "path", "node")
    return (
        placed.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(compare, _CANDIDATE_SCHEMA)
    )


def _generate_local_join_candidates(
    graph: DataFrame, points: DataFrame, space: _SearchParams, seed: int
) -> DataFrame:
    """The neighbors-of-neighbors join: the vectors on a host's list, and those that list it, are compared.

    Every fresh guest meets every other. The guests are dealt into parties, and each two parties hold a meeting, so a
    host that many list is shared between tasks. Vectors with full lists stay away, as their links are found exactly.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches_by_rows(batches, _BLOCK_ROWS):
            nodes, vectors, bars = block["guests"].flatten().flatten()
            bounds = lengths_to_offsets(
                pc.list_value_length(block["guests"]).to_numpy()
            )
            yield space.offers(nodes.to_numpy(), vectors, bars.to_numpy(), bounds)

    both_ways = graph.selectExpr(
        "stack(2, node, neighbor, neighbor, node) AS (host, node)", "fresh"
    )
    # What an offer must beat to get onto a node's list.
    bar = when(F.max("links") >= space.effort.max_neighbors, _CLOSED)
    bar = bar.when(F.count("*") >= F.max("capacity"), F.min("cosine")).alias("bar")
    bars = graph.groupBy("node").agg(bar)
    invited = join_lookup(
        both_ways, bars.filter(col("bar") == _CLOSED), ["node"], "anti"
    )
    guests = invited.groupBy("host", "node").agg(bool_or("fresh").alias("fresh"))
    parties = expr(
        f"greatest(2, ceil(2 * count(*) / {space.effort.meeting_size})) AS parties"
    )
    hosts = (
        guests.groupBy("host")
        .agg(parties, expr("bool_or(fresh) AND count(*) > 1 AS news"))
        .filter("news")
    )
    dealt = join_lookup(guests, hosts, ["host"], "inner").withColumn(
        "party", expr(f"pmod(hash({seed}, node), parties)")
    )
    paired = dealt.withColumn(
        "facing", expr("explode(array_remove(sequence(0, parties - 1), party))")
    )
    seats = paired.selectExpr(
        "host",
        "least(party, facing) * parties + greatest(party, facing) AS meeting",
        "node",
    )
    with_bars = points.join(bars, "node", "left").fillna({"bar": _OPEN})
    meetings = (
        join_lookup(seats, with_bars, ["node"], "inner")
        .repartition("host", "meeting")
        .groupBy("host", "meeting")
    )
    gathered = meetings.agg(
        collect_list(struct("node", "embedding", "bar")).alias("guests")
    )
    return gathered.mapInArrow(compare, _CANDIDATE_SCHEMA)


def _merge_candidates(
    offers: DataFrame, graph: DataFrame | None, space: _SearchParams
) -> tuple[DataFrame, bool]:
    """The graph with the offers taken in, and whether it has settled."""
    least = space.effort.neighbors
    most = space.effort.max_neighbors
    is_link = col("cosine") >= space.threshold
    returned = offers.filter(is_link).select("neighbor", "node", "cosine")
    entries = (
        offers.filter("cosine IS NOT NULL")
        .union(returned)
        .withColumn("fresh", lit(True))
    )
    if graph is not None:
        entries = entries.union(graph.select("node", "neighbor", "cosine", lit(False)))
    pairs = entries.groupBy("node", "neighbor").agg(
        F.max("cosine").alias("cosine"), F.min("fresh").alias("fresh")
    )
    of_node = Window.partitionBy("node")
    best = pairs.withColumn(
        "rank", row_number().over(of_node.orderBy(desc("cosine"), "neighbor"))
    )
    best = best.filter(f"rank <= {most}").withColumn(
        "links", count_if(is_link).over(of_node)
    )
    # A saturated list doubles until it has room for a neighbor that is no link.
    capacity = expr(
        f"least({most}, {least} * power(2, greatest(ceil(log2((links + 1) / {least})), 0)))"
    )
    kept = best.withColumn("capacity", capacity).filter("rank <= capacity").drop("rank")

    progress = Observation()
    listed = is_link & (col("links") < most)
    counts = count_if(listed & col("fresh")).alias("new"), count_if(listed).alias("all")
    stored = materialize_and_clean_shuffle(kept.observe(progress, *counts))
    return stored, progress.get["new"] <= _CONVERGENCE_THRESHOLD * progress.get["all"]


def _compute_exact_edge_counts(points: DataFrame, space: _SearchParams) -> DataFrame:
    """By brute force, how many vectors other than its own copies each audited node links with, if any."""
    drawn = points.withColumn("draw", uniform("sample", "node"))
    last = 0.0
    linked = []
    while len(
        probes := sample_by_key(
            drawn.filter(col("draw") > last), "node", space.effort.audit_size
        ).toArrow()
    ):
        linked += _count_probe_matches(points, probes, space).collect()
        if (
            len(linked) >= space.effort.audit_linked
            or len(probes) < space.effort.audit_size
        ):
            break
        last = pc.max(probes["draw"]).as_py()
    return points.sparkSession.createDataFrame(
        linked, "node bigint, expected bigint"
    ).coalesce(1)


def _count_probe_matches(
    points: DataFrame, probes: pa.Table, space: _SearchParams
) -> DataFrame:
    nodes = probes["node"].to_numpy()
    unit = l2_normalize(probes["embedding"], space.width)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(nodes), np.int64)
        for block in split_batches_by_rows(batches, _BLOCK_ROWS):
            close = (
                unit @ l2_normalize(block["embedding"], space.width).T
                >= space.threshold
            )
            found += (close & (nodes[:, None] != block["node"].to_numpy())) @ block[
                "copies"
            ].to_numpy()
        yield pa.record_batch({"node": nodes[found > 0], "found": found[found > 0]})

    by_node = points.mapInArrow(count, "node bigint, found bigint").groupBy("node")
    return by_node.agg(F.sum("found").alias("expected"))


def _estimate_recall(counts: DataFrame, expected: DataFrame) -> float:
    audited = expected.join(counts, "node", "left")
    return audited.selectExpr(
        "coalesce(avg(least(coalesce(linked, 0) / expected, 1)), 1)"
    ).first()[0]


def _finalize_graph(
    graph: DataFrame, connections: DataFrame, points: DataFrame, space: _SearchParams
) -> tuple[DataFrame, DataFrame]:
    """For each `node`, how many vectors other than its own copies it is `linked` with; and each node's `root`.

    A link with a full list at either end is found exactly, and joins the groups of its ends. The lists give the rest.
    """
    links = graph.filter(col("cosine") >= space.threshold)
    full = col("links") >= space.effort.max_neighbors
    crowded = links.filter(full).select("node").distinct()
    roots = find_component_roots(connections)
    exact = count_in_groups(
        _with_roots(points, roots), crowded, space.threshold, space.width
    )
    uncrowded = points.join(crowded, "node", "anti").selectExpr(
        "node AS neighbor", "copies"
    )
    listed = join_lookup(links.filter(~full), uncrowded, ["neighbor"], "inner").select(
        "node", "copies"
    )
    both_ends = exact.selectExpr("coalesce(other, node)", "coalesce(returned, copies)")
    counts = materialize_and_clean_shuffle(
        listed.union(both_ends).groupBy("node").agg(F.sum("copies").alias("linked"))
    )
    bridges = exact.filter("outside").selectExpr("node AS a", "other AS b")
    if not bridges.isEmpty():
        apart = roots
        roots = find_component_roots(bridges.union(roots))
        release(apart)
    release(exact)
    return counts, roots


def _with_roots(points: DataFrame, roots: DataFrame) -> DataFrame:
    return points.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
