"""Pack documents into padded training batches, by length buckets that waste the least padding."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit

from fleetgauge.llm.arrays import lengths_to_offsets
from fleetgauge.llm.sampling import uniform, with_exclusive_prefix_sum
from fleetgauge.sources.scratch import materialize

# The most copies of one document that a single row is expanded to.
_COPY_RUN = 100_000


def pack_batches(
    lengths: DataFrame,
    max_length: int = 4096,
    buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Place every token of the documents `(doc_id, n_tokens)` in a batch. Runs jobs.

    Returns a row per sequence: `doc_id, copy, token_start, n_tokens` say what it holds, and `bucket,
    padded_length, batch_id, slot` where it goes. A batch takes as many sequences of one bucket, in seeded
    random order, as fit into `token_budget` once padded. Only a bucket's last batch may have room left.

    A document above `max_length` is cut into several sequences, never truncated. Repeated rows are all
    packed, told apart by `copy`. A length that is null or not positive gives one row of no tokens and no
    batch. A null id is packed like any other, and an empty table gives no rows.
    """
    if not 1 <= max_length <= token_budget or buckets < 1:
        raise ValueError(
            "There must be a bucket, and max_length must lie between 1 and token_budget"
        )
    sequences = materialize(_split_into_sequences(lengths, max_length))
    filled = sequences.filter("n_tokens > 0")
    # The histogram has at most `max_length` rows, whatever the size of the corpus.
    histogram = sorted(filled.groupBy("n_tokens").count().collect()) or [
        (max_length, 0)
    ]
    sizes, counts = np.array(histogram).T
    boundaries = find_optimal_boundaries(sizes, counts, buckets)
    members = np.diff(
        lengths_to_offsets(counts)[np.searchsorted(sizes, [0, *boundaries], "right")]
    )
    slots = token_budget // boundaries
    first_batch = lengths_to_offsets(-(-members // slots))

    def of_bucket(values: np.ndarray) -> Column:
        return lit(values.tolist())[col("bucket")]

    bucket = F.size(
        F.filter(lit(boundaries.tolist()), lambda boundary: boundary < col("n_tokens"))
    )
    draw = uniform(seed, "doc_id", "copy", "token_start")
    band = floor(draw * math.isqrt(int(counts.sum())))
    shuffled = filled.withColumns({"bucket": bucket, "draw": draw, "band": band})
    ranked = with_exclusive_prefix_sum(
        shuffled, "bucket", ["draw", *sequences.columns], lit(1)
    )
    placed = ranked.withColumn("slots", of_bucket(slots)).select(
        *sequences.columns,
        "bucket",
        of_bucket(boundaries).alias("padded_length"),
        (of_bucket(first_batch) + expr("total_before DIV slots")).alias("batch_id"),
        expr("CAST(total_before % slots AS INT) AS slot"),
    )
    return placed.unionByName(
        sequences.filter("n_tokens = 0"), allowMissingColumns=True
    )


def find_optimal_boundaries(
    sizes: np.ndarray, counts: np.ndarray, buckets: int
) -> np.ndarray:
    """The padded lengths, at most `buckets` of them, that pad a histogram of ascending sizes the least.

    `cost[b, j]` is the fewest padded tokens that hold the `j` smallest sizes in `b` buckets.
    """
    buckets = min(buckets, len(sizes))
    below = lengths_to_offsets(counts).astype(float)
    cost = np.full((buckets + 1, len(sizes) + 1), np.inf)
    cost[0, 0] = 0
    last_start = np.zeros(cost.shape, int)
    for end, size in enumerate(sizes, 1):
        options = cost[:-1, :end] + size * (below[end] - below[:end])
        last_start[1:, end] = options.argmin(axis=1)
        cost[1:, end] = options.min(axis=1)
    ends = [len(sizes)]
    for used in range(buckets, 1, -1):
        ends.append(last_start[used, ends[-1]])
    return sizes[np.array(ends[::-1]) - 1]


def _split_into_sequences(lengths: DataFrame, max_length: int) -> DataFrame:
    """Number the copies of each document, so that they land in different batches, and cut long ones."""
    counted = lengths.groupBy(
        "doc_id", expr("greatest(CAST(n_tokens AS BIGINT), 0) AS length")
    ).count()
    runs = counted.selectExpr(
        "*", f"explode(sequence(0, count - 1, {_COPY_RUN})) AS first"
    ).hint("rebalance")
    copies = runs.selectExpr(
        "*", f"explode(sequence(first, least(first + {_COPY_RUN}, count) - 1)) AS copy"
    )
    cut = copies.selectExpr(
        "*",
        f"explode(sequence(0, greatest(length - 1, 0), {max_length})) AS token_start",
    )
    return cut.selectExpr(
        "doc_id",
        "copy",
        "token_start",
        f"least(length - token_start, {max_length}) AS n_tokens",
    )
