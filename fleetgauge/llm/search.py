"""Exact top-k inner product search using vector-approximation files (VA-files).

A VA-file quantizes each component to one byte: the index of its cell in that dimension. The cells give lower and
upper bounds on a vector's score, so a scan prunes nearly all vectors. The rest are scored exactly in descending
upper-bound order, until no bound can beat the k-th result. With the negated score as distance, this is
lower-bound order. See Weber, Schek and Blott, "A Quantitative Analysis and Performance Study for
Similarity-Search Methods in High-Dimensional Spaces" (1998).
"""

import io
import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, row_number

from fleetgauge.llm.vectors import to_padded_matrix, filter_finite_vectors
from fleetgauge.sources.scratch import (
    materialize,
    materialize_with_count,
    release,
    create_scratch_dir,
)

_CELLS = 256
# Maximum number of score bounds a scan holds in memory at once.
_MAX_BOUNDS_PER_SCAN = 1 << 20
# Approximate per-task limit on the number of 8-byte elements in a query block and its results.
_MAX_BLOCK_ELEMENTS = 1 << 23
_HITS_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def fixed_point(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantize each component x of `(vec_id, embedding)` to the integer floor(scale * x), so scores are exact.

    Components that are null, non-finite or outside the bigint range become null.
    """
    quantize_expr = f"x -> IF(abs({scale} * double(x)) < power(2, 63), floor({scale} * double(x)), NULL)"
    return embeddings.selectExpr(
        "vec_id", f"transform(embedding, {quantize_expr}) AS embedding"
    )


def find_top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    file_rows: int = 8192,
    query_rows: int = 65_536,
) -> DataFrame:
    """Return the top `k` candidates per query as `query_id, rank, vec_id, score`. Triggers Spark jobs.

    Both inputs contain `(vec_id, embedding)` with integer components. Candidates are materialized once, in files
    of about `file_rows` rows. Queries are broadcast in blocks of about `query_rows` rows, or fewer if a block
    would exceed 64 MB. Each task scans its files in place and returns `k` rows per query, so the search never
    shuffles vectors. Each block's results are written before the next block starts.

    Ties are broken by the smaller id, and self-matches are excluded. If there are fewer than `k` candidates, all
    are returned. Rows are skipped if the id, the vector or any component is null, or if the squared norm would
    overflow a bigint. Rows are deduplicated by id and shorter vectors are zero-padded. If either input is
    empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    va_files = build_va_files(candidates, file_rows)
    valid_queries = materialize(_filter_scorable_vectors(queries))
    n_queries, n_dims = valid_queries.selectExpr(
        "count(*)", "coalesce(max(size(embedding)), 0)"
    ).first()
    n_blocks = math.ceil(
        max(
            1,
            n_queries / query_rows,
            n_queries * (n_dims + 3 * k) / _MAX_BLOCK_ELEMENTS,
        )
    )

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    matches_path = f"{create_scratch_dir(spark, 'matches')}/rows"
    for block_id in range(n_blocks):
        rows = valid_queries.filter(
            pmod(F.hash("vec_id"), lit(n_blocks)) == block_id
        ).toArrow()
        block = spark.sparkContext.broadcast(
            (rows["vec_id"].to_numpy(), to_padded_matrix(rows["embedding"], np.int64))
        )
        hits = va_files.mapInArrow(
            partial(_search_files, block=block, k=k), _HITS_SCHEMA
        )
        ranked = hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            col("rank") <= k
        )
        ranked.write.parquet(matches_path, mode="append")
        block.destroy()
    release(va_files, valid_queries)
    return spark.read.schema(ranked.schema).parquet(matches_path)


def build_va_files(candidates: DataFrame, file_rows: int) -> DataFrame:
    """Index all valid vectors. Returns a materialized DataFrame with one `(file, content)` row per VA-file."""

    def build_file(key: tuple, table: pa.Table) -> pa.Table:
        va_file = ApproximationFile.of(
            table["vec_id"].to_numpy(), to_padded_matrix(table["embedding"], np.int64)
        )
        return pa.table(
            {
                "file": pa.array([key[0].as_py()], pa.int32()),
                "content": [va_file.to_bytes()],
            }
        )

    vectors, n_vectors = materialize_with_count(_filter_scorable_vectors(candidates))
    n_files = max(1, math.ceil(n_vectors / file_rows))
    by_file = vectors.withColumn("file", pmod(F.hash("vec_id"), lit(n_files))).groupBy(
        "file"
    )
    va_files = materialize(by_file.applyInArrow(build_file, "file int, content binary"))
    release(vectors)
    return va_files


class ApproximationFile(NamedTuple):
    """Vectors and their quantization cells. Cell `c` of dimension `d` covers `[marks[c, d], marks[c + 1, d])`."""

    ids: np.ndarray
    marks: np.ndarray
    cells: np.ndarray
    exact: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> "ApproximationFile":
        """Build a VA-file by splitting each dimension into equal-frequency cells."""
        sorted_values = np.sort(vectors, axis=0)
        marks = np.vstack(
            [
                sorted_values[np.arange(_CELLS) * len(vectors) // _CELLS],
                sorted_values[-1] + 1,
            ]
        )
        cells = np.empty(vectors.shape, np.uint8)
        for dimension, values in enumerate(vectors.T):
            cells[:, dimension] = (
                np.searchsorted(marks[:, dimension], values, "right") - 1
            )
        return cls(
            ids,
            marks,
            cells,
            vectors.astype(np.min_scalar_type(-np.abs(vectors).max(initial=0) - 1)),
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> "ApproximationFile":
        return cls(**np.load(io.BytesIO(content)))

    def to_bytes(self) -> bytes:
        np.savez(buffer := io.BytesIO(), **self._asdict())
        return buffer.getvalue()

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        thresholds: np.ndarray | float = -np.inf,
    ) -> Iterator[tuple[np.ndarray, int]]:
        """Yield each query's top-k `(query_id, vec_id, score)` rows and the number of exact vectors read.

        `thresholds` holds each query's k-th best score from other files. Vectors that cannot reach it are pruned.
        """
        n_dims = self.cells.shape[1]
        thresholds = np.broadcast_to(thresholds, len(queries))
        queries = np.pad(queries, ((0, 0), (0, n_dims)))[:, :n_dims]
        low = np.take_along_axis(self.marks[:-1], self.cells, axis=0)
        high = np.take_along_axis(self.marks[1:], self.cells, axis=0) - 1
        # The second term of the radius covers the rounding error of the floating-point products below.
        center = (low + high) / 2
        radius = (high - low) / 2 + np.maximum(-low, high) * n_dims * 2.0**-50
        block_size = max(1, _MAX_BOUNDS_PER_SCAN // len(self.ids))
        for start in range(0, len(queries), block_size):
            block = queries[start : start + block_size]
            estimate = block.astype(float) @ center.T
            max_error = np.abs(block).astype(float) @ radius.T
            for i, (lower, upper) in enumerate(
                zip(estimate - max_error, estimate + max_error), start
            ):
                yield self._refine(
                    query_ids[i], queries[i], lower, upper, thresholds[i], k
                )

    def _refine(
        self,
        query_id: int,
        query: np.ndarray,
        lower: np.ndarray,
        upper: np.ndarray,
        threshold: float,
        k: int,
    ) -> tuple[np.ndarray, int]:
        """Compute exact scores in descending upper-bound order, until no candidate can reach the k-th best score."""
        non_self = self.ids != query_id
        kth_lower_bound = (
            np.partition(np.where(non_self, lower, -np.inf), -k)[-k]
            if len(lower) >= k
            else -np.inf
        )
        candidates = np.flatnonzero(
            non_self & (upper >= max(kth_lower_bound, threshold))
        )
        candidates = candidates[np.argsort(-upper[candidates])]
        ids = scores = np.empty(0, np.int64)
        n_read = 0
        while n_read < len(candidates) and (
            len(ids) < k or upper[candidates[n_read]] >= scores[-1]
        ):
            rows = candidates[n_read : n_read + max(k, n_read // 2)]
            ids = np.concatenate([ids, self.ids[rows]])
            scores = np.concatenate([scores, self.exact[rows] @ query])
            top_k = np.lexsort((ids, -scores))[:k]
            ids = ids[top_k]
            scores = scores[top_k]
            n_read = n_read + len(rows)
        return np.column_stack([np.full(len(ids), query_id), ids, scores]), n_read


def _search_files(
    batches: Iterator[pa.RecordBatch], block: Broadcast, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top-k rows across a partition's files, using earlier results to prune later files."""
    query_ids, queries = block.value
    empty_hits = np.empty((0, 3), np.int64)
    top_hits = [empty_hits] * len(queries)
    thresholds = np.full(len(queries), -np.inf)
    for content in (content for batch in batches for content in batch["content"]):
        va_file = ApproximationFile.from_bytes(content.as_py())
        for i, (hits, n_read) in enumerate(
            va_file.search(query_ids, queries, k, thresholds)
        ):
            if n_read:
                merged = np.concatenate([top_hits[i], hits])
                top_hits[i] = merged[np.lexsort((merged[:, 1], -merged[:, 2]))[:k]]
                thresholds[i] = top_hits[i][-1, 2] if len(merged) >= k else -np.inf
    yield pa.record_batch(
        list(np.concatenate([empty_hits, *top_hits]).T), ["query_id", "vec_id", "score"]
    )


def _filter_scorable_vectors(vectors: DataFrame) -> DataFrame:
    """Keep valid vectors whose norms are small enough that no pairwise inner product can overflow a bigint."""
    if vectors.schema["embedding"].dataType.elementType.typeName() not in (
        "byte",
        "short",
        "integer",
        "long",
    ):
        raise TypeError("Exact search needs integer components; see fixed_point")
    return filter_finite_vectors(vectors).filter(
        "aggregate(embedding, 0D, (total, x) -> total + double(x) * x) < 9.2233e18"
    )
