"""Shared utilities for embedding operators."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def filter_finite_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one `(vec_id, embedding)` row per ID that has a vector with no null, NaN or infinite components.

    If an ID has several valid vectors, the lexicographically smallest is kept.
    """
    is_finite = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('infinity'))"
    )
    valid_df = embeddings.filter(f"vec_id IS NOT NULL AND {is_finite}")
    return valid_df.groupBy(col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type, min_width: int = 0
) -> np.ndarray:
    """Build a matrix with one row per vector, padding shorter vectors with zeros."""
    lengths = np.asarray(pc.list_value_length(vectors))
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.asarray(
        pc.list_flatten(vectors)
    )
    return matrix


def l2_normalize(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Scale nonzero vectors to unit length in double precision, avoiding overflow and underflow."""
    matrix = to_padded_matrix(vectors, np.float64, width)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True, initial=0)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
