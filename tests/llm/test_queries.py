"""Tests for the Spark session configuration applied by the corpus queries."""

import pyarrow as pa
import pytest
from pyarrow import parquet

from fleetgauge.llm.queries import read_corpus_table

BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.mark.parametrize(("chosen", "most_rows"), [(None, 4), ("8m", 8)])
def test_uses_small_arrow_batches_unless_overridden(
    spark, settings, tmp_path, chosen, most_rows
):
    parquet.write_table(
        pa.table({"text": ["x" * 2**20] * 12}), tmp_path / "documents.parquet"
    )
    with settings({BATCH_BYTES_KEY: chosen or "64m"}):
        if chosen is None:
            spark.conf.unset(BATCH_BYTES_KEY)
        documents_df = read_corpus_table(spark, str(tmp_path), "documents")
        batch_sizes_df = documents_df.mapInArrow(
            lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
            "n bigint",
        )
        assert tuple(batch_sizes_df.selectExpr("max(n)", "sum(n)").first()) == (
            most_rows,
            12,
        )
