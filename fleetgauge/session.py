"""SparkSession setup for the CLI. Library functions work with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # A reading takes about five bytes in Parquet, so even a small file is worth splitting across cores.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # The JVM does not JIT-compile larger methods, and interpreting them is slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(
    app_name: str = "fleetgauge", config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resource settings come from spark-submit or `config`."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=dict(config or {}))
        .getOrCreate()
    )
    apply_defaults(spark, _SQL_DEFAULTS)
    return spark


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply defaults for config keys not set by the cluster or the caller, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys
