"""Scratch directories on the cluster's shared storage, which survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from fleetgauge.session import apply_defaults
from fleetgauge.sources.filesystem import resolve_path

# Maps each DataFrame returned by `materialize` to its scratch directory.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return _create_local_temp_dir()


@cache
def _create_local_temp_dir() -> str:
    return f"file:{tempfile.mkdtemp(prefix='fleetgauge-')}"


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty scratch directory that is deleted when the application exits."""
    path = f"{shared_folder(spark)}/fleetgauge-{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def working_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a directory from `create_scratch_dir` and delete it when the context exits."""
    scratch_dir = create_scratch_dir(spark, label)
    try:
        yield scratch_dir
    finally:
        fs, hadoop_path = resolve_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and read it back, truncating lineage and providing accurate size statistics."""
    scratch_dir = create_scratch_dir(rows.sparkSession, "table")
    rows.write.parquet(f"{scratch_dir}/rows")
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(
        f"{scratch_dir}/rows"
    )
    _folders[materialized_df] = scratch_dir
    return materialized_df


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like `materialize`, but also return the row count observed during the write."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, count("*").alias("rows")))
    return materialized_df, observation.get["rows"]


def materialize_and_clean_shuffle(rows: DataFrame) -> DataFrame:
    """Like `materialize`, but have Spark eagerly clean up the job's shuffle files."""
    spark = rows.sparkSession
    applied_keys = apply_defaults(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
    try:
        return materialize(rows)
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def release(*dfs: DataFrame | None) -> None:
    """Delete the files backing `materialize` results, which must not be read again. Other inputs are ignored."""
    for df in dfs:
        if df is not None and (scratch_dir := _folders.pop(df, None)):
            fs, hadoop_path = resolve_path(df.sparkSession, scratch_dir)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` across actions and unpersist on exit, unless already cached. Lost blocks are recomputed."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
