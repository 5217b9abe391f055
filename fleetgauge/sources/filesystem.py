"""Helpers for path checks and small control files on any Hadoop-compatible file system."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists or, as a glob pattern, has any matches."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path) or bool(fs.globStatus(hadoop_path))


def require_path(spark: SparkSession, path: str, description: str) -> None:
    """Raise `FileNotFoundError` if the path does not exist, using `description` in the message."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{description} not found at {path}")


def move_files(spark: SparkSession, source: str, destination: str) -> bool:
    """Move files between directories by renaming, stopping at the first failure. Return whether all were moved."""
    (src_fs, src_dir), (dest_fs, dest_dir) = resolve_path(spark, source), resolve_path(
        spark, destination
    )
    paths = (status.getPath() for status in src_fs.listStatus(src_dir))
    try:
        return src_fs.getUri() == dest_fs.getUri() and all(
            src_fs.rename(path, dest_dir.suffix(f"/{path.getName()}")) for path in paths
        )
    except Py4JJavaError:
        # A rename can fail even within one file system, e.g. across mount points or encryption zones.
        return False


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
