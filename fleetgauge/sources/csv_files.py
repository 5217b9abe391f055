"""CSV readers and writers. Files use standard quoting, a header row, and empty fields for nulls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetgauge.functions.csv_lines import CSV_QUOTE_OPTIONS
from fleetgauge.schema import RAW_COLUMNS, RAW_HEADER
from fleetgauge.sources.filesystem import require_path

_CSV_OPTIONS = {
    **CSV_QUOTE_OPTIONS,
    "header": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so limit each file to about 128 MB.
_ROWS_PER_FILE = 2_000_000
_LINE_TEXT = (
    r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text"
)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite `path` with `df` as CSV, preserving exact strings and full numeric precision."""
    writer = df.write.options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=_ROWS_PER_FILE
    )
    writer.csv(path, mode="overwrite")


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of `write_csv`, failing on malformed records. Empty strings are read as null."""
    return (
        spark.read.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .schema(schema)
        .csv(path)
    )


def write_raw_csv(readings: DataFrame, path: str) -> None:
    """Overwrite `path` with raw readings in the processing job's input format."""
    write_csv(readings.select(*RAW_COLUMNS).toDF(*RAW_HEADER), path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw CSV files as `file_name` and `line_text`, so an unbalanced quote affects only its own line.

    Lines end with LF or CRLF. Any other carriage return is treated as data.
    """
    return normalize_lines(_read_text_files(spark, path))


def read_line_texts(spark: SparkSession, path: str) -> DataFrame:
    """Like `read_lines`, but omit `file_name`, which makes Spark copy file metadata into each row even if unused."""
    return _read_text_files(spark, path).selectExpr(_LINE_TEXT)


def normalize_lines(text_df: DataFrame) -> DataFrame:
    """Select `file_name` and `line_text` from LF-delimited text, stripping the trailing CR of CRLF line endings."""
    return text_df.selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name", _LINE_TEXT
    )


def write_lines(lines: DataFrame, path: str) -> None:
    """Write uploaded `line_text` values back to text files. CRLF endings preserve any trailing CR in the data."""
    lines.select("line_text").write.mode("overwrite").text(path, lineSep="\r\n")


def _read_text_files(spark: SparkSession, path: str) -> DataFrame:
    require_path(spark, path, "Raw CSV input")
    return spark.read.text(path, lineSep="\n")
