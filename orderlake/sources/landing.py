"""Readers that load the raw zone as rows of text.

A raw path points either to raw files (a file, a directory or a glob) or, if it ends in
`.parquet`, to a landing table with one file or line per row. Both produce the same columns:
`origin` ("file" or "line"), `origin_id`, `file_name`, `landed_at` and `text`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.operators.sizes import ensure_min_parallelism

FILE = "file"
LINE = "line"

_PATH = "_metadata.file_path"


def is_landing_table(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def from_landing_table(table: DataFrame) -> DataFrame:
    """Convert a table or stream with the `LANDED_FILES` or `LANDED_LINES` schema to landed rows."""
    origin = LINE if "line_text" in table.columns else FILE
    return table.select(
        F.lit(origin).alias("origin"),
        F.col(f"{origin}_id").alias("origin_id"),
        "file_name",
        "landed_at",
        F.col(f"{origin}_text").alias("text"),
    )


def _provenance_columns(origin: str, origin_id: Column) -> list[Column]:
    """Build provenance columns from Spark's file metadata, using the modification time as `landed_at`."""
    return [
        F.lit(origin).alias("origin"),
        origin_id.alias("origin_id"),
        F.col(_PATH).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    ]


def from_text_lines(lines: DataFrame) -> DataFrame:
    """Convert batch or streaming text lines to landed rows, identified by a hash of path and text."""
    return lines.select(
        *_provenance_columns(LINE, F.xxhash64(_PATH, "value")),
        F.col("value").alias("text"),
    )


def repartition_for_parsing(landed: DataFrame) -> DataFrame:
    """Repartition a small input across all cores, as it may be a single gzip file or Parquet row group."""
    return ensure_min_parallelism(landed, "origin_id", files_split=False)


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per file with its full text. Raw files are identified by a hash of their path."""
    if is_landing_table(path):
        return from_landing_table(spark.read.schema(schemas.LANDED_FILES).parquet(path))
    raw_files = spark.read.text(path, wholetext=True)
    return raw_files.select(
        *_provenance_columns(FILE, F.xxhash64(_PATH)), F.col("value").alias("text")
    )


def list_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Return `read_landed_files` rows without `text`. Unlike the text source, this does not open raw files."""
    if is_landing_table(path):
        return read_landed_files(spark, path).drop("text")
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(*_provenance_columns(FILE, F.xxhash64(_PATH)))
    )


def read_listed_files(path: str, file_listing: DataFrame) -> DataFrame:
    """Return `read_landed_files` rows for the files in `file_listing`, without opening any others.

    Their ids are collected into a filter on Spark's file index, which already has an entry per file.
    """
    ids = ", ".join(
        map(str, file_listing.select("origin_id").toArrow()["origin_id"].to_pylist())
    )
    return read_landed_files(file_listing.sparkSession, path).filter(
        f"origin_id IN ({ids or 'NULL'})"
    )


def read_landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per line. Raw files can be any size, since Spark splits them at line boundaries."""
    if is_landing_table(path):
        return from_landing_table(spark.read.schema(schemas.LANDED_LINES).parquet(path))
    return from_text_lines(spark.read.text(path))
