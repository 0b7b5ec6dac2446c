"""Helpers for reading feeds as streams and starting the queries that consume them.

On restart, Spark reruns the unfinished micro-batch with the same ID and the same rows. Every sink
here therefore overwrites that batch's previous output, which gives exactly-once semantics.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orderlake import schemas
from orderlake.operators.sizes import file_count
from orderlake.settings import Settings
from orderlake.sources.landing import (
    from_landing_table,
    from_text_lines,
    is_landing_table,
)
from orderlake.sources.tables import read_table, nullify_non_finite_price
from orderlake.storage.scratch import create_scratch_dir
from orderlake.storage.tables import BATCH_ID, write_table

StreamJob = Callable[[DataFrame, Settings], StreamingQuery]


def read_feed_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from a directory. `files_per_batch` limits the batch size when there is a backlog."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return nullify_non_finite_price(reader.parquet(path))


def read_line_stream(spark: SparkSession, path: str, files_per_batch: int) -> DataFrame:
    """Stream landed JSON Lines from a directory of text files or a landing table."""
    if is_landing_table(path):
        return from_landing_table(
            read_feed_stream(spark, path, schemas.LANDED_LINES, files_per_batch)
        )
    return from_text_lines(
        spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(path)
    )


def _read_stream_in_batches(
    spark: SparkSession, path: str, table: DataFrame, batches: int
) -> DataFrame:
    files_per_batch = max(1, math.ceil(file_count(table) / batches))
    stream_df = read_feed_stream(
        spark, path, table.schema, min(files_per_batch, Settings.files_per_batch)
    )
    return stream_df.select(*table.columns)


def replay(rows: DataFrame, batches: int = 3) -> DataFrame:
    """Replay a static DataFrame as a stream of micro-batches, for backfilling a streaming job.

    The rows are copied unchanged. They are assigned to batches round-robin, so many arrive out of order.
    """
    spark = rows.sparkSession
    replay_dir = f"{create_scratch_dir(rows.sparkSession)}/arrivals"
    write_table(
        rows.withColumn("turn", F.monotonically_increasing_id() % batches),
        replay_dir,
        ["turn"],
    )
    return _read_stream_in_batches(
        spark, replay_dir, read_table(spark, replay_dir, rows.schema), batches
    )


def replay_table(
    spark: SparkSession, path: str, schema: StructType, batches: int = 3
) -> DataFrame:
    """Replay a stored table as a stream. It is read in place unless it has fewer files than `batches`."""
    table = read_table(spark, path, schema)
    if file_count(table) < batches:
        return replay(table, batches)
    return _read_stream_in_batches(spark, path, table, batches)


def replay_lines(spark: SparkSession, path: str) -> DataFrame:
    """Replay landed JSON Lines as a stream, like `replay_table`."""
    if is_landing_table(path):
        return from_landing_table(replay_table(spark, path, schemas.LANDED_LINES))
    return read_line_stream(spark, path, Settings.files_per_batch)


def get_batch_path(path: str, batch_id: int) -> str:
    """Return the partition path of a micro-batch in an append-only table."""
    return f"{path}/{BATCH_ID}={batch_id}"


@contextmanager
def _override_session_conf(
    spark: SparkSession, options: Mapping[str, str]
) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in options}
    try:
        for name, value in options.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def start_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_name: str,
    settings: Settings,
    output_mode: str = "append",
    state_options: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start or resume the query checkpointed under `checkpoint_name` in the state directory.

    The query stops after processing all available data, unless `trigger_interval` is set. `state_options`
    are session configs that apply only to this query, because it clones the session at startup.
    """
    writer = (
        stream_df.writeStream.foreachBatch(write_batch)
        .outputMode(output_mode)
        .option(
            "checkpointLocation",
            settings.state_path(
                stream_df.sparkSession, f"checkpoints/{checkpoint_name}"
            ),
        )
    )
    if settings.trigger_interval:
        writer = writer.trigger(processingTime=settings.trigger_interval)
    else:
        writer = writer.trigger(availableNow=True)
    with _override_session_conf(stream_df.sparkSession, state_options or {}):
        return writer.start()
