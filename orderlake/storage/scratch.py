"""Scratch directories on storage shared by all executors, and materialization to truncate lineage."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from orderlake.storage.files import CHECKPOINT_DIR, TempDirectory, get_checkpoint_root


def _get_scratch_root(spark: SparkSession) -> str:
    if root := get_checkpoint_root(spark):
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def _create_temp_dir(spark: SparkSession) -> TempDirectory:
    return TempDirectory(spark, _get_scratch_root(spark), prefix="orderlake-")


def _materialize(frame: DataFrame, scratch_dir: str) -> DataFrame:
    frame.write.parquet(f"{scratch_dir}/rows")
    return frame.sparkSession.read.schema(frame.schema).parquet(f"{scratch_dir}/rows")


def create_scratch_dir(spark: SparkSession) -> str:
    """A new, empty folder under `spark.checkpoint.dir` that is removed when the application ends."""
    temp_dir = _create_temp_dir(spark)
    temp_dir.remove_at_exit()
    return temp_dir.path


def materialize(frame: DataFrame) -> DataFrame:
    """Write `frame` to a scratch table and read it back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size statistics.
    """
    return _materialize(frame, create_scratch_dir(frame.sparkSession))


@contextmanager
def scratch_table(frame: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table when the context exits, so streams do not leak one per batch."""
    temp_dir = _create_temp_dir(frame.sparkSession)
    try:
        yield _materialize(frame, temp_dir.path)
    finally:
        temp_dir.remove()
