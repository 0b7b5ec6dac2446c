"""Writers for full tables and JSON reports. Every write overwrites its target, so reruns are idempotent."""

import logging
import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from orderlake.operators.sizes import fits_one_task, estimate_task_count
from orderlake.storage.files import TempDirectory, list_names, move_each, parent

log = logging.getLogger(__name__)

MONTH_COLUMNS = ("order_year", "order_month")
BATCH_ID = "batch_id"
REASON = "reason"

_MAX_TASKS_WITHOUT_REBALANCE = 32
_NO_REASON = "none"


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite a Parquet table. Each task writes its own rows, without a shuffle."""
    writer = df.write.option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    )
    writer.parquet(path, mode="overwrite")


def write_quarantine(df: DataFrame, path: str) -> None:
    """Overwrite a quarantine table and log a warning if it contains any rows."""
    write_table(df, path)
    if count := df.sparkSession.read.schema(df.schema).parquet(path).count():
        log.warning("%d rows were quarantined in %s", count, path)


def write_with_quarantine(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    on_rejected: Callable[[DataFrame], None],
) -> None:
    """Overwrite a table with the rows whose `reason` is null, and pass the rest to `on_rejected`.

    The rows are computed once, without caching, and staged next to the table, partitioned by reason.
    The existing table is kept until staging completes; the files of valid rows are then moved into place.
    """
    spark = df.sparkSession
    staging_dir = TempDirectory(spark, parent(spark, path), prefix="_incoming-")
    staged_path = f"{staging_dir.path}/rows"
    valid_path = f"{staging_dir.path}/rows/{REASON}={_NO_REASON}"
    try:
        write_table(
            df.fillna({REASON: _NO_REASON}), staged_path, [REASON, *partition_by]
        )
        reason_paths = {
            f"{staged_path}/{name}"
            for name in list_names(spark, staged_path)
            if name.startswith(REASON)
        }
        rejected_df = (
            spark.read.schema(df.schema)
            .option("basePath", staged_path)
            .parquet(*reason_paths - {valid_path})
        )
        on_rejected(rejected_df)
        write_table(rejected_df.drop(REASON).limit(0), path, partition_by)
        move_each(
            spark,
            [
                (f"{valid_path}/{name}", f"{path}/{name}")
                for name in list_names(spark, valid_path)
            ],
        )
    finally:
        staging_dir.remove()


def write_with_file_count(df: DataFrame, path: str, num_files: int) -> None:
    """Overwrite the table with `num_files` evenly sized files.

    Rows are distributed round-robin rather than by key, so hot keys and duplicates cannot cause skew.
    """
    write_table(df.repartition(num_files), path)


def write_sized_files(df: DataFrame, path: str, rows_per_file: int) -> None:
    """Overwrite the table with the fewest evenly sized files that average at most `rows_per_file` rows."""
    write_with_file_count(df, path, max(1, math.ceil(df.count() / rows_per_file)))


def rebalance(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Shuffle rows by the partition columns before a partitioned write to avoid small files.

    Unlike `repartition`, a rebalance lets Spark split a partition that is too large for one task.
    """
    return df.hint("rebalance", *columns)


def rebalance_if_needed(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Apply `rebalance`, or coalesce if there are few enough tasks for each to write a file to every partition.

    Each task sorts all the rows it writes. Inputs with multiple file splits are therefore allowed extra
    tasks, so that small files are still coalesced but full splits are not.
    """
    num_tasks = estimate_task_count(df)
    if num_tasks > _MAX_TASKS_WITHOUT_REBALANCE:
        return rebalance(df, columns)
    return df.coalesce(num_tasks if fits_one_task(df) else 2 * num_tasks)


def write_report(report_df: DataFrame, path: str) -> None:
    """Overwrite a report directory with one file containing the single-row `report_df` as a JSON object."""
    report_df.coalesce(1).write.json(path, mode="overwrite", ignoreNullFields=False)
