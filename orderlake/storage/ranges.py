"""Range partitioning by ID for tables without a date column, so that an ID determines its partition.

Each partition is named after its inclusive lower bound, so a directory listing gives the ranges. String IDs
are range-partitioned by their hash, and rows with a null ID go to a separate partition.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderlake.functions.arrays import array_literal, count_leading
from orderlake.operators.sizes import input_bytes
from orderlake.storage import files
from orderlake.storage.partitions import NULL_PARTITION_VALUE
from orderlake.storage.scratch import scratch_table
from orderlake.storage.tables import rebalance, write_table

FIRST_ID = "first_id"

_MIN_ID = -(1 << 63)


def _to_numeric_id(df: DataFrame, key: str) -> Column:
    is_string = df.schema[key].dataType == StringType()
    return F.when(F.col(key).isNotNull(), F.xxhash64(key)) if is_string else F.col(key)


def compute_range_starts(df: DataFrame, key: str, num_ranges: int) -> list[int]:
    """Compute the lower bounds of about `num_ranges` ID ranges with similar row counts."""
    ids_df = (
        df.select(_to_numeric_id(df, key).alias("id"))
        .dropna()
        .repartitionByRange(num_ranges, "id")
    )
    min_ids = sorted(
        min_id
        for _, min_id in ids_df.groupBy(F.spark_partition_id())
        .agg(F.min("id"))
        .collect()
    )
    return [_MIN_ID, *min_ids[1:]]


def read_range_starts(spark: SparkSession, path: str) -> list[int]:
    """Return the lower bounds of the table's ID ranges in ascending order."""
    entries = [name.partition("=") for name in files.list_names(spark, path)]
    return sorted(
        {
            _MIN_ID,
            *[
                int(value)
                for name, _, value in entries
                if name == FIRST_ID and value != NULL_PARTITION_VALUE
            ],
        }
    )


def with_range_partition(df: DataFrame, key: str, range_starts: list[int]) -> DataFrame:
    """Add the partition column: the largest of `range_starts` that is at most the row's numeric ID."""
    numeric_id = _to_numeric_id(df, key)
    index = count_leading(range_starts[1:], lambda start: start <= numeric_id)
    return df.withColumn(
        FIRST_ID,
        F.when(
            numeric_id.isNotNull(), array_literal(range_starts, "array<bigint>")[index]
        ),
    )


def write_by_id_range(df: DataFrame, path: str, key: str, partition_bytes: int) -> None:
    """Overwrite the table with partitions of about `partition_bytes`. Skip the shuffle if the data fits in one."""
    if input_bytes(df) <= partition_bytes:
        write_table(with_range_partition(df, key, [_MIN_ID]), path, [FIRST_ID])
        return
    with scratch_table(df) as staged_df:
        range_starts = compute_range_starts(
            staged_df, key, 1 + input_bytes(staged_df) // partition_bytes
        )
        write_table(
            rebalance(with_range_partition(staged_df, key, range_starts), [FIRST_ID]),
            path,
            [FIRST_ID],
        )
