"""Row numbers and running totals for groups of any size, without sorting a group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.sizes import broadcast_if_safe
from orderlake.storage.scratch import materialize

_GROUP = "_group"
_RANGE = "_range"
_AMOUNT = "_amount"
_CARRIED = "_carried"


def _exclusive_prefix_sum(
    partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    preceding_window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(_AMOUNT).over(preceding_window), F.lit(0))


def with_range_partition_id(
    df: DataFrame, output_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add `output_col` with the id of each row's task-sized range partition, non-decreasing along `order_by`.

    Spark picks range boundaries by sampling, so the result is materialised to keep the ids stable across uses.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(output_col, F.spark_partition_id())
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    amount: Column,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col` with the sum of `amount` over the group's preceding rows, sorted by `order_by`.

    Rows are evenly range-partitioned, so a large group spans many partitions. Sums are computed within
    each partition, then shifted by one offset per partition and group. Null keys form their own group.
    """
    partitioned = with_range_partition_id(df, _RANGE, [*group_cols, *order_by])
    partitioned = partitioned.withColumns(
        {_GROUP: F.struct(F.lit(0), *group_cols), _AMOUNT: amount}
    )
    offsets = (
        partitioned.groupBy(_GROUP, _RANGE)
        .agg(F.sum(_AMOUNT).alias(_AMOUNT))
        .select(
            _GROUP, _RANGE, _exclusive_prefix_sum([_GROUP], [_RANGE]).alias(_CARRIED)
        )
    )
    return partitioned.join(
        broadcast_if_safe(materialize(offsets)), [_GROUP, _RANGE]
    ).select(
        *df.columns,
        (F.col(_CARRIED) + _exclusive_prefix_sum([_GROUP, _RANGE], order_by)).alias(
            output_col
        )
    )


def with_position(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col` with consecutive zero-based row numbers within each group."""
    return with_exclusive_prefix_sum(df, output_col, order_by, F.lit(1), group_cols)
