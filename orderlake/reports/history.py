"""Totals and row-level changes across successive versions of the orders table."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.functions.fields import order_amount
from orderlake.functions.measures import sum_or_zero
from orderlake.operators.sizes import estimate_task_count
from orderlake.operators.skew import compute_salt_counts
from orderlake.operators.summaries import build_summary_rows

_ROWS_PER_TASK = 2_000_000


def _per_distinct_row(
    rows: DataFrame, columns: Sequence[str], counts: Sequence[Column]
) -> DataFrame:
    """Aggregate `counts` per distinct row, keeping task memory bounded regardless of table size.

    Nearly all orders are distinct, so map-side aggregation would hold a whole file split in memory without
    reducing it. Inputs too large for one task are repartitioned by the key columns first. Only rows with
    skewed keys, which would overload a task, are then partially aggregated before the shuffle.
    """
    min_partitions = math.ceil(rows.count() / _ROWS_PER_TASK)
    if min_partitions <= 1:
        return rows.groupBy(*columns).agg(*counts)
    keyed = rows.withColumn("ids", F.xxhash64(*schemas.KEY_COLUMNS))
    [salts] = compute_salt_counts(keyed, [["ids"]])
    num_tasks = max(estimate_task_count(rows), min_partitions)
    subsets = keyed.filter(salts == 1).drop("ids").repartition(
        num_tasks, *schemas.KEY_COLUMNS
    ), keyed.filter(salts > 1)
    return reduce(
        DataFrame.union, [subset.groupBy(*columns).agg(*counts) for subset in subsets]
    )


def daily_changes(
    versions: Sequence[DataFrame], shared_rows: DataFrame | None = None
) -> DataFrame:
    """Return totals per `version_no` and date, with counts of rows added and removed since the previous version.

    Rows are compared on all schema columns, and duplicates are counted. A single aggregation over all
    versions counts the occurrences of each distinct row per version. `shared_rows` holds additional rows
    common to every version; they cannot differ, so they skip the comparison and are only summed map-side.
    """
    columns = schemas.ORDERS.fieldNames()
    version_nos = range(len(versions))
    rows = reduce(
        DataFrame.union,
        [versions[n].select(*columns, F.lit(n).alias("version")) for n in version_nos],
    )
    counts = _per_distinct_row(
        rows,
        columns,
        [F.count_if(F.col("version") == n).alias(f"in_{n}") for n in version_nos],
    )
    if shared_rows is not None:
        counts = counts.unionByName(
            shared_rows.select(
                *columns, *[F.lit(1).alias(f"in_{n}") for n in version_nos]
            )
        )

    def build_version_aggs(version_no: int) -> dict[str, Column]:
        current_count = F.col(f"in_{version_no}")
        previous_count = F.col(f"in_{version_no - 1}") if version_no else F.lit(0)
        return {
            "version_no": F.lit(version_no),
            "row_count": F.sum(current_count),
            "order_count": sum_or_zero(
                F.when(F.col("order_id").isNotNull(), current_count)
            ),
            "total_revenue": F.sum(
                F.when(current_count > 0, current_count * order_amount())
            ),
            "added_rows": F.sum(F.greatest(current_count - previous_count, F.lit(0))),
            "removed_rows": F.sum(F.greatest(previous_count - current_count, F.lit(0))),
        }

    daily_summary = build_summary_rows(
        counts, map(build_version_aggs, version_nos), ["order_date"]
    )
    return daily_summary.filter(F.col("row_count") + F.col("removed_rows") > 0).select(
        "version_no", *[name for name in daily_summary.columns if name != "version_no"]
    )
