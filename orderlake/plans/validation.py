"""Jobs that validate stored tables before downstream use."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.quality.keys import find_duplicate_dimension_ids
from orderlake.quality.rules import FAILED_RULES, check_orders, count_failures
from orderlake.settings import Settings
from orderlake.sources.tables import Lake
from orderlake.storage.tables import REASON, write_with_quarantine, write_table

log = logging.getLogger(__name__)


def warn_on_duplicate_ids(customers: DataFrame, products: DataFrame) -> None:
    """Log the number of duplicate customer and product IDs, since they cause fan-out in joins with orders."""
    duplicates_by_dataset = find_duplicate_dimension_ids(customers, products).groupBy(
        "dataset"
    )
    for dataset, id_count, row_count, example_id in duplicates_by_dataset.agg(
        F.count("*"), F.sum("row_count"), F.max_by("key_id", "row_count")
    ).collect():
        log.warning(
            "%s: %d ids, such as %s, are repeated in %d rows; their orders count once per row",
            dataset,
            id_count,
            example_id,
            row_count,
        )


def validate_orders(spark: SparkSession, settings: Settings) -> DataFrame:
    """Split orders into validated and quarantine tables, and return failure counts per rule.

    The counts are computed by reading back both output tables.
    """
    valid_path = settings.curated_path("validated_orders")
    quarantine_path = settings.quarantine_path("invalid_orders")

    def write_quarantine(invalid_orders: DataFrame) -> None:
        write_table(
            invalid_orders.withColumn(FAILED_RULES, F.split(REASON, "-")).drop(REASON),
            quarantine_path,
        )

    checked = check_orders(*Lake(spark, settings).tables())
    with_reason = checked.withColumn(
        REASON, F.nullif(F.array_join(FAILED_RULES, "-"), F.lit(""))
    ).drop(FAILED_RULES)
    write_with_quarantine(with_reason, valid_path, [], write_quarantine)
    return count_failures(
        spark.read.schema(checked.schema).parquet(valid_path, quarantine_path)
    )
