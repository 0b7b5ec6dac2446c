"""Raw zone audits: file load status, missing values, cast failures and schema drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from orderlake import schemas
from orderlake.functions.text import SPACE
from orderlake.operators.summaries import build_summary_rows
from orderlake.sources.customer_csv import header_names
from orderlake.sources.order_json import order_field_types
from orderlake.sources.records import cast_field, explode_records


def _first_and_last_seen() -> list[Column]:
    return [
        F.min("landed_at").alias("first_seen"),
        F.max("landed_at").alias("last_seen"),
    ]


def audit_files(parsed_files: DataFrame, dataset: str) -> DataFrame:
    """Return one row per parsed file with its status ("loaded", "empty" or "rejected") and record count."""
    record_count = F.array_size("records")
    status = (
        F.when(record_count > 0, "loaded")
        .when(record_count == 0, "empty")
        .otherwise("rejected")
    )
    return parsed_files.select(
        F.lit(dataset).alias("dataset"),
        F.col("origin_id").alias("file_id"),
        "file_name",
        status.alias("status"),
        F.coalesce(record_count, F.lit(0)).cast("bigint").alias("record_count"),
    )


def audit_fields(
    parsed_files: DataFrame, schema: StructType, padding: str = SPACE
) -> DataFrame:
    """Count missing values and cast failures per landing date and schema field."""

    def build_field_metrics(field: StructField) -> dict[str, Column]:
        raw_value = F.col("record")[field.name]
        return {
            "field_name": F.lit(field.name),
            "record_count": F.count("*"),
            "missing_count": F.count("*") - F.count(raw_value),
            "unusable_count": F.count(raw_value)
            - F.count(cast_field(raw_value, field, padding)),
        }

    records = explode_records(
        parsed_files, F.col("landed_at").cast("date").alias("landed_date")
    )
    return build_summary_rows(
        records, map(build_field_metrics, schema), by=["landed_date"]
    )


def detect_order_schema_drift(landed_files: DataFrame) -> DataFrame:
    """List each top-level field and JSON type observed in raw orders, with first and last seen timestamps."""
    is_declared = F.col("field_name").isin(schemas.ORDERS.fieldNames())
    return (
        order_field_types(landed_files)
        .groupBy("field_name", "json_type")
        .agg(
            is_declared.alias("is_declared"),
            F.count("*").alias("record_count"),
            *_first_and_last_seen(),
        )
    )


def detect_customer_header_drift(landed_files: DataFrame) -> DataFrame:
    """List each distinct customer CSV header with its missing and extra columns relative to the schema."""
    expected_columns = schemas.CUSTOMERS.fieldNames()
    actual_columns = F.min("names")
    return (
        landed_files.select("landed_at", header_names(F.col("text")).alias("names"))
        .groupBy(F.array_join("names", ",").alias("header_names"))
        .agg(
            F.array_join(
                F.array_except(F.lit(expected_columns), actual_columns), ","
            ).alias("missing_names"),
            F.array_join(
                F.filter(actual_columns, lambda name: ~name.isin(expected_columns)), ","
            ).alias("extra_names"),
            F.count("names").alias("file_count"),
            *_first_and_last_seen(),
        )
        .filter(F.col("file_count") > 0)
    )
