"""Queries for ingesting raw files into processed tables, as individual steps and end-to-end jobs."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from orderlake import schemas
from orderlake.functions.fields import order_amount
from orderlake.functions.measures import order_total_aggs
from orderlake.functions.text import SPACE, WHITESPACE
from orderlake.operators.nesting import explode_scalars
from orderlake.operators.summaries import build_summary_rows
from orderlake.plans import evolution, loads, repairs
from orderlake.plans.incremental import append_new_files
from orderlake.plans.refresh import refresh_lake
from orderlake.queries.folder import loading_settings, open_folder
from orderlake.reports.dashboard import flatten_dashboard
from orderlake.sources.customer_csv import parse_customers
from orderlake.sources.landing import list_landed_files, read_landed_files
from orderlake.sources.order_json import parse_orders
from orderlake.sources.product_xml import parse_products
from orderlake.sources.records import EXTRA_FIELDS, cast_field, explode_records
from orderlake.sources.tables import (
    read_all_columns,
    read_table_or_empty,
    read_report,
    read_table,
)
from orderlake.storage.ledger import LOAD_RUN
from orderlake.storage.ranges import FIRST_ID


def parsed_files(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Return the raw "orders", "customers" or "products" files with their parsed `records`."""
    settings = open_folder(spark, data_dir).settings
    parse, path = {
        "orders": (parse_orders, settings.raw_json_path),
        "customers": (parse_customers, settings.raw_csv_path),
        "products": (parse_products, settings.raw_xml_path),
    }[dataset]
    return parse(read_landed_files(spark, path))


def _read_records(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    return explode_records(
        parsed_files(spark, data_dir, dataset), F.col("origin_id").alias("file_id")
    )


def _select_raw_fields(records: DataFrame, schema: StructType) -> DataFrame:
    return records.select(
        "file_id", *[F.col("record")[name].alias(name) for name in schema.fieldNames()]
    )


def _select_raw_and_typed_fields(
    records: DataFrame,
    schema: StructType,
    field_names: Sequence[str],
    trim_chars: str = SPACE,
) -> DataFrame:
    """Select the raw string and the cast value of each field in `field_names`."""
    columns = []
    for name in field_names:
        raw_value = F.col("record")[name]
        columns += [
            raw_value.alias(f"{name}_text"),
            cast_field(raw_value, schema[name], trim_chars).alias(name),
        ]
    return records.select("file_id", *columns)


def scan_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order schema's fields from the raw JSON files as strings."""
    return _select_raw_fields(_read_records(spark, data_dir, "orders"), schemas.ORDERS)


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer schema's fields from the raw CSV files as strings."""
    return _select_raw_fields(
        _read_records(spark, data_dir, "customers"), schemas.CUSTOMERS
    )


def scan_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product schema's fields from the raw XML files as strings."""
    return _select_raw_fields(
        _read_records(spark, data_dir, "products"), schemas.PRODUCTS
    )


def cast_order_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and cast quantity and price of each order."""
    return _select_raw_and_typed_fields(
        _read_records(spark, data_dir, "orders"), schemas.ORDERS, ["quantity", "price"]
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed date of each order."""
    return _select_raw_and_typed_fields(
        _read_records(spark, data_dir, "orders"), schemas.ORDERS, ["order_date"]
    )


def cast_customer_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw customer fields to their schema types without cleansing; all-digit names remain strings."""
    record = F.col("record")
    typed_columns = [
        cast_field(record[field.name], field).alias(field.name)
        for field in schemas.CUSTOMERS
    ]
    return _read_records(spark, data_dir, "customers").select("file_id", *typed_columns)


def cast_product_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and cast price of each product."""
    return _select_raw_and_typed_fields(
        _read_records(spark, data_dir, "products"),
        schemas.PRODUCTS,
        ["price"],
        WHITESPACE,
    )


def job_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw JSON files and return the processed orders table."""
    settings = loading_settings(spark, data_dir)
    loads.load_order_files(spark, settings)
    return read_table(spark, settings.processing_orders_path, schemas.PROCESSED_ORDERS)


def job_orders_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw JSON Lines and return the processed orders table."""
    settings = loading_settings(spark, data_dir)
    loads.load_order_lines(spark, settings)
    return read_table(spark, settings.processing_orders_path, schemas.PROCESSED_ORDERS)


def job_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw CSV files and return the processed customers table."""
    settings = loading_settings(spark, data_dir)
    loads.load_customers(spark, settings)
    return read_table(
        spark, settings.processing_customers_path, schemas.PROCESSED_CUSTOMERS
    )


def job_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw XML files and return the processed products table."""
    settings = loading_settings(spark, data_dir)
    loads.load_products(spark, settings)
    return read_table_or_empty(
        spark, settings.processing_products_path, schemas.PROCESSED_PRODUCTS
    )


def job_refresh_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh from the raw files and return the dashboard and model reports as one flat table."""
    settings = loading_settings(spark, data_dir, retry_delay_seconds=0.0)
    refresh_lake(spark, settings)
    dashboard = flatten_dashboard(
        read_report(spark, settings.dashboard_path, schemas.DASHBOARD)
    )
    model_metrics = read_report(
        spark, settings.model_metrics_path, schemas.MODEL_METRICS
    ).select(
        F.lit("model").alias("section"), F.lit(1).alias("entry_no"), "record_count"
    )
    return dashboard.unionByName(model_metrics, allowMissingColumns=True)


def _describe_columns(
    dataset: str, table: DataFrame, base_schema: StructType
) -> DataFrame:
    column_stats = [
        {
            "dataset": F.lit(dataset),
            "column_name": F.lit(field.name),
            "data_type": F.lit(field.dataType.simpleString()),
            "is_new": F.lit(field.name not in base_schema.fieldNames()),
            "row_count": F.count("*"),
            "filled_count": F.count(F.col("row")[field.name]),
            "unconverted_count": F.count(F.col("row")[EXTRA_FIELDS][field.name]),
        }
        for field in table.schema
        if field.name not in (EXTRA_FIELDS, FIRST_ID)
    ]
    return build_summary_rows(table.select(F.struct("*").alias("row")), column_stats)


def load_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders and customers with schema inference and describe the resulting columns.

    For each column, report its type, whether it is new, its non-null count, and the number of values
    that failed to cast and were preserved as strings.
    """
    settings = loading_settings(spark, data_dir)
    loads.load_inferred(spark, settings)
    extra_fields_schema = StructType().add(EXTRA_FIELDS, schemas.RECORDS.elementType)
    tables = [
        ("orders", settings.processing_orders_path, schemas.PROCESSED_ORDERS),
        ("customers", settings.processing_customers_path, schemas.PROCESSED_CUSTOMERS),
    ]
    descriptions = []
    for dataset, path, base_schema in tables:
        table = read_all_columns(
            spark, path, schemas.columns(base_schema, extra_fields_schema)
        )
        descriptions.append(_describe_columns(dataset, table, base_schema))
    return reduce(DataFrame.union, descriptions)


def orders_incremental_load(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[date | None] = (date(2025, 2, 15), None, None),
) -> DataFrame:
    """Run one incremental load per cutoff and return each JSON file's load run, row count and revenue.

    Each run considers the files that landed before its cutoff, or all files if the cutoff is None.
    """
    settings = loading_settings(spark, data_dir)
    landed_files = list_landed_files(spark, settings.raw_json_path)
    for cutoff in cutoffs:
        append_new_files(
            (
                landed_files.filter(F.col("landed_at") < cutoff)
                if cutoff
                else landed_files
            ),
            settings,
        )
    schema = schemas.columns(
        schemas.ORDERS, origin_id=LongType(), load_run=IntegerType()
    )
    return (
        read_table_or_empty(spark, settings.appended_orders_path, schema)
        .groupBy(F.col("origin_id").alias("file_id"), LOAD_RUN)
        .agg(F.count("*").alias("row_count"), *order_total_aggs())
        .drop("order_count")
    )


def orders_schema_evolution(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[str] = ("2025-02-01", "")
) -> DataFrame:
    """Load JSON Lines orders once per cutoff and return every value in the columns added by schema evolution."""
    settings = loading_settings(spark, data_dir)
    for cutoff in cutoffs:
        evolution.load_evolving_orders(spark, replace(settings, cutoff=cutoff))
    orders, added_columns = evolution.read_evolving_orders(spark, settings)
    return explode_scalars(
        orders, added_columns, F.col("origin_id").alias("line_id"), "order_id"
    )


def replay_repaired_orders(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[str] = ("2025-04-10", "")
) -> DataFrame:
    """Load orders, replay repairs once per cutoff and return the final status of each rejected payload."""
    settings = loading_settings(spark, data_dir)
    loads.load_orders(spark, settings)
    for cutoff in cutoffs:
        repairs.replay_repairs(spark, replace(settings, cutoff=cutoff))
    quarantined = read_table(spark, settings.quarantine_path("orders"), schemas.REJECTS)
    unrepaired = quarantined.select(
        "origin", "origin_id", F.lit("quarantined").alias("status")
    )
    replayed = repairs.read_replayed_orders(spark, settings).withColumn(
        "total_amount", order_amount()
    )
    return replayed.unionByName(unrepaired, allowMissingColumns=True)
