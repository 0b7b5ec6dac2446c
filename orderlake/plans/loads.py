"""Full loads of orders, customers and products from the raw zone. Each overwrites its processed table."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake import schemas
from orderlake.functions.text import WHITESPACE
from orderlake.operators.cleanse import (
    cleanse_customers,
    cleanse_orders,
    cleanse_products,
)
from orderlake.session import run_concurrently
from orderlake.settings import Settings
from orderlake.sources.customer_csv import parse_customers
from orderlake.sources.inference import (
    apply_schema,
    infer_schema,
    write_inferred_schema,
)
from orderlake.sources.landing import read_landed_files, read_landed_lines
from orderlake.sources.order_json import parse_orders
from orderlake.sources.product_xml import parse_products
from orderlake.sources.records import (
    EXTRA_FIELDS,
    get_accepted_rows,
    decode,
    explode_records,
    keep_rejected_text,
    get_rejected_rows,
)
from orderlake.storage import files
from orderlake.storage.ranges import FIRST_ID, write_by_id_range
from orderlake.storage.scratch import scratch_table
from orderlake.storage.tables import (
    MONTH_COLUMNS,
    REASON,
    rebalance_if_needed,
    write_with_quarantine,
    write_quarantine,
    write_table,
)

log = logging.getLogger(__name__)

# Columns added by downstream jobs. Their names are reserved, so upstream fields cannot use them.
_METADATA_COLUMNS = (
    *schemas.DELIVERY.names,
    *schemas.REJECTS.names,
    "repair_id",
    FIRST_ID,
)


def read_landed_orders(spark: SparkSession, settings: Settings) -> DataFrame:
    """Read and union the landed JSON files and JSON Lines.

    Many shops receive only one format, so a default path may be missing. A custom path must exist,
    otherwise a typo could overwrite the table with only part of the orders.
    """
    defaults = Settings.under(settings.lake_root)
    sources = [
        (read_landed_files, settings.raw_json_path, defaults.raw_json_path),
        (read_landed_lines, settings.raw_json_lines_path, defaults.raw_json_lines_path),
    ]
    landed = [
        read(spark, path)
        for read, path, default_path in sources
        if path != default_path or files.exists(spark, path)
    ]
    if not landed:
        raise FileNotFoundError(
            f"no orders in {defaults.raw_json_path} or {defaults.raw_json_lines_path}"
        )
    return landed[0].unionByName(landed[1]) if len(landed) > 1 else landed[0]


def decode_orders(landed: DataFrame, settings: Settings) -> DataFrame:
    return decode(parse_orders(landed), settings.declared(schemas.ORDERS))


def decode_customers(landed: DataFrame, settings: Settings) -> DataFrame:
    return decode(parse_customers(landed), settings.declared(schemas.CUSTOMERS))


def decode_products(landed: DataFrame, settings: Settings) -> DataFrame:
    return decode(
        parse_products(landed), settings.declared(schemas.PRODUCTS), WHITESPACE
    ).drop(EXTRA_FIELDS)


def write_landed_orders(
    landed: DataFrame,
    settings: Settings,
    table_path: str,
    quarantine_path: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Parse landed orders once, writing typed rows to the table and rejected input to quarantine."""

    def write_rejects(rejected: DataFrame) -> None:
        quarantine_rows = rejected.withColumns(
            {"origin": F.col(REASON), "raw_text": F.col(EXTRA_FIELDS)["raw_text"]}
        )
        write_quarantine(
            quarantine_rows.select(*schemas.REJECTS.fieldNames()), quarantine_path
        )

    # Store rejected raw text in the extra fields map so the order files need no separate column for it.
    is_rejected = ~F.col("is_accepted")
    raw_text_map = F.create_map(F.lit("raw_text"), "raw_text")
    labelled = decode_orders(landed, settings).withColumns(
        {
            REASON: F.when(is_rejected, F.col("origin")),
            EXTRA_FIELDS: F.when(is_rejected, raw_text_map).otherwise(
                F.col(EXTRA_FIELDS)
            ),
        }
    )
    orders = cleanse_orders(labelled.drop("origin", "raw_text", "is_accepted"))
    write_with_quarantine(
        rebalance_if_needed(orders, partition_by) if partition_by else orders,
        table_path,
        partition_by,
        write_rejects,
    )


def _overwrite_orders(landed: DataFrame, settings: Settings) -> None:
    table_path = settings.processing_orders_path
    quarantine_path = settings.quarantine_path("orders")
    write_landed_orders(landed, settings, table_path, quarantine_path, MONTH_COLUMNS)


def load_orders(spark: SparkSession, settings: Settings) -> None:
    """Overwrite the orders table from the landed JSON files and JSON Lines."""
    _overwrite_orders(read_landed_orders(spark, settings), settings)


def load_order_files(spark: SparkSession, settings: Settings) -> None:
    """Overwrite the orders table from the landed JSON files, quarantining malformed files in full."""
    _overwrite_orders(read_landed_files(spark, settings.raw_json_path), settings)


def load_order_lines(spark: SparkSession, settings: Settings) -> None:
    """Overwrite the orders table from the landed JSON Lines, quarantining malformed lines individually."""
    _overwrite_orders(read_landed_lines(spark, settings.raw_json_lines_path), settings)


def quarantine_order_rejects(spark: SparkSession, settings: Settings) -> None:
    """Overwrite the orders quarantine without modifying the orders table."""
    parsed = parse_orders(read_landed_orders(spark, settings))
    write_quarantine(
        get_rejected_rows(keep_rejected_text(parsed)),
        settings.quarantine_path("orders"),
    )


def _overwrite_customers(customers: DataFrame, settings: Settings) -> None:
    cleansed = cleanse_customers(customers, settings.adult_age, settings.trim_text)
    write_by_id_range(
        cleansed,
        settings.processing_customers_path,
        "customer_id",
        settings.folder_bytes,
    )


def load_customers(spark: SparkSession, settings: Settings) -> None:
    """Overwrite the customers table from the landed CSV files, parsing each with its own header."""
    landed = read_landed_files(spark, settings.raw_csv_path)
    _overwrite_customers(
        get_accepted_rows(decode_customers(landed, settings)), settings
    )


def load_products(spark: SparkSession, settings: Settings) -> None:
    """Overwrite the products table from the landed XML files, unless they contain no products."""

    def overwrite_if_not_empty(products: DataFrame) -> None:
        if products.isEmpty():
            log.warning(
                "no products in %s; the table stays as it is", settings.raw_xml_path
            )
        else:
            write_by_id_range(
                products,
                settings.processing_products_path,
                "product_id",
                settings.folder_bytes,
            )

    with scratch_table(
        decode_products(read_landed_files(spark, settings.raw_xml_path), settings)
    ) as decoded:
        run_concurrently(
            spark,
            [
                lambda: overwrite_if_not_empty(
                    cleanse_products(get_accepted_rows(decoded), settings.premium_price)
                ),
                lambda: write_quarantine(
                    get_rejected_rows(decoded), settings.quarantine_path("products")
                ),
            ],
        )


def _infer_table_schema(
    records: DataFrame, declared: StructType, cleanse: Callable[[DataFrame], DataFrame]
) -> StructType:
    """Extend the declared schema with inferred fields, preserving the declared types that other jobs rely on."""
    reserved_names = [
        *cleanse(apply_schema(records, declared)).columns,
        *_METADATA_COLUMNS,
    ]
    return schemas.columns(declared, infer_schema(records, reserved_names))


def load_inferred(spark: SparkSession, settings: Settings) -> None:
    """Overwrite the orders and customers tables, inferring typed columns for new upstream fields."""

    def load_inferred_orders() -> None:
        with scratch_table(
            keep_rejected_text(parse_orders(read_landed_orders(spark, settings)))
        ) as parsed:
            records = explode_records(parsed)
            path = settings.processing_orders_path
            schema = _infer_table_schema(
                records, settings.declared(schemas.ORDERS), cleanse_orders
            )
            write_table(
                rebalance_if_needed(
                    cleanse_orders(apply_schema(records, schema)), MONTH_COLUMNS
                ),
                path,
                MONTH_COLUMNS,
            )
            write_inferred_schema(spark, path, schema)
            write_quarantine(
                get_rejected_rows(parsed), settings.quarantine_path("orders")
            )

    def load_inferred_customers() -> None:
        landed = read_landed_files(spark, settings.raw_csv_path)
        with scratch_table(explode_records(parse_customers(landed))) as records:
            schema = _infer_table_schema(
                records, settings.declared(schemas.CUSTOMERS), cleanse_customers
            )
            _overwrite_customers(apply_schema(records, schema), settings)

    run_concurrently(spark, [load_inferred_orders, load_inferred_customers])
