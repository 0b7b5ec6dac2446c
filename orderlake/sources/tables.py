"""Typed access to stored Parquet tables, feeds and JSON reports."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake import schemas
from orderlake.functions.text import finite_or_null
from orderlake.settings import Settings
from orderlake.storage import files, partitions


def nullify_non_finite_price(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices with null; Spark would rank NaN and +Infinity above every threshold."""
    return (
        df.withColumn("price", finite_or_null(F.col("price")))
        if "price" in df.columns
        else df
    )


def quoted(name: str) -> str:
    """Quote an upstream column name, which may contain dots or backticks, as a SQL identifier."""
    return f"`{name.replace('`', '``')}`"


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the declared columns of a Parquet table. Columns missing from its files are null."""
    df = spark.read.schema(schema).parquet(path)
    # Spark appends the partition columns, whether or not they are declared.
    return nullify_non_finite_price(df.select(*map(quoted, schema.fieldNames())))


def read_table_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Like `read_table`, but return an empty DataFrame if the table has not been written yet."""
    if files.exists(spark, path):
        return read_table(spark, path, schema)
    return spark.read.schema(schema).parquet()


def _read_parquet_paths(
    reader: DataFrameReader, root: str, paths: list[str]
) -> DataFrame:
    return (reader if paths == [root] else reader.option("basePath", root)).parquet(
        *paths
    )


def _read_resolved_paths(
    spark: SparkSession, paths_by_root: Mapping[str, list[str]], schema: StructType
) -> DataFrame:
    dfs = [
        _read_parquet_paths(spark.read.schema(schema), root, paths)
        for root, paths in paths_by_root.items()
    ]
    columns = map(quoted, schema.fieldNames())
    return nullify_non_finite_price(
        reduce(DataFrame.union, dfs or [spark.read.schema(schema).parquet()]).select(
            *columns
        )
    )


def read_version(
    spark: SparkSession,
    path: str,
    schema: StructType,
    version: int | None = None,
    partition_paths: Collection[str] | None = None,
) -> DataFrame:
    """Like `read_table`, but read a consistent snapshot of a versioned table (the current version by default)."""
    return _read_resolved_paths(
        spark,
        partitions.resolve_version_paths(spark, path, version, partition_paths),
        schema,
    )


def read_all_columns(
    spark: SparkSession,
    path: str,
    schema: StructType,
    version: int | None = None,
    partition_paths: Collection[str] | None = None,
) -> DataFrame:
    """Like `read_version`, but include undeclared columns from all files, so jobs that rewrite rows preserve them."""
    paths_by_root = partitions.resolve_version_paths(
        spark, path, version, partition_paths
    )
    stored_schemas = []
    for root, paths in paths_by_root.items():
        try:
            stored_schemas.append(
                _read_parquet_paths(
                    spark.read.option("mergeSchema", True), root, paths
                ).schema
            )
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
    extra_fields = [
        field
        for field in schemas.columns(*stored_schemas)
        if field.name not in schema.fieldNames()
    ]
    return _read_resolved_paths(
        spark, paths_by_root, StructType([*schema, *extra_fields])
    )


def read_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.json(path, schema, mode="FAILFAST")


@dataclass(frozen=True)
class Lake:
    """Reader for the tables and feeds configured in `settings`, using their declared schemas."""

    spark: SparkSession
    settings: Settings

    def _read(self, path: str, schema: StructType) -> DataFrame:
        return read_version(self.spark, path, self.settings.declared(schema))

    def _feed(self, path: str, schema: StructType) -> DataFrame:
        return self.until_cutoff(
            read_table(self.spark, path, self.settings.declared(schema)), "sent_at"
        )

    def until_cutoff(self, df: DataFrame, time_column: str) -> DataFrame:
        """Return the rows before the `cutoff` setting, or all rows if it is unset."""
        return (
            df.filter(F.col(time_column) < self.settings.cutoff)
            if self.settings.cutoff
            else df
        )

    def orders(self) -> DataFrame:
        return self._read(self.settings.processing_orders_path, schemas.ORDERS)

    def customers(self) -> DataFrame:
        return self._read(self.settings.processing_customers_path, schemas.CUSTOMERS)

    def products(self) -> DataFrame:
        return self._read(self.settings.processing_products_path, schemas.PRODUCTS)

    def tables(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return orders, customers and products, in the argument order of functions that take all three."""
        return self.orders(), self.customers(), self.products()

    def order_feed(self) -> DataFrame:
        return self._feed(self.settings.order_feed_path, schemas.ORDER_FEED)

    def customer_feed(self) -> DataFrame:
        return self._feed(self.settings.customer_feed_path, schemas.CUSTOMER_FEED)

    def product_feed(self) -> DataFrame:
        return self._feed(self.settings.product_feed_path, schemas.PRODUCT_FEED)
