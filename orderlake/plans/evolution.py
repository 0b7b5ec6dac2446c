"""Schema evolution for orders: add and widen typed columns as new upstream fields arrive.

Each load appends a partition with the schema known at that point and records all value types observed so far.
Earlier partitions are never rewritten. Rows keep the raw text of undeclared fields in `extra_fields`, which
is used to backfill widened columns on read, so "3.50" stays "3.50" after its field widens to a string.
"""

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from orderlake import schemas
from orderlake.operators.cleanse import cleanse_orders
from orderlake.settings import Settings
from orderlake.sources import shapes
from orderlake.sources.landing import read_landed_lines
from orderlake.sources.order_json import parse_orders
from orderlake.sources.records import (
    EXTRA_FIELDS,
    cast_field,
    typed_fields,
    deduplicate_extra_fields,
)
from orderlake.sources.tables import Lake, quoted
from orderlake.storage import files
from orderlake.storage.ledger import LOAD_RUN, LoadLedger
from orderlake.storage.scratch import scratch_table
from orderlake.storage.tables import write_quarantine, write_table


def _open_load_log(spark: SparkSession, settings: Settings) -> LoadLedger:
    ledger_path = f"{settings.evolving_orders_path}/_loads"
    return LoadLedger(
        spark, f"{ledger_path}/lines", f"{ledger_path}/finished", ["origin_id"]
    )


def _observed_types_path(settings: Settings, run: int) -> str:
    return f"{settings.evolving_orders_path}/_loads/kinds/{run}.json"


def _read_observed_types(
    spark: SparkSession, settings: Settings, run: int
) -> shapes.ObservedTypes:
    entries = (
        files.read_json(spark, _observed_types_path(settings, run))["places"]
        if run
        else []
    )
    return {tuple(field_path): set(value_types) for field_path, value_types in entries}


def _base_schema(settings: Settings) -> StructType:
    provenance = {
        "origin_id": LongType(),
        "file_name": StringType(),
        EXTRA_FIELDS: schemas.RECORDS.elementType,
    }
    return schemas.columns(settings.declared(schemas.PROCESSED_ORDERS), **provenance)


def _infer_added_columns(
    observed_types: shapes.ObservedTypes, settings: Settings
) -> StructType:
    """Infer a column for each observed field, skipping case-insensitive name collisions."""
    used_names = {
        name.lower() for name in (*_base_schema(settings).names, LOAD_RUN, "")
    }
    added_schema = StructType()
    for name, dtype in shapes.infer_field_types(observed_types).items():
        if name.lower() not in used_names:
            used_names.add(name.lower())
            added_schema.add(name, dtype)
    return added_schema


def _promote_extra_fields(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(
        "*",
        *[
            cast_field(F.col(EXTRA_FIELDS)[field.name], field).alias(field.name)
            for field in schema
        ],
    )


def _parse_order_lines(lines: DataFrame, settings: Settings) -> DataFrame:
    """Parse each line into an order, keeping its `raw_text` if parsing fails.

    Undeclared fields are returned in `fields` for `collect_value_kinds`.
    """
    declared = settings.declared(schemas.ORDERS)
    record = F.col("record")
    typed = (
        parse_orders(lines)
        .withColumn("record", F.explode_outer("records"))
        .select("*", *typed_fields(record, declared))
    )
    text = F.when(F.size(EXTRA_FIELDS) > 0, F.col("text"))
    raw_fields = F.from_json(shapes.quote_scalars(text), schemas.RECORDS.elementType)
    return deduplicate_extra_fields(
        typed.select(
            *declared.names,
            F.map_filter(raw_fields, lambda name, _: ~name.isin(declared.names)).alias(
                EXTRA_FIELDS
            ),
            F.filter(
                shapes.extract_object_fields(text),
                lambda field: ~field["name"].isin(declared.names),
            ).alias("fields"),
            *["origin", "origin_id", "file_name"],
            F.when(F.col("records").isNull(), F.col("text")).alias("raw_text"),
            record.isNotNull().alias("is_accepted"),
        )
    )


def load_evolving_orders(spark: SparkSession, settings: Settings) -> None:
    """Append unprocessed JSON Lines records, adding a typed column for each undeclared field."""
    ledger = _open_load_log(spark, settings)
    lines = Lake(spark, settings).until_cutoff(
        read_landed_lines(spark, settings.raw_json_lines_path), "landed_at"
    )
    claimed = ledger.claim(lines)
    if claimed.isEmpty():
        return
    with scratch_table(
        _parse_order_lines(ledger.claimed_rows(lines, claimed), settings)
    ) as parsed:
        observed_types = defaultdict(
            set, _read_observed_types(spark, settings, ledger.run - 1)
        )
        for field_path, value_types in shapes.collect_value_kinds(
            parsed.select(F.inline("fields"))
        ).items():
            observed_types[field_path] |= value_types
        orders = cleanse_orders(parsed.filter("is_accepted")).select(
            *_base_schema(settings).names
        )
        rejects = parsed.dropna(subset="raw_text").select(*schemas.REJECTS.names)
        write_table(
            _promote_extra_fields(
                orders, _infer_added_columns(observed_types, settings)
            ),
            f"{settings.evolving_orders_path}/{ledger.run_folder}",
        )
        write_quarantine(
            rejects,
            f"{settings.quarantine_path('evolving_orders')}/{ledger.run_folder}",
        )
    entries = [
        (field_path, sorted(value_types))
        for field_path, value_types in observed_types.items()
    ]
    files.write_json(
        spark, _observed_types_path(settings, ledger.run), {"places": entries}
    )
    ledger.finish()


def read_evolving_orders(
    spark: SparkSession, settings: Settings
) -> tuple[DataFrame, StructType]:
    """Return all completed loads in the latest schema, and the schema of the columns added from upstream fields."""
    base_schema, added_schema, paths_by_schema = (
        _base_schema(settings),
        StructType(),
        defaultdict(list),
    )
    for run in range(1, _open_load_log(spark, settings).run):
        added_schema = _infer_added_columns(
            _read_observed_types(spark, settings, run), settings
        )
        paths_by_schema[tuple(added_schema)].append(
            f"{settings.evolving_orders_path}/{LOAD_RUN}={run}"
        )

    def read_with_latest_schema(written_fields: tuple, paths: list[str]) -> DataFrame:
        df = spark.read.schema(
            StructType(
                [*base_schema, *[f for f in added_schema if f in written_fields]]
            )
        ).parquet(*paths)
        backfilled = _promote_extra_fields(
            df, StructType([f for f in added_schema if f not in written_fields])
        )
        return backfilled.select(*map(quoted, base_schema.names + added_schema.names))

    return (
        reduce(
            DataFrame.union,
            [
                read_with_latest_schema(*group)
                for group in paths_by_schema.items() or [((), [])]
            ],
        ),
        added_schema,
    )
