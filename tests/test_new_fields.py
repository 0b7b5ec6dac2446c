"""Test that undeclared upstream fields become typed columns with their values preserved. All orders are synthetic."""

import json
from collections import defaultdict
from dataclasses import replace
from datetime import date, datetime

from orderlake import schemas
from orderlake.plans import evolution, loads, merges
from orderlake.plans.reporting import publish_dashboard
from orderlake.queries.loads import orders_schema_evolution
from orderlake.sources.inference import apply_schema, infer_schema
from orderlake.sources.tables import Lake
from tests.support import plain_parsers as plain
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.shops import make_df, write_raw_files, read_rows, write_rows


def make_records_df(spark, *records):
    return spark.createDataFrame(
        [(record,) for record in records], "record map<string,string>"
    ).coalesce(1)


def load_inferred(spark, settings, orders):
    write_raw_files(settings.raw_json_path, {"a.json": json.dumps(orders)})
    write_raw_files(settings.raw_csv_path, {"a.csv": "customer_id,age\n1,30\n"})
    loads.load_inferred(spark, settings)


def test_bigint_ids_keep_precision_when_mixed_with_a_decimal(spark, settings):
    ids = [10**17 + offset for offset in range(50)]
    orders = [{"order_id": value, "voucher": value, "weight": 3} for value in ids]
    load_inferred(spark, settings, [*orders, dict.fromkeys(orders[0], "7.0")])
    orders_df = spark.read.parquet(settings.processing_orders_path).select(
        "order_id", "voucher", "weight"
    )
    assert orders_df.dtypes == [
        ("order_id", "bigint"),
        ("voucher", "bigint"),
        ("weight", "double"),
    ]
    assert_same_rows(
        orders_df, [(value, value, 3.0) for value in ids] + [(None, None, 7.0)]
    )
    write_rows(f"{settings.processing_products_path}/a.parquet", [], schemas.PRODUCTS)
    publish_dashboard(spark, settings)
    assert (
        spark.read.json(settings.dashboard_path).first().daily_totals[0].order_count
        == 50
    )


def test_infers_one_column_per_field_for_wide_records(spark):
    records_df = make_records_df(spark, {f"field_{i:04d}": str(i) for i in range(1200)})
    assert collect_rows(apply_schema(records_df, infer_schema(records_df))) == [
        (*range(1200), {})
    ]


def test_infers_map_for_object_with_high_cardinality_keys(spark):
    nested = [
        {"seen": {"by": {f"user {n}": n}, "zip-code": "007"}, "mixed": [n, 0.5]}
        for n in range(3000)
    ]
    records_df = make_records_df(
        spark,
        *[{name: json.dumps(value) for name, value in row.items()} for row in nested],
    )
    typed_df = apply_schema(records_df, infer_schema(records_df))
    assert typed_df.dtypes[:2] == [
        ("mixed", "array<double>"),
        ("seen", "struct<by:map<string,bigint>,zip-code:string>"),
    ]
    assert typed_df.first().asDict(recursive=True) == nested[0] | {"extra_fields": {}}


def test_month_reload_and_merge_preserve_inferred_columns(spark, settings):
    load_inferred(
        spark,
        settings,
        [{"order_id": n, "order_date": f"2024-0{n}-05", "gift": True} for n in (1, 3)],
    )
    merges.reload_month(spark, replace(settings, month="2024-01"))
    table = merges.orders_table(settings)
    feed = [(1, datetime(2025, 1, 1), 4, 1, 1, 1, 1.0, date(2024, 3, 6))]
    merges.overwrite_month_partition(
        make_df(spark, [(0, 1, 1, 1, 1.0, date(2023, 1, 1))], schemas.ORDERS),
        table.path,
        2023,
        1,
    )
    table.merge(
        make_df(spark, feed, schemas.ORDER_FEED), settings.quarantine_path("feed")
    )
    assert_same_rows(
        table.read(spark).select("order_id", "gift"),
        [(0, None), (1, True), (3, True), (4, None)],
    )


def test_schema_evolution_adds_and_widens_columns_without_earlier_input(
    spark, settings
):
    first_batch = '{"order_id":1,"size":2,"code":3.50,"big":9007199254740993,"box":{"w":1},"bag":{}}\nbroken\n'
    second_batch = '{"order_id":2,"size":2.5,"code":"A\\u00e9 ","big":0.5,"box":{"w":true,"tags":["7",null]},"gift":false}'
    for file_name, lines in (
        ("a.jsonl", first_batch),
        ("a.jsonl", second_batch),
        ("a.jsonl", second_batch),
    ):
        write_raw_files(settings.raw_json_lines_path, {file_name: lines})
        evolution.load_evolving_orders(spark, settings)
    orders_df, added_schema = evolution.read_evolving_orders(spark, settings)
    assert added_schema.simpleString() == (
        "struct<bag:map<string,string>,big:string,box:struct<tags:array<string>,w:string>,"
        "code:string,gift:boolean,size:double>"
    )
    expected = [
        (1, {}, "9007199254740993", (None, "1"), "3.50", None, 2.0),
        (2, None, "0.5", (["7", None], "true"), "Aé ", False, 2.5),
    ]
    assert (
        sorted(collect_rows(orders_df.select("order_id", *added_schema.names)))
        == expected
    )
    assert collect_rows(
        spark.read.parquet(settings.quarantine_path("evolving_orders")).select(
            "raw_text"
        )
    ) == [("broken",)]
    lake = Lake(
        spark, replace(settings, processing_orders_path=settings.evolving_orders_path)
    )
    assert lake.orders().count() == 2


def _iter_scalars(value, path=()):
    if isinstance(value, (dict, list)):
        for key, child in (
            value.items() if isinstance(value, dict) else enumerate(value)
        ):
            yield from _iter_scalars(child, (*path, key))
    elif value is not None:
        yield path, value


def test_infers_types_of_undeclared_values_per_field_path(spark, sample_shop):
    entries_by_path = defaultdict(list)
    for row in read_rows(sample_shop, "order_json_lines"):
        for record in plain.parse_order_objects(row["line_text"], True) or []:
            for path, value in _iter_scalars(
                {n: value for n, value in record.items() if n not in plain.ORDER_FIELDS}
            ):
                field_path = tuple(
                    segment if isinstance(segment, str) else None for segment in path
                )
                entries_by_path[field_path].append(
                    (
                        row["line_id"],
                        plain.order_row(record)[0],
                        ".".join(map(str, path)),
                        value,
                    )
                )

    expected = []
    casts = {"boolean": bool, "bigint": int, "double": float, "string": str}
    for entries in entries_by_path.values():
        values, dtype = [value for *_, value in entries], "string"
        if all(isinstance(value, bool) for value in values):
            dtype = "boolean"
        elif all(isinstance(value, plain.RawJsonNumber) for value in values):
            dtype = (
                "bigint"
                if all(value.lstrip("-").isdigit() for value in values)
                else "double"
            )
        for *key, value in entries:
            value = (
                json.dumps(value)
                if dtype == "string" and isinstance(value, bool)
                else value
            )
            expected.append(
                (
                    *key,
                    dtype,
                    *[
                        cast(value) if name == dtype else None
                        for name, cast in casts.items()
                    ],
                )
            )
    assert len(entries_by_path) > 4
    assert_same_rows(orders_schema_evolution(spark, sample_shop), expected)


def test_empty_input_yields_no_new_fields(spark, empty_shop):
    assert orders_schema_evolution(spark, empty_shop).isEmpty()
