"""Compare load and audit results for landed files against standard library parsers."""

from collections import Counter, defaultdict
from datetime import datetime
from operator import itemgetter

import pytest

from orderlake.queries import changes, loads, quality, streams
from tests.support import plain_parsers as plain
from tests.support.compare import assert_same_rows
from tests.support.shops import read_rows


def _parse_order_files(shop):
    return [
        (row, plain.parse_order_objects(row["file_text"], False))
        for row in read_rows(shop, "order_json_files")
    ]


def _parse_order_lines(shop):
    return [
        (row, plain.parse_order_objects(row["line_text"], True))
        for row in read_rows(shop, "order_json_lines")
    ]


def _parse_customer_files(shop):
    return [
        (row, plain.parse_customer_records(row["file_text"]))
        for row in read_rows(shop, "customer_csv_files")
    ]


def _parse_product_files(shop):
    return [
        (row, plain.parse_product_records(row["file_text"]))
        for row in read_rows(shop, "product_xml_files")
    ]


def _flatten_records(parsed):
    return [(row, record) for row, records in parsed for record in records or []]


def _sum_or_none(values):
    non_null = [value for value in values if value is not None]
    return sum(non_null) if non_null else None


def test_loads_orders_from_json_files(spark, shop):
    expected = [
        plain.order_row(record)
        for _, record in _flatten_records(_parse_order_files(shop))
    ]
    assert_same_rows(loads.job_orders(spark, shop), expected)


def test_loads_orders_from_json_lines(spark, shop):
    expected = [
        plain.order_row(record)
        for _, record in _flatten_records(_parse_order_lines(shop))
    ]
    assert_same_rows(loads.job_orders_lines(spark, shop), expected)


def test_streams_orders_from_json_lines(spark, shop):
    expected = [
        (row["line_id"], *plain.order_row(record))
        for row, record in _flatten_records(_parse_order_lines(shop))
    ]
    assert_same_rows(streams.stream_ingest_orders(spark, shop), expected)


def test_compaction_preserves_appended_and_streamed_orders(spark, shop):
    expected = [
        plain.order_row(record)
        for _, record in _flatten_records(
            _parse_order_files(shop) + _parse_order_lines(shop)
        )
    ]
    assert_same_rows(streams.orders_compaction(spark, shop), expected)


def test_loads_customers_from_csv(spark, shop):
    expected = [
        plain.customer_row(record)
        for _, record in _flatten_records(_parse_customer_files(shop))
    ]
    assert_same_rows(loads.job_customers(spark, shop), expected)


def test_loads_products_from_xml(spark, shop):
    expected = [
        plain.product_row(record)
        for _, record in _flatten_records(_parse_product_files(shop))
    ]
    assert_same_rows(loads.job_products(spark, shop), expected)


def test_scans_preserve_raw_values(spark, sample_shop):
    def get_raw_rows(parsed, fields):
        return [
            (row["file_id"], *map(record.get, fields))
            for row, record in _flatten_records(parsed)
        ]

    assert_same_rows(
        loads.scan_json(spark, sample_shop).select("file_id", "order_id", "order_date"),
        get_raw_rows(_parse_order_files(sample_shop), ["order_id", "order_date"]),
    )
    assert_same_rows(
        loads.scan_csv(spark, sample_shop),
        get_raw_rows(_parse_customer_files(sample_shop), plain.CUSTOMER_FIELDS),
    )
    assert_same_rows(
        loads.scan_xml(spark, sample_shop),
        get_raw_rows(_parse_product_files(sample_shop), plain.PRODUCT_FIELDS),
    )


def test_field_casts_match_reference_parsers(spark, awkward_shop):
    orders = [
        plain.order_row(record)
        for _, record in _flatten_records(_parse_order_files(awkward_shop))
    ]
    customers = [
        plain.customer_row(record)
        for _, record in _flatten_records(_parse_customer_files(awkward_shop))
    ]
    products = [
        record for _, record in _flatten_records(_parse_product_files(awkward_shop))
    ]
    assert_same_rows(
        loads.cast_order_fields(spark, awkward_shop).select("quantity", "price"),
        [row[3:5] for row in orders],
    )
    assert_same_rows(
        loads.parse_dates(spark, awkward_shop).select("order_date"),
        [row[5:6] for row in orders],
    )
    assert_same_rows(
        loads.cast_customer_fields(spark, awkward_shop).select("signup_date", "age"),
        [row[4:6] for row in customers],
    )
    assert_same_rows(
        loads.cast_product_price(spark, awkward_shop).drop("file_id"),
        [(record.get("price"), plain.product_row(record)[3]) for record in products],
    )


def test_order_rejects_preserve_raw_text(spark, shop):
    expected = [
        (origin, row[f"{origin}_id"], row["file_name"], row[f"{origin}_text"])
        for origin, parsed in (
            ("file", _parse_order_files(shop)),
            ("line", _parse_order_lines(shop)),
        )
        for row, records in parsed
        if records is None
    ]
    assert_same_rows(quality.order_rejects(spark, shop), expected)


def test_replay_loads_first_valid_repair_or_leaves_reject_quarantined(spark, shop):
    expected = []
    for origin, parsed in (
        ("file", _parse_order_files(shop)),
        ("line", _parse_order_lines(shop)),
    ):
        first_valid_repairs = {}
        for repair in sorted(
            read_rows(shop, f"repaired_order_{origin}s"),
            key=itemgetter("landed_at", "repair_id"),
        ):
            text = repair[f"{origin}_text"]
            if (
                text.strip(" \t\r\n")
                and (records := plain.parse_order_objects(text, origin == "line"))
                is not None
            ):
                first_valid_repairs.setdefault(
                    repair[f"{origin}_id"], (repair["repair_id"], records)
                )
        for reject_id in [
            row[f"{origin}_id"] for row, records in parsed if records is None
        ]:
            repair_id, records = first_valid_repairs.get(reject_id, (None, []))
            loaded = [
                (origin, reject_id, "loaded", repair_id, *plain.order_row(record)[:7])
                for record in records
            ]
            status = "empty" if reject_id in first_valid_repairs else "quarantined"
            expected += loaded or [(origin, reject_id, status, repair_id, *[None] * 7)]
    assert_same_rows(loads.replay_repaired_orders(spark, shop), expected)


def test_product_rejects_preserve_raw_text(spark, shop):
    rejected = [row for row, records in _parse_product_files(shop) if records is None]
    expected = [
        ("file", row["file_id"], row["file_name"], row["file_text"]) for row in rejected
    ]
    assert_same_rows(quality.product_rejects(spark, shop), expected)


def test_landing_audit_reports_every_file(spark, shop):
    parsers = {
        "orders": _parse_order_files,
        "customers": _parse_customer_files,
        "products": _parse_product_files,
    }

    def get_status_and_count(records):
        return (
            ("rejected", 0)
            if records is None
            else ("loaded" if records else "empty", len(records))
        )

    expected = [
        (dataset, row["file_id"], row["file_name"], *get_status_and_count(records))
        for dataset, parse in parsers.items()
        for row, records in parse(shop)
    ]
    assert_same_rows(quality.landing_file_audit(spark, shop), expected)


@pytest.mark.parametrize(
    ("audit", "parse", "names", "typed_row"),
    [
        (
            quality.order_field_audit,
            _parse_order_lines,
            plain.ORDER_FIELDS,
            plain.order_row,
        ),
        (
            quality.customer_field_audit,
            _parse_customer_files,
            plain.CUSTOMER_FIELDS,
            plain.customer_row,
        ),
        (
            quality.product_field_audit,
            _parse_product_files,
            plain.PRODUCT_FIELDS,
            plain.product_row,
        ),
    ],
    ids=["orders", "customers", "products"],
)
def test_field_audit_distinguishes_missing_from_invalid_values(
    spark, shop, audit, parse, names, typed_row
):
    counts = defaultdict(Counter)
    for row, record in _flatten_records(parse(shop)):
        for name, value in zip(names, typed_row(record)):
            status = (
                "missing"
                if record.get(name) is None
                else "unusable" if value is None else "fine"
            )
            counts[row["landed_at"].date(), name][status] += 1
    expected = [
        (*key, counter.total(), counter["missing"], counter["unusable"])
        for key, counter in counts.items()
    ]
    assert_same_rows(audit(spark, shop), expected)


def test_schema_drift_reports_raw_json_types(spark, shop):
    type_names = {
        plain.RawJsonNumber: "number",
        str: "string",
        bool: "boolean",
        dict: "object",
        list: "array",
    }
    landing_times = defaultdict(list)
    for row, record in _flatten_records(_parse_order_lines(shop)):
        for name, value in record.items():
            landing_times[name, type_names.get(type(value), "null")].append(
                row["landed_at"]
            )
    expected = [
        (
            name,
            json_type,
            name in plain.ORDER_FIELDS,
            len(timestamps),
            min(timestamps),
            max(timestamps),
        )
        for (name, json_type), timestamps in landing_times.items()
    ]
    assert_same_rows(quality.order_schema_drift(spark, shop), expected)


def test_header_drift_reports_missing_and_unexpected_columns(spark, shop):
    landing_times = defaultdict(list)
    for row in read_rows(shop, "customer_csv_files"):
        for header in plain.parse_csv_rows(row["file_text"])[:1]:
            landing_times[tuple(header)].append(row["landed_at"])
    expected = [
        (
            ",".join(header),
            ",".join(name for name in plain.CUSTOMER_FIELDS if name not in header),
            ",".join(name for name in header if name not in plain.CUSTOMER_FIELDS),
            len(timestamps),
            min(timestamps),
            max(timestamps),
        )
        for header, timestamps in landing_times.items()
    ]
    assert_same_rows(quality.customer_header_drift(spark, shop), expected)


def test_incremental_load_ingests_each_file_in_first_run_after_landing(spark, shop):
    expected = [
        (
            row["file_id"],
            1 if row["landed_at"] < datetime(2025, 2, 15) else 2,
            len(records),
            _sum_or_none(plain.order_row(record)[6] for record in records),
        )
        for row, records in _parse_order_files(shop)
        if records
    ]
    assert_same_rows(loads.orders_incremental_load(spark, shop), expected)


def test_catalogue_diff_compares_sets_of_listings(spark, shop):
    old, new = defaultdict(set), defaultdict(set)
    for row in read_rows(shop, "shop_products"):
        old[row["product_id"]].add(
            (row["product_name"], row["category"], plain.number(str(row["price"])))
        )
    for _, record in _flatten_records(_parse_product_files(shop)):
        product_id, *listing, _ = plain.product_row(record)
        new[product_id].add(tuple(listing))

    def max_price(listings):
        return max((price for *_, price in listings if price is not None), default=None)

    expected = [
        (
            key,
            "added" if not old[key] else "changed" if new[key] else "removed",
            max_price(old[key]),
            max_price(new[key]),
        )
        for key in {*old, *new} - {None}
        if old[key] != new[key]
    ]
    assert_same_rows(changes.catalogue_reload_diff(spark, shop), expected)
