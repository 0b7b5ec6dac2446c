"""The batch jobs on real files. Every name, address and damaged file is made up for these tests."""

import json
import os
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from orderlake import cli, schemas
from orderlake.plans import loads, refresh
from orderlake.plans.reporting import publish_dashboard
from orderlake.plans.resumable import run_resumably
from orderlake.plans.validation import validate_orders
from orderlake.queries import layouts
from orderlake.queries import loads as load_queries
from orderlake.queries.folder import reporting_settings
from orderlake.queries.revenue import JOB_METRICS_SQL, RECORD_COUNT_SQL
from orderlake.settings import Settings
from orderlake.sources.tables import Lake
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.shops import write_raw_files, read_rows, write_rows, write_dataset

CUSTOMERS_CSV = """customer_id,first_name,last_name,email,signup_date,age,tier
1, Ada ,Byte,ada@example.test,2023-01-01,20,gold
2,Bo,,bo@example.test,2022-05-05,60,
3,Cy,Null,cy@example.test,2021-07-07,17,silver
"""
PRODUCTS_XML = """<products>
  <product><product_id>007</product_id><category>Tools</category><price>12.0</price></product>
  <product><product_id>A1</product_id><category>Toys</category><price>9.99</price></product>
"""


def order(order_id, customer_id, quantity, **others):
    fields = {
        "product_id": "007",
        "quantity": quantity,
        "price": 10.0,
        "order_date": "2024-03-01",
    }
    return {"order_id": order_id, "customer_id": customer_id} | fields | others


@pytest.fixture
def raw_zone(settings):
    orders = [order(n, 1, 1 + n % 8, gift=True) for n in range(30)]
    lines = [
        order(n, 2, 1 + n % 8, product_id=5, order_date=None, box={"size": 2.5})
        for n in range(30, 40)
    ]
    write_raw_files(
        settings.raw_json_path,
        {"a.json": json.dumps(orders, indent=2), "cut.json": '[{"order_id":'},
    )
    write_raw_files(
        settings.raw_json_lines_path,
        {"a.jsonl": "\n".join([*map(json.dumps, lines), "oops", ""])},
    )
    write_raw_files(settings.raw_csv_path, {"a.csv": CUSTOMERS_CSV})
    write_raw_files(
        settings.raw_xml_path, {"a.xml": PRODUCTS_XML, "cut.xml": "<products><product>"}
    )
    return settings


def read_json_report(path):
    [part] = Path(path).glob("part-*")
    return json.loads(part.read_text())


def test_refresh_builds_the_whole_lake_and_can_be_repeated(spark, raw_zone):
    for run_id in ("first", "second"):
        refresh.refresh_lake(spark, replace(raw_zone, run_id=run_id))
        assert read_json_report(raw_zone.dashboard_path) == {
            "daily_totals": [
                {"order_date": None, "order_count": 10, "total_revenue": 510.0},
                {
                    "order_date": "2024-03-01",
                    "order_count": 30,
                    "total_revenue": 1290.0,
                },
            ],
            "category_totals": [
                {"category": None, "order_count": 10, "total_revenue": 510.0},
                {"category": "Tools", "order_count": 30, "total_revenue": 1290.0},
            ],
            "age_statistics": {"average_age": 30.0},
        }
        metrics = read_json_report(raw_zone.model_metrics_path)
        assert metrics == {
            "auc": 1.0,
            "large_order_threshold": 50.0,
            "record_count": 40,
        }
    quarantined = spark.read.parquet(
        raw_zone.quarantine_path("orders"), raw_zone.quarantine_path("products")
    )
    assert_same_rows(
        quarantined.select("raw_text"),
        [('[{"order_id":',), ("oops",), ("<products><product>",)],
    )


def test_refresh_retries_once_and_resumes_without_redoing_finished_jobs(
    spark, settings, monkeypatch
):
    calls = []
    failures = {"load_customers": 1, "load_products": 2}

    def stand_in(name):
        def job(*_):
            calls.append(name)
            if calls.count(name) <= failures.get(name, 0):
                raise OSError("storage is unavailable")

        job.__name__ = name
        monkeypatch.setattr(refresh, name, job)

    for name in (
        "load_orders",
        "load_customers",
        "load_products",
        "publish_dashboard",
        "train_classifier",
    ):
        stand_in(name)
    with pytest.raises(OSError):
        refresh.refresh_lake(spark, settings)
    assert (
        sorted(calls)
        == ["load_customers"] * 2 + ["load_orders"] + ["load_products"] * 2
    )
    refresh.refresh_lake(spark, settings)
    assert (calls[5], sorted(calls[6:])) == (
        "load_products",
        ["publish_dashboard", "train_classifier"],
    )
    refresh.refresh_lake(spark, settings)
    assert sorted(calls[8:]) == sorted(set(calls))


@pytest.mark.parametrize(
    ("restart", "expected"), [(False, ["load"]), (True, ["load", "load"])]
)
def test_a_run_stopped_long_ago_resumes_unless_told_to_restart(
    spark, settings, restart, expected
):
    calls = []

    def load(*_):
        calls.append("load")

    def train(*_):
        raise OSError("storage is unavailable")

    with pytest.raises(OSError):
        run_resumably(spark, settings, "refresh", [[load], [train]])
    for marker in Path(settings.state_dir).rglob("*"):
        assert str(date.today()) not in marker.name
        os.utime(marker, (0, 0))
    run_resumably(spark, replace(settings, restart=restart), "refresh", [[load]])
    assert calls == expected


def test_a_cluster_refuses_state_on_a_machines_own_disk(spark, settings, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="own disk"):
        refresh.refresh_lake(spark, Settings())
    assert (
        replace(settings, state_dir="file:///mnt/shared").state_path(spark, "a")
        == "file:///mnt/shared/a"
    )


def test_xml_is_read_in_its_own_encoding_and_in_any_namespace(spark, settings):
    def document(number, root="products", attributes="", encoding="UTF-8", closed=True):
        product = f"<product><product_id>{number}</product_id><product_name>鋸</product_name></product>"
        return (
            f'<?xml version="1.0" encoding="{encoding}"?><{root}{attributes}>{product}'
            + f"</{root}>" * closed
        )

    texts = {
        "1.xml": document(1, encoding="Shift_JIS").encode("shift_jis"),
        "2.xml": document(2, encoding="UTF-16", closed=False).encode("utf-16"),
        "3.xml": document(3, attributes=' xmlns="urn:x"'),
        "4.xml": document(4, attributes=' xmlns="urn:x"', closed=False),
        "5.xml": document(5, "s:products", ' xmlns:s="urn:x"', closed=False),
        "unknown.xml": document(6, encoding="no-such-encoding").encode("shift_jis"),
        "wrong.xml": document(7, encoding="ascii").encode("shift_jis"),
    }
    write_raw_files(settings.raw_xml_path, texts)
    loads.load_products(spark, settings)
    assert_same_rows(
        Lake(spark, settings).products(),
        [(number, "鋸", None, None) for number in range(1, 6)],
    )
    rejected = (
        spark.read.parquet(settings.quarantine_path("products"))
        .select("file_name")
        .collect()
    )
    assert sorted(Path(row.file_name).name for row in rejected) == [
        "unknown.xml",
        "wrong.xml",
    ]


def test_refresh_reports_on_what_the_loads_give(spark, sample_shop, tmp_path):
    def loaded(query, schema):
        return collect_rows(query(spark, sample_shop).select(*schema.fieldNames()))

    tables = {
        "shop_orders": loaded(load_queries.job_orders, schemas.ORDERS)
        + loaded(load_queries.job_orders_lines, schemas.ORDERS),
        "shop_customers": loaded(load_queries.job_customers, schemas.CUSTOMERS),
        "shop_products": loaded(load_queries.job_products, schemas.PRODUCTS),
    }
    sql = f"""FROM ({JOB_METRICS_SQL}) UNION ALL BY NAME
        SELECT 'model' AS section, 1 AS entry_no, record_count FROM ({RECORD_COUNT_SQL})"""
    assert_same_rows(
        load_queries.job_refresh_lake(spark, sample_shop),
        run_sql(write_dataset(tmp_path, tables), sql),
    )


def test_extra_fields_stay_in_the_tables(spark, raw_zone):
    loads.load_orders(spark, raw_zone)
    loads.load_customers(spark, raw_zone)
    orders = {
        row.order_id: row
        for row in spark.read.parquet(raw_zone.processing_orders_path).collect()
    }
    assert (orders[0].extra_fields, orders[39].extra_fields) == (
        {"gift": "true"},
        {"box": '{"size":2.5}'},
    )
    assert orders[0].file_name.endswith("/a.json")
    ada = (
        spark.read.parquet(raw_zone.processing_customers_path)
        .filter("customer_id = 1")
        .first()
    )
    assert (ada.full_name, ada.extra_fields) == ("Ada Byte", {"tier": "gold"})


def test_loads_say_how_much_they_quarantined(spark, raw_zone, caplog):
    loads.load_orders(spark, raw_zone)
    assert caplog.messages == [
        f"2 rows were quarantined in {raw_zone.quarantine_path('orders')}"
    ]


def test_settings_change_the_rules(spark, raw_zone):
    changed = replace(
        raw_zone, text_keys=True, trim_text=False, premium_price=5.0, adult_age=21
    )
    refresh.refresh_lake(spark, changed)
    products = spark.read.parquet(changed.processing_products_path)
    assert_same_rows(
        products.select("product_id", "is_premium"), [("007", True), ("A1", True)]
    )
    ada = (
        spark.read.parquet(changed.processing_customers_path)
        .filter("customer_id = '1'")
        .first()
    )
    assert (ada.full_name, ada.is_adult) == (" Ada  Byte", False)
    assert (
        read_json_report(changed.dashboard_path)["category_totals"][1]["order_count"]
        == 30
    )


def test_an_export_without_products_leaves_the_table(spark, raw_zone, tmp_path):
    loads.load_products(spark, raw_zone)
    write_raw_files(
        tmp_path / "later",
        {"none.xml": "<products></products>", "bad.xml": "<products>&"},
    )
    loads.load_products(spark, replace(raw_zone, raw_xml_path=str(tmp_path / "later")))
    assert_same_rows(
        Lake(spark, raw_zone).products().select("product_id"), [(7,), (None,)]
    )


def test_the_stored_catalogue_survives_only_an_empty_export(spark, tiny_shop, tmp_path):
    only_stored = write_dataset(
        tmp_path, {"shop_products": [(1, "Saw", "Tools", 10.0)]}
    )
    assert collect_rows(layouts.sink_skip_empty(spark, only_stored)) == [
        (1, "Saw", "Tools", 10.0, True, False)
    ]
    reloaded = (
        layouts.sink_skip_empty(spark, tiny_shop)
        .filter("is_reloaded")
        .drop("is_reloaded")
    )
    assert_same_rows(reloaded, load_queries.job_products(spark, tiny_shop))


def test_a_mistyped_source_does_not_halve_the_orders(spark, raw_zone):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        loads.load_orders(
            spark,
            replace(raw_zone, raw_json_lines_path=raw_zone.raw_json_lines_path + "x"),
        )


def test_new_fields_get_typed_columns(spark, raw_zone):
    odd = order(
        99,
        "guest",
        1,
        gift="maybe",
        Price=3,
        tags=["a"],
        serial=10**30,
        **{"ship.on": "2024-01-02"},
    )
    write_raw_files(raw_zone.raw_json_path, {"odd.json": json.dumps(odd)})
    loads.load_inferred(spark, raw_zone)
    orders = spark.read.parquet(raw_zone.processing_orders_path)
    assert {
        ("customer_id", "bigint"),
        ("gift", "boolean"),
        ("box", "struct<size:double>"),
        ("tags", "array<string>"),
        ("serial", "string"),
        ("ship.on", "date"),
        ("total_amount", "double"),
    } <= set(orders.dtypes)
    left_over = orders.filter("order_id = 99").first().extra_fields
    assert left_over == {"customer_id": "guest", "gift": "maybe", "Price": "3"}
    assert ("tier", "string") in spark.read.parquet(
        raw_zone.processing_customers_path
    ).dtypes


def test_inference_leaves_text_keys_as_text(spark, raw_zone):
    settings = replace(raw_zone, text_keys=True)
    loads.load_inferred(spark, settings)
    assert_same_rows(
        Lake(spark, settings).orders().select("product_id").distinct(),
        [("007",), ("5",)],
    )


def test_inferred_columns_are_described(spark, shop):
    columns = load_queries.load_inferred_schema(spark, shop).collect()
    described = {(row.dataset, row.column_name): row for row in columns}
    orders = load_queries.job_orders(spark, shop).union(
        load_queries.job_orders_lines(spark, shop)
    )
    price = described["orders", "price"]
    assert (price.row_count, price.filled_count) == (
        orders.count(),
        orders.dropna(subset="price").count(),
    )
    assert (price.data_type, price.is_new) == ("double", False)
    assert any(row.is_new for row in described.values()) == bool(price.row_count)


def test_dashboard_of_no_orders_and_warning_of_repeated_ids(spark, settings, caplog):
    write_rows(f"{settings.processing_orders_path}/a.parquet", [], schemas.ORDERS)
    write_rows(
        f"{settings.processing_customers_path}/a.parquet",
        [(1,), (None,), (None,)],
        schemas.CUSTOMERS,
    )
    write_rows(
        f"{settings.processing_products_path}/a.parquet",
        [(4,), (4,), (4,), (5,)],
        schemas.PRODUCTS,
    )
    publish_dashboard(spark, settings)
    empty = {
        "daily_totals": [],
        "category_totals": [],
        "age_statistics": {"average_age": None},
    }
    assert read_json_report(settings.dashboard_path) == empty
    assert [message.split(";")[0] for message in caplog.messages] == [
        "products: 1 ids, such as 4, are repeated in 3 rows"
    ]


def test_validated_and_quarantined_orders_make_up_the_input(spark, awkward_shop):
    settings = reporting_settings(spark, awkward_shop)
    for _ in range(2):
        validate_orders(spark, settings)
    passed = spark.read.parquet(settings.curated_path("validated_orders"))
    failed = spark.read.parquet(settings.quarantine_path("invalid_orders"))
    assert_same_rows(
        passed.union(failed.drop("failed_rules")), Lake(spark, settings).orders()
    )
    assert passed.count() == passed.dropna().select("order_id").distinct().count() > 0
    assert failed.filter(
        "quantity < 1 AND NOT array_contains(failed_rules, 'bad_quantity')"
    ).isEmpty()


def test_rewriting_a_month_adds_no_rows(spark, awkward_shop):
    folders = layouts.orders_partitioned_table(
        spark, awkward_shop, rewritten_month=(2023, 12)
    )
    assert_same_rows(
        folders, run_sql(awkward_shop, layouts.ORDERS_PARTITIONED_TABLE_SQL)
    )


def test_files_are_evenly_filled_despite_hot_keys(spark, awkward_shop, empty_shop):
    rows = len(read_rows(awkward_shop, "shop_orders"))
    for result, files in (
        (layouts.orders_sized_files(spark, awkward_shop), 1),
        (layouts.orders_sized_files(spark, awkward_shop, rows_per_file=500), 7),
        (layouts.sink_file_count(spark, awkward_shop, files=3), 3),
    ):
        [figures] = result.collect()
        assert (figures.file_count, figures.row_count) == (files, rows)
        assert figures.largest_file_rows <= 1.05 * rows / files
    assert collect_rows(layouts.orders_sized_files(spark, empty_shop)) == [
        (0, 0, 0, None, 0)
    ]


def test_arguments_outrank_the_environment_and_bad_values_give_a_notice(caplog):
    environment = {
        "CURATED_DIR": "s3a://lake/curated",
        "RAW_CSV_PATH": "a",
        "LARGE_ORDER_THRESHOLD": "lots",
    }
    settings = Settings.from_environment(
        environment, raw_csv_path="b", premium_price="12.5", text_keys="yes"
    )
    assert (settings.raw_csv_path, settings.premium_price, settings.text_keys) == (
        "b",
        12.5,
        True,
    )
    assert settings.model_path == "s3a://lake/curated/model"
    assert settings.large_order_threshold == 50.0
    assert "LARGE_ORDER_THRESHOLD='lots'" in caplog.text


def test_one_root_places_every_path_that_is_not_set():
    settings = Settings.from_environment(
        {"LAKE_ROOT": "s3a://shop/", "STATE_DIR": "hdfs:///state"}
    )
    assert (settings.processing_orders_path, settings.state_dir) == (
        "s3a://shop/processing/orders",
        "hdfs:///state",
    )
    assert Settings.from_environment({}) == Settings()


def test_a_lake_may_lack_one_kind_of_order_file(spark, settings):
    write_raw_files(
        settings.raw_json_lines_path, {"a.jsonl": json.dumps(order(1, 1, 2))}
    )
    loads.load_orders(spark, settings)
    assert collect_rows(Lake(spark, settings).orders()) == [
        (1, 1, 7, 2, 10.0, date(2024, 3, 1))
    ]


def test_a_lake_is_maintained_and_queried_from_the_command_line(
    spark, raw_zone, tmp_path
):
    def run(command, *flags):
        cli.main([command, "--lake-root", raw_zone.lake_root, *flags])

    run("load-order-lines")
    run("reload-month", "--month", "2024-03")
    run("export-orders", "--rows-per-file", "15")
    assert (
        len(spark.read.parquet(raw_zone.curated_path("orders_export")).inputFiles())
        == 3
    )
    run("export-orders", "--file-count", "1")
    assert (
        len(spark.read.parquet(raw_zone.curated_path("orders_export")).inputFiles())
        == 1
    )
    cli.main(
        [
            "query",
            "revenue.daily_totals",
            raw_zone.lake_root,
            "--output",
            str(tmp_path / "days"),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "days")),
        [(None, 10, 510.0), (date(2024, 3, 1), 30, 1290.0)],
    )


def test_command_line(spark, raw_zone, tiny_shop, tmp_path, monkeypatch, capsys):
    monkeypatch.setitem(os.environ, "RAW_CSV_PATH", raw_zone.raw_csv_path)
    cli.main(
        ["load-customers", "--processing-customers-path", str(tmp_path / "people")]
    )
    assert spark.read.parquet(str(tmp_path / "people")).count() == 3

    write_rows(
        tmp_path / "orders/a.parquet",
        [(1, 1, 1, 2, 3.0, date(2024, 1, 1))],
        schemas.ORDERS,
    )
    folders = {
        "processing-orders-path": "orders",
        "state-dir": "state",
        "curated-dir": "out",
    }
    cli.main(
        [
            "stream-daily-totals",
            *[f"--{flag}={tmp_path / name}" for flag, name in folders.items()],
        ]
    )
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "out/live_daily_totals"))
    ) == [(date(2024, 1, 1), 1, 6.0)]

    cli.main(["query", "customers.average_customer_age", tiny_shop])
    assert "average_age" in capsys.readouterr().out


def test_queries_are_listed_and_found_by_name(spark, tiny_shop, capsys):
    cli.main(["list-queries"])
    listed = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed["daily_totals"] == "Order count and revenue per date."
    assert "open_folder" not in listed
    cli.main(["query", "record_count", tiny_shop])
    assert "record_count" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main(["query", "shoe_sizes", tiny_shop])
