"""Helpers for building small shop datasets. All names, addresses and malformed inputs are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from orderlake import schemas
from tests.support import texts

TABLE_SCHEMAS = {
    "order_json_files": schemas.LANDED_FILES,
    "order_json_lines": schemas.LANDED_LINES,
    "customer_csv_files": schemas.LANDED_FILES,
    "product_xml_files": schemas.LANDED_FILES,
    "shop_orders": schemas.ORDERS,
    "shop_customers": schemas.CUSTOMERS,
    "shop_products": schemas.PRODUCTS,
    "order_feed": schemas.ORDER_FEED,
    "customer_feed": schemas.CUSTOMER_FEED,
    "product_feed": schemas.PRODUCT_FEED,
    "repaired_order_files": schemas.REPAIRED_FILES,
    "repaired_order_lines": schemas.REPAIRED_LINES,
}

_CATEGORIES = [
    "Tools",
    "tools",
    "Tools ",
    "",
    "Unknown",
    None,
    "Épices",
    "Ａ",
    "\U0001f33f",
]
_PRICES = [
    0.0,
    -0.0,
    -4.5,
    0.1,
    5.0,
    9.99,
    10.0,
    10.001,
    12.5,
    25.0,
    70.25,
    float("nan"),
    float("inf"),
    None,
]
_NAMES = ["Ada", " Ada\t", "", " ", "Фуся", "\u00a0Bo\u00a0", "two\nlines", None]


def to_arrow_table(rows, schema):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def make_df(spark, rows, schema):
    """Create a DataFrame from tuples with the given schema."""
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def write_rows(path, rows, schema):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(rows, schema), path)


def write_dataset(data_dir, tables):
    for name, schema in TABLE_SCHEMAS.items():
        write_rows(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_landed_rows(contents):
    start = datetime(2025, 2, 10)
    return [
        (
            row_id,
            f"delivery_{row_id % 7}",
            start + timedelta(hours=5 * (row_id % 50)),
            text,
        )
        for row_id, text in enumerate(contents, 1)
    ]


def make_edge_case_tables():
    """Build tables with nulls, non-finite prices, ties, duplicates and hot keys covering a third of the rows."""
    rng = random.Random(7)

    def make_skewed_key(max_key):
        return rng.choices([1, None, rng.randint(-2, max_key)], [33, 5, 62])[0]

    def make_order_date():
        typical_date = date(2023, 11, 1) + timedelta(
            days=rng.randint(0, 90) + rng.choice([0, 0, 130, 330])
        )
        return rng.choices(
            [typical_date, None, date(1970, 1, 1), date(2042, 1, 1)], [94, 4, 1, 1]
        )[0]

    def make_order():
        quantity = rng.choice([1, 1, 2, 2, 3, 4, 5, 10, 0, -2, None])
        return (
            make_skewed_key(2500),
            make_skewed_key(150),
            make_skewed_key(70),
            quantity,
            rng.choice(_PRICES),
            make_order_date(),
        )

    def make_customer():
        email = rng.choice(
            [f"u{rng.randint(0, 150)}@example.test"] * 4
            + ["none@mail.invalid", "no-at", None]
        )
        email = email and rng.choice(
            [email, f" {email.upper()}\n", f"É{email}", f"é{email}"][
                : rng.choice([2, 4])
            ]
        )
        signup_date = rng.choice([date(rng.randint(2020, 2023), 6, 1)] * 5 + [None])
        age = rng.choice([rng.randint(15, 70)] * 4 + [17, 18, -1, None])
        customer_id = rng.choices([1, None, rng.randint(0, 130)], [2, 4, 94])[0]
        return (
            customer_id,
            rng.choice(_NAMES),
            rng.choice(_NAMES),
            email,
            signup_date,
            age,
        )

    def make_product(product_id):
        return (
            product_id,
            rng.choice(_NAMES),
            rng.choice(_CATEGORIES),
            rng.choice(_PRICES),
        )

    def make_product_update():
        return (
            make_skewed_key(70),
            rng.choice(_NAMES),
            rng.choice(["Tools"] * 4 + [None]),
            rng.choice([9.99] * 4 + [10.0, None]),
        )

    def add_duplicates(rows):
        rows = rows + rng.sample(rows, len(rows) // 8)
        rng.shuffle(rows)
        return rows

    def make_feed_rows(rows):
        # These timestamps span a daylight saving transition in the test time zone.
        start = datetime(2024, 10, 4, 20)
        return [
            (row_id, start + timedelta(minutes=10 * rng.randint(0, 220)), *row)
            for row_id, row in enumerate(add_duplicates(rows), 1)
        ]

    def make_repair_rows(contents):
        return [
            (
                row_id,
                rng.randint(0, len(contents)),
                datetime(2025, 4, rng.randint(8, 11)),
                text,
            )
            for row_id, text in enumerate(contents * 2, 1)
        ]

    return {
        "order_json_files": make_landed_rows(texts.generate_order_files(rng)),
        "order_json_lines": make_landed_rows(texts.order_lines(rng)),
        "customer_csv_files": make_landed_rows(texts.generate_customer_files(rng)),
        "product_xml_files": make_landed_rows(texts.generate_product_files(rng)),
        "shop_orders": add_duplicates([make_order() for _ in range(3000)]),
        "shop_customers": add_duplicates([make_customer() for _ in range(140)]),
        "shop_products": add_duplicates(
            [make_product(rng.choice([None, 1, *range(60)])) for _ in range(80)]
        ),
        "order_feed": make_feed_rows([make_order() for _ in range(1200)]),
        "customer_feed": make_feed_rows([make_customer() for _ in range(120)]),
        "product_feed": make_feed_rows([make_product_update() for _ in range(600)]),
        "repaired_order_files": make_repair_rows(texts.generate_order_files(rng)),
        "repaired_order_lines": make_repair_rows(texts.order_lines(rng)),
    }


def write_raw_files(raw_dir, contents_by_name):
    """Write source files to a raw data directory."""
    Path(raw_dir).mkdir(parents=True, exist_ok=True)
    for name, content in contents_by_name.items():
        (Path(raw_dir) / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
