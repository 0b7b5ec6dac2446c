"""Reference implementation of the ingestion rules using standard library parsers."""

import csv
import io
import json
import math
import re
from datetime import date
from xml.dom import minidom
from xml.parsers.expat import ExpatError

WHITESPACE = " \t\r\n"
ORDER_FIELDS = (
    "order_id",
    "customer_id",
    "product_id",
    "quantity",
    "price",
    "order_date",
)
CUSTOMER_FIELDS = (
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "signup_date",
    "age",
)
PRODUCT_FIELDS = ("product_id", "product_name", "category", "price")

csv.field_size_limit(10**8)


class RawJsonNumber(str):
    """A JSON number preserved as its source text."""


def _reject_json_constant(constant):
    raise ValueError(constant)


def parse_order_objects(text, is_line):
    """Parse an order file or line into a list of JSON objects, or return None if it is invalid."""
    text = text.strip(WHITESPACE)
    if not text:
        return []
    try:
        value = json.loads(
            text.removesuffix(",") if is_line else text,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=_reject_json_constant,
            object_pairs_hook=lambda pairs: dict(reversed(pairs)),
        )
    except ValueError:
        return None
    objects = value if isinstance(value, list) and not is_line else [value]
    return objects if all(isinstance(item, dict) for item in objects) else None


def parse_csv_rows(text):
    """Parse CSV text into header and data rows, skipping blank lines."""
    lines = list(io.StringIO(text.removeprefix("\ufeff"), newline="\n"))
    reader = csv.reader(lines)
    return [row for row in reader if lines[reader.line_num - 1].strip(WHITESPACE)]


def parse_customer_records(text):
    header, *rows = parse_csv_rows(text) or [[]]
    return [
        {name: value or None for name, value in reversed(list(zip(header, row)))}
        for row in rows
    ]


def parse_product_records(text):
    """Parse XML text into product records, or return None if it is invalid."""
    if not text.strip(WHITESPACE):
        return []
    for closing_tag in [
        "",
        *(f"</{name}>" for name in re.findall(r"<([\w]+)", text)[:2]),
    ]:
        try:
            root = minidom.parseString(text + closing_tag).documentElement
        except ExpatError:
            continue
        return [
            {
                child.nodeName: "".join(
                    n.data for n in child.childNodes if isinstance(n, minidom.Text)
                )
                for child in reversed(node.childNodes)
            }
            for node in root.childNodes
            if node.nodeName == "product"
        ]
    return None


def integer(value, bits=64, padding=" "):
    if isinstance(value, str) and re.fullmatch(r"[+-]?[0-9]+", value.strip(padding)):
        return (
            int(value) if -(2 ** (bits - 1)) <= int(value) < 2 ** (bits - 1) else None
        )
    return None


def number(value, padding=" "):
    if not isinstance(value, str) or set(value.strip(padding)) - set("0123456789+-.eE"):
        return None
    try:
        return float(value) if math.isfinite(float(value)) else None
    except ValueError:
        return None


def day(value):
    try:
        parsed = date.fromisoformat(value)
    except (TypeError, ValueError):
        return None
    return parsed if parsed.isoformat() == value else None


def order_row(record):
    ids = [integer(record.get(name)) for name in ORDER_FIELDS[:3]]
    quantity = number(record.get("quantity"))
    price = number(record.get("price"))
    quantity = None if quantity is None else integer(str(int(quantity)), bits=32)
    order_date = day(record.get("order_date"))
    amount = None if quantity is None or price is None else quantity * price
    return (
        *ids,
        quantity,
        price,
        order_date,
        amount,
        *(
            (order_date.year, order_date.month, order_date.day)
            if order_date
            else [None] * 3
        ),
    )


def customer_row(record):
    first_name, last_name, email = (
        record.get(name) and record[name].strip(WHITESPACE)
        for name in CUSTOMER_FIELDS[1:4]
    )
    signup_date = day(record.get("signup_date"))
    age = integer(record.get("age"), bits=32)
    full_name = " ".join(part for part in (first_name, last_name) if part is not None)
    is_adult = age is not None and age >= 18
    return (
        integer(record.get("customer_id")),
        first_name,
        last_name,
        email,
        signup_date,
        age,
        full_name,
        signup_date and signup_date.year,
        is_adult,
    )


def product_row(record):
    price = number(record.get("price"), WHITESPACE)
    product_id = integer(record.get("product_id"), padding=WHITESPACE)
    return (
        product_id,
        record.get("product_name"),
        record.get("category"),
        price,
        price is not None and price >= 10,
    )
