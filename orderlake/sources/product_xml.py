"""Strict parsing of product XML files on the executors.

This is the only place where rows pass through Python. Spark's XML parser accepts trailing garbage after
the root element and matches names case-insensitively, so it cannot reliably detect malformed files.
"""

import codecs
import re
import sys
from xml.etree.ElementTree import Element, ParseError, XMLPullParser
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.sources.landing import repartition_for_parsing

_RECORD_TAG = "product"
_FIELD_TAGS = tuple(schemas.PRODUCTS.fieldNames())
_DECLARED_ENCODING = re.compile(
    rb"""<\?xml[^>]*?encoding\s*=\s*["']([A-Za-z][\w.-]*)["']"""
)

# Serialise the parser with the task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _decode_content(content: bytes) -> str | None:
    """Decode as UTF-8, falling back to the BOM or declared encoding. Return None if decoding fails.

    UTF-8 is tried first because landed text is UTF-8 regardless of its XML declaration.
    """
    encodings = ["utf-8"]
    if content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        encodings.append("utf-16")
    elif encoding_match := _DECLARED_ENCODING.match(content):
        encodings.append(encoding_match[1].decode())
    for encoding in encodings:
        try:
            return content.decode(encoding)
        except (LookupError, ValueError):
            continue
    return None


def _root_name(text: str) -> str:
    """Return the root tag name as written, with its prefix rather than its namespace URI."""
    names, parser = [], expat.ParserCreate()
    parser.StartElementHandler = lambda name, _: names or names.append(name)
    parser.Parse(text)
    return names[0]


def _local_name(element: Element) -> str:
    return element.tag.rpartition("}")[2]


def _parse_root(text: str) -> Element | None:
    """Return the root element, or None if the XML is malformed. A missing closing root tag is tolerated."""
    parser = XMLPullParser(("start", "end"))
    try:
        parser.feed(text)
        events = list(parser.read_events())
        if not events:
            return None
        root = events[0][1]
        if events[-1] != ("end", root):
            parser.feed(f"</{_root_name(text)}>")
        parser.close()
        list(parser.read_events())
    except (ParseError, expat.ExpatError, ValueError):
        return None
    return root


def _direct_text(element: Element) -> str:
    return "".join([element.text or "", *(child.tail or "" for child in element)])


def _fields(record: Element) -> list[tuple[str, str]]:
    first_child_by_tag = {_local_name(child): child for child in reversed(record)}
    return [
        (tag, _direct_text(first_child_by_tag[tag]))
        for tag in _FIELD_TAGS
        if tag in first_child_by_tag
    ]


def _read_records(content: bytes | None) -> list[list[tuple[str, str]]] | None:
    if not content or not content.strip(b" \t\r\n"):
        return []
    text = _decode_content(content)
    root = None if text is None else _parse_root(text)
    if root is None:
        return None
    return [_fields(record) for record in root if _local_name(record) == _RECORD_TAG]


def _read_batch(texts: pa.Array) -> pa.Array:
    records = [_read_records(text.as_py()) for text in texts]
    return pa.array(records, pa.list_(pa.map_(pa.string(), pa.string())))


def parse_products(landed: DataFrame) -> DataFrame:
    """Add a `records` column with the products directly under the root, or null for a malformed file.

    A missing closing root tag is tolerated, so a file truncated exactly between two products goes
    undetected. Each field is the decoded, untrimmed text of the first child with that name; other
    elements, attributes, namespaces and comments are ignored. A file in an unknown encoding is
    treated as malformed.
    """
    parse_udf = F.arrow_udf(_read_batch, schemas.RECORDS)
    return repartition_for_parsing(landed).withColumn(
        "records", parse_udf(F.col("text").cast("binary"))
    )
