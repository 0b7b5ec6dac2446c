"""Strict JVM-side parsing of order JSON.

Spark's JSON parser stops after the first complete value, so it accepts a line with trailing garbage
or two concatenated orders. Each input is therefore wrapped in an envelope that ends with a sentinel
(`seal`) containing the input's checksum. The sentinel appears at the expected position only if the
input was exactly one well-formed value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from orderlake import schemas
from orderlake.functions.text import WHITESPACE
from orderlake.sources.landing import FILE, LINE, repartition_for_parsing

_ENVELOPE_SCHEMA = (
    StructType().add("_sealed", ArrayType(schemas.RECORDS)).add("_error", StringType())
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_error",
}
_TRAILING_COMMA = rf",[{WHITESPACE}]*+\z"
_STRING_TOKEN = r'"((?:[^"\\]++|\\(?s:.))*+)"'
_STRING_TAG = "'"


def _with_records(landed: DataFrame) -> DataFrame:
    text, first_char = F.col("text"), F.col("_opener")
    is_object = first_char == "{"
    is_array = (first_char == "[") & (F.col("origin") == FILE)
    may_end_in_comma = (F.col("origin") == LINE) & ~text.endswith("}")
    comma_stripped = F.when(
        may_end_in_comma, F.regexp_replace(text, _TRAILING_COMMA, "")
    )
    json_array = F.when(is_array, text).when(
        is_object, F.concat(F.lit("["), comma_stripped.otherwise(text), F.lit("]"))
    )
    checksum = F.xxhash64(text).cast("string")
    envelope = F.concat(
        F.lit('{"_sealed":['),
        json_array,
        F.lit(',[{"seal":"'),
        checksum,
        F.lit('"}]]}'),
    )

    objects, sentinel = (F.get(F.col("_parsed._sealed"), index) for index in (0, 1))
    is_well_formed = F.col("_parsed._error").isNull() & (
        F.get(sentinel, 0)["seal"] == checksum
    )
    has_valid_shape = (is_array | (F.size(objects) == 1)) & F.forall(
        objects, lambda o: o.isNotNull()
    )
    records = F.when(first_char == "", F.array()).when(
        is_well_formed & has_valid_shape, objects
    )
    return (
        landed.withColumn("_opener", F.regexp_extract(text, f"[^{WHITESPACE}]", 0))
        .withColumn(
            "_parsed", F.from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
        )
        .select(*landed.columns, records.alias("records"))
    )


def parse_orders(landed: DataFrame) -> DataFrame:
    """Add a `records` column with the orders parsed from `text`, or null if the text is rejected.

    A file must be an array of objects or a single object. A line must be a single object, optionally
    followed by a comma. Blank input yields no records. Nested values are kept as JSON strings.
    """
    return _with_records(repartition_for_parsing(landed))


def _json_type(tagged_value: Column) -> Column:
    first_char = F.substring(tagged_value, 1, 1)
    return (
        F.when(tagged_value.isNull(), "null")
        .when(first_char == _STRING_TAG, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def order_field_types(landed: DataFrame) -> DataFrame:
    """Return `landed_at`, `field_name` and the source `json_type` for each order's top-level fields.

    3 and "3" are indistinguishable once parsed as strings, so every JSON string is first prefixed with a tag.
    """
    tagged_text = F.regexp_replace("text", _STRING_TOKEN, f'"{_STRING_TAG}$1"')
    field_types = F.transform(
        F.map_entries("record"),
        lambda entry: F.struct(
            F.substr(entry["key"], F.lit(2)).alias("field_name"),
            _json_type(entry["value"]).alias("json_type"),
        ),
    )
    return (
        _with_records(repartition_for_parsing(landed).withColumn("text", tagged_text))
        .select("landed_at", F.explode_outer("records").alias("record"))
        .select("landed_at", F.inline(F.array_distinct(field_types)))
    )
