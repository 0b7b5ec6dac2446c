"""Schema inference for JSON strings: find the type that fits every value at each field path.

A field path is the sequence of keys that leads to a value. All elements of an array share one path. The JSON
is parsed one nesting level at a time, and only the value types observed at each path are collected.
"""

from collections import defaultdict
from collections.abc import Mapping, Set

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from orderlake.functions import text as rules
from orderlake.functions.arrays import array_literal
from orderlake.storage.scratch import materialize

FieldPath = tuple[str, ...]
ObservedTypes = Mapping[FieldPath, Set[str]]

_SCALAR_TOKEN = r'"((?:[^"\\]++|\\(?s:.))*+)"|(-?[0-9][0-9.eE+-]*+|true|false)'
_TAG = ":"
_ELEMENT, _ANY_NAME = "[]", "{}"
_INTEGER_TYPES = {"integer", "long integer"}
_NUMERIC_TYPES = {"integer", "decimal"}


def quote_scalars(json_text: Column) -> Column:
    """Quote JSON numbers and booleans so that parsing preserves their original text."""
    return F.regexp_replace(json_text, _SCALAR_TOKEN, '"$1$2"')


def tag_scalar_types(json_text: Column) -> Column:
    """Encode each JSON scalar as a type-tagged string: `":text"` for strings, `"3.50:"` for other scalars."""
    return F.regexp_replace(json_text, _SCALAR_TOKEN, f'"$2{_TAG}$1"')


def _infer_value_type(value: Column) -> Column:
    first_char = F.substring(value, 1, 1)
    literal = F.substring_index(value, _TAG, 1)
    integer_type = F.when(rules.is_lossless_as_double(literal), "integer").when(
        rules.to_integer(literal).isNotNull(), "long integer"
    )
    return (
        F.when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(literal.isin("true", "false"), "boolean")
        .when(rules.is_integer(literal), integer_type.otherwise("string"))
        .when(rules.to_number(literal).isNotNull(), "decimal")
        .when(value.isNotNull(), "string")
    )


def _explode_object_members(level_df: DataFrame, max_keys: int | None) -> DataFrame:
    """Explode the objects at one nesting level into one row per member.

    A path with more than `max_keys` distinct keys is treated as a map, so its members share one path.
    """
    objects_df = level_df.filter(F.col("value").startswith("{"))
    members_df = objects_df.select(
        "place",
        F.explode(F.from_json("value", "map<string,string>")).alias("step", "value"),
    )
    if max_keys is None:
        return members_df
    maps_df = (
        members_df.groupBy("place")
        .agg(F.count_distinct("step").alias("names"))
        .filter(F.col("names") > max_keys)
    )
    is_map = F.array_contains(
        array_literal([row.place for row in maps_df.collect()], "array<array<string>>"),
        F.col("place"),
    )
    return members_df.withColumn(
        "step", F.when(is_map, _ANY_NAME).otherwise(F.col("step"))
    )


def collect_value_kinds(
    fields_df: DataFrame, max_keys: int | None = None
) -> dict[FieldPath, set[str]]:
    """Collect the value types observed at each path, given rows of field `name` and type-tagged `value`."""
    observed_types = {}
    level_df = fields_df.select(
        F.array(F.concat(F.lit(_TAG), "name")).alias("place"), "value"
    )
    while True:
        level_types = (
            level_df.groupBy("place")
            .agg(F.collect_set(_infer_value_type(F.col("value"))))
            .collect()
        )
        observed_types |= {tuple(path): set(types) for path, types in level_types}
        if not any("object" in types or "array" in types for _, types in level_types):
            return observed_types
        elements_df = level_df.filter(F.col("value").startswith("[")).select(
            "place",
            F.lit(_ELEMENT).alias("step"),
            F.explode(F.from_json("value", "array<string>")).alias("value"),
        )
        children_df = _explode_object_members(level_df, max_keys).union(elements_df)
        level_df = materialize(
            children_df.select(
                F.array_append("place", F.col("step")).alias("place"), "value"
            )
        )


def extract_object_fields(json_object: Column) -> Column:
    """Return an array with the `name` and type-tagged `value` of each field in a JSON object."""
    entries = F.map_entries(
        F.from_json(tag_scalar_types(json_object), "map<string,string>")
    )
    return F.transform(
        entries,
        lambda entry: F.struct(
            F.substr(entry["key"], F.lit(2)).alias("name"),
            entry["value"].alias("value"),
        ),
    )


def infer_field_types(observed_types: ObservedTypes) -> dict[str, DataType]:
    """Infer the narrowest lossless type for each field, falling back to string where types conflict."""
    child_keys = defaultdict(list)
    for path in sorted(observed_types):
        child_keys[path[:-1]].append(path[-1])

    def infer_type(path: FieldPath) -> DataType:
        types = observed_types.get(path) or {"string"}
        if types == {"array"}:
            return ArrayType(infer_type((*path, _ELEMENT)))
        if types == {"object"} and child_keys[path] in ([], [_ANY_NAME]):
            return MapType(StringType(), infer_type((*path, _ANY_NAME)))
        if types == {"object"} and len(child_keys[path]) == len(
            {key.lower() for key in child_keys[path]} - {_TAG}
        ):
            return StructType(
                [
                    StructField(key[1:], infer_type((*path, key)))
                    for key in child_keys[path]
                ]
            )
        scalar_types = (
            ({"boolean"}, BooleanType()),
            (_INTEGER_TYPES, LongType()),
            (_NUMERIC_TYPES, DoubleType()),
        )
        return next(
            (data_type for allowed, data_type in scalar_types if types <= allowed),
            StringType(),
        )

    return {key[1:]: infer_type((key,)) for key in child_keys[()]}
