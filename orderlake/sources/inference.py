"""Schema inference over all landed records, so that new upstream fields become typed columns.

Spark's built-in inference falls back to string on a single dirty value, which affects every field in
a large delivery. Here each field gets the type that matches nearly all of its values, and values
that fail to cast are kept as strings in `extra_fields`.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from orderlake import schemas
from orderlake.functions import text as rules
from orderlake.sources import shapes
from orderlake.sources.records import EXTRA_FIELDS, cast_field, deduplicate_extra_fields
from orderlake.storage import files

# In order of precedence, for when several types match the same number of values.
_SCALAR_TYPES = {
    "boolean": BooleanType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "date": DateType(),
}
_NESTED = "nested"
_SCHEMA_FILE = "_schema.json"


def _is_nested(value: Column) -> Column:
    return F.when(
        F.substring(value, 1, 1).isin("{", "["), F.try_parse_json(value)
    ).isNotNull()


def _compute_field_stats(field_values: DataFrame) -> DataFrame:
    """Count each field's non-blank values, matches per type, and integers that lose precision as doubles."""
    value = F.col("value")
    return field_values.groupBy("name").agg(
        F.count_if(~rules.is_blank(value)).alias("filled"),
        F.count(rules.to_boolean(value)).alias("boolean"),
        F.count(rules.to_integer(value)).alias("bigint"),
        F.count(rules.to_number(value)).alias("double"),
        F.count(rules.to_date(value)).alias("date"),
        F.count_if(_is_nested(value)).alias(_NESTED),
        F.count_if(rules.is_integer(value) & ~rules.is_lossless_as_double(value)).alias(
            "too_long_for_double"
        ),
    )


def _select_best_type(stats: Row, min_share: float) -> str | None:
    candidates = [
        name
        for name in (*_SCALAR_TYPES, _NESTED)
        if name != "double" or not stats.too_long_for_double
    ]
    best_type = max(candidates, key=lambda name: stats[name])
    return (
        best_type
        if stats[best_type] and stats[best_type] >= min_share * stats.filled
        else None
    )


def infer_schema(
    records: DataFrame,
    reserved: Collection[str] = (),
    min_share: float = 0.9,
    max_struct_fields: int = 200,
) -> StructType:
    """Infer a schema from the `record` maps. A type must match at least `min_share` of a field's values.

    A field is a double only if none of its integers would lose precision. A nested object with more
    than `max_struct_fields` distinct keys becomes a map. Columns are ordered by frequency. A field
    whose name collides case-insensitively with an earlier or `reserved` name stays in `extra_fields`.
    """
    used_names = {name.lower() for name in (*reserved, EXTRA_FIELDS, "")}
    field_values = records.select(F.explode("record").alias("name", "value")).filter(
        ~F.col("name").isin(list(used_names))
    )
    type_names = {}
    for stats in sorted(
        _compute_field_stats(field_values).collect(),
        key=lambda row: (-row.filled, row.name),
    ):
        if stats.name.lower() not in used_names:
            used_names.add(stats.name.lower())
            type_names[stats.name] = _select_best_type(stats, min_share)

    field_types = {
        name: _SCALAR_TYPES.get(type_name, StringType())
        for name, type_name in type_names.items()
    }
    if nested_fields := [
        name for name, type_name in type_names.items() if type_name == _NESTED
    ]:
        nested_values = field_values.filter(
            F.col("name").isin(nested_fields) & _is_nested(F.col("value"))
        )
        tagged_values = nested_values.withColumn(
            "value", shapes.tag_scalar_types(F.col("value"))
        )
        field_types |= shapes.infer_field_types(
            shapes.collect_value_kinds(tagged_values, max_struct_fields)
        )
    return schemas.columns(**field_types)


def apply_schema(records: DataFrame, schema: StructType) -> DataFrame:
    """Cast records to `schema`, keeping unknown fields and values that fail to cast in `extra_fields`."""
    record = F.col("record")
    typed_record = F.struct(
        *[cast_field(record[field.name], field).alias(field.name) for field in schema]
    )
    name_exprs = [
        F.when(F.col("typed")[f.name].isNotNull(), f.name).otherwise("") for f in schema
    ]
    matched_names = F.col("held")
    unmatched = F.map_filter(
        record,
        lambda name, value: value.isNotNull() & ~F.array_contains(matched_names, name),
    )
    extras = F.when(F.size(matched_names) < F.size(record), unmatched).otherwise(
        F.create_map()
    )
    return deduplicate_extra_fields(
        records.select(record, typed_record.alias("typed"))
        .withColumn(
            "held", F.array_remove(F.array(*name_exprs).cast("array<string>"), "")
        )
        .select("typed.*", extras.alias(EXTRA_FIELDS))
    )


def write_inferred_schema(
    spark: SparkSession, table_path: str, schema: StructType
) -> None:
    """Save the inferred schema with its table, so that partial reloads use the same columns."""
    files.write_json(spark, f"{table_path}/{_SCHEMA_FILE}", schema.jsonValue())


def read_inferred_schema(spark: SparkSession, table_path: str) -> StructType | None:
    """Return a table's inferred schema, or None if it was loaded with the declared schema."""
    path = f"{table_path}/{_SCHEMA_FILE}"
    return (
        StructType.fromJson(files.read_json(spark, path))
        if files.exists(spark, path)
        else None
    )
