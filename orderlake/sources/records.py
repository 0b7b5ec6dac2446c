"""Conversion of parser output from any format into typed rows and rejected rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from orderlake import schemas
from orderlake.functions import text as rules

EXTRA_FIELDS = "extra_fields"


def cast_field(text: Column, field: StructField, padding: str = rules.SPACE) -> Column:
    """Cast raw text to the field's type, or null if invalid. Numbers may be surrounded by `padding`."""
    data_type = field.dataType
    if field.name == "quantity":
        return rules.to_quantity(text, padding)
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return rules.to_integer(text, data_type.simpleString(), padding)
    if isinstance(data_type, DoubleType):
        return rules.to_number(text, padding)
    if isinstance(data_type, DateType):
        return rules.to_date(text)
    if isinstance(data_type, BooleanType):
        return rules.to_boolean(text)
    return F.try_parse_json(text).try_cast(data_type)


def explode_records(parsed: DataFrame, *keep_cols: str | Column) -> DataFrame:
    """Explode `records` into one row per `record` map, retaining `keep_cols`.

    The outer explode followed by a filter is deliberate: with a plain explode, the optimiser pushes
    an inferred filter below the parser, and every input is parsed three times.
    """
    exploded = parsed.select(*keep_cols, F.explode_outer("records").alias("record"))
    return exploded.filter(F.col("record").isNotNull())


def keep_rejected_text(parsed: DataFrame) -> DataFrame:
    """Select the columns a load needs, populating `raw_text` only for rows that failed to parse."""
    raw_text = F.when(F.col("records").isNull(), F.col("text"))
    return parsed.withColumn("raw_text", raw_text).select(
        *schemas.REJECTS.fieldNames(), "records"
    )


def deduplicate_extra_fields(df: DataFrame) -> DataFrame:
    """Keep the first value of each duplicate JSON key in `extra_fields`, since map keys must be unique."""
    extras = F.col(EXTRA_FIELDS)
    names = F.array_distinct(F.map_keys(extras))
    deduplicated = F.map_from_arrays(
        names, F.transform(names, lambda name: extras[name])
    )
    return df.withColumn(
        EXTRA_FIELDS, F.when(F.size(extras) > 1, deduplicated).otherwise(extras)
    )


def typed_fields(
    record: Column, schema: StructType, padding: str = rules.SPACE
) -> list[Column]:
    """Return a typed column per declared field, plus undeclared fields as strings in the `extra_fields` map."""
    extras = F.map_filter(
        record, lambda name, _: ~name.isin(schema.fieldNames())
    ).alias(EXTRA_FIELDS)
    return [
        *[
            cast_field(record[field.name], field, padding).alias(field.name)
            for field in schema
        ],
        extras,
    ]


def decode(
    parsed: DataFrame, schema: StructType, padding: str = rules.SPACE
) -> DataFrame:
    """Return one typed row per record and one row per rejected input, in a single pass.

    Split the result with `get_accepted_rows` and `get_rejected_rows`. Fields are matched by exact
    name, and those not in `schema` are kept as strings in the `extra_fields` map.
    """
    record = F.col("record")
    return deduplicate_extra_fields(
        keep_rejected_text(parsed)
        .withColumn("record", F.explode_outer("records"))
        .filter(record.isNotNull() | F.col("raw_text").isNotNull())
        .select(
            *typed_fields(record, schema, padding),
            *schemas.REJECTS.fieldNames(),
            record.isNotNull().alias("is_accepted"),
        )
    )


def get_accepted_rows(decoded: DataFrame) -> DataFrame:
    """Return the accepted, typed rows with their source `origin_id` and `file_name`."""
    return decoded.filter("is_accepted").drop("origin", "raw_text", "is_accepted")


def get_rejected_rows(df: DataFrame) -> DataFrame:
    """Return the `decode` or `keep_rejected_text` rows that failed to parse, with their original text.

    Uses an explode because predicate pushdown would duplicate the parsing expression in a filter.
    """
    rejected_text_array = F.when(F.col("raw_text").isNotNull(), F.array("raw_text"))
    return df.withColumn("raw_text", F.explode(rejected_text_array)).select(
        *schemas.REJECTS.fieldNames()
    )
