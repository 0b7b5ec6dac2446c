"""Flattening of nested columns into one row per scalar value."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

_VALUE_TYPES = ("boolean", "bigint", "double", "string")


def _flatten_scalars(value: Column, dtype: DataType, path: Column) -> Column:
    def subpath(segment: Column) -> Column:
        return F.concat_ws(".", path, segment.cast("string"))

    if isinstance(dtype, StructType):
        return F.flatten(
            F.array(
                *[
                    _flatten_scalars(value[f.name], f.dataType, subpath(F.lit(f.name)))
                    for f in dtype
                ]
            )
        )
    if isinstance(dtype, ArrayType):
        nested = F.transform(
            value,
            lambda element, index: _flatten_scalars(
                element, dtype.elementType, subpath(index)
            ),
        )
        return F.coalesce(F.flatten(nested), F.array())
    if isinstance(dtype, MapType):
        nested = F.transform(
            F.map_entries(value),
            lambda e: _flatten_scalars(e["value"], dtype.valueType, subpath(e["key"])),
        )
        return F.coalesce(F.flatten(nested), F.array())
    type_name = dtype.simpleString()
    value_cols = [
        (value if t == type_name else F.lit(None)).cast(t).alias(f"{t}_value")
        for t in _VALUE_TYPES
    ]
    scalar = F.struct(
        path.alias("field_path"), F.lit(type_name).alias("value_type"), *value_cols
    )
    return F.when(value.isNotNull(), F.array(scalar)).otherwise(F.array())


def explode_scalars(
    df: DataFrame, schema: StructType, *keep_cols: str | Column
) -> DataFrame:
    """Return one row per non-null scalar in `schema`, with its `field_path` (e.g. tags.1), `value_type` and value."""
    if not len(schema):
        df = df.withColumn("_none", F.lit(None).cast("string"))
        schema = StructType().add("_none", "string")
    struct_df = df.select(*keep_cols, F.struct("*").alias("_row"))
    return struct_df.select(
        "*",
        F.inline(_flatten_scalars(F.col("_row"), schema, F.lit(None).cast("string"))),
    ).drop("_row")
