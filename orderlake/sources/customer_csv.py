"""JVM-side parsing of customer CSV files, using each file's own header.

Spark's CSV source takes the header from one file and maps all others by position, which puts values
in the wrong columns if any file reorders, adds or omits a column.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.sources.landing import repartition_for_parsing

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long fields.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_BLANK_LINES = r"(?:[ \t\r]*+(?:\n|\z))*+"
_LINE = rf"(?:\A\uFEFF)?+{_BLANK_LINES}({_FIELD}(?:,{_FIELD})*+)"


def _unquote(field: Column) -> Column:
    inner_text = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.like('"%"'), F.replace(inner_text, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _split_fields(line: Column) -> Column:
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"))
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def header_names(text: Column) -> Column:
    """Return the unquoted column names from a file's first non-blank line, or null if there is none."""
    return _split_fields(F.nullif(F.regexp_extract(text, _LINE, 1), F.lit("")))


def parse_customers(landed: DataFrame) -> DataFrame:
    """Add a `records` column with each file's rows as maps keyed by header name.

    Quoted fields may contain commas, line breaks and doubled quotes. A byte-order mark and blank
    lines are skipped. Empty and missing fields are null, and fields beyond the header are dropped.
    For duplicate header names, the first column is used.
    """
    lines = F.col("_lines")
    header = F.col("_header")
    columns = F.col("_columns")

    def locate_column(name: Column) -> Column:
        return F.struct(
            name.alias("name"),
            (F.array_position(header, name).cast("int") - 1).alias("place"),
        )

    def to_record(fields: Column) -> Column:
        values = F.transform(columns["place"], lambda index: F.get(fields, index))
        return F.map_from_arrays(
            columns["name"],
            F.transform(values, lambda value: F.when(value != "", value)),
        )

    rows = F.transform(F.slice(lines, 2, F.size(lines)), _split_fields)
    return (
        repartition_for_parsing(landed)
        .withColumn(
            "_lines", F.array_remove(F.regexp_extract_all("text", F.lit(_LINE)), "")
        )
        .withColumn("_header", _split_fields(F.get(lines, 0)))
        .withColumn("_columns", F.transform(F.array_distinct(header), locate_column))
        .select(*landed.columns, F.transform(rows, to_record).alias("records"))
    )
