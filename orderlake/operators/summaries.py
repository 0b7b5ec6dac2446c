"""Reports with a fixed list of rows, such as one per rule or threshold, computed in a single aggregation."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_summary_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, Column]], by: Sequence[str] = ()
) -> DataFrame:
    """Build one row per spec for each `by` group. A spec maps column names to literals or aggregates.

    The input is scanned once and not replicated. Without `by`, the rows are returned even for empty input.
    """
    row_structs = [
        F.struct(*[expr.alias(name) for name, expr in spec.items()])
        for spec in row_specs
    ]
    return (
        df.groupBy(*by)
        .agg(F.array(*row_structs).alias("_rows"))
        .select(*by, F.inline("_rows"))
    )
