"""Array expressions for literals, binary search and common subexpressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: list, data_type: str) -> Column:
    """Build a large array from a single literal; `lit` would send it to the JVM element by element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it repeatedly or in a loop."""
    return F.transform(F.array(value), body)[0]


def count_leading(values: list[int], predicate: Callable[[Column], Column]) -> Column:
    """Count the leading `values` that satisfy `predicate` using binary search. Matches must form a prefix."""
    array = array_literal(values, "array<bigint>")
    steps = array_literal(
        [1 << power for power in reversed(range(len(values).bit_length()))],
        "array<int>",
    )

    def advance(count: Column, step: Column) -> Column:
        return count + F.when(
            predicate(F.get(array, count + step - 1)), step
        ).otherwise(0)

    return F.aggregate(steps, F.lit(0), advance) if values else F.lit(0)
