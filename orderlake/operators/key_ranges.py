"""Range predicates that cover a set of keys and let a Parquet scan skip row groups."""

from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from orderlake.operators.sizes import key_bytes

_BLOCK_SHIFTS = (12, 24, 36, 52)
_MAX_BLOCKS = 4096
_MAX_RANGES = 16


def collect_key_blocks(df: DataFrame, key: str) -> list[Row]:
    """Group the non-null keys into blocks and collect each block's statistics in ascending key order.

    Each block has key bounds (`least`, `greatest`), a row count (`rows`) and a `size` in bytes.
    Integer keys use the narrowest blocks that stay within `_MAX_BLOCKS`. String keys form a single block.
    """
    keys = df.select(key).dropna()
    bound_aggs = F.min(key).alias("least"), F.max(key).alias("greatest")
    size_aggs = F.count("*").alias("rows"), F.sum(key_bytes(keys, key)).alias("size")
    shifts = (
        _BLOCK_SHIFTS if isinstance(keys.schema[key].dataType, IntegralType) else ()
    )
    for block_id in (
        *[F.shiftright(F.col(key).cast("bigint"), shift) for shift in shifts],
        F.lit("all"),
    ):
        blocks = (
            keys.groupBy(block_id)
            .agg(*bound_aggs, *size_aggs)
            .orderBy("least")
            .limit(_MAX_BLOCKS + 1)
            .collect()
        )
        if len(blocks) <= _MAX_BLOCKS:
            break
    return blocks


def measure_block_size(blocks: list[Row]) -> tuple[int, int]:
    """Return the row count and bytes of the keys in `blocks`, like `measure_size` but without a Spark job."""
    return sum(block.rows for block in blocks), sum(block.size for block in blocks)


def within_key_ranges(
    df: DataFrame, key: str, blocks: list[Row] | None = None
) -> Column:
    """Build a range predicate on `key` that matches every non-null key in `df`.

    Key blocks are merged into ranges that exclude the widest gaps. Pass `blocks` to reuse the result
    of an earlier `collect_key_blocks` call.
    """
    blocks = collect_key_blocks(df, key) if blocks is None else blocks
    gap_indices = sorted(
        range(1, len(blocks)),
        key=lambda i: blocks[i].least - blocks[i - 1].greatest,
        reverse=True,
    )
    splits = sorted({0, *gap_indices[: _MAX_RANGES - 1], len(blocks)})
    ranges = [
        F.col(key).between(blocks[start].least, blocks[stop - 1].greatest)
        for start, stop in pairwise(splits)
    ]
    return reduce(or_, ranges, F.lit(False))
