"""Semi-join and anti-join filters that avoid a full shuffle of a large table.

Key sets that pass the size check are broadcast. Larger ones are encoded in a Bloom filter of bounded
size, so only possible matches are shuffled. Callers that already know the keys' row count and size in
bytes can pass them as `measured` to save a scan.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.sizes import (
    get_broadcast_threshold,
    get_broadcast_memory_limit,
    measure_size,
)
from orderlake.operators.skew import skew_aware_join

_MAY_MATCH = "_may_match"

# Each key sets four bits in one 64-bit word, and the words are capped at 64 MiB in total. The false
# positive rate is 0.5% for up to 33 million keys and rises gradually beyond that.
_WORDS_PER_BLOCK = 16
_MAX_BLOCKS = 1 << 19
_USUAL_KEYS_PER_BLOCK = 64


def _place(key: Column, num_blocks: int) -> tuple[Column, Column, Column]:
    """Derive a key's Bloom filter block index, word index and bit mask from separate parts of its hash."""
    key_hash = F.xxhash64(key)

    def extract_index(shift: int, modulus: int) -> Column:
        return F.pmod(F.shiftright(key_hash, shift), F.lit(modulus)).cast("int")

    one = F.lit(1).cast("bigint")
    bits = [
        F.call_function("shiftleft", one, extract_index(shift, 64))
        for shift in (0, 6, 12, 18)
    ]
    return (
        extract_index(32, num_blocks),
        extract_index(24, _WORDS_PER_BLOCK),
        reduce(lambda a, b: a.bitwiseOR(b), bits),
    )


def _count_unless_few(keys: DataFrame, measured: tuple[int, int] | None) -> int | None:
    """Return the number of keys, or None if their measured size is small enough to broadcast."""
    count, size_bytes = measured or measure_size(keys)
    return None if size_bytes <= get_broadcast_memory_limit(keys) else count


def _with_may_match_flag(
    rows: DataFrame, keys: DataFrame, key: str, count: int
) -> DataFrame:
    """Flag rows whose key is in `keys` using a Bloom filter sized for `count` keys. False positives are possible."""
    if get_broadcast_threshold(rows) < 0:
        return rows.withColumn(_MAY_MATCH, F.lit(True))
    num_blocks = min(_MAX_BLOCKS, 1 + count // _USUAL_KEYS_PER_BLOCK)
    block_index, word_index, mask = _place(
        F.col(key).cast(rows.schema[key].dataType), num_blocks
    )
    words = [
        F.bit_or(F.when(F.col("word") == i, F.col("bits")))
        for i in range(_WORDS_PER_BLOCK)
    ]
    bloom_filter = (
        keys.select(
            block_index.alias("_block"), word_index.alias("word"), mask.alias("bits")
        )
        .groupBy("_block")
        .agg(F.array(*words).alias("_words"))
    )
    return (
        rows.join(F.broadcast(bloom_filter), block_index == F.col("_block"), "left")
        .withColumn(
            _MAY_MATCH, F.col("_words")[word_index].bitwiseAND(mask).eqNullSafe(mask)
        )
        .drop("_block", "_words")
    )


def filter_possible_matches(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    measured: tuple[int, int] | None = None,
) -> DataFrame:
    """Return every row whose `key` occurs in `lookup_df`. Callers must tolerate false positives."""
    keys = lookup_df.select(key)
    if (count := _count_unless_few(keys, measured)) is None:
        return rows.join(F.broadcast(keys), key, "left_semi")
    return (
        _with_may_match_flag(rows, keys, key, count)
        .filter(F.col(_MAY_MATCH))
        .drop(_MAY_MATCH)
    )


def anti_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    measured: tuple[int, int] | None = None,
) -> DataFrame:
    """Return exactly the rows whose `key` does not occur in `lookup_df`, as in a left anti join."""
    keys = lookup_df.select(key)
    if (count := _count_unless_few(keys, measured)) is None:
        return rows.join(F.broadcast(keys), key, "left_anti")
    flagged = _with_may_match_flag(rows, keys, key, count)
    false_positives = skew_aware_join(
        flagged.filter(F.col(_MAY_MATCH)), keys, [key], "left_anti"
    )
    return false_positives.unionByName(flagged.filter(~F.col(_MAY_MATCH))).drop(
        _MAY_MATCH
    )
