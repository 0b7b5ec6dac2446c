"""Skew detection and salted joins that keep hot keys from overloading a single task."""

import math
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.fields import any_null
from orderlake.operators.sizes import (
    fits_broadcast,
    is_auto_broadcastable,
    shuffle_slices,
)
from orderlake.session import run_concurrently

SALT = "_salt"
_SALT_COUNT = "_spread"

# Count rows per hash bucket to keep each task's aggregation state small regardless of key cardinality.
_MIN_BUCKETS = 1 << 16
_BUCKETS_PER_SLICE = 4


def _bucket_count(slices: int) -> int:
    return max(_MIN_BUCKETS, _BUCKETS_PER_SLICE * slices)


def _hash_bucket(keys: Sequence[str], slices: int) -> Column:
    """Return the hash bucket of a row's keys. Bucket 0 is reserved for rows with a null key."""
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_bucket_count(slices) - 1)) + 1
    return F.when(any_null(*keys), 0).otherwise(bucket)


def _crowded_buckets(
    frame: DataFrame,
    key_sets: Sequence[Sequence[str]],
    slices: int,
    weight: str | None = None,
) -> tuple[list[dict[int, int]], int]:
    """Return the row counts of each key set's hot buckets, and the total row count.

    A bucket is hot if it holds at least 1 / `slices` of the rows, so every key that frequent is in a hot
    bucket. All key sets share one scan. The optional `weight` column gives the number of rows each row represents.
    """
    num_buckets = _bucket_count(slices)
    total_id = -1
    row_weight = F.col(weight) if weight else F.lit(1)
    bucket_ids = [
        _hash_bucket(keys, slices) + i * num_buckets for i, keys in enumerate(key_sets)
    ]
    top_buckets = (
        frame.select(
            F.explode(F.array(F.lit(total_id), *bucket_ids)).alias("cell"),
            row_weight.alias("rows"),
        )
        .groupBy("cell")
        .agg(F.sum("rows").alias("count"))
        .orderBy(F.desc("count"), "cell")
        .limit(1 + len(key_sets) * slices)
        .agg(
            F.collect_list(F.struct("cell", "count")).alias("cells"),
            F.max("count").alias("total"),
        )
    )
    hot_entries = F.filter(
        "cells",
        lambda x: (x["cell"] != total_id) & (x["count"] >= F.col("total") / slices),
    )
    counts, total = top_buckets.select(hot_entries, "total").collect()[0]
    hot_buckets = [{} for _ in key_sets]
    for bucket_id, count in counts:
        hot_buckets[bucket_id // num_buckets][bucket_id % num_buckets] = count
    return hot_buckets, total or 0


def find_skewed_keys(
    frame: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find the non-null values that account for at least `min_share` of the rows. `columns` must share a type.

    Returns `column_name`, `key`, `row_count` and `total_rows`, all exact. One scan finds the hot
    hash buckets and a second counts only the values in those, so the long tail is never shuffled.
    """
    keys = ["column_name", "key"]
    slices = math.ceil(len(columns) / min_share)
    unpivoted = frame.unpivot([], list(columns), *keys)
    [hot_buckets], value_count = _crowded_buckets(unpivoted, [keys], slices)
    return (
        unpivoted.filter(
            F.col("key").isNotNull()
            & _hash_bucket(keys, slices).isin(list(hot_buckets))
        )
        .groupBy(*keys)
        .agg(F.count("*").alias("row_count"))
        .withColumn("total_rows", F.lit(value_count // len(columns)).cast("bigint"))
        .filter(F.col("row_count") / F.col("total_rows") >= min_share)
    )


def compute_salt_counts(
    frame: DataFrame, key_sets: Sequence[Sequence[str]], weight: str | None = None
) -> list[Column]:
    """Return one expression per key set giving the number of salts a row's key needs to fit the target task size."""
    slices = shuffle_slices(frame)
    hot_buckets, total = _crowded_buckets(frame, key_sets, slices, weight)
    salt_counts = []
    for keys, row_counts in zip(key_sets, hot_buckets):
        bucket_salts = {
            bucket: math.ceil(n * slices / total)
            for bucket, n in row_counts.items()
            if n * slices > total
        }
        salt_count, bucket = F.lit(1), _hash_bucket(keys, slices)
        if bucket_salts:
            salt_map = F.map_from_arrays(
                F.lit(list(bucket_salts)).cast("array<bigint>"),
                F.lit(list(bucket_salts.values())),
            )
            salt_count = F.when(
                bucket.isin(list(bucket_salts)), salt_map[bucket]
            ).otherwise(1)
        salt_counts.append(salt_count)
    return salt_counts


def _with_salt_seed(facts: DataFrame) -> DataFrame:
    """Add a salt seed that distinguishes duplicate rows and is stable across task retries.

    File-backed rows hash their file name and row index, which preserves predicate pushdown.
    Rows without file metadata fall back to their partition id.
    """
    try:
        metadata = facts.metadataColumn("_metadata")
        return facts.withColumn(
            _SALT_COUNT, F.xxhash64(metadata["file_name"], metadata["row_index"])
        )
    except AnalysisException:
        return facts.withColumn(_SALT_COUNT, F.spark_partition_id())


def _salt_from_seed(salt_count: Column) -> Column:
    return F.pmod(F.col(_SALT_COUNT), salt_count).cast("int")


def _replicate_across_salts(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], salt_count: Column
) -> DataFrame:
    dimension = dimension.withColumns(
        {key: F.col(key).cast(facts.schema[key].dataType) for key in keys}
    )
    return dimension.dropna(subset=list(keys)).withColumn(
        SALT, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )


def _salt_both_sides(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], salt_count: Column
) -> tuple[DataFrame, DataFrame]:
    return facts.withColumn(SALT, _salt_from_seed(salt_count)), _replicate_across_salts(
        facts, dimension, keys, salt_count
    )


def salt_skewed_keys(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    key_source: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add a `SALT` column to both sides, so that shuffling by keys and salt is balanced.

    One scan of the key columns finds the hash buckets of the hot keys, including null. Fact rows in a
    hot bucket are spread over a number of salts proportional to its row count, and its dimension rows
    are replicated for each salt. All other rows get salt 0 and are not replicated. Dimension rows with
    a null key can never match and are dropped.

    `key_source` is a DataFrame with the same key distribution as `facts` that is cheaper to scan.
    """
    [salt_count] = compute_salt_counts(
        facts if key_source is None else key_source, [keys]
    )
    facts, dimension = _salt_both_sides(
        _with_salt_seed(facts), dimension, keys, salt_count
    )
    return facts.drop(_SALT_COUNT), dimension


def _shuffle_join(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join salted inputs, forcing a sort-merge join if the dimension's compressed size would trigger a broadcast."""
    dimension = (
        dimension.hint("merge") if is_auto_broadcastable(dimension) else dimension
    )
    return facts.join(dimension, [*keys, SALT], how).drop(SALT)


def skew_aware_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Perform a left, inner, semi or anti equi-join that stays balanced regardless of skew in `facts`.

    The dimension is broadcast if it passes the size check. Otherwise both sides are shuffled,
    with the hot keys salted. Either way, the result is the same as a plain join.
    """
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), list(keys), how)
    return _shuffle_join(
        *salt_skewed_keys(facts, dimension, keys, key_source), keys, how
    )


def salted_left_join(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], salt_count: Column
) -> DataFrame:
    """Left join a large dimension using a `salt_count` precomputed by `compute_salt_counts`."""
    return _shuffle_join(
        *_salt_both_sides(_with_salt_seed(facts), dimension, keys, salt_count),
        keys,
        "left",
    ).drop(_SALT_COUNT)


def left_join_dimensions(
    facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Left join each dimension on its own key like `skew_aware_join`, detecting all hot keys in one scan.

    Columns added by a join pass through every later shuffle. Large dimensions are therefore
    joined from narrowest to widest, and broadcast dimensions are joined last.
    """
    can_broadcast = run_concurrently(
        facts.sparkSession, [partial(fits_broadcast, df) for df in dimensions.values()]
    )
    broadcast_keys = [key for key, fits in zip(dimensions, can_broadcast) if fits]
    shuffle_keys = sorted(
        (key for key in dimensions if key not in broadcast_keys),
        key=lambda key: len(dimensions[key].columns),
    )
    joined = facts
    if shuffle_keys:
        salt_counts = dict(
            zip(
                shuffle_keys,
                compute_salt_counts(facts, [[key] for key in shuffle_keys]),
            )
        )
        # Compute all salts before shuffling: they are mostly 0 and compress well, unlike the seed hash.
        salt_cols = {
            f"{SALT}_{key}": _salt_from_seed(salt_counts[key]) for key in shuffle_keys
        }
        joined = _with_salt_seed(facts).withColumns(salt_cols).drop(_SALT_COUNT)
        for key, salt_col in zip(shuffle_keys, salt_cols):
            salted_dimension = _replicate_across_salts(
                facts, dimensions[key], [key], salt_counts[key]
            )
            joined = _shuffle_join(
                joined.withColumnRenamed(salt_col, SALT),
                salted_dimension,
                [key],
                "left",
            )
    for key in broadcast_keys:
        joined = joined.join(F.broadcast(dimensions[key]), key, "left")
    return joined
