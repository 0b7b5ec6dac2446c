"""Deduplicate feed records to their latest version and compute the changes to upsert.

Versions are ordered by `sent_at`, with ties broken by `delivery_id`. Arrival order is otherwise
irrelevant.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.key_ranges import (
    collect_key_blocks,
    measure_block_size,
    within_key_ranges,
)
from orderlake.operators.membership import filter_possible_matches, anti_join
from orderlake.operators.sizes import key_bytes

VERSION_COLUMNS = ("sent_at", "delivery_id")


def version() -> Column:
    """Return a sort key ordering versions from oldest to newest; rows not from a feed sort first."""
    return F.struct(*VERSION_COLUMNS)


def get_latest_versions(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row for each non-null key.

    Uses an aggregate instead of a ranking window so each task reduces a hot key to one row before the shuffle.
    """
    value_columns = [name for name in feed.columns if name not in keys]
    return (
        feed.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.max_by(F.struct(*value_columns), version()).alias("_latest"))
        .select(*keys, "_latest.*")
    )


def with_merge_columns(target: DataFrame) -> DataFrame:
    """Add any missing merge metadata columns; `origin` defaults to "kept" for rows no merge has changed."""
    column_types = {
        "sent_at": "timestamp_ntz",
        "delivery_id": "bigint",
        "origin": "string",
    }
    missing = {
        name: F.lit(None).cast(dtype)
        for name, dtype in column_types.items()
        if name not in target.columns
    }
    return target.withColumns(missing).withColumn(
        "origin", F.coalesce("origin", F.lit("kept"))
    )


def get_pending_changes(
    target: DataFrame, feed: DataFrame, key: str, partition_expr: Column
) -> DataFrame:
    """Return the latest feed row for each key that is missing from `target` or has an older version there.

    `origin` is "updated" if the record existed before any feed sent it, otherwise "inserted".
    `replaces` is true if the key has existing rows. `places` holds every value of `partition_expr` (a
    partition path or date) in the existing and new rows; the change can affect only those partitions.
    """
    partition_struct = F.struct(partition_expr.alias("place"))
    key_blocks = collect_key_blocks(feed, key)
    candidates = with_merge_columns(target).filter(
        within_key_ranges(feed, key, key_blocks)
    )
    existing_versions = (
        filter_possible_matches(
            candidates, feed.dropna(subset=key), key, measure_block_size(key_blocks)
        )
        .groupBy(key)
        .agg(
            F.max(version()).alias("_stored_version"),
            F.bool_or(F.col("origin") != "inserted").alias("_was_loaded"),
            F.collect_set(partition_struct).alias("_stored_places"),
        )
    )
    return (
        get_latest_versions(feed, [key])
        .join(existing_versions, key, "left")
        .filter(
            F.col("_stored_version").isNull() | (version() > F.col("_stored_version"))
        )
        .select(
            *feed.columns,
            F.when(F.col("_was_loaded"), "updated")
            .otherwise("inserted")
            .alias("origin"),
            F.col("_stored_version").isNotNull().alias("replaces"),
            F.array_union(
                F.array(partition_struct), F.coalesce("_stored_places", F.array())
            ).alias("places"),
        )
    )


def get_affected_partitions(
    changes: DataFrame, key: str
) -> tuple[list, tuple[int, int]]:
    """Return the distinct partitions affected by `changes`, and the count and byte size of the replaced keys.

    Computes both in a single scan and collects one row per partition path or date, never per change.
    """
    # A change can affect several partitions, so count it only in the first.
    should_count = F.col("replaces") & (F.col("position") == 0)
    stats = (
        changes.select(
            key, "replaces", F.posexplode("places.place").alias("position", "place")
        )
        .groupBy("place")
        .agg(
            F.count_if(should_count).alias("rows"),
            F.sum(F.when(should_count, key_bytes(changes, key))).alias("size"),
        )
        .collect()
    )
    return [row.place for row in stats], (
        sum(row.rows for row in stats),
        sum(row.size or 0 for row in stats),
    )


def get_unchanged_rows(
    target: DataFrame,
    changes: DataFrame,
    key: str,
    key_stats: tuple[int, int] | None = None,
) -> DataFrame:
    """Return the target rows not replaced by `changes`. `key_stats` is the count and byte size of the replaced keys."""
    return anti_join(
        with_merge_columns(target), changes.filter("replaces"), key, key_stats
    )


def get_upsert_rows(changes: DataFrame) -> DataFrame:
    """Return the rows to upsert, one per changed key."""
    return changes.drop("replaces", "places")
