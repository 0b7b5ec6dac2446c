"""Weighted source mixing using Sainte-Laguë apportionment of fixed-size blocks.

Each source's documents are concatenated in a seeded order and split into blocks of equal word count.
Blocks are allocated to sources by highest quotient. The method is house-monotone (a larger total never
reduces an allocation), so every shard gets integer quotas and every prefix of the shards is proportional.
Shards fill their quotas sequentially from each source's blocks, wrapping around when they are exhausted.

Sources, quotas and documents all stay in DataFrames, so their number is not limited by driver memory.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.measures import sum_or_zero
from orderlake.llm.columns import deduplicate_by_key, row_key, text_or_empty, words
from orderlake.operators.ranking import with_position, with_exclusive_prefix_sum
from orderlake.operators.sizes import broadcast_if_safe, shuffle_slices
from orderlake.operators.skew import (
    find_skewed_keys,
    skew_aware_join,
    compute_salt_counts,
    salted_left_join,
)
from orderlake.storage.scratch import materialize

Weighting = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of `budget` times the corpus word count, with at most `max_epochs` passes per source."""

    budget: float = 1.0
    max_epochs: float = 1.0
    block_words: int = 32
    shards: int = 16
    seed: int = 42


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix.

    Attributes:
        documents: The `doc_id`, `source`, `size`, `source_size` and `target` of every input row.
        quotas: The `first_block` and number of `blocks` for each `source` and `shard`.
        spans: One row per word range (`first_word`, `words`) sampled from a document for a `shard` and
            `epoch`. Joins to `documents` on `key` and `position`.
    """

    documents: DataFrame
    quotas: DataFrame
    spans: DataFrame


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name. The key None matches the null source."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*cases, F.lit(float(default)))
    )


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources in code point order, nulls last."""
    weight = F.lit([float(value) for value in weights])[
        (F.col("weight") % len(weights)).cast("int")
    ]
    return lambda sources: with_position(
        sources, "weight", [F.asc_nulls_last("source")]
    ).withColumn("weight", weight)


def _exact_sum(value: Column) -> Column:
    """Sum as decimals, because a sum of doubles would depend on row order."""
    return sum_or_zero(value.cast("decimal(38,15)")).cast("double")


def with_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's `target` word count by `weight`, redistributing any excess over its cap to the others."""
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        corpus_words, capped_words, uncapped_weight = sources.agg(
            sum_or_zero(size),
            _exact_sum(F.when(is_capped, cap)),
            _exact_sum(F.when(~is_capped, weight)),
        ).collect()[0]
        rate = (
            (budget * corpus_words - capped_words) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if rate <= words_per_weight:
            return sources.withColumn("target", F.least(cap, weight * words_per_weight))
        words_per_weight = rate


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def allocate_quotas(targets: DataFrame, block_words: int, shards: int) -> DataFrame:
    """Return the quota (`first_block`, `blocks`) per `shard` for each `source` with a positive `target`.

    A source's next block has the quotient target / (2 * allocated blocks + 1), with ties broken by source
    order. The total rounding error in blocks is less than the number of sources, so blocks below that
    margin are guaranteed and allocated in a single row. Only the remaining quotients need to be ranked.
    """
    targets = targets.filter(F.col("target") > 0)
    num_sources, total_words = targets.agg(
        F.count("*"), _exact_sum(F.col("target"))
    ).collect()[0]
    cumulative_blocks = _integer_divide(
        (F.col("shard") + 1).cast("bigint") * math.ceil(total_words / block_words),
        F.lit(shards),
    )

    def rounded_share(num_blocks: Column) -> Column:
        return F.floor(
            F.try_divide("target", F.lit(total_words))
            * F.greatest(num_blocks, F.lit(0))
            + 0.5
        )

    min_blocks = rounded_share(cumulative_blocks - num_sources)
    max_blocks = rounded_share(cumulative_blocks + num_sources)
    allocated = F.col("held")
    candidates = (
        targets.select(
            "source",
            "target",
            F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
        )
        .withColumn("held", F.explode(F.sequence(min_blocks - 1, max_blocks)))
        .select(
            "source",
            "shard",
            F.when(allocated < min_blocks, math.inf)
            .otherwise(F.col("target") / (2 * allocated + 1))
            .alias("quotient"),
            F.when(allocated < min_blocks, min_blocks).otherwise(1).alias("seats"),
        )
    )
    order = [F.desc("quotient"), F.asc_nulls_last("source")]
    ranked = with_exclusive_prefix_sum(
        candidates, "filled", order, F.col("seats"), ["shard"]
    )
    granted_blocks = sum_or_zero(
        F.when(F.col("filled") + F.col("seats") <= cumulative_blocks, F.col("seats"))
    )
    return (
        ranked.groupBy("source", "shard")
        .agg(granted_blocks.alias("held"))
        .withColumn(
            "first_block",
            F.lag(allocated, default=0).over(
                Window.partitionBy("source").orderBy("shard")
            ),
        )
        .select(
            "source",
            "shard",
            "first_block",
            (allocated - F.col("first_block")).alias("blocks"),
        )
    )


def _join_on_source(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Inner join on `source` and `keys`, using null-safe equality for `source`."""
    source_key = F.struct("source")
    right = right.withColumn("pool", source_key).drop("source")
    return skew_aware_join(
        left.withColumn("pool", source_key), right, ["pool", *keys], "inner"
    ).drop("pool")


def _sample_by_quota(
    documents: DataFrame, quotas: DataFrame, targets: DataFrame, config: MixConfig
) -> DataFrame:
    """Intersect document and quota word ranges using a range join with bins of about one quota."""

    def bin_index(word_offset: Column) -> Column:
        return _integer_divide(
            word_offset, F.ceil(F.col("target") / config.shards) + config.block_words
        )

    def explode_bins(start_col: str, end_col: str) -> Column:
        return F.explode(
            F.sequence(bin_index(F.col(start_col)), bin_index(F.col(end_col) - 1))
        ).alias("stretch")

    quota_ranges = (
        _join_on_source(
            quotas.filter(F.col("blocks") > 0), targets.select("source", "target")
        )
        .withColumn("low", F.col("first_block") * config.block_words)
        .withColumn("high", F.col("low") + F.col("blocks") * config.block_words)
        .select("source", "shard", "low", "high", explode_bins("low", "high"))
    )
    doc_ranges = (
        documents.withColumn(
            "epoch",
            F.explode(F.sequence(F.lit(0), F.lit(math.ceil(config.max_epochs) - 1))),
        )
        .withColumn("begin", F.col("epoch") * F.col("source_size") + F.col("position"))
        .withColumn(
            "end",
            F.least(
                F.col("begin") + F.col("size"),
                F.floor(F.col("source_size") * config.max_epochs),
            ),
        )
        .filter(F.col("begin") < F.col("end"))
        .select("*", explode_bins("begin", "end"))
    )
    overlap_start = F.greatest("begin", "low")
    overlap_end = F.least("end", "high")
    return (
        _join_on_source(doc_ranges, materialize(quota_ranges), "stretch")
        .filter(
            (overlap_start < overlap_end)
            & (bin_index(overlap_start) == F.col("stretch"))
        )
        .withColumns(
            {
                "first_word": overlap_start - F.col("begin"),
                "words": overlap_end - overlap_start,
            }
        )
        .select(
            "key",
            "position",
            "doc_id",
            "source",
            "size",
            "shard",
            "epoch",
            "first_word",
            "words",
        )
    )


def plan_mix(docs: DataFrame, weighting: Weighting, config: MixConfig) -> MixPlan:
    """Assign document word ranges to shards. The result is deterministic regardless of input partitioning.

    A document's size is its word count. Null and empty texts have size 0 and are never sampled; a long
    text may span many blocks and shards. Null is treated as a separate source. Duplicate rows and rows with
    a null or duplicate id each count as a document. A block that would exceed `max_epochs` is truncated.
    """
    word_count = F.size(words(text_or_empty())).cast("bigint")
    doc_sizes = materialize(
        docs.select(
            row_key("source").alias("key"), "doc_id", "source", word_count.alias("size")
        )
    )
    sources = materialize(
        weighting(doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    )
    targets = with_targets(sources, config.budget, config.max_epochs).select(
        "source", "source_size", "target"
    )
    quotas = materialize(allocate_quotas(targets, config.block_words, config.shards))

    seeded_order = [F.xxhash64("key", F.lit(config.seed)), F.col("key")]
    doc_offsets = with_exclusive_prefix_sum(
        doc_sizes, "position", seeded_order, F.col("size"), ["source"]
    )
    documents = materialize(_join_on_source(doc_offsets, targets))
    return MixPlan(
        documents, quotas, _sample_by_quota(documents, quotas, targets, config)
    )


def count_sampled_words(plan: MixPlan) -> DataFrame:
    """Return the plan's `documents` with their sampled word count in `taken`, including repeats."""
    sampled_counts = plan.spans.groupBy("key", "position").agg(
        F.sum("words").alias("taken")
    )
    return plan.documents.join(sampled_counts, ["key", "position"], "left").fillna(
        {"taken": 0}
    )


def _join_samples_to_rows(samples: DataFrame, rows: DataFrame) -> DataFrame:
    """Join deduplicated rows to their samples, salting the join if a key is frequent enough to fill a task."""
    if find_skewed_keys(samples, ["key"], 1 / shuffle_slices(samples)).isEmpty():
        return rows.join(broadcast_if_safe(samples), "key")
    return salted_left_join(
        samples, rows, ["key"], *compute_salt_counts(samples, [["key"]])
    ).dropna(subset="row")


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the rows of `docs`, interleaved and repeated once per sample, with their `shard` and `epoch`.

    Texts are never split. Each document goes to the shard that sampled its middle word, so a source
    deviates from its quotas by at most half a document.
    """
    midpoint = _integer_divide(F.col("size"), F.lit(2)) - F.col("first_word")
    samples = plan.spans.filter((midpoint >= 0) & (midpoint < F.col("words"))).select(
        "key", "position", "shard", "epoch"
    )
    row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("epoch", F.col("epoch"))
    )
    return (
        _join_samples_to_rows(
            materialize(samples), deduplicate_by_key(docs, row_key("source"))
        )
        .sortWithinPartitions(F.xxhash64("key", "position", "epoch"))
        .select(row.alias("row"))
        .select("row.*")
    )
