"""Quality filtering of documents whose text statistics are outliers for their language and source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.columns import WORD_PATTERN, count_chars_not_in, text_or_empty, words
from orderlake.llm.robust_covariance import (
    chi_square_quantile,
    fit_mcd,
    squared_mahalanobis_distance,
)
from orderlake.operators.skew import skew_aware_join, left_join_dimensions
from orderlake.storage.scratch import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_SYMBOL_PATTERN = "[#*$%&|<>]"
_NGRAM_WORDS = 3

# Ratio features as (numerator, denominator, minimum spread). The minimum allows for variation in ordinary prose.
_RATIO_FEATURES = (
    ("n_symbols", "word_chars", 0.04),
    ("n_capitals", "word_chars", 0.06),
    ("n_non_letters", "word_chars", 0.08),
    ("n_dup_lines", "n_lines", 0.2),
    ("n_repeat_words", "n_words", 0.2),
)
_WORD_LENGTH_FLOOR = 0.08
_FEATURE_FLOORS = (_WORD_LENGTH_FLOOR, *[floor for _, _, floor in _RATIO_FEATURES])

# Peer groups in fallback order. A document is compared with the first group that is large enough.
_PEER_GROUP_KEYS = {
    "lang_and_source": ("lang", "source"),
    "lang": ("lang",),
    "corpus": (),
}


def _sorted_ngram_hashes(tokens: Column) -> Column:
    """Return the 64-bit hash and position of every word n-gram, sorted so that duplicates are adjacent."""

    def hash_ngram(_: Column, position: Column) -> Column:
        digest = F.xxhash64(
            *[tokens[position + offset] for offset in range(_NGRAM_WORDS)]
        )
        return F.struct(digest.alias("digest"), position.alias("place"))

    return F.sort_array(
        F.transform(F.slice(tokens, _NGRAM_WORDS, F.size(tokens)), hash_ngram)
    )


def _count_words_in_repeated_ngrams(ngrams: Column) -> Column:
    def is_repeated(ngram: Column, index: Column) -> Column:
        prev_digest, next_digest = (
            F.get(ngrams, index + offset)["digest"] for offset in (-1, 1)
        )
        return (ngram["digest"] == prev_digest) | (ngram["digest"] == next_digest)

    starts = F.filter(ngrams, is_repeated)["place"]
    word_positions = F.transform(
        starts,
        lambda start: F.array(*[start + offset for offset in range(_NGRAM_WORDS)]),
    )
    return F.size(F.array_distinct(F.flatten(word_positions)))


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `lang`, `source` and counts over its full text, without a shuffle.

    `n_dup_lines` counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts words in
    a trigram that occurs more than once. All counts are 0 for null and blank texts.
    """
    text = F.col("text")
    tokens = F.col("tokens")
    lines = F.col("lines")
    counts = {
        "n_words": F.size(tokens),
        "word_chars": F.length(F.concat_ws("", tokens)),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeated_ngrams(F.col("windows")),
        "n_lines": F.size(lines),
        "n_capitals": count_chars_not_in(text, r"\P{Lu}"),
        "n_non_letters": count_chars_not_in(text, r"\p{L}\s\p{M}"),
    }
    return (
        docs.select("doc_id", "lang", "source", text_or_empty().alias("text"))
        .withColumns(
            {
                "tokens": words(text),
                "lines": F.filter(
                    F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
                ),
            }
        )
        .withColumn("windows", _sorted_ngram_hashes(tokens))
        .select(
            "doc_id",
            "lang",
            "source",
            *[count.cast("bigint").alias(name) for name, count in counts.items()],
        )
    )


def _feature_vector() -> Column:
    """Return the log mean word length and arcsine square root of each ratio, all approximately normal."""
    ratios = [
        F.asin(F.sqrt(F.try_divide(numerator, denominator)))
        for numerator, denominator, _ in _RATIO_FEATURES
    ]
    return F.array(F.log(F.try_divide("word_chars", "n_words")), *ratios)


def _group(grouping: str) -> Column:
    return F.xxhash64(
        F.lit(grouping),
        *[
            part
            for name in _PEER_GROUP_KEYS[grouping]
            for part in (F.isnull(name), F.col(name))
        ],
    )


def _select_peer_estimates(statistics: DataFrame, estimates: DataFrame) -> DataFrame:
    """Select the most specific peer group estimate available for each language and source `group`."""
    groups = materialize(
        statistics.select(
            *[_group(grouping).alias(grouping) for grouping in _PEER_GROUP_KEYS]
        ).distinct()
    )
    estimates_by_grouping = {
        grouping: estimates.select(
            F.col("group").alias(grouping),
            F.struct(F.lit(grouping).alias("peers"), "centre", "precision").alias(
                f"of_{grouping}"
            ),
        )
        for grouping in _PEER_GROUP_KEYS
    }
    selected_estimate = F.coalesce(*[f"of_{grouping}" for grouping in _PEER_GROUP_KEYS])
    return left_join_dimensions(groups, estimates_by_grouping).select(
        F.col("lang_and_source").alias("group"), F.inline(F.array(selected_estimate))
    )


def evaluate_quality(
    docs: DataFrame, confidence_level: float = 0.999, min_peers: int = 60
) -> DataFrame:
    """Return `compute_text_statistics` plus `base_failed`, `peers`, the Mahalanobis `distance` and `kept`.

    The base rules reject texts with fewer than 50 words (including null and empty texts) or over 50% of
    words in repeated trigrams. The rest are used to fit a robust estimate per language and source, with
    null treated as a separate value. A document is kept if it lies inside the ellipsoid covering
    `confidence_level` of a normal distribution. Length is not a feature. Groups smaller than `min_peers`
    fall back to the language estimate, then the corpus estimate. If neither exists, only the base rules
    apply. Duplicate rows are counted separately.
    """
    word_count = F.col("n_words")
    base_failed = (word_count < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * word_count
    )
    statistics = materialize(compute_text_statistics(docs)).withColumns(
        {"base_failed": base_failed, "point": _feature_vector()}
    )
    groups = F.explode(
        F.array(*[_group(grouping) for grouping in _PEER_GROUP_KEYS])
    ).alias("group")
    estimates = fit_mcd(
        statistics.filter(~F.col("base_failed")).select("point", groups),
        _FEATURE_FLOORS,
        min_peers,
    )

    keyed_statistics = statistics.withColumn("group", _group("lang_and_source"))
    is_outlier = F.coalesce(
        F.col("distance") ** 2
        > chi_square_quantile(confidence_level, len(_FEATURE_FLOORS)),
        F.lit(False),
    )
    return (
        skew_aware_join(
            keyed_statistics,
            materialize(_select_peer_estimates(statistics, estimates)),
            ["group"],
        )
        .withColumn(
            "distance",
            F.sqrt(F.abs(squared_mahalanobis_distance(len(_FEATURE_FLOORS)))),
        )
        .withColumn("kept", ~F.col("base_failed") & ~is_outlier)
        .drop("group", "point", "centre", "precision")
    )
