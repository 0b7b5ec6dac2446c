"""Near-duplicate detection using SimHash fingerprints of word shingles (Charikar, STOC 2002)."""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from orderlake.llm.anchors import find_near_duplicate_edges
from orderlake.llm.batches import iter_word_aligned_chunks
from orderlake.llm.columns import deduplicate_by_key, row_key, text_or_empty
from orderlake.operators.components import connected_components
from orderlake.operators.skew import skew_aware_join
from orderlake.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
_CHUNK_BYTES = 1 << 16


def _iter_shingle_batches(text: bytes, shingle_words: int) -> Iterator[list[bytes]]:
    """Yield shingles in bounded batches. If the text is shorter than a shingle, its words form a single one."""
    words, has_shingles = [], False
    for chunk in iter_word_aligned_chunks(text, _CHUNK_BYTES):
        words += chunk.lower().split()
        if len(words) >= shingle_words:
            yield list(
                map(
                    b" ".join, zip(*[words[offset:] for offset in range(shingle_words)])
                )
            )
            words, has_shingles = words[len(words) - shingle_words + 1 :], True
    if words and not has_shingles:
        yield [b" ".join(words)]


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    for shingles in _iter_shingle_batches(text, shingle_words):
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(shingles)
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        shingle_count += len(hashes)
    return np.packbits(2 * bit_counts > shingle_count).tobytes()


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a non-null text.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Only ASCII letters are
    lowercased, and every occurrence of a shingle is counted. A text with no words hashes to 0.
    """

    @F.arrow_udf("bigint")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(_fingerprint(text.as_py(), shingle_words) for text in texts),
                "<i8",
            )
        )

    return fingerprint_udf(text.cast("binary"))


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = simhash(text_or_empty(), shingle_words)
    return materialize(
        docs.select("doc_id", row_key().alias("key"), fingerprint.alias("fingerprint"))
    )


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Deduplicate by `fingerprint`, then find each fingerprint's group representative (`leader`)."""
    sort_key = F.struct(F.col("doc_id").isNull().alias("lacks_id"), "doc_id", "key")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(
        find_near_duplicate_edges(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "label")
    representatives = (
        components.join(distinct_fingerprints, "fingerprint")
        .groupBy("label")
        .agg(F.min("first").alias("leader"))
    )
    representative_lookup = skew_aware_join(
        components, materialize(representatives), ["label"]
    )
    return distinct_fingerprints.join(
        representative_lookup, "fingerprint", "left"
    ).select("fingerprint", "first", F.coalesce("leader", "first").alias("leader"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest id in its connected component).

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Texts are not
    truncated. Null texts and texts with no words have fingerprint 0 and are matched normally. Duplicate
    rows are preserved. Rows with null ids are also matched, but `component_id` is null only if every
    id in the component is null.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    representatives = _find_group_representatives(fingerprints, max_distance).select(
        "fingerprint", F.col("leader.doc_id").alias("component_id")
    )
    return skew_aware_join(
        fingerprints, materialize(representatives), ["fingerprint"]
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`: the one with the smallest id, nulls last."""
    representatives = _find_group_representatives(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    representative_keys = materialize(
        representatives.filter(F.col("first.key") == F.col("leader.key")).select(
            "leader.key"
        )
    )
    return (
        deduplicate_by_key(docs, row_key())
        .join(representative_keys, "key", "left_semi")
        .select("row.*")
    )
