"""Homomorphic multiset hashes of a text's paragraphs (Bellare and Micciancio, Eurocrypt 1997).

Each paragraph is hashed to a vector of 128 lanes, and a fingerprint is the sum of those vectors modulo
2**32. It is independent of paragraph order, and paragraphs can be added or removed without rehashing
the rest of the text. Lane values are small and zero-centred, so the inner product of two sums also
estimates how many paragraphs they share. The hash detects accidental changes but is not tamper-proof.

A paragraph is a non-blank line, excluding its line ending. Null, empty and blank texts have the all-zero
fingerprint. Texts are never truncated, and every occurrence of a paragraph is counted. All functions
except `hash_groups` operate row by row, so duplicate rows and other columns do not affect them.
"""

from hashlib import shake_128
from io import BytesIO
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.measures import sum_or_zero

LANES = 128

_LANE_DTYPE = np.dtype("<u4")
_EMPTY_FINGERPRINT = bytes(LANES * _LANE_DTYPE.itemsize)
_PARAGRAPHS_PER_BATCH = 1 << 14


def _text_to_vector(text: bytes | None) -> np.ndarray:
    lines = BytesIO(text or b"")
    total = np.zeros(LANES, np.int64)
    while batch := list(islice(lines, _PARAGRAPHS_PER_BATCH)):
        digests = [
            shake_128(line.rstrip(b"\r\n")).digest(LANES)
            for line in batch
            if not line.isspace()
        ]
        digest_matrix = np.frombuffer(b"".join(digests), np.uint8).reshape(-1, LANES)
        total += 2 * digest_matrix.sum(axis=0, dtype=np.int32) - 255 * len(digests)
    return total.astype(_LANE_DTYPE)


def _texts_to_vectors(texts: pa.Array) -> np.ndarray:
    return np.array(
        [_text_to_vector(text.as_py()) for text in texts], _LANE_DTYPE
    ).reshape(-1, LANES)


def _unpack_fingerprints(fingerprints: pa.Array) -> np.ndarray:
    return np.frombuffer(
        b"".join(fingerprints.fill_null(_EMPTY_FINGERPRINT).to_pylist()), _LANE_DTYPE
    ).reshape(-1, LANES)


def _pack_fingerprints(vectors: np.ndarray) -> pa.Array:
    return pa.array([vector.tobytes() for vector in vectors], pa.binary())


def _hash_texts(texts: pa.Array) -> pa.Array:
    return _pack_fingerprints(_texts_to_vectors(texts))


def _update_fingerprints(
    fingerprints: pa.Array, inserted: pa.Array, deleted: pa.Array
) -> pa.Array:
    return _pack_fingerprints(
        _unpack_fingerprints(fingerprints)
        + _texts_to_vectors(inserted)
        - _texts_to_vectors(deleted)
    )


def _texts_to_lane_arrays(texts: pa.Array) -> pa.Array:
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * LANES
    return pa.ListArray.from_arrays(
        offsets, _texts_to_vectors(texts).view("<i4").ravel()
    )


def _pack_lane_sums(sums: pa.Array) -> pa.Array:
    return _pack_fingerprints(
        sums.flatten().to_numpy().astype(_LANE_DTYPE).reshape(-1, LANES)
    )


def _tanimoto_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    left_vecs, right_vecs = (
        _unpack_fingerprints(side).view("<i4").astype(np.float64)
        for side in (left, right)
    )
    dot_product = (left_vecs * right_vecs).sum(axis=1).clip(0)
    squared_dist = ((left_vecs - right_vecs) ** 2).sum(axis=1)
    return pa.array(
        np.divide(
            dot_product,
            dot_product + squared_dist,
            out=np.ones(len(left_vecs)),
            where=squared_dist > 0,
        )
    )


def multiset_hash(text: Column) -> Column:
    """Return the 512-byte fingerprint of a text."""
    return F.arrow_udf(_hash_texts, "binary")(text.cast("binary"))


def update_multiset_hash(
    fingerprint: Column, inserted: Column, deleted: Column
) -> Column:
    """Update a fingerprint with the `inserted` and `deleted` paragraphs. Nulls are treated as empty."""
    return F.arrow_udf(_update_fingerprints, "binary")(
        fingerprint, inserted.cast("binary"), deleted.cast("binary")
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction of shared paragraphs to within about 0.1. Only equal fingerprints score 1."""
    return F.arrow_udf(_tanimoto_similarity, "double")(left, right)


def with_multiset_hash(docs: DataFrame) -> DataFrame:
    """Add the `fingerprint` of each row's `text`."""
    return docs.withColumn("fingerprint", multiset_hash(F.col("text")))


def hash_groups(docs: DataFrame, *keys: str) -> DataFrame:
    """Compute one `fingerprint` over all paragraphs per group, or over the whole table if no `keys` are given.

    The result is independent of how paragraphs are distributed across rows, so it can verify a corpus after
    shuffling or sharding. Each task emits one partial sum per group, regardless of group size. Null is a
    valid key and duplicate rows are counted. Without keys, an empty table has the all-zero fingerprint.
    """
    lanes = F.arrow_udf(_texts_to_lane_arrays, "array<int>")(
        F.col("text").cast("binary")
    )
    sums = [sum_or_zero(F.col("lanes")[lane]) for lane in range(LANES)]
    return (
        docs.select(F.struct(F.lit(0), *keys).alias("group"), lanes.alias("lanes"))
        .groupBy(["group"] if keys else [])
        .agg(F.array(*sums).alias("sums"))
        .withColumn("fingerprint", F.arrow_udf(_pack_lane_sums, "binary")("sums"))
        .select(*[F.col("group")[key].alias(key) for key in keys], "fingerprint")
    )


def compare_texts(docs: DataFrame, *other_cols: str) -> DataFrame:
    """Add the `fingerprint` of `text`, plus `<name>_fingerprint` and similarity `near_<name>` for each of `other_cols`."""
    hashes = {f"{name}_fingerprint": multiset_hash(F.col(name)) for name in other_cols}
    similarities = {
        f"near_{name}": estimate_similarity(
            F.col("fingerprint"), F.col(f"{name}_fingerprint")
        )
        for name in other_cols
    }
    return with_multiset_hash(docs).withColumns(hashes).withColumns(similarities)
