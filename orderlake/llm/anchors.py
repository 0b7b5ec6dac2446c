"""Hamming-distance similarity join of 64-bit fingerprints using anchor points (Afrati et al., ICDE 2012).

The anchors are the codewords of the Hamming code of length 31, a perfect covering code: every 31-bit
word is within one bit of exactly one anchor, its home anchor. A fingerprint is replicated to every anchor
within that radius plus the threshold, so it is compared with each neighbour at that neighbour's home anchor.

Covering all 64 bits at once would need about 10,000 replicas of each fingerprint. However, two
fingerprints that differ in d bits differ in at most d // 2 bits in one of their halves, so each half
is covered separately with that threshold. At distance 3 this needs 32 replicas across 2**27 anchors.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from math import comb
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.arrays import array_literal
from orderlake.operators.skew import skew_aware_join
from orderlake.storage.scratch import materialize

_CHECK_BITS = 5
_CODE_LENGTH = (1 << _CHECK_BITS) - 1
_COVERING_RADIUS = 1
_COMPARISONS_PER_BATCH = 1 << 20
_CELL_KEYS = ("anchor", "tile")


def _flip_masks_by_syndrome(radius: int) -> list[list[int]]:
    """Return, per syndrome, the XOR masks that map a word to the anchors within `radius`, home anchor first."""
    flip_masks = [[] for _ in range(1 << _CHECK_BITS)]
    for weight in range(radius + 1):
        for positions in combinations(range(1, _CODE_LENGTH + 1), weight):
            flip_masks[reduce(xor, positions, 0)].append(
                sum(1 << (position - 1) for position in positions)
            )
    return flip_masks


def _syndrome(word: Column) -> Column:
    """Compute the Hamming syndrome: the XOR of the 1-based positions of the word's set bits."""
    parity_masks = [
        sum(1 << bit for bit in range(_CODE_LENGTH) if (bit + 1) >> i & 1)
        for i in range(_CHECK_BITS)
    ]
    return sum(
        F.bit_count(word.bitwiseAND(mask)) % 2 * (1 << i)
        for i, mask in enumerate(parity_masks)
    )


def _split_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Explode each `fingerprint` into one `word` per half, with the top bit identifying the half."""
    mask = (1 << _CODE_LENGTH) - 1
    halves = [
        F.shiftright("fingerprint", 32 * half).bitwiseAND(mask) + (half << _CODE_LENGTH)
        for half in (0, 1)
    ]
    return fingerprints.select("fingerprint", F.explode(F.array(*halves)).alias("word"))


def _replicate_to_anchors(words: DataFrame, radius: int) -> DataFrame:
    """Replicate each row to every `anchor` within `radius` of its `word`, flagging the home anchor with `at_home`."""
    flip_masks = array_literal(_flip_masks_by_syndrome(radius), "array<array<bigint>>")
    word = F.col("word")
    return (
        words.select(
            "*", F.posexplode(flip_masks[_syndrome(word)]).alias("rank", "flip")
        )
        .withColumns(
            {"anchor": word.bitwiseXOR(F.col("flip")), "at_home": F.col("rank") == 0}
        )
        .drop("word", "rank", "flip")
    )


def _find_skewed_anchors(words: DataFrame, radius: int, tile_rows: int) -> DataFrame:
    """Return the skewed anchors with their salt bucket counts: `bands` for all rows, `home_bands` for home rows.

    Only frequent words are replicated for counting. Rare words add at most `tile_rows` rows per anchor in total.
    """
    words_per_anchor = sum(comb(_CODE_LENGTH, weight) for weight in range(radius + 1))
    count = F.col("count")
    frequent_words = (
        words.groupBy("word").count().filter(count * words_per_anchor > tile_rows)
    )
    return (
        _replicate_to_anchors(frequent_words, radius)
        .groupBy("anchor")
        .agg(
            F.ceil(F.sum(F.when(F.col("at_home"), count)) / tile_rows).alias(
                "home_bands"
            ),
            F.ceil(F.sum(count) / tile_rows).alias("bands"),
        )
        .filter(F.col("bands") > 1)
    )


def _assign_cells(
    fingerprints: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Assign fingerprint replicas to (anchor, tile) cells.

    Skewed anchors are salted into tiles, each pairing one band of home rows with one band of all rows.
    """
    words = _split_fingerprints(fingerprints)
    radius = _COVERING_RADIUS + max_distance // 2
    replicas = skew_aware_join(
        _replicate_to_anchors(words, radius),
        materialize(_find_skewed_anchors(words, radius, tile_rows)),
        ["anchor"],
    )
    num_home_bands = F.greatest("home_bands", F.lit(1))
    num_bands = F.col("bands")
    home_band = F.pmod(F.xxhash64("fingerprint", F.lit(0)), num_home_bands)
    band = F.pmod(F.xxhash64("fingerprint", F.lit(1)), num_bands)
    probe_tiles = F.sequence(band, num_home_bands * num_bands - 1, num_bands)
    home_tiles = F.sequence(home_band * num_bands, (home_band + 1) * num_bands - 1)
    tiles = F.when(F.col("at_home"), F.array_union(probe_tiles, home_tiles)).otherwise(
        probe_tiles
    )
    is_home_tile = F.coalesce(
        F.floor(F.col("tile") / num_bands) == home_band, F.lit(True)
    )
    return replicas.select(
        "*", F.explode(F.coalesce(tiles, F.array(F.lit(0)))).alias("tile")
    ).select(
        *_CELL_KEYS, "fingerprint", (F.col("at_home") & is_home_tile).alias("at_home")
    )


def _iter_cell_aligned_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch sorted rows on cell boundaries, yielding a (columns, rows) matrix and each cell's end offset."""
    remainder = np.zeros((4, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [
                remainder,
                [column.to_numpy(zero_copy_only=False) for column in batch.columns],
            ]
        )
        cell_ends = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(axis=0)) + 1
        if len(cell_ends):
            yield rows[:, : cell_ends[-1]], cell_ends
        remainder = rows[:, cell_ends[-1] :] if len(cell_ends) else rows
    yield remainder, np.array([remainder.shape[1]])


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find sets of each (left, right) pair. `roots` maps each element to the smallest in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _find_spanning_edges(
    values: np.ndarray, is_home: np.ndarray, cell_ends: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare each home row with the later rows in its cell, and link every match to its component's root."""
    vertices, vertex_ids = np.unique(values, return_inverse=True)
    roots = np.arange(len(vertices))
    home_rows = np.flatnonzero(is_home)
    candidate_counts = (
        cell_ends[np.searchsorted(cell_ends, home_rows, side="right")] - home_rows - 1
    )
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(candidate_counts) // _COMPARISONS_PER_BATCH))
        + 1
    )
    for batch_rows, counts in zip(
        np.split(home_rows, split_points), np.split(candidate_counts, split_points)
    ):
        left = np.repeat(batch_rows, counts)
        right = (
            left
            + 1
            + np.arange(len(left))
            - np.repeat(np.cumsum(counts) - counts, counts)
        )
        is_match = (
            np.bitwise_count((values[left] ^ values[right]).view(np.uint64))
            <= max_distance
        )
        roots = _union_sets(
            roots, vertex_ids[left[is_match]], vertex_ids[right[is_match]]
        )
    is_non_root = roots != np.arange(len(roots))
    return pa.record_batch(
        {"source": vertices[roots[is_non_root]], "target": vertices[is_non_root]}
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = 8192
) -> DataFrame:
    """Return `source`-`target` edges spanning the connected components of distinct near-duplicate `fingerprint`s.

    Each task emits a spanning forest of its matches rather than all pairs. An anchor with more than
    2 * `tile_rows` fingerprints is always split across tasks, without skipping any comparisons.
    """

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (_, _, values, is_home), cell_ends in _iter_cell_aligned_batches(batches):
            yield _find_spanning_edges(values, is_home, cell_ends, max_distance)

    cells = _assign_cells(fingerprints, max_distance, tile_rows)
    sorted_cells = cells.repartition(*_CELL_KEYS).sortWithinPartitions(
        *_CELL_KEYS, F.desc("at_home"), "fingerprint"
    )
    return sorted_cells.mapInArrow(
        find_partition_edges, "source bigint, target bigint"
    ).distinct()
