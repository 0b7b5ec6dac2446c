import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from orderlake.llm import anchors, queries, simhash
from tests.llm.corpus import (
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    stored_rows,
)
from tests.support.compare import assert_same_rows, collect_rows


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return components


def group_near_duplicates(fingerprints, max_distance=3):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    return find_connected_components(fingerprints, edges)


def cluster_by_brute_force(rows):
    fingerprints = [(row[0], fingerprint(row[1])) for row in rows]
    groups = group_near_duplicates({value for _, value in fingerprints})
    return [
        (
            doc_id,
            value,
            min(
                (
                    other_id
                    for other_id, other in fingerprints
                    if other in groups[value] and other_id is not None
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]


def test_groups_match_brute_force(spark, tiny_shop):
    expected = [
        (doc_id, f"{value:016x}", min_id)
        for doc_id, value, min_id in cluster_by_brute_force(stored_rows(tiny_shop))
    ]
    assert_same_rows(queries.near_duplicates(spark, tiny_shop), expected)


def test_groups_near_duplicates_transitively(spark, large_data_plans):
    rng = random.Random(5)
    words, texts = generate_text(rng, 700).split(), []
    for step in range(40):
        words[rng.randrange(len(words))] = f"edit{step}"
        texts += [" ".join(words)] * rng.choice([1, 3])
    rows = make_document_rows(texts[::-1] + [generate_text(rng, 100) for _ in range(5)])
    expected = cluster_by_brute_force(rows)
    assert any(
        (a[1] ^ b[1]).bit_count() > 3 and a[2] == b[2]
        for a, b in combinations(expected, 2)
    )
    groups_df = simhash.find_near_duplicate_groups(documents(spark, rows))
    assert_same_rows(
        groups_df,
        [
            (doc_id, to_signed_int64(value), min_id)
            for doc_id, value, min_id in expected
        ],
    )


@pytest.mark.parametrize(
    ("max_distance", "tile_rows"), [(3, 8192), (3, 16), (1, 8192), (5, 8192)]
)
def test_anchor_edges_yield_same_components_as_brute_force(
    spark, configured, max_distance, tile_rows
):
    rng = random.Random(max_distance)

    def flip_random_bits(value, count, bits=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(bits, count))

    fingerprints = {0, 2**64 - 1, 1 << 31 | 1 << 63}
    for _ in range(400):
        base = rng.getrandbits(64)
        fingerprints |= {
            base,
            flip_random_bits(base, max_distance + rng.choice([0, 0, 1])),
        }
    cluster_center = rng.getrandbits(64)
    fingerprints = {
        to_signed_int64(value)
        for value in fingerprints
        | {
            flip_random_bits(cluster_center, rng.randint(0, 6), range(24))
            for _ in range(300)
        }
    }
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "700"}):
        edges = collect_rows(
            anchors.find_near_duplicate_edges(df, max_distance, tile_rows)
        )
    assert find_connected_components(fingerprints, edges) == group_near_duplicates(
        fingerprints, max_distance
    )


def test_skewed_anchor_is_split_and_edge_count_is_bounded(spark):
    skewed_df = spark.range(1024).toDF("fingerprint")
    cell_counts_df = (
        anchors._assign_cells(skewed_df, 3, 64).groupBy("anchor", "tile").count()
    )
    assert max(row["count"] for row in cell_counts_df.collect()) < 200
    assert anchors.find_near_duplicate_edges(skewed_df, 3).count() < 8 * 1024


@pytest.mark.parametrize(("per_word", "is_split"), [(2, False), (3, True), (20, True)])
def test_tile_size_is_bounded_when_many_bit_patterns_share_an_anchor(
    spark, per_word, is_split
):
    rng = random.Random(per_word)
    words = [
        sum(1 << bit for bit in bits)
        for weight in range(3)
        for bits in combinations(range(31), weight)
    ]
    skewed_rows = [
        (rng.getrandbits(31) << 32 | word,) for word in words for _ in range(per_word)
    ]
    cells_df = anchors._assign_cells(
        spark.createDataFrame(skewed_rows, "fingerprint long"), 3, 1000
    ).filter("anchor = 0")
    tile_sizes = [row["count"] for row in cells_df.groupBy("tile").count().collect()]
    assert (
        sum(tile_sizes) >= len(skewed_rows)
        and max(tile_sizes) <= 2000
        and (len(tile_sizes) > 1) == is_split
    )


def test_handles_edge_case_rows(odd_docs):
    expected = cluster_by_brute_force(make_edge_case_rows())
    groups_df = simhash.find_near_duplicate_groups(odd_docs)
    assert_same_rows(
        groups_df,
        [
            (doc_id, to_signed_int64(value), min_id)
            for doc_id, value, min_id in expected
        ],
    )
    deduplicated_df = simhash.drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(min_id,) for min_id in {row[1]: row[2] for row in expected}.values()],
    )


def test_handles_empty_input(no_docs):
    assert simhash.find_near_duplicate_groups(no_docs).isEmpty()
