import random
from hashlib import shake_128

import pytest
from pyspark.sql import functions as F

from orderlake.llm import queries
from orderlake.llm.multiset_hash import (
    compare_texts,
    update_multiset_hash,
    hash_groups,
    estimate_similarity,
    multiset_hash,
    with_multiset_hash,
)
from tests.llm.corpus import (
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    stored_rows,
)
from tests.support.compare import assert_same_rows

A = "First paragraph."
B = "Second paragraph."
C = "Third paragraph."


def fingerprint(text):
    lanes = [0] * 128
    for line in (text or "").encode().split(b"\n"):
        if line.strip():
            lanes = [
                lane + 2 * byte - 255
                for lane, byte in zip(lanes, shake_128(line.rstrip(b"\r")).digest(128))
            ]
    return b"".join((lane % 2**32).to_bytes(4, "little") for lane in lanes)


def hash_paragraphs(*paragraphs):
    return multiset_hash(F.lit("\n".join(paragraphs)))


def test_hash_ignores_order_and_blank_lines_but_counts_duplicates(spark):
    row = (
        spark.range(1)
        .select(
            hash_paragraphs(A, B, C),
            hash_paragraphs(C, "", B + "\r", " ", A),
            hash_paragraphs(A, B, C, A),
        )
        .first()
    )
    assert row[0] == row[1] != row[2]


def test_hash_updates_incrementally_on_insert_and_delete(spark):
    null_text = F.lit(None).cast("string")
    updated_hashes = [
        update_multiset_hash(hash_paragraphs(A, B, B), F.lit(C), F.lit(f"{B}\n{A}")),
        update_multiset_hash(hash_paragraphs(A), null_text, F.lit(A)),
    ]
    assert tuple(spark.range(1).select(*updated_hashes).first()) == (
        fingerprint(f"{B}\n{C}"),
        bytes(512),
    )


def test_similarity_approximates_paragraph_jaccard_index(spark):
    lines = generate_text(random.Random(6), 1200).split("\n")
    pairs = [(lines[:50], lines[shift : shift + 50]) for shift in (0, 10, 25, 50)] + [
        ([], []),
        ([], [A]),
    ]
    actual = (
        spark.range(1)
        .select(
            *[
                estimate_similarity(hash_paragraphs(*left), hash_paragraphs(*right))
                for left, right in pairs
            ]
        )
        .first()
    )
    assert list(actual) == pytest.approx([1, 40 / 60, 25 / 75, 0, 1, 0], abs=0.15)


def test_fingerprints_match_reference_after_reversing_lines(spark, corpus):
    reversed_lines = F.array_join(F.reverse(F.split("text", "\n")), "\n")
    compared = compare_texts(
        queries.read_documents(spark, corpus).withColumn("reversed", reversed_lines),
        "reversed",
    )
    expected = [(row[0], fingerprint(row[1]), 1.0) for row in stored_rows(corpus)]
    assert_same_rows(
        compared.select("doc_id", "reversed_fingerprint", "near_reversed"), expected
    )


def test_handles_edge_case_rows(odd_docs):
    actual = with_multiset_hash(odd_docs).select("doc_id", "fingerprint", "key")
    assert_same_rows(
        actual,
        [(row[0], fingerprint(row[1]), "clash") for row in make_edge_case_rows()],
    )


def test_handles_empty_input(no_docs):
    assert with_multiset_hash(no_docs).isEmpty()


def test_group_hash_matches_hash_of_concatenated_texts(spark, odd_docs, no_docs):
    def concat_texts(rows):
        return "\n".join(row[1] or "" for row in reversed(rows))

    sources = {row[3] for row in make_edge_case_rows()}
    merged = [
        (
            0,
            concat_texts([row for row in make_edge_case_rows() if row[3] == source]),
            None,
            source,
            None,
        )
        for source in sources
    ]
    expected = with_multiset_hash(documents(spark, merged)).select(
        "source", "fingerprint"
    )
    assert dict(hash_groups(odd_docs, "source").collect()) == dict(expected.collect())

    corpus_hash = (
        with_multiset_hash(
            documents(spark, make_document_rows([concat_texts(make_edge_case_rows())]))
        )
        .select("fingerprint")
        .collect()
    )
    assert (
        hash_groups(odd_docs).collect()
        == corpus_hash
        != hash_groups(odd_docs.distinct()).collect()
    )
    assert hash_groups(no_docs).collect() == [(bytes(512),)]
    assert hash_groups(no_docs, "source").isEmpty()
