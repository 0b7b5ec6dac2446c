"""Tests for the corpus pipeline. The credential used here is fake."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from orderlake.storage.scratch import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    make_edge_case_rows,
    generate_text,
    stored_rows,
    with_conflicting_columns,
)


def test_each_stage_transforms_edge_case_rows(spark):
    rng = random.Random(19)
    clean_rows = [
        (100 + n, generate_text(rng, 80, lang), lang, f"s{n % 4}", 80)
        for n, lang in enumerate(["en", "de"] * 20)
    ]
    secret_row = (200, generate_text(rng, 60) + " password=Zk81mQx7Lp", "en", "s0", 0)
    docs = documents(
        spark,
        [
            *make_edge_case_rows(),
            *clean_rows,
            (300, clean_rows[0][1].upper(), "en", "s1", 0),
            secret_row,
        ],
    )
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == DOCUMENTS_SCHEMA.names
        docs = materialize(stage(spark, with_conflicting_columns(docs), ""))
        results.append(docs.collect())
    identified, deduplicated, redacted, mixed = (
        Counter(map(tuple, rows)) for rows in results[:-1]
    )

    assert not {1, 2, 3, 4} & {row[0] for row in identified}
    assert sorted(row[0] for row in (identified - deduplicated).elements()) == [7, 300]
    redacted_text = secret_row[1].replace("Zk81mQx7Lp", "[REDACTED]")
    assert (list(deduplicated - redacted), list(redacted - deduplicated)) == (
        [secret_row],
        [(200, redacted_text, "en", "s0", len(redacted_text))],
    )
    assert set(clean_rows) <= set(redacted)
    assert set(mixed) <= set(redacted) and max(mixed.values()) == 2
    packed = Counter(piece.doc_id for piece in results[-1] if piece.start == 0)
    assert packed == Counter(row[0] for row in mixed.elements())


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_empty_input(spark, no_docs, stage):
    assert stage(spark, no_docs, "").isEmpty()


def test_pipeline_packs_deduplicated_documents_at_most_twice(spark, tiny_shop):
    texts = {row[0]: row[1] for row in stored_rows(tiny_shop)}
    copy_counts = Counter(
        row.doc_id
        for row in corpus_pipeline.run(spark, tiny_shop).filter("start = 0").collect()
    )
    assert (
        len({texts[doc_id] for doc_id in copy_counts})
        == len(copy_counts)
        > len(texts) / 2
    )
    assert set(copy_counts.values()) == {1, 2}
