import random
import zlib
from collections import Counter

import numpy as np
import pytest

from orderlake.llm import language, queries
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    stored_rows,
)
from tests.support.compare import assert_same_rows, get_executed_plan, collect_rows


@pytest.fixture(scope="module")
def training():
    rng = random.Random(2)
    return [
        (n, generate_text(rng, 40, lang), lang, None, None)
        for n, lang in enumerate([*SYLLABLES, "en"] * 5)
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return language.fit_language_model(documents(spark, training))


def compute_hash_buckets(text, bits=17):
    code_points = (
        [0] * 3 + [ord(c.lower()[0]) if c.isalpha() else 0 for c in text] + [0] * 3
    )
    bucket_counts = Counter()
    for end in range(3, len(code_points)):
        digest = 0
        for offset in range(4):
            digest = (digest + code_points[end - offset]) * 0x9E3779B1 % 2**32
            bucket_counts[digest >> (32 - bits)] += 1
    del bucket_counts[0]
    return bucket_counts


def test_scores_match_reference_naive_bayes(spark, training, model):
    counts = {
        lang: sum(
            (compute_hash_buckets(row[1]) for row in training if row[2] == lang),
            Counter(),
        )
        for lang in SYLLABLES
    }
    priors = Counter(row[2] for row in training)

    def predict(text):
        def logit(lang):
            total = counts[lang].total() + 0.1 * (2**17 - 1)
            log_likelihood = sum(
                n * np.log((counts[lang][bucket] + 0.1) / total)
                for bucket, n in compute_hash_buckets(text).items()
            )
            return np.log(priors[lang]) + log_likelihood / 4

        lang = max(counts, key=logit)
        return lang, float(
            1 / sum(np.exp(logit(other) - logit(lang)) for other in counts)
        )

    texts = ["e", "N, i!", "ein the", "q", "Ü 3 ст"]
    scored = language.identify_language(
        documents(spark, make_document_rows(texts)), model
    )
    assert_same_rows(
        scored.select("text", "lang_pred", "score"),
        [(text, *predict(text)) for text in texts],
        1e-4,
    )


def test_windowing_preserves_all_ngrams_of_long_text():
    texts = ["ab", generate_text(random.Random(3), 25_000, "de"), "", "c"]
    bucket_counts = [Counter() for _ in texts]
    for row_slice, starts, window in language._iter_ngram_buckets(
        texts, language._build_alphabet(), 17
    ):
        for counter, buckets in zip(
            bucket_counts[row_slice], np.split(window, starts[1:], axis=1), strict=True
        ):
            counter.update(buckets[buckets > 0].tolist())
    assert bucket_counts == [compute_hash_buckets(text) for text in texts]


def test_filter_scores_full_text_without_shuffle(spark, model):
    rng = random.Random(4)
    docs = documents(
        spark,
        make_document_rows(
            [generate_text(rng, 15_000, "en") + generate_text(rng, 30_000, "de")],
            lang=None,
        ),
    )
    filtered = language.filter_by_language_score(docs, model)
    assert (
        get_executed_plan(filtered).count("ArrowEvalPython"),
        "Exchange" in get_executed_plan(filtered),
    ) == (1, False)
    assert collect_rows(filtered.select("lang")) == [("de",)]


def test_identifies_language_of_held_out_documents(spark, sample_shop):
    labels = {row[0]: row[2] for row in stored_rows(sample_shop)}
    rows = queries.language_predictions(spark, sample_shop).collect()
    assert {r.doc_id: r.held_out for r in rows} == {
        n: zlib.crc32(str(n).encode()) % 3 == 1 for n in labels
    }
    assert np.mean([r.lang_pred == labels[r.doc_id] for r in rows if r.held_out]) > 0.98


def test_handles_edge_case_rows(odd_docs):
    scored = language.identify_language(
        odd_docs, language.fit_language_model(odd_docs)
    ).collect()
    assert len(scored) == len(make_edge_case_rows())
    for row in scored:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0.0)
        assert row.key == "clash"


def test_ties_break_alphabetically_and_fall_below_score_threshold(spark):
    docs = documents(
        spark,
        [
            (n, "same text", lang, None, None)
            for n, lang in enumerate(["fr", "de", "en"])
        ],
    )
    model = language.fit_language_model(docs)
    assert_same_rows(
        language.identify_language(docs, model).select("lang_pred", "score"),
        [("de", 1 / 3)] * 3,
    )
    assert language.filter_by_language_score(docs, model).isEmpty()


def test_empty_model_predicts_undetermined_and_drops_only_texts_without_letters(
    spark, no_docs, model
):
    empty_model = language.fit_language_model(no_docs)
    docs = documents(spark, make_document_rows(["word", "12"]))
    assert (
        collect_rows(
            language.identify_language(docs, empty_model).select("lang_pred", "score")
        )
        == [("und", 0.0)] * 2
    )
    assert collect_rows(
        language.filter_by_language_score(docs, empty_model).select("text")
    ) == [("word",)]
    assert language.identify_language(no_docs, model).isEmpty()


def test_model_matrix_size_is_capped_across_languages(spark, training, monkeypatch):
    monkeypatch.setattr(language, "_MAX_CELL_BITS", 12)
    assert language.fit_language_model(
        documents(spark, training)
    ).log_probabilities.shape == (3, 1024)
