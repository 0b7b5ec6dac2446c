import math
import random
from collections import Counter, defaultdict

import pytest

from orderlake.llm import mixing, queries
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, stored_rows
from tests.support.compare import assert_same_rows


def count_tokens(text):
    return len((text or "").encode().split())


def compute_source_targets(rows):
    sizes = Counter()
    for _, text, _, source, _ in rows:
        sizes[source] += count_tokens(text)
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[index % 3] for index, name in enumerate(names)}
    targets = {}
    while True:
        rate = (1.5 * sizes.total() - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            name for name in weights if weights[name] * rate > 2 * sizes[name]
        ]
        if not capped_sources:
            return sizes, targets | {
                name: weight * rate for name, weight in weights.items()
            }
        for name in capped_sources:
            targets[name] = 2.0 * sizes[name]
            del weights[name]


def assert_meets_targets(actual, input_rows):
    sizes, targets = compute_source_targets(input_rows)
    expected = [
        (n, count_tokens(text), sizes[source], targets[source])
        for n, text, _, source, _ in input_rows
    ]
    assert_same_rows(
        [(row.doc_id, row.size, row.source_size, row.target) for row in actual],
        expected,
    )
    assert all(0 <= row.taken <= 2 * row.size for row in actual)
    for source, target in targets.items():
        sampled_words = sum(row.taken for row in actual if row.source == source)
        assert sampled_words == pytest.approx(target, abs=32, rel=0.002)


def test_mix_meets_source_targets(spark, tiny_shop):
    assert_meets_targets(
        queries.source_mix(spark, tiny_shop).collect(), stored_rows(tiny_shop)
    )


def test_quotas_match_sequential_sainte_lague_allocation(spark, large_data_plans):
    rng = random.Random(8)
    targets = {
        f"s{n:02d}": rng.choice([0.0, 7.0, 40.0, 40.0, rng.uniform(1, 300)])
        for n in range(25)
    } | {None: 2500.0}
    total_blocks = math.ceil(sum(targets.values()) / 10)
    allocated = Counter()
    expected = []
    for shard in range(7):
        previous = allocated.copy()
        while allocated.total() < (shard + 1) * total_blocks // 7:
            allocated[
                max(targets, key=lambda name: targets[name] / (2 * allocated[name] + 1))
            ] += 1
        expected += [
            (name, shard, previous[name], allocated[name] - previous[name])
            for name in targets
            if targets[name]
        ]
    targets_df = spark.createDataFrame(
        list(targets.items()), "source string, target double"
    )
    assert_same_rows(
        mixing.allocate_quotas(targets_df, block_words=10, shards=7), expected
    )


def test_shards_match_quotas_and_are_deterministic_per_seed(spark, configured):
    rng = random.Random(9)
    rows = [
        (n, generate_text(rng, rng.randint(1, 90)), "en", rng.choice("aaab-"), None)
        for n in range(150)
    ]
    docs = documents(spark, rows)
    weights = mixing.named_weights({"a": 1, "b": 1})
    mix = mixing.plan_mix(
        docs, weights, mixing.MixConfig(0.6, 2.5, block_words=50, shards=4)
    )
    spans = mix.spans.collect()
    sampled_words = Counter()
    word_positions = defaultdict(list)
    for span in spans:
        sampled_words[span.source, span.shard] += span.words
        word_positions[span.doc_id, span.epoch] += range(
            span.first_word, span.first_word + span.words
        )
        assert span.first_word + span.words <= count_tokens(rows[span.doc_id][1])
    assert sampled_words == {
        (row.source, row.shard): 50 * row.blocks for row in mix.quotas.collect()
    }
    assert all(
        len(positions) == len(set(positions)) for positions in word_positions.values()
    )
    assert {source for source, _ in sampled_words} == {"a", "b"}

    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(
            mixing.plan_mix(
                docs.repartition(5), weights, mixing.MixConfig(0.6, 2.5, 50, 4)
            ).spans,
            spans,
        )
    reseeded = mixing.plan_mix(docs, weights, mixing.MixConfig(0.6, 2.5, 50, 4, seed=1))
    assert {span.doc_id for span in reseeded.spans.collect()} != {
        span.doc_id for span in spans
    }


def test_heavily_duplicated_row_does_not_skew_partitions(
    spark, configured, large_data_plans
):
    rows = [(None, "the same words", "en", "web", 1)] * 600 + [
        (n, f"a text {n}", "en", "web", 1) for n in range(600)
    ]
    docs = documents(spark, rows)
    mix = mixing.plan_mix(
        docs, mixing.named_weights({"web": 1}), mixing.MixConfig(block_words=3)
    )
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        mixed = (
            mixing.apply_mix(docs, mix)
            .selectExpr(*docs.columns, "spark_partition_id() AS task")
            .collect()
        )
    assert_same_rows([row[:-1] for row in mixed], rows)
    assert max(Counter(row.task for row in mixed if row.doc_id is None).values()) < 350


def test_handles_edge_case_rows(odd_docs, large_data_plans):
    mix = mixing.plan_mix(
        odd_docs, mixing.round_robin_weights([3, 1, 2]), queries.MIX_CONFIG
    )
    sampled_counts = mixing.count_sampled_words(mix).collect()
    assert_meets_targets(sampled_counts, make_edge_case_rows())
    mixed = mixing.apply_mix(odd_docs, mix).collect()
    expected = [
        (r.doc_id, r.size)
        for r in sampled_counts
        if r.size
        for _ in range((r.taken + (r.size - 1) // 2) // r.size)
    ]
    assert Counter((row.doc_id, count_tokens(row.text)) for row in mixed) == Counter(
        expected
    )
    assert all(row.key == "clash" and row.epoch in (0, 1) for row in mixed)


@pytest.mark.parametrize("rows", [[], [(1, None, None, "web", None)]])
def test_handles_corpus_without_words(spark, rows):
    mix = mixing.plan_mix(
        documents(spark, rows), mixing.named_weights({}, default=1), mixing.MixConfig()
    )
    assert_same_rows(
        mixing.count_sampled_words(mix).select("target", "taken"),
        [(0.0, 0)] * len(rows),
    )
