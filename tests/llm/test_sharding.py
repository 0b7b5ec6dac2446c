import random
import zlib
from collections import defaultdict

import pytest

from orderlake.llm import queries, sharding
from tests.llm.corpus import (
    documents,
    make_document_rows,
    make_edge_case_rows,
    stored_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, get_executed_plan, collect_rows


def compute_shard_sizes(slot_map, slot_sizes):
    return [
        sum(size for size, shard in zip(slot_sizes, slot_map.shards) if shard == n)
        for n in range(slot_map.shard_count)
    ]


def assert_contiguous_positions(assignments):
    positions_by_shard = defaultdict(list)
    for shard, position in assignments:
        positions_by_shard[shard].append(position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_shards_contain_each_document_once_and_are_balanced_by_size(spark, sample_shop):
    rows = queries.shard_manifest(spark, sample_shop).collect()
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text, *_ in stored_rows(sample_shop)
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert_contiguous_positions((row.shard, row.slot) for row in rows)
    shard_sizes = [
        sum(row.size for row in rows if row.shard == shard) for shard in range(16)
    ]
    assert max(shard_sizes) <= 1.02 * min(shard_sizes)


@pytest.mark.parametrize("shard_count", [15, 17, 24])
def test_resharding_keeps_data_movement_near_minimum(shard_count):
    slot_sizes = [random.Random(slot).randint(0, 1000) for slot in range(4096)]
    old_map = sharding.rebalance(None, slot_sizes, 16)
    new_map = sharding.rebalance(old_map, slot_sizes, shard_count)
    moved_bytes = sum(
        size
        for size, old, new in zip(slot_sizes, old_map.shards, new_map.shards)
        if old != new
    )
    assert moved_bytes <= 1.1 * sum(slot_sizes) * abs(shard_count - 16) / max(
        shard_count, 16
    )
    assert max(compute_shard_sizes(new_map, slot_sizes)) <= 1.02 * min(
        compute_shard_sizes(new_map, slot_sizes)
    )
    assert (new_map.version, sharding.rebalance(new_map, slot_sizes, shard_count)) == (
        2,
        new_map,
    )


def test_skewed_slot_does_not_prevent_balancing_other_shards():
    old_map = sharding.rebalance(None, [1] * 400, 4)
    slot_sizes = [10_000] + [5 if shard == 1 else 1 for shard in old_map.shards[1:]]
    *other_sizes, max_size = sorted(
        compute_shard_sizes(
            sharding.rebalance(old_map, slot_sizes, 4, tolerance=0.001), slot_sizes
        )
    )
    assert max_size == 10_000 and other_sizes[-1] - other_sizes[0] <= 5


def test_persists_slot_map_versions_and_distributes_duplicate_texts(spark, tmp_path):
    docs = documents(spark, make_document_rows(["the same text"] * 600))
    map_dir = str(tmp_path)
    initial, rerun, resharded = (
        {
            row.doc_id: row
            for row in sharding.assign_shards(docs, map_dir, count).collect()
        }
        for count in (4, 4, 5)
    )
    assert initial == rerun
    assert {
        (initial[doc_id].map_version, resharded[doc_id].map_version)
        for doc_id in initial
    } == {(1, 2)}
    assert all(
        initial[doc_id].virtual_slot == resharded[doc_id].virtual_slot
        for doc_id in initial
    )
    assert (
        115
        <= sum(initial[doc_id].shard != resharded[doc_id].shard for doc_id in initial)
        <= 130
    )
    (tmp_path / "v00000003").mkdir()
    assert [
        sharding.load_slot_map(spark, map_dir, version).shard_count
        for version in (1, None)
    ] == [4, 5]


def test_handles_edge_case_rows(odd_docs, tmp_path):
    written_df = sharding.write_shards(
        odd_docs, str(tmp_path / "shards"), str(tmp_path / "maps"), 3
    )
    assert_same_rows(
        written_df.select("doc_id", "text", "key"),
        [(*row[:2], "clash") for row in make_edge_case_rows()],
    )
    assert_contiguous_positions(collect_rows(written_df.select("shard", "position")))


def test_handles_empty_input(no_docs, tmp_path):
    assert sharding.write_shards(
        no_docs, str(tmp_path / "shards"), str(tmp_path / "maps"), 3
    ).isEmpty()


def test_splitting_large_slot_across_tasks_preserves_assignments(
    spark, tmp_path, monkeypatch
):
    rows = [
        (7 if n % 3 == 0 else n, f"text {n}", "en", "web", None) for n in range(900)
    ]
    docs = with_conflicting_columns(documents(spark, rows + rows[:5]))
    results = {}
    for task_count in (1, 40):
        monkeypatch.setattr(
            sharding, "shuffle_slices", lambda _, task_count=task_count: task_count
        )
        assigned_df = sharding.assign_shards(
            docs, str(tmp_path / "maps"), shard_count=2, slots=64
        )
        assert ("Join" in get_executed_plan(assigned_df), assigned_df.columns) == (
            task_count > 1,
            docs.columns,
        )
        results[task_count] = sorted(
            assigned_df.select("shard", "position", "doc_id", "text", "row").collect()
        )
    assert results[40] == results[1] and len(results[1]) == 905
    for shard in range(2):
        positions = [row.position for row in results[40] if row.shard == shard]
        assert positions == list(range(len(positions)))


def test_slot_with_single_doc_id_splits_evenly(spark):
    df = spark.range(4000).selectExpr(
        "7 AS doc_id", "string(id) AS text", "0 AS virtual_slot", "0L AS position"
    )
    split_sizes = [
        size
        for _, size in sharding._split_large_slots(df, [8])
        .groupBy("position")
        .count()
        .collect()
    ]
    assert len(split_sizes) == 8 and max(split_sizes) < 600
