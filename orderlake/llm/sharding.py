"""Shard records using a fixed set of virtual slots.

A record's key always hashes to the same slot. A small, versioned map assigns slots to shards so that
shards are roughly equal in bytes. When the data or shard count changes, the map is rebalanced
incrementally rather than rebuilt, so most records stay in the same shard.
"""

import heapq
import math
from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.arrays import array_literal
from orderlake.llm.columns import text_or_empty
from orderlake.operators.sizes import broadcast_if_safe, shuffle_slices
from orderlake.storage import files
from orderlake.storage.scratch import materialize

SLOTS = 4096

_COMPLETE_MARKER = "_complete"
_RANK_BITS = 32


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping of virtual slots to shards, where `shards[slot]` is the assigned shard."""

    version: int
    shard_count: int
    shards: list[int]


def load_slot_map(
    spark: SparkSession, folder: str, version: int | None = None
) -> SlotMap | None:
    """Load the given version of the slot map, defaulting to the latest committed one. Return None if not found."""
    version_dirs = (
        reversed(files.list_names(spark, folder))
        if version is None
        else [f"v{version:08d}"]
    )
    for name in version_dirs:
        if files.exists(spark, f"{folder}/{name}/{_COMPLETE_MARKER}"):
            return SlotMap(**files.read_json(spark, f"{folder}/{name}/map.json"))
    return None


def _save_slot_map(spark: SparkSession, folder: str, slot_map: SlotMap) -> None:
    version_path = f"{folder}/v{slot_map.version:08d}"
    files.write_json(spark, f"{version_path}/map.json", asdict(slot_map))
    files.mark(spark, f"{version_path}/{_COMPLETE_MARKER}")


def rebalance(
    current_map: SlotMap | None,
    slot_bytes: Sequence[int],
    shard_count: int,
    tolerance: float = 0.01,
) -> SlotMap:
    """Return a new, rebalanced version of the slot map, or `current_map` itself if nothing changes.

    Unassigned slots go to the least-loaded shard, largest first, with ties broken by fewest slots and
    then lowest shard number. Slots then move from heavier shards to the least-loaded one until all
    loads differ by at most `tolerance` times the mean, or no move reduces the imbalance.
    """
    shards = (
        list(current_map.shards) if current_map else [shard_count] * len(slot_bytes)
    )
    slots_by_shard = [[] for _ in range(shard_count)]
    unassigned = []
    for size, slot in sorted((size, slot) for slot, size in enumerate(slot_bytes)):
        (
            slots_by_shard[shards[slot]] if shards[slot] < shard_count else unassigned
        ).append((size, slot))
    loads = [sum(size for size, _ in slots) for slots in slots_by_shard]

    def assign_slot(shard: int, size: int, slot: int) -> None:
        insort(slots_by_shard[shard], (size, slot))
        loads[shard] += size
        shards[slot] = shard

    def try_move_slot(source: int, target: int) -> bool:
        """Move the slot that best balances the two shards, if any, and return whether one was moved."""
        imbalance = loads[source] - loads[target]
        split_index = bisect_left(slots_by_shard[source], (imbalance / 2,))
        candidates = [
            entry
            for entry in slots_by_shard[source][
                max(split_index - 1, 0) : split_index + 1
            ]
            if 0 < entry[0] < imbalance
        ]
        if imbalance * shard_count <= tolerance * sum(loads) or not candidates:
            return False
        size, slot = min(candidates, key=lambda entry: abs(imbalance - 2 * entry[0]))
        slots_by_shard[source].remove((size, slot))
        loads[source] -= size
        assign_slot(target, size, slot)
        return True

    load_heap = sorted(
        (loads[shard], len(slots_by_shard[shard]), shard)
        for shard in range(shard_count)
    )
    for size, slot in reversed(unassigned):
        assign_slot(shard := load_heap[0][-1], size, slot)
        heapq.heapreplace(load_heap, (loads[shard], len(slots_by_shard[shard]), shard))
    while True:
        target, *sources = sorted(range(shard_count), key=loads.__getitem__)
        if not any(try_move_slot(source, target) for source in reversed(sources)):
            break

    if current_map and (shard_count, shards) == (
        current_map.shard_count,
        current_map.shards,
    ):
        return current_map
    return SlotMap(current_map.version + 1 if current_map else 1, shard_count, shards)


def record_bytes() -> Column:
    """Return a document's size in bytes: its UTF-8 text plus one separator."""
    return F.octet_length(text_or_empty()).cast("bigint") + 1


def virtual_slot(slots: int) -> Column:
    """Hash `doc_id` to a slot so duplicate texts are spread across slots; hash `text` if the id is null."""
    digest = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(
        F.xxhash64("doc_id")
    )
    return F.pmod(digest, F.lit(slots)).cast("int")


def _compute_slot_totals(docs: DataFrame, slots: int) -> tuple[list[int], list[int]]:
    slot_bytes, row_counts = [0] * slots, [0] * slots
    for slot, size, count in (
        docs.groupBy(virtual_slot(slots))
        .agg(F.sum(record_bytes()), F.count("*"))
        .collect()
    ):
        slot_bytes[slot], row_counts[slot] = size, count
    return slot_bytes, row_counts


def _compute_run_starts(
    slot_map: SlotMap,
    slot_bytes: list[int],
    row_counts: list[int],
    target_run_bytes: float,
) -> list[int]:
    """Group each shard's slots into task-sized runs and return the start position of each slot's run."""
    shard_row_counts, run_start, run_size = (
        [0] * slot_map.shard_count for _ in range(3)
    )
    start_positions = []
    for shard, size, count in zip(slot_map.shards, slot_bytes, row_counts):
        if max(run_size[shard], size) >= target_run_bytes:
            run_start[shard], run_size[shard] = shard_row_counts[shard], 0
        start_positions.append(run_start[shard])
        shard_row_counts[shard] += count
        run_size[shard] += size
    return start_positions


def _rank_in_slot(row: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(row["doc_id"], row["text"]), 64 - _RANK_BITS)


def _split_large_slots(assigned: DataFrame, part_counts: list[int]) -> DataFrame:
    """Split each slot into `part_counts[slot]` rank ranges and set each row's `position` to the start of its part."""
    row = F.col("row")
    slot = F.col("row.virtual_slot")
    part_count = array_literal(part_counts, "array<int>")[slot]
    part = F.shiftright(_rank_in_slot(row) * part_count, _RANK_BITS)
    rows_with_parts = assigned.select(F.struct("*").alias("row")).withColumns(
        {"slot": slot, "part": part}
    )
    offset = F.sum("count").over(Window.partitionBy("slot").orderBy("part")) - F.col(
        "count"
    )
    part_offsets = (
        rows_with_parts.filter(part_count > 1)
        .groupBy("slot", "part")
        .count()
        .select("slot", "part", offset.alias("before"))
    )
    return (
        rows_with_parts.join(
            broadcast_if_safe(materialize(part_offsets)), ["slot", "part"], "left"
        )
        .select(
            row.withField(
                "position", row["position"] + F.coalesce("before", F.lit(0))
            ).alias("row")
        )
        .select("row.*")
    )


def assign_shards(
    docs: DataFrame, map_folder: str, shard_count: int, slots: int = SLOTS
) -> DataFrame:
    """Add each row's `virtual_slot`, `shard`, consecutive `position` within the shard, and `map_version`.

    The latest map in `map_folder` is rebalanced for these documents and saved as a new version if it
    changed. `slots` only applies to the first version; use a few hundred per shard. Null and empty
    texts both take one byte, and a text larger than the target shard size is not split. Rows with the
    same id, including duplicates, share a slot but get distinct positions.

    Rows within a slot are ordered by a hash of id and text. A slot too large for one task is split
    into ranges in that order, which costs an extra scan but does not change any positions.
    """
    current_map = load_slot_map(docs.sparkSession, map_folder)
    slots = len(current_map.shards) if current_map else slots
    slot_bytes, row_counts = _compute_slot_totals(docs, slots)
    slot_map = rebalance(current_map, slot_bytes, shard_count)
    if slot_map is not current_map:
        _save_slot_map(docs.sparkSession, map_folder, slot_map)

    target_run_bytes = max(1, sum(slot_bytes) / shuffle_slices(docs))
    slot = F.col("virtual_slot")
    assigned = (
        docs.withColumn("virtual_slot", virtual_slot(slots))
        .withColumn("shard", array_literal(slot_map.shards, "array<int>")[slot])
        .withColumn(
            "position",
            array_literal(
                _compute_run_starts(slot_map, slot_bytes, row_counts, target_run_bytes),
                "array<bigint>",
            )[slot],
        )
    )
    part_counts = [
        min(count, math.ceil(size / target_run_bytes))
        for size, count in zip(slot_bytes, row_counts)
    ]
    if max(part_counts) > 1:
        assigned = _split_large_slots(assigned, part_counts)

    sort_keys = [slot, _rank_in_slot(F.struct("doc_id", "text")), "doc_id", "text"]
    position = (
        F.col("position")
        + F.row_number().over(
            Window.partitionBy("shard", "position").orderBy(*sort_keys)
        )
        - 1
    )
    return assigned.withColumns(
        {"position": position, "map_version": F.lit(slot_map.version)}
    )


def write_shards(
    docs: DataFrame, folder: str, map_folder: str, shard_count: int, slots: int = SLOTS
) -> DataFrame:
    """Write `assign_shards` output to a new `folder` as Parquet partitioned by shard, and read it back."""
    assigned = assign_shards(docs, map_folder, shard_count, slots)
    assigned.write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema(assigned.schema).parquet(folder)
