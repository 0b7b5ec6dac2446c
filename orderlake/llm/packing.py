"""Pack documents into training sequences using bounded-space best fit (Csirik and Johnson, SODA 1991).

Each partition is packed in one streaming pass with a fixed number of open windows (bins). Windows still
open at the end are marked as leftovers. Only leftovers are shuffled, to be merged across partitions.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import accumulate, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderlake.llm.tokens import ID_BYTES, pack_token_ids, make_text_encoder
from orderlake.storage.scratch import materialize

SEQUENCE_TOKENS = 2048

_PIECES = pa.schema(
    [
        *[(name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens")],
        ("ids", pa.binary()),
        *[(name, pa.int64()) for name in ("sequence_id", "offset", "sequence_tokens")],
        ("leftover", pa.bool_()),
    ]
)
_WINDOWS_PER_BATCH = 512
_PARTITIONS_PER_MERGE = 2

# A sequence id encodes the partition or merge group id, one bit to distinguish the two, and a counter.
_COUNTER_BITS = 32


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def pack_best_fit(
    pieces: Iterable[Piece], capacity: int, open_windows: int
) -> Iterator[tuple[list[Piece], bool]]:
    """Yield windows of at most `capacity` tokens, each with a flag set if it was still open at end of input.

    Each piece goes into the open window with the tightest fit, with ties going to the oldest. If none
    fits, a new window is opened. At the `open_windows` limit, the fullest window is emitted first.
    """
    windows, get_free_space = [], itemgetter(0)
    for piece in pieces:
        index = bisect_left(windows, piece.length, key=get_free_space)
        free_space, window_pieces = (
            windows.pop(index) if index < len(windows) else (capacity, [])
        )
        window_pieces.append(piece)
        if free_space == piece.length:
            yield window_pieces, False
            continue
        if len(windows) >= open_windows:
            yield windows.pop(0)[1], False
        insort(windows, (free_space - piece.length, window_pieces), key=get_free_space)
    for _, window_pieces in windows:
        yield window_pieces, True


def _split_document(doc_id: int | None, ids: bytes, capacity: int) -> Iterator[Piece]:
    num_tokens = len(ids) // ID_BYTES
    for start in range(0, num_tokens, capacity):
        stop = min(start + capacity, num_tokens)
        yield Piece(
            doc_id,
            start,
            stop - start,
            num_tokens,
            ids[start * ID_BYTES : stop * ID_BYTES],
        )


def _to_record_batches(
    windows: Iterator[tuple[list[Piece], bool]], id_prefix: int
) -> Iterator[pa.RecordBatch]:
    numbered_windows = enumerate(windows, id_prefix << _COUNTER_BITS)
    while batch := list(islice(numbered_windows, _WINDOWS_PER_BATCH)):
        rows = []
        for sequence_id, (pieces, is_leftover) in batch:
            *offsets, num_tokens = accumulate(
                (piece.length for piece in pieces), initial=0
            )
            rows += [
                (*piece, sequence_id, offset, num_tokens, is_leftover)
                for piece, offset in zip(pieces, offsets)
            ]
        yield pa.record_batch(list(map(list, zip(*rows))), schema=_PIECES)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 1,
    open_windows: int = 128,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most `capacity` tokens, one row per piece.

    Each document is encoded as its token ids followed by `end_id`; a null or empty text yields only
    `end_id`. Documents are split only if they exceed `capacity`. Duplicate rows and rows with a null or
    duplicate id are all packed. Returns `doc_id`, the piece's `start`, `length` and `ids`, `doc_tokens`,
    `sequence_id`, the `offset` within the sequence and `sequence_tokens`. Packing depends on the input
    partitioning, so it is materialized once to keep it stable if an executor is lost.
    """
    encode = make_text_encoder(docs.sparkSession, tokenizer_path)
    end_token = pack_token_ids([end_id])
    schema = from_arrow_schema(_PIECES)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (
            piece
            for batch in batches
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"]))
            for piece in _split_document(doc_id, ids + end_token, capacity)
        )
        return _to_record_batches(
            pack_best_fit(pieces, capacity, open_windows),
            2 * TaskContext.get().partitionId(),
        )

    def merge_leftovers(key: tuple[pa.Scalar, ...], leftovers: pa.Table) -> pa.Table:
        """Repack leftovers using best-fit decreasing. Group size is bounded, so all windows can stay open."""
        order = [
            ("length", "descending"),
            ("sequence_id", "ascending"),
            ("offset", "ascending"),
        ]
        pieces = [
            Piece(**row)
            for row in leftovers.sort_by(order).select(Piece._fields).to_pylist()
        ]
        return pa.Table.from_batches(
            _to_record_batches(
                pack_best_fit(pieces, capacity, len(pieces)), 2 * key[0].as_py() + 1
            )
        )

    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    packed = materialize(texts.mapInArrow(pack_partition, schema))
    merge_group = F.floor(
        F.shiftright("sequence_id", _COUNTER_BITS + 1) / _PARTITIONS_PER_MERGE
    )
    merged = (
        packed.where("leftover")
        .groupBy(merge_group)
        .applyInArrow(merge_leftovers, schema)
    )
    return packed.where(~F.col("leftover")).unionByName(merged).drop("leftover")


def padded_length(num_tokens: Column, capacity: int = SEQUENCE_TOKENS) -> Column:
    """Return the padded sequence length: `num_tokens` if it is a power of two, otherwise `capacity`."""
    return F.when(F.bit_count(num_tokens) == 1, num_tokens).otherwise(capacity)


def build_padded_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id` with its padded `ids` and the `doc_ids` and `offsets` of its pieces."""
    content = F.col("content")
    num_tokens = F.col("sequence_tokens")
    num_pad_tokens = (padded_length(num_tokens, capacity) - num_tokens).cast("int")
    padding = F.unhex(F.repeat(F.lit(pack_token_ids([pad_id]).hex()), num_pad_tokens))
    ids = F.aggregate(
        content["ids"], F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        pieces.groupBy("sequence_id", "sequence_tokens")
        .agg(
            F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
                "content"
            )
        )
        .select(
            "sequence_id",
            num_tokens,
            content["doc_id"].alias("doc_ids"),
            content["offset"].alias("offsets"),
            F.concat(ids, padding).alias("ids"),
        )
    )
