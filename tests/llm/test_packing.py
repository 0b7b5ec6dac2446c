import random
import zlib
from collections import defaultdict

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from orderlake.llm import packing, queries, tokens
from tests.llm.corpus import (
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    stored_rows,
)
from tests.support.compare import assert_same_rows

WORD_LEVEL, BYTE_LEVEL = (
    tokens.resolve_tokenizer_path(name)
    for name in (queries.TOKENIZER, "byte_bpe_50k.json")
)


def chunk_documents(rows, capacity=2048):
    tokenizer = Tokenizer.from_file(WORD_LEVEL)
    for doc_id, text, *_ in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(token_ids), capacity):
            chunk = token_ids[start : start + capacity]
            yield doc_id, start, len(chunk), tokens.pack_token_ids(chunk), len(
                token_ids
            )


def get_sequence_lengths(pieces):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


def test_best_fit_selects_tightest_window_and_emits_fullest():
    pieces = [
        packing.Piece(0, 0, length, length, b"") for length in (6, 8, 1, 10, 5, 4, 7, 2)
    ]
    windows = [
        ([piece.length for piece in window], is_open)
        for window, is_open in packing.pack_best_fit(pieces, 10, 2)
    ]
    assert windows == [
        ([10], False),
        ([8, 1], False),
        ([6, 4], False),
        ([7, 2], True),
        ([5], True),
    ]


@pytest.mark.parametrize("page_bytes", [500, 1 << 20])
@pytest.mark.parametrize("path", [WORD_LEVEL, BYTE_LEVEL], ids=["words", "bytes"])
def test_token_ids_match_reference_tokenizer(spark, monkeypatch, path, page_bytes):
    monkeypatch.setattr(tokens, "_PAGE_BYTES", page_bytes)
    monkeypatch.setattr(tokens, "_SLICE_BYTES", 3000)
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 9000)
    rng = random.Random(10)
    alphabet = "aAΣς's't 1.\n\t\x0b\x1c\x85\u00a0\u0301\u3000İ中\U0001f33f\x00<|>"
    texts = [row[1] for row in make_edge_case_rows()] + [
        "".join(rng.choices(alphabet, k=30)) for _ in range(500)
    ]
    expected = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert list(tokens.make_text_encoder(spark, path)(pa.array(texts))) == [
        tokens.pack_token_ids(encoding.ids) for encoding in expected
    ]


def test_full_cache_retains_oldest_and_newest_pages(monkeypatch):
    batches = [
        pa.record_batch({"word": [f"w{n}"], "ids": [tokens.pack_token_ids([n])]})
        for n in range(10)
    ]
    monkeypatch.setattr(tokens, "_PAGE_BYTES", batches[0].nbytes + 1)
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 6 * batches[0].nbytes)
    pages = []
    for batch in batches:
        tokens._add_to_cache(pages, batch)
    assert [page["word"].to_pylist() for page in pages] == [
        ["w0", "w1"],
        ["w2", "w3"],
        ["w8", "w9"],
    ]


def test_packs_every_token_once_with_little_padding(spark, sample_shop):
    actual = queries.packed_pieces(spark, sample_shop).collect()
    expected = [
        (*piece[:3], zlib.crc32(piece[3]), piece[4])
        for piece in chunk_documents(stored_rows(sample_shop))
    ]
    assert_same_rows([piece[:5] for piece in actual], expected)
    lengths = get_sequence_lengths(actual)
    assert max(lengths) <= 2048 and sum(lengths) > 0.98 * 2048 * len(lengths)


def test_merges_partial_sequences_across_partitions(spark):
    docs = documents(spark, make_document_rows(["a b c"] * 8)).repartition(2)
    assert get_sequence_lengths(
        packing.pack_documents(docs, WORD_LEVEL, capacity=32).collect()
    ) == [32]


@pytest.mark.parametrize(("words", "padded"), [(3, 4), (4, 16), (15, 16)])
def test_pads_sequences_unless_length_is_power_of_two(spark, words, padded):
    rows = make_document_rows(["a " * words])
    [sequence] = packing.build_padded_sequences(
        packing.pack_documents(documents(spark, rows), WORD_LEVEL, 16), 16
    ).collect()
    assert (sequence.ids, sequence.offsets) == (
        next(chunk_documents(rows))[3].ljust(4 * padded, b"\0"),
        [0],
    )


def test_handles_edge_case_rows_with_few_open_windows(spark, odd_docs):
    extra_rows = make_document_rows(
        [generate_text(random.Random(n), n % 60) for n in range(200)]
    )
    docs = odd_docs.unionByName(documents(spark, extra_rows), allowMissingColumns=True)
    actual = packing.pack_documents(
        docs, WORD_LEVEL, capacity=256, open_windows=3
    ).collect()
    expected = list(chunk_documents(make_edge_case_rows() + extra_rows, 256))
    assert_same_rows(
        [(p.doc_id, p.start, p.length, p.ids, p.doc_tokens) for p in actual], expected
    )
    assert max(get_sequence_lengths(actual)) == 256


def test_handles_empty_input(no_docs):
    assert packing.build_padded_sequences(
        packing.pack_documents(no_docs, WORD_LEVEL)
    ).isEmpty()
