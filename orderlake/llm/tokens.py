"""Tokenize text into token ids, packed as little-endian unsigned 32-bit integers."""

import os
import struct
from collections.abc import Callable, Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from orderlake.llm.batches import iter_text_slices, iter_word_aligned_chunks

ID_BYTES = 4

Encoder = Callable[[pa.Array], Iterator[bytes]]

_SLICE_BYTES = 2 << 20
_REMEMBERED_BYTES = 48 << 20
_PAGE_BYTES = 1 << 20
_CACHE_PAGE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})
_WORDS_PER_CALL = 256
_SEPARATOR = "\n"
_WHITESPACE_PROBE = " It's  a\tprobe,\r\nof 12 Wörter:\x0bx.y \x0c(end) "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _encode(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Return each word's token ids. Words are batched with a separator token to amortise per-call overhead."""
    texts = words.to_numpy(zero_copy_only=False)
    flat_ids = []
    for start in range(0, len(texts), _WORDS_PER_CALL):
        flat_ids += _encode(
            tokenizer,
            _SEPARATOR.join(texts[start : start + _WORDS_PER_CALL]) + _SEPARATOR,
        )
    ids = np.array(flat_ids, "<u4")
    word_ends = np.flatnonzero(ids == tokenizer.token_to_id(_SEPARATOR))
    offsets = (
        np.append(0, word_ends - np.arange(len(word_ends))).astype(np.int32) * ID_BYTES
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.delete(ids, word_ends))]
    return pa.Array.from_buffers(pa.binary(), len(words), buffers)


def _add_to_cache(pages: list[pa.RecordBatch], entries: pa.RecordBatch) -> None:
    """Add words and their token ids to a worker's cache, which is paged to avoid copying it in full."""
    pages.append(
        pa.concat_batches([pages.pop(), entries])
        if pages and pages[-1].nbytes < _PAGE_BYTES
        else entries
    )
    # Evict the second-newest page: frequent words are seen early, so they are in the oldest pages.
    while sum(page.nbytes for page in pages) > _REMEMBERED_BYTES:
        del pages[max(len(pages) - 2, 0)]


def _encode_words_cached(state: SimpleNamespace, words: pa.Array) -> pa.Array:
    """Look up the token ids of distinct words in the worker's cache, tokenizing and caching any misses."""
    cache = pa.Table.from_batches(state.pages, _CACHE_PAGE_SCHEMA)
    word_indices = pc.index_in(cache["word"], words)
    hit_indices = word_indices.drop_null().to_numpy()
    take_indices = np.full(len(words), -1)
    take_indices[hit_indices] = np.arange(len(hit_indices))
    uncached_words = words.filter(take_indices < 0)
    take_indices[take_indices < 0] = np.arange(len(hit_indices), len(words))
    new_ids = _encode_words(state.tokenizer, uncached_words)
    _add_to_cache(
        state.pages,
        pa.record_batch([uncached_words, new_ids], schema=_CACHE_PAGE_SCHEMA),
    )
    return pa.concat_arrays(
        [*cache["ids"].filter(word_indices.is_valid()).chunks, new_ids]
    ).take(take_indices)


def _encode_by_words(state: SimpleNamespace, texts: pa.Array) -> list[bytes]:
    """Encode each distinct word once, then concatenate the words' token ids for each text."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    words = word_lists.flatten().dictionary_encode()
    ids_by_text = pa.ListArray.from_arrays(
        word_lists.offsets,
        _encode_words_cached(state, words.dictionary).take(words.indices),
    )
    return pc.binary_join(ids_by_text, b"").to_pylist()


def _ignores_whitespace(tokenizer: Tokenizer) -> bool:
    return _encode(tokenizer, _WHITESPACE_PROBE) == [
        token_id
        for word in _WHITESPACE_PROBE.split()
        for token_id in _encode(tokenizer, word)
    ]


def make_text_encoder(spark: SparkSession, tokenizer_path: str) -> Encoder:
    """Build an executor-side function that yields each text's token ids, without truncation or special tokens.

    A null text has no ids. The tokenizer is loaded on the driver and broadcast. If it ignores whitespace,
    as word-level tokenizers do, each worker keeps a bounded per-word cache, which is many times faster.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if use_word_cache := _ignores_whitespace(tokenizer):
        tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
    # A worker reuses its copy of a broadcast value, so the word cache persists across tasks.
    broadcast_state = spark.sparkContext.broadcast(
        SimpleNamespace(tokenizer=tokenizer, pages=[])
    )

    def encode(column: pa.Array) -> Iterator[bytes]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for _, texts in iter_text_slices(column, _SLICE_BYTES):
            if not use_word_cache:
                yield from (
                    pack_token_ids(_encode(broadcast_state.value.tokenizer, text))
                    for text in texts.to_pylist()
                )
            elif len(texts) > 1:
                yield from _encode_by_words(broadcast_state.value, texts)
            else:
                chunks = iter_word_aligned_chunks(
                    texts[0].as_py().encode(), _SLICE_BYTES
                )
                yield b"".join(
                    _encode_by_words(
                        broadcast_state.value, pa.array([chunk], pa.string())
                    )[0]
                    for chunk in chunks
                )
            # Release the slice's buffers: Arrow would keep them pooled, and the worker outlives the job.
            pa.default_memory_pool().release_unused()

    return encode
