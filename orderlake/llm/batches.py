"""Chunking of Arrow batches and long texts to limit per-task memory usage."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_WHITESPACE_PATTERN = re.compile(rb"[\x20\x09-\x0D]")


def iter_text_slices(
    texts: pa.Array, target_bytes: int
) -> Iterator[tuple[int, pa.Array]]:
    """Yield (row offset, slice) for consecutive slices of about `target_bytes`. Nulls become empty strings."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(texts):
        byte_offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, byte_offset + target_bytes, side="right")),
        )
        yield start, texts[start:stop].fill_null("")
        start = stop


def iter_word_aligned_chunks(text: bytes, target_bytes: int) -> Iterator[bytes]:
    """Yield all of `text` in chunks of about `target_bytes`, splitting only at whitespace."""
    start = 0
    while start < len(text):
        separator = _WHITESPACE_PATTERN.search(text, start + target_bytes)
        stop = separator.start() if separator else len(text)
        yield text[start:stop]
        start = stop
