"""Split Arrow batches of text into words within a task, without allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 * 2**20
_IS_WORD_BYTE = bytes(byte > 127 or chr(byte).isalpha() for byte in range(256))


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts totalling about ``target_bytes``, to bound the memory used by per-word operations."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(np.diff(np.cumsum(lengths) // target_bytes, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and their start offsets plus the end offset. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_offsets(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split UTF-8 ``data`` into a string array at the given start offsets."""
    offsets = np.append(starts, len(data))
    return pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(data)
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded, lowercased words (runs of letters) from a batch of texts.

    Word ``i`` is ``distinct[codes[i]]`` and belongs to text ``rows[i]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Extract words made of Unicode letters and combining marks. A null text yields no words."""
        data, offsets = to_utf8_buffers(
            pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM]", " ")
        )
        is_word_byte = np.frombuffer(data.tobytes().translate(_IS_WORD_BYTE), bool)
        follows_word_byte = np.append(False, is_word_byte)
        follows_word_byte[offsets] = False
        is_word_start = is_word_byte & ~follows_word_byte[:-1]
        encoded = split_at_offsets(
            data[is_word_byte], np.flatnonzero(is_word_start[is_word_byte])
        ).dictionary_encode()
        counts = np.diff(np.searchsorted(np.flatnonzero(is_word_start), offsets))
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.repeat(np.arange(len(texts)), counts),
        )
