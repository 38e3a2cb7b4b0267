"""Encode batches of text as token ids using a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from feedgate.llm.words import split_at_offsets, concat_ranges, to_utf8_buffers

# Pre-tokenization pattern that byte-level vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer defined by its token ``ranks``. The id after the highest rank marks the end of a document."""

    ranks: dict[bytes, int]

    @classmethod
    def from_file(cls, path: str | Path) -> Tokenizer:
        """Load a ``.tiktoken`` file. The file is only needed on the driver."""
        entries = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    @property
    def end_id(self) -> int:
        """The end-of-document token id, which encoding a text never produces."""
        return max(self.ranks.values()) + 1

    @property
    def id_type(self) -> np.dtype:
        """A little-endian unsigned integer dtype wide enough for every token id."""
        return np.dtype("<u2" if self.end_id < 2**16 else "<u4")

    def encoding(self) -> tiktoken.Encoding:
        """Return the vocabulary as a ``tiktoken.Encoding``, which also supports decoding."""
        return tiktoken.Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    def encoder(self) -> Encoder:
        """Return a function that maps texts to a flat array of token ids and a token count per text (0 for null).

        No token extends back across a space adjacent to a visible character. Splitting at those spaces and encoding
        each distinct word once gives the same ids as encoding the whole text, in a fraction of the time.
        """
        encode_text = self.encoding().encode_ordinary
        id_type = self.id_type
        token_lengths = np.zeros(self.end_id, np.int64)
        token_lengths[list(self.ranks.values())] = list(map(len, self.ranks))

        def encode_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            data, offsets = to_utf8_buffers(words)
            # Encode adjacent words in one call when the same rule would split them at the same boundary.
            can_batch = _split_point_mask(data)[offsets] & (
                np.diff(offsets, append=len(data)) > 1
            )
            chunks = (
                data[start:end].tobytes().decode()
                for start, end in pairwise(offsets[~can_batch].tolist())
            )
            ids = np.fromiter(chain.from_iterable(map(encode_text, chunks)), id_type)
            return ids, np.searchsorted(np.cumsum(token_lengths[ids]), offsets, "right")

        def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            data, offsets = to_utf8_buffers(texts)
            is_word_start = _split_point_mask(data)
            is_word_start[offsets] = True
            starts = np.flatnonzero(is_word_start[:-1])
            words = split_at_offsets(data, starts).dictionary_encode()
            (ids, bounds), codes = (
                encode_words(words.dictionary),
                words.indices.to_numpy(),
            )
            token_counts = np.diff(bounds)[codes]
            token_offsets = np.append(0, np.cumsum(token_counts))[
                np.searchsorted(starts, offsets)
            ]
            return ids[concat_ranges(bounds[codes], token_counts)], np.diff(
                token_offsets
            )

        return encode


def _split_point_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over all byte offsets, including the end, marking spaces adjacent to a visible ASCII character."""
    is_visible = (data > 0x20) & (data < 0x7F)
    mask = np.zeros(len(data) + 1, bool)
    mask[1:-2] = (data[1:-1] == 0x20) & (is_visible[:-2] | is_visible[2:])
    return mask
