"""Remove duplicate passages from a corpus using Aho-Corasick automata, keeping the first occurrence of each.

1. Each sliding window of words has an *anchor*: the minimum hash of its word n-grams. Identical windows have the same
   anchor and adjacent windows usually share one, so counting anchors finds every duplicate candidate at a fraction of
   the cost of counting windows.
2. The spans around repeated anchors are compared to confirm duplicate passages and locate their first occurrences.
3. Documents are hash-partitioned into shards of a few megabytes. Each shard builds an automaton from the passages whose
   anchors it contains and scans its documents with it. A document is therefore matched against one shard's passages
   rather than the whole corpus's, and even a very frequent passage costs only one pattern per shard.

Texts are normalised to UTF-8 with a single space before and after each word. Offsets are byte offsets into that form.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, pmod, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from feedgate.llm.frames import document_key, join_stored, store
from feedgate.llm.words import iter_slices, to_utf8_buffers
from feedgate.sources.folders import TemporaryFolder
from feedgate.sources.workspace import scratch_folder

_TO_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D
_FIRST_OCCURRENCE_FIELDS = [
    ("id", pa.int64()),
    ("digest", pa.int64()),
    ("offset", pa.int64()),
]
_PASSAGES_SCHEMA = pa.schema(
    [("group", pa.int64()), ("passage", pa.binary()), *_FIRST_OCCURRENCE_FIELDS]
)
_SPANS_SCHEMA = _PASSAGES_SCHEMA.append(pa.field("n", pa.int64())).append(
    pa.field("shard", pa.int64())
)
_RESULTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "text": pa.binary(),
    }
)


def drop_duplicate_passages(
    documents: DataFrame,
    window_words: int = 20,
    shard_bytes: int = 2 * 2**20,
    automaton_bytes: int = 3 * 2**20,
    hot_anchor_rows: int = 500,
) -> DataFrame:
    """Remove duplicate passages, returning ``doc_id``, ``n_words``, ``n_removed`` and ``text`` for each input row.

    Text is split on ASCII whitespace, and the retained words are joined by single spaces. A word is removed if it falls
    in a window of ``window_words`` words that also occurs earlier, either in a document with a smaller id (nulls last)
    or in the same document. Windows are compared on the input, before any removal. Null text is treated as empty. Rows
    with the same id and text count as one document, and each receives that document's result.

    The remaining parameters only affect performance. An automaton holds about ``automaton_bytes`` of passages, and a
    shard with more builds several in sequence. If an anchor occurs more than ``hot_anchor_rows`` times, its windows are
    compared individually rather than as one group.
    """
    texts = documents.select(
        col("doc_id").cast("long"),
        document_key().alias("key"),
        coalesce("text", lit("")).cast("binary").alias("text"),
    )
    num_shards = max(
        1,
        math.ceil(
            (texts.agg(F.sum(length("text") + 64)).first()[0] or 0) / shard_bytes
        ),
    )
    texts = texts.select(
        "doc_id", "key.*", "text", pmod(xxhash64("key"), lit(num_shards)).alias("shard")
    )
    with scratch_folder(documents.sparkSession) as scratch:
        anchors = _find_repeated_anchors(texts, window_words, hot_anchor_rows, scratch)
        spans = store(
            _apply_per_shard(
                texts,
                anchors,
                partial(_extract_candidate_spans, window_words),
                _SPANS_SCHEMA,
            ),
            scratch,
        )
        passages = store(_confirm_duplicate_passages(spans, window_words), scratch)
        group_shards = spans.select("group", "shard").distinct()
        patterns = store(
            join_stored(
                group_shards, passages, ["group"], payload_bytes=length("passage")
            ).drop("group")
        )
    deduplicated = _apply_per_shard(
        texts, patterns, partial(_deduplicate_shard, automaton_bytes), _RESULTS_SCHEMA
    )
    return deduplicated.withColumn("text", col("text").cast("string"))


def _apply_per_shard(
    texts: DataFrame, other: DataFrame, func: partial, schema: pa.Schema
) -> DataFrame:
    """Cogroup ``texts`` and ``other`` by shard and return the rows that ``func`` yields for each shard."""
    cogrouped = texts.groupBy("shard").cogroup(other.groupBy("shard"))
    return cogrouped.applyInArrow(
        lambda left, right: _table(func(left, right), schema), from_arrow_schema(schema)
    )


def _table(rows: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    columns = list(zip(*rows, strict=True))
    return pa.table(columns, schema=schema) if columns else schema.empty_table()


def _rows(table: pa.Table | pa.RecordBatch, *names: str) -> Iterator[tuple]:
    return zip(
        *[table[name].to_numpy(zero_copy_only=False).tolist() for name in names],
        strict=True,
    )


def _normalise_spacing(text: bytes) -> bytes:
    """Normalise whitespace to a single space before and after each word."""
    normalised = b" " + text.translate(_TO_SPACES) + b" "
    while b"  " in normalised:
        normalised = normalised.replace(b"  ", b" ")
    return normalised


@dataclass(frozen=True)
class _Anchors:
    """Anchors for a batch of texts. ``joined`` concatenates the normalised texts, which start at ``offsets``.

    Anchor ``i`` has hash ``values[i]`` and belongs to text ``owners[i]``. Its windows start at the byte offsets
    ``spaces[firsts[i]]`` through ``spaces[lasts[i]]``.
    """

    joined: bytes
    offsets: np.ndarray
    spaces: np.ndarray
    values: np.ndarray
    owners: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, window_words: int) -> _Anchors:
        normalised = [_normalise_spacing(text) for text in texts.to_pylist()]
        # Concatenation leaves an empty word at each text boundary, which no window may include.
        joined = b"".join(normalised) + b" " * window_words
        offsets = np.cumsum([0, *map(len, normalised)])
        spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == ord(" "))
        text_indices = np.append(0, np.cumsum(np.diff(spaces) == 1))
        windows = np.flatnonzero(
            text_indices[window_words:] == text_indices[:-window_words]
        )

        ngram_size = math.ceil(window_words * 0.4)
        ngram_hashes = np.correlate(
            _word_hashes(joined, spaces),
            np.full(ngram_size, _HASH_MULTIPLIER).cumprod(),
        )
        # The low 32 bits of each key hold the n-gram's position, so ties on the minimum hash go to the leftmost one.
        keys = ngram_hashes >> 32 << 32 | np.arange(len(ngram_hashes))
        width = 1
        while step := min(width, window_words - ngram_size + 1 - width):
            keys = np.minimum(keys[:-step], keys[step:])
            width = width + step
        argmins = keys[windows] & 0xFFFFFFFF
        is_first = np.diff(argmins, prepend=-1) != 0
        is_last = np.diff(argmins, append=-1) != 0
        firsts = windows[is_first]
        return cls(
            joined,
            offsets,
            spaces,
            ngram_hashes[argmins[is_first]],
            text_indices[firsts],
            firsts,
            windows[is_last],
        )


def _word_hashes(normalised: bytes, spaces: np.ndarray) -> np.ndarray:
    """Hash each word's length and its first and last eight bytes. Collisions only add candidates to compare."""
    uint64_view = np.ndarray(
        len(normalised) + 9, "<u8", bytes(8) + normalised + bytes(8), strides=(1,)
    )
    lengths = np.diff(spaces).view(np.uint64)
    unused_bits = 64 - 8 * lengths.clip(max=8)
    hashes = (
        (uint64_view[spaces[:-1] + 8] << unused_bits >> unused_bits) + lengths
    ) * _HASH_MULTIPLIER
    hashes = (
        hashes ^ hashes >> 32 ^ uint64_view[spaces[1:]] >> unused_bits
    ) * _HASH_MULTIPLIER
    return (hashes ^ hashes >> 32).view(np.int64)


def _find_repeated_anchors(
    texts: DataFrame, window_words: int, hot_anchor_rows: int, scratch: TemporaryFolder
) -> DataFrame:
    """Return each ``anchor`` that occurs more than once, with every ``shard`` containing it and an ``is_hot`` flag."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch["text"]):
                chunk_anchors = _Anchors.of(batch["text"][chunk], window_words)
                yield pa.record_batch(
                    [
                        chunk_anchors.values,
                        batch["shard"][chunk].take(chunk_anchors.owners),
                    ],
                    ["anchor", "shard"],
                )

    with scratch_folder(texts.sparkSession) as temp_dir:
        anchors = store(
            texts.select("shard", "text").mapInArrow(
                extract_anchors, "anchor long, shard long"
            ),
            temp_dir,
        )
        counts = anchors.groupBy("anchor").count().where(col("count") > 1)
        recurring = store(
            counts.select("anchor", (col("count") > hot_anchor_rows).alias("is_hot")),
            temp_dir,
        )
        return store(join_stored(anchors, recurring, ["anchor"]), scratch)


def _extract_candidate_spans(
    window_words: int, texts: pa.Table, recurring: pa.Table
) -> Iterator[tuple]:
    """Return a shard's distinct candidate spans, each with its first occurrence and occurrence count.

    A span covers windows that share a repeated anchor. Spans that may have a window in common get the same ``group``.
    """
    repeated_hashes = np.unique(recurring["anchor"].to_numpy())
    occurrences = defaultdict(list)
    hot_anchors = set(
        recurring.filter(recurring["is_hot"])["anchor"].to_numpy().tolist()
    )
    for chunk in iter_slices(texts["text"]) if len(repeated_hashes) else ():
        anchors, doc_keys = _Anchors.of(texts["text"][chunk], window_words), list(
            _rows(texts[chunk], "id", "digest")
        )
        is_repeated = (
            repeated_hashes.take(
                np.searchsorted(repeated_hashes, anchors.values), mode="clip"
            )
            == anchors.values
        )
        columns = [
            column[is_repeated].tolist()
            for column in (
                anchors.values,
                anchors.owners,
                anchors.firsts,
                anchors.lasts,
            )
        ]
        space_offset = anchors.spaces.item
        offsets = anchors.offsets.tolist()
        for anchor, text_index, first, last in zip(*columns, strict=True):
            for start, end in (
                [(i, i) for i in range(first, last + 1)]
                if anchor in hot_anchors
                else [(first, last)]
            ):
                span = anchors.joined[
                    space_offset(start) : space_offset(end + window_words) + 1
                ]
                group = (
                    xxhash.xxh3_64_intdigest(span) >> 1
                    if anchor in hot_anchors
                    else anchor
                )
                occurrences[group, span].append(
                    (*doc_keys[text_index], space_offset(start) - offsets[text_index])
                )
    shard = texts["shard"][0].as_py()
    return (
        (*span_key, *min(locations), len(locations), shard)
        for span_key, locations in occurrences.items()
    )


def _confirm_duplicate_passages(spans: DataFrame, window_words: int) -> DataFrame:
    """Return duplicate passages with their first occurrences, merging identical spans before partitioning by group."""

    def confirm_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in _rows(batch, *_PASSAGES_SCHEMA.names, "n")
        )
        passages = []
        for _, group in groupby(rows, itemgetter(0)):
            passages += _merge_repeated_windows(list(group), window_words)
            if len(passages) >= 10_000:
                yield from _table(passages, _PASSAGES_SCHEMA).to_batches()
                passages = []
        yield from _table(passages, _PASSAGES_SCHEMA).to_batches()

    first_occurrence = F.min(struct("id", "digest", "offset")).alias("first")
    distinct = spans.groupBy("group", "passage").agg(
        first_occurrence, F.sum("n").alias("n")
    )
    partitioned = (
        distinct.select("group", "passage", "first.*", "n")
        .repartition("group")
        .sortWithinPartitions("group")
    )
    return partitioned.mapInArrow(
        confirm_duplicates, from_arrow_schema(_PASSAGES_SCHEMA)
    )


def _merge_repeated_windows(spans: list[tuple], window_words: int) -> Iterator[tuple]:
    """Merge a group's consecutive repeated windows into one passage when they occur in the same spans.

    A passage therefore occurs wherever any of its windows does, and they all share its first occurrence.
    """
    if len(spans) == 1:
        yield from (span[:-1] for span in spans if span[-1] > 1)
        return
    spans.sort(key=itemgetter(2, 3, 4))
    spans_by_window, bounds = defaultdict(list), {}
    for index, (_, text, *_) in enumerate(spans):
        spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == ord(" ")).tolist()
        for start, last in zip(spaces, spaces[window_words:], strict=False):
            window = text[start:last]
            spans_by_window[window].append(index)
            bounds.setdefault(window, (start, last + 1))
    for span_indices, run in groupby(spans_by_window, spans_by_window.get):
        group, text, doc_id, digest, offset, n = spans[span_indices[0]]
        if len(span_indices) > 1 or n > 1:
            windows = list(run)
            start = bounds[windows[0]][0]
            end = bounds[windows[-1]][1]
            yield group, text[start:end], doc_id, digest, offset + start


def _encode_symbols(normalised: np.ndarray) -> tuple[str, np.ndarray]:
    """Hash the word after each space to one of 64 characters, and return these symbols with the space offsets.

    An automaton over symbols needs one state per word instead of per byte. Symbols collide, so matches must be verified.
    """
    spaces = np.flatnonzero(normalised == ord(" "))
    return (
        np.add.reduceat(normalised, spaces, dtype=np.uint8) % 64 + 64
    ).tobytes().decode(), spaces


def _build_automaton(patterns: pa.Table) -> ahocorasick.Automaton:
    """Build an automaton that maps symbol sequences to their passages, with word counts and first occurrences."""
    data, offsets = to_utf8_buffers(patterns["passage"].combine_chunks())
    symbols, spaces = _encode_symbols(data)
    automaton = ahocorasick.Automaton()
    bounds = pairwise(np.searchsorted(spaces, offsets).tolist())
    for (start, end), row in zip(
        bounds, _rows(patterns, "passage", "id", "digest", "offset"), strict=True
    ):
        pattern = symbols[start : end - 1]
        automaton.add_word(pattern, (*automaton.get(pattern, ()), (len(pattern), *row)))
    automaton.make_automaton()
    return automaton


def _deduplicate_shard(
    automaton_bytes: int, texts: pa.Table, patterns: pa.Table
) -> Iterator[tuple]:
    """Scan a shard's texts with its automata and remove all but the first occurrence of each passage in the corpus."""
    normalised = [_normalise_spacing(text) for text in texts["text"].to_pylist()]
    ranges_by_text = [[] for _ in normalised]
    for chunk in iter_slices(patterns["passage"], automaton_bytes):
        automaton = _build_automaton(patterns[chunk])
        for key, text, duplicate_ranges in zip(
            _rows(texts, "id", "digest"), normalised, ranges_by_text, strict=True
        ):
            symbols, spaces = _encode_symbols(np.frombuffer(text, np.uint8))
            for last_word, passages in automaton.iter(symbols):
                for n_words, passage, first_id, first_digest, first_offset in passages:
                    start = spaces.item(last_word + 1 - n_words)
                    if text.startswith(passage, start) and (
                        start != first_offset or key != (first_id, first_digest)
                    ):
                        duplicate_ranges.append((start, start + len(passage) - 1))
    for doc_id, text, duplicate_ranges in zip(
        texts["doc_id"].to_pylist(), normalised, ranges_by_text, strict=True
    ):
        segments, cursor = [], 0
        for start, end in sorted(duplicate_ranges):
            segments.append(text[cursor:start])
            cursor = max(cursor, end)
        deduplicated = b"".join(segments) + text[cursor:]
        spaces = text.count(b" ")
        yield doc_id, spaces - 1, spaces - deduplicated.count(b" "), deduplicated[1:-1]
