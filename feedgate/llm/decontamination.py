"""Detect benchmark contamination in a corpus by winnowing (Schleimer et al. 2003), using only DataFrame operations.

The minimum k-gram hash in each sliding window of words is kept as its fingerprint. Identical windows have the same
minimum hash, so every shared window is found even though fewer than a third of the k-grams are joined. Each match is
then expanded to its surrounding windows, which are verified word for word against the benchmark.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    inline,
    least,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from feedgate.functions.columns import named
from feedgate.llm.frames import (
    document_key,
    join_stored,
    evaluate_once,
    store,
    unique_column_name,
)
from feedgate.sources.folders import TemporaryFolder
from feedgate.sources.workspace import scratch_folder

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


@dataclass(frozen=True)
class Winnowing:
    """A fingerprinting scheme in which any two texts with ``span`` consecutive words in common share a fingerprint."""

    span: int

    @property
    def gram_words(self) -> int:
        """The number of words per k-gram."""
        return max(min(self.span, 3), self.span // 2)

    @property
    def choices(self) -> int:
        """The number of k-grams per span, which is also the maximum number of spans one fingerprint represents."""
        return self.span - self.gram_words + 1

    def fingerprints(self, texts_df: DataFrame, key: str) -> DataFrame:
        """Return each ``fingerprint`` of ``text`` with its ``key`` and the ``start`` of the first span it represents."""
        # Upper-casing is much faster than case-folding only A-Z. It can only add false positives, which verification removes.
        words = col("words")
        grams = col("grams")
        start = col("start")
        tokenized_df = texts_df.select(
            key, evaluate_once(_extract_words(upper("text"))).alias("words")
        ).filter(size(words) >= self.span)
        hashes = transform(
            words,
            lambda _, pos: xxhash64(
                *[get(words, pos + i) for i in range(self.gram_words)]
            ),
        )
        spans_df = tokenized_df.select(key, evaluate_once(hashes).alias("grams"))
        spans_df = spans_df.withColumn(
            "start", explode(sequence(lit(0), size(grams) - self.span))
        )
        previous_hash, *span_hashes = (
            get(grams, start + offset) for offset in range(-1, self.choices)
        )
        min_hash = reduce(least, span_hashes)
        is_new_fingerprint = (
            (start == 0) | (span_hashes[-1] == min_hash) | (previous_hash < min_hash)
        )
        return spans_df.filter(is_new_fingerprint).select(
            key, min_hash.alias("fingerprint"), start
        )


def detect_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, matched word indexes (``hit_words``) and matching ``item_ids``.

    ``benchmark`` has ``item_id`` and ``text`` columns. A window is ``window_words`` consecutive words of an item, or
    the whole item if it is shorter, with A-Z lower-cased. A word matches if it lies within any occurrence of a window.
    Null texts have no words, and items without words have no windows. An item with a null id can match words but is
    omitted from ``item_ids``. Duplicate items count once, while duplicate documents each get a result. Both arrays
    are sorted, and are empty for a clean document.
    """
    n_words = zeroifnull(regexp_count("text", lit(_WORD))).cast("long").alias("n_words")
    word_counts_df = documents.select("doc_id", document_key().alias("key"), n_words)
    joined_df = word_counts_df.join(
        _find_benchmark_matches(documents, benchmark, window_words), "key", "left"
    )
    array_columns = [
        coalesce(name, array()).alias(name) for name in ("hit_words", "item_ids")
    ]
    return joined_df.select("doc_id", "n_words", *array_columns)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return the rows in which ``detect_contamination`` finds no match, preserving all columns."""
    key = unique_column_name(documents, "key")
    contaminated_keys_df = _find_benchmark_matches(
        documents, benchmark, window_words
    ).select(col("key").alias(key))
    clean_df = join_stored(
        documents.withColumn(key, document_key()), contaminated_keys_df, [key], "anti"
    )
    return clean_df.select(*map(named, documents.columns))


def _find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Return ``key``, ``hit_words`` and ``item_ids`` for each contaminated document."""
    texts_df = documents.select(document_key().alias("key"), "text")
    start = col("start")
    length = col("length")
    window_bytes = octet_length("window")
    with scratch_folder(documents.sparkSession) as scratch:
        windows_df = store(_build_benchmark_windows(benchmark, window_words), scratch)
        candidates_df = store(
            _find_candidate_windows(texts_df, windows_df, window_words, scratch),
            scratch,
        )
        candidate_texts_df = join_stored(
            texts_df, candidates_df, ["key"], payload_bytes=32 * size("places")
        )
        spans_with_text = transform(
            "places",
            lambda span: span.withField(
                "window", _window_text(span.start, span.length)
            ),
        )
        candidate_windows_df = candidate_texts_df.withColumn(
            "words", evaluate_once(_extract_words(_ascii_lower("text")))
        ).select("key", inline(spans_with_text))
        distinct_windows_df = store(windows_df.select("window").distinct(), scratch)
        matches_df = store(
            join_stored(
                candidate_windows_df,
                distinct_windows_df,
                ["window"],
                "semi",
                window_bytes,
            ),
            scratch,
        )

        matched_words_df = matches_df.select(
            "key", explode(sequence(start, start + length - 1)).alias("word")
        )
        matched_items_df = join_stored(
            matches_df.select("key", "window").distinct(),
            windows_df,
            ["window"],
            "inner",
            window_bytes,
        )
        combined_df = matched_words_df.unionByName(
            matched_items_df.select("key", "item_id"), allowMissingColumns=True
        )
        hit_words, item_ids = (
            sort_array(collect_set(name)) for name in ("word", "item_id")
        )
        return store(
            combined_df.groupBy("key").agg(
                hit_words.alias("hit_words"), item_ids.alias("item_ids")
            )
        )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    n_words, length = size("words"), col("length")
    items_df = benchmark.select(
        "item_id", evaluate_once(_extract_words(_ascii_lower("text"))).alias("words")
    ).filter(n_words > 0)
    windows = transform(
        sequence(lit(0), n_words - length), lambda start: _window_text(start, length)
    )
    items_df = items_df.withColumn("length", least(n_words, lit(window_words)))
    return items_df.select(
        "item_id", length, explode(windows).alias("window")
    ).distinct()


def _find_candidate_windows(
    texts_df: DataFrame,
    windows_df: DataFrame,
    window_words: int,
    scratch: TemporaryFolder,
) -> DataFrame:
    """Return, per ``key``, the ``places`` (start, length) of windows that share a fingerprint with a benchmark window.

    Fingerprints are joined without item ids, so a phrase that is common on both sides does not cause join fan-out.
    Short items are winnowed with their length rounded down to a power of two; each such span costs one extra pass.
    """
    lengths_by_span: dict[int, list[int]] = {}
    for (length,) in windows_df.select("length").distinct().collect() or [
        (window_words,)
    ]:
        span = length if length == window_words else 2 ** (length.bit_length() - 1)
        lengths_by_span.setdefault(span, []).append(length)

    candidate_dfs = []
    for span, lengths in lengths_by_span.items():
        winnowing, start = Winnowing(span), col("start")
        span_windows_df = windows_df.filter(
            col("length").isin(lengths)
        ).withColumnRenamed("window", "text")
        benchmark_fingerprints_df = store(
            winnowing.fingerprints(span_windows_df, "length")
            .filter(start == 0)
            .drop("start")
            .distinct(),
            scratch,
        )
        matches_df = join_stored(
            winnowing.fingerprints(texts_df, "key"),
            benchmark_fingerprints_df,
            ["fingerprint"],
        )
        candidate_dfs.append(
            matches_df.withColumn(
                "start", explode(sequence(start, start + winnowing.choices - 1))
            )
        )
    candidate_spans = collect_set(struct("start", "length")).alias("places")
    return (
        reduce(DataFrame.unionByName, candidate_dfs).groupBy("key").agg(candidate_spans)
    )


def _ascii_lower(text: str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD), 0)


def _window_text(start: Column, length: Column) -> Column:
    """Join ``length`` elements of ``words`` from ``start`` with spaces; null if the window extends past the end."""
    words = transform(
        sequence(start, start + length - 1), lambda index: get("words", index)
    )
    return when(start + length <= size("words"), array_join(words, " "))
