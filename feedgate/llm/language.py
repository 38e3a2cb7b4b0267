"""Word-based language identification with character n-gram backoff (based on Jauhiainen et al. 2016).

A word seen in any language is scored by its log frequency in each language. An out-of-vocabulary word is scored by the
mean log frequency of its longest n-grams seen in any language. The language with the highest total word score is
the prediction for a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    greatest,
    lit,
    log,
    make_valid_utf8,
)

from feedgate.llm.frames import join_stored, store
from feedgate.llm.words import Words, concat_ranges, iter_slices, to_utf8_buffers
from feedgate.sources.workspace import scratch_folder

UNDETERMINED = "und"
# Features are character n-grams (order 1 and above) or whole words (order 0).
_WHOLE_WORD = 0
# Smoothing: a feature unseen in a language is assigned the lowest observable frequency divided by this factor.
_UNSEEN_PENALTY = 10
# Lower bound on the total feature count used for smoothing, since a small corpus overestimates unseen frequencies.
_MIN_TOTAL_COUNT = 200_000
_COUNTS_SCHEMA = "lang string, order int, key long, n long"


@dataclass(frozen=True)
class Frequencies:
    """Sorted feature hashes (``keys``), each with a language and a gain: its log frequency relative to an unseen feature."""

    keys: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    def mean_gains(
        self, keys: np.ndarray, word_indexes: np.ndarray, shape: tuple[int, int]
    ) -> np.ndarray:
        """Return the mean gain of each word's known feature ``keys`` per language, or zero if none are known."""
        keys, inverse = np.unique(keys, return_inverse=True)
        starts, ends = (
            np.searchsorted(self.keys, keys, side)[inverse]
            for side in ("left", "right")
        )
        entry_indexes = concat_ranges(starts, ends - starts)
        flat_indexes = (
            np.repeat(word_indexes, ends - starts) * shape[1]
            + self.languages[entry_indexes]
        )
        total_gains = np.bincount(
            flat_indexes, self.gains[entry_indexes], shape[0] * shape[1]
        ).reshape(shape)
        return (
            total_gains
            / np.bincount(word_indexes[ends > starts], minlength=shape[0]).clip(min=1)[
                :, None
            ]
        )


@dataclass(frozen=True)
class LanguageModel:
    """The trained ``languages``, most common first, and one frequency table per feature order, in backoff sequence."""

    languages: list[str]
    tables: dict[int, Frequencies]

    def predict(self, text: Column) -> Column:
        """Return a struct with the predicted ``lang`` of the whole text and a confidence ``score`` from 0 to 1.

        The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
        Ties go to the language with more training words.
        """

        @arrow_udf("lang string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            best_indexes = np.full(len(texts), len(self.languages))
            scores = np.zeros(len(texts))
            for chunk in iter_slices(texts) if self.languages else ():
                probabilities = self._chances(texts[chunk])
                has_letter = np.asarray(
                    pc.match_substring_regex(texts[chunk], r"\pL").fill_null(False)
                )
                best_indexes[chunk] = np.where(
                    has_letter, probabilities.argmax(axis=1), len(self.languages)
                )
                scores[chunk] = probabilities.max(axis=1) * has_letter
            labels = pa.array([*self.languages, UNDETERMINED]).take(best_indexes)
            return pa.StructArray.from_arrays(
                [labels, pa.array(scores)], ["lang", "score"]
            )

        return predict_language(make_valid_utf8(text))

    def _chances(self, texts: pa.Array) -> np.ndarray:
        words = Words.of(texts)
        gains = self._word_gains(words.distinct)
        total_gains = np.stack(
            [
                np.bincount(words.rows, column[words.codes], len(texts))
                for column in gains.T
            ],
            axis=1,
        )
        # Words in a text are far from independent, so scale the logits to grow with the square root of the word count.
        logits = (
            total_gains
            / np.sqrt(np.bincount(words.rows, minlength=len(texts)).clip(min=1))[
                :, None
            ]
        )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def _word_gains(self, words: pa.Array) -> np.ndarray:
        gains = np.zeros((len(words), len(self.languages)))
        unscored_indexes = np.arange(len(words))
        for order, table in self.tables.items():
            order_gains = table.mean_gains(
                *_extract_features(words.take(unscored_indexes), order),
                (len(unscored_indexes), len(self.languages)),
            )
            gains[unscored_indexes] = order_gains
            unscored_indexes = unscored_indexes[~order_gains.any(axis=1)]
        return gains


def train(documents: DataFrame, max_order: int = 5) -> LanguageModel:
    """Train a model by counting the words and n-grams of up to ``max_order`` characters in ``text`` for each ``lang``.

    Rare features are not pruned. The model takes 16 bytes per (language, feature) pair and must fit in memory on both
    the driver and the executors. Rows with a null text or language are ignored, and duplicate rows are counted
    each time they occur.
    """
    orders = [_WHOLE_WORD, *range(max_order, 0, -1)]

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, word_counts in _split_by_language(batches):
            for order in orders:
                keys, word_indexes = _extract_features(word_counts["word"], order)
                keys, inverse = np.unique(keys, return_inverse=True)
                counts = np.bincount(
                    inverse, word_counts["n"].to_numpy()[word_indexes]
                ).astype(np.int64)
                columns = [
                    pa.repeat(lang, len(keys)),
                    np.full(len(keys), order, np.int32),
                    keys,
                    counts,
                ]
                yield pa.record_batch(columns, ["lang", "order", "key", "n"])

    total_count = F.sum("n").alias("n")
    labelled_df = (
        documents.select("lang", "text")
        .dropna()
        .withColumn("text", make_valid_utf8("text"))
    )
    word_counts_df = (
        labelled_df.mapInArrow(_count_words, "lang string, word string, n long")
        .groupBy("lang", "word")
        .agg(total_count)
    )
    with scratch_folder(documents.sparkSession) as scratch:
        counts_df = store(
            word_counts_df.mapInArrow(count_features, _COUNTS_SCHEMA)
            .groupBy("lang", "order", "key")
            .agg(total_count),
            scratch,
        )
        totals_df = store(
            counts_df.groupBy("lang", "order").agg(F.sum("n").alias("total")), scratch
        )
        ranked_languages_df = totals_df.filter(col("order") == _WHOLE_WORD).orderBy(
            desc("total"), "lang"
        )
        languages = [row.lang for row in ranked_languages_df.collect()]
        max_totals_df = totals_df.groupBy("order").agg(
            greatest(F.max("total"), lit(_MIN_TOTAL_COUNT)).alias("largest")
        )
        counts_df = join_stored(
            counts_df,
            store(totals_df.join(max_totals_df, "order"), scratch),
            ["lang", "order"],
        )
        scaled_count = col("n") / col("total") * col("largest")
        gain = log(scaled_count * _UNSEEN_PENALTY).cast("float").alias("gain")
        entries = (
            counts_df.select("order", "key", "lang", gain).toArrow().sort_by("key")
        )
    return LanguageModel(
        languages,
        {order: _build_frequencies(entries, order, languages) for order in orders},
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose language confidence score is at least ``min_score``, preserving all columns."""
    if not 0 < min_score <= 1:
        raise ValueError("min_score must be above 0 and at most 1.")
    return documents.filter(model.predict(col("text"))["score"] >= min_score)


def _build_frequencies(
    entries: pa.Table, order: int, languages: list[str]
) -> Frequencies:
    entries = entries.filter(pc.equal(entries["order"], order))
    language_indexes = pc.index_in(entries["lang"], pa.array(languages, pa.string()))
    return Frequencies(
        entries["key"].to_numpy(),
        language_indexes.to_numpy(),
        entries["gain"].to_numpy(),
    )


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for batch in batches:
        for lang in batch["lang"].unique():
            yield lang, batch.filter(pc.equal(batch["lang"], lang))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, batch in _split_by_language(batches):
        for chunk in iter_slices(batch["text"]):
            words = Words.of(batch["text"][chunk])
            columns = [
                pa.repeat(lang, len(words.distinct)),
                words.distinct.cast(pa.string()),
                np.bincount(words.codes),
            ]
            yield pa.record_batch(columns, ["lang", "word", "n"])


def _extract_features(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature hashes for one order and each hash's word index. Orders above 1 include word boundaries."""
    lengths = pc.utf8_length(words).to_numpy() + 2
    starts = np.cumsum(lengths) - lengths
    code_points = np.full(lengths.sum(), ord(" "), np.int64)
    utf32_bytes = to_utf8_buffers(words)[0].tobytes().decode().encode("utf-32-le")
    code_points[concat_ranges(starts + 1, lengths - 2)] = np.frombuffer(
        utf32_bytes, "<u4"
    )
    if order == _WHOLE_WORD:
        positions = concat_ranges(np.zeros_like(starts), lengths)
        return np.add.reduceat(
            _mix_hash_bits(positions << 21 | code_points), starts
        ), np.arange(len(words))
    if order == 1:
        starts, lengths = starts + 1, lengths - 2
    ngram_counts = (lengths - order + 1).clip(min=0)
    ngram_starts = concat_ranges(starts, ngram_counts)
    keys = np.zeros(len(ngram_starts), np.int64)
    for offset in range(order):
        keys = keys * 0x100000001B3 + code_points[ngram_starts + offset]
    return keys, np.repeat(np.arange(len(words)), ngram_counts)


def _mix_hash_bits(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = values * 0x2545F4914F6CDD1D
        values ^= values >> 32 & 0xFFFFFFFF
    return values
