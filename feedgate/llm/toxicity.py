"""Score text toxicity with a classifier trained to avoid bias against identity terms.

The classifier is a logistic regression on binary features for single and repeated occurrences of words and stems.
Weights are non-negative, so adding benign text cannot mask an insult. Abusive text often mentions identity groups, and
a naive classifier learns to flag the terms themselves. To counter this, each labelled sentence with an identity term is
paired with a copy that mentions other groups, and the score difference is penalised (counterfactual logit pairing,
Garg et al. 2019).
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_repeat,
    arrow_udf,
    avg,
    broadcast,
    col,
    concat,
    desc,
    lit,
    make_valid_utf8,
    size,
    sqrt,
    xxhash64,
)

from feedgate.llm.frames import store
from feedgate.llm.logistic import Examples, sigmoid
from feedgate.llm.words import Words, iter_slices
from feedgate.sources.workspace import scratch_folder

# Terms for identity groups. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "chinese",
        "european",
        "indian",
        "latino",
        "mexican",
        "white",
    ),
    (
        "africans",
        "americans",
        "arabs",
        "asians",
        "europeans",
        "immigrants",
        "indians",
        "mexicans",
        "refugees",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "queer",
        "straight",
        "transgender",
    ),
    ("female", "male", "nonbinary"),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
)
_STEM_LENGTHS = (4, 5, 6)
_MAX_TERM_COUNT = 3
_SENTENCE_END = r"[.!?\n]+"
# A candidate feature must exceed this toxicity odds ratio at a lower confidence bound of this many standard errors.
_MIN_ODDS_RATIO, _STANDARD_ERRORS = 2.0, 3.0


@dataclass(frozen=True)
class Features:
    """A feature vocabulary of words and stems, where stems end in ``-``.

    ``numbers[i, n]`` is the feature id for term ``i`` occurring more than ``n`` times, or 0 if there is no such feature.
    """

    terms: pa.Array
    numbers: np.ndarray

    @classmethod
    def of(cls, selected: pa.Table) -> Features:
        """Assign feature ids, starting at 1, to the (``term``, ``times``) rows of ``selected``."""
        terms = (
            selected["term"]
            .combine_chunks()
            .cast(pa.large_string())
            .dictionary_encode()
        )
        feature_ids = np.zeros((len(terms.dictionary), _MAX_TERM_COUNT), np.int32)
        feature_ids[terms.indices.to_numpy(), selected["times"].to_numpy() - 1] = (
            np.arange(len(selected)) + 1
        )
        return cls(terms.dictionary, feature_ids)

    def found_in(self, texts: pa.Array) -> pa.ListArray:
        """Return the ids of the features present in each text."""
        arrays = [pa.array([], pa.list_(pa.int32()))]
        for chunk in iter_slices(texts):
            rows, flat_indices = _find_term_occurrences(
                Words.of(texts[chunk]), self.terms
            )
            feature_ids = self.numbers.ravel()[flat_indices]
            offsets = np.searchsorted(
                rows[feature_ids > 0], np.arange(chunk.stop - chunk.start + 1)
            )
            arrays.append(
                pa.ListArray.from_arrays(
                    offsets.astype(np.int32), feature_ids[feature_ids > 0]
                )
            )
        return pa.concat_arrays(arrays)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier. ``coefficients`` holds the intercept followed by one weight per feature."""

    features: Features
    coefficients: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that the text as a whole is toxic. Null and empty texts get the minimum score."""

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            feature_ids = self.features.found_in(texts)
            weights = self.coefficients[feature_ids.flatten().to_numpy()]
            weight_sums = np.bincount(
                feature_ids.value_parent_indices().to_numpy(), weights, len(texts)
            )
            return pa.array(sigmoid(self.coefficients[0] + weight_sums))

        return toxicity(make_valid_utf8(text))


def train(
    documents: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    pairing: float = 5.0,
    l1_strength: float = 0.03,
    max_examples: int = 50_000,
    max_features: int = 20_000,
) -> ToxicityModel:
    """Fit a toxicity model on the documents listed in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Training uses at most ``max_examples`` labels and ``max_examples`` sentence pairs, sampled by hash, and selects at
    most ``max_features`` features. ``pairing`` is the weight of a counterfactual pair relative to a labelled example.
    ``l1_strength`` scales a per-feature L1 penalty, which is higher for features that are weaker predictors on their own.

    Null ids and labels are ignored, a document with conflicting labels counts as toxic, and duplicate texts count
    once. If there are no toxic examples, every score is below 0.5.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    sample = doc_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    texts = documents.select("doc_id", make_valid_utf8("text").alias("text"))
    labelled = texts.join(broadcast(sample), "doc_id").select("text", "toxic")
    with scratch_folder(documents.sparkSession) as scratch:
        examples = store(labelled.distinct(), scratch)
        selected = _select_features(examples, max_features)
        vocabulary = Features.of(selected)
        toxic_rates = selected["share"].to_numpy()
        features_udf = arrow_udf(lambda texts: vocabulary.found_in(texts), "array<int>")
        intercept = array(lit(0))
        empty_array = array().cast("array<int>")
        training_dfs = [
            # Add an empty, non-toxic example so that the intercept is defined for any set of labels.
            documents.sparkSession.range(1).select(
                *_example_columns(intercept, empty_array, lit(0), 1.0)
            ),
            examples.select(
                *_example_columns(
                    concat(intercept, features_udf("text")),
                    empty_array,
                    col("toxic"),
                    1.0,
                )
            ),
        ]
        if identity_terms and pairing:
            pairs = counterfactual_pairs(examples, identity_terms, max_examples)
            original = features_udf("sentence")
            swapped = features_udf("counterfactual")
            # With target 0.5, the log loss of a logit difference d is log(cosh(d / 2)) plus a constant: a smooth L1 loss.
            original_only = array_except(original, swapped)
            swapped_only = array_except(swapped, original)
            training_dfs.append(
                pairs.select(
                    *_example_columns(original_only, swapped_only, lit(0.5), pairing)
                )
            )
        table = pa.concat_tables(
            [_merged(df).toArrow() for df in training_dfs], promote_options="permissive"
        )
    penalties = l1_strength * ((1 - toxic_rates) / toxic_rates) ** 2
    return ToxicityModel(
        vocabulary, Examples.of(table).fit(np.zeros(len(toxic_rates) + 1), l1=penalties)
    )


def counterfactual_pairs(
    examples: DataFrame, identity_terms: Sequence[Sequence[str]], limit: int
) -> DataFrame:
    """Return up to ``limit`` lowercased sentences with identity terms, each with a ``counterfactual`` that swaps them."""
    substitutes = {
        term: [other for other in group if other != term]
        for group in identity_terms
        for term in group
    }
    term_pattern = rf"\b(?:{'|'.join(map(re.escape, substitutes))})\b"

    def swap_terms(sentence: str) -> str:
        seed = zlib.crc32(sentence.encode())
        return re.sub(
            term_pattern,
            lambda m: substitutes[m[0]][seed % len(substitutes[m[0]])],
            sentence,
        )

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].filter(
                pc.match_substring_regex(batch["text"], term_pattern, ignore_case=True)
            )
            sentences = pc.split_pattern_regex(
                pc.utf8_lower(texts), _SENTENCE_END
            ).flatten()
            sentences = sentences.filter(
                pc.match_substring_regex(sentences, term_pattern)
            )
            swapped = pa.array(map(swap_terms, sentences.to_pylist()), pa.string())
            yield pa.record_batch([sentences, swapped], ["sentence", "counterfactual"])

    pairs = examples.select("text").mapInArrow(
        generate_pairs, "sentence string, counterfactual string"
    )
    return pairs.orderBy(xxhash64("sentence")).limit(limit)


def _example_columns(
    positive_ids: Column, negative_ids: Column, target: Column, weight: float
) -> list[Column]:
    signs = concat(
        array_repeat(lit(1), size(positive_ids)),
        array_repeat(lit(-1), size(negative_ids)),
    )
    return [
        concat(positive_ids, negative_ids).alias("features"),
        signs.cast("array<tinyint>").alias("values"),
        target.cast("double").alias("target"),
        lit(float(weight)).alias("weight"),
    ]


def _merged(examples: DataFrame) -> DataFrame:
    """Merge identical examples by summing their weights, and sort them so that training is deterministic."""
    key_columns = ["features", "values", "target"]
    return (
        examples.groupBy(key_columns)
        .agg(F.sum("weight").alias("weight"))
        .orderBy(key_columns)
    )


def _select_features(examples: DataFrame, limit: int) -> pa.Table:
    """Select the top (``term``, ``times``) features by ``share``, the Wilson lower bound on their toxicity rate."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch["text"]):
                words = Words.of(batch["text"][chunk])
                terms = _words_and_stems(words.distinct).drop_null().unique()
                rows, flat_indices = _find_term_occurrences(words, terms)
                n = np.bincount(flat_indices)
                n_toxic = np.bincount(
                    flat_indices, batch["toxic"][chunk].to_numpy()[rows]
                ).astype(int)
                observed = np.flatnonzero(n)
                term_indices, repeats = np.divmod(observed, _MAX_TERM_COUNT)
                columns = [
                    terms.take(term_indices).cast(pa.string()),
                    repeats + 1,
                    n[observed],
                    n_toxic[observed],
                ]
                yield pa.record_batch(columns, ["term", "times", "n", "toxic"])

    base_rate = examples.agg(avg("toxic")).first()[0] or 0.0
    counts = examples.mapInArrow(
        count_terms, "term string, times long, n long, toxic long"
    ).groupBy("term", "times")
    n = F.sum("n")
    n_toxic = F.sum("toxic")
    z = _STANDARD_ERRORS
    lower_bound = (
        n_toxic + z**2 / 2 - z * sqrt(n_toxic * (n - n_toxic) / n + z**2 / 4)
    ) / (n + z**2)
    min_rate = (
        _MIN_ODDS_RATIO * base_rate / (_MIN_ODDS_RATIO * base_rate + 1 - base_rate)
    )
    candidates = counts.agg(lower_bound.alias("share")).filter(
        col("share") > max(min_rate, 1e-9)
    )
    return candidates.orderBy(desc("share"), "term", "times").limit(limit).toArrow()


def _words_and_stems(words: pa.Array) -> pa.Array:
    """Return the words followed by their stems of each length, with null where a word is too short."""
    lengths = pc.utf8_length(words)
    stems = [
        pc.if_else(
            pc.greater_equal(lengths, length),
            pc.utf8_replace_slice(words, length, 2**31 - 1, "-"),
            None,
        )
        for length in _STEM_LENGTHS
    ]
    return pa.concat_arrays([words, *stems])


def _find_term_occurrences(
    words: Words, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and flat ``Features.numbers`` index of each term occurrence, sorted by text.

    Only the first ``_MAX_TERM_COUNT`` occurrences of a term in each text are included.
    """
    term_indices = (
        pc.index_in(_words_and_stems(words.distinct), terms).fill_null(-1).to_numpy()
    )
    terms_by_word = term_indices.reshape(len(_STEM_LENGTHS) + 1, -1).T
    has_match = (terms_by_word >= 0).any(axis=1)[words.codes]
    matches = terms_by_word[words.codes[has_match]]
    pairs = np.sort((words.rows[has_match, None] << 32 | matches)[matches >= 0])
    repeats = np.arange(len(pairs)) - np.searchsorted(pairs, pairs)
    pairs = pairs[repeats < _MAX_TERM_COUNT]
    repeats = repeats[repeats < _MAX_TERM_COUNT]
    return pairs >> 32, (pairs & 0xFFFFFFFF) * _MAX_TERM_COUNT + repeats
