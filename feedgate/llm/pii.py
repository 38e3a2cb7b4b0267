"""Detect PII without labeled data, using weak supervision (based on Dawid and Skene 1979, Ratner et al. 2016).

Labelers vote on every base and candidate span in the corpus. Expectation-maximisation over the vote pattern counts
estimates each labeler's reliability, which converts a span's votes into a soft label. A span classifier is then fitted
to those labels. It also uses the span's shape and preceding words, so it generalises beyond the labelers' word lists.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from feedgate.llm.frames import store
from feedgate.llm.logistic import Examples, sigmoid
from feedgate.llm.pii_candidates import KINDS, LABELERS, Mention, find_spans
from feedgate.sources.workspace import scratch_folder

_NUM_FEATURES = 2**16
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "is_base": pa.bool_(),
        "score": pa.float64(),
    }
)
_VOTES_SCHEMA = pa.schema(
    {
        "votes": pa.list_(pa.int8()),
        "is_base": pa.bool_(),
        "features": pa.list_(pa.int32()),
    }
)
# Prior labeler reliability, and the weight of that prior as a pseudo-count of votes.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.8, 20
# Log odds that a candidate is PII when all labelers abstain.
_PRIOR_LOG_ODDS = -1.5
_MAX_PASSES = 200


@dataclass(frozen=True)
class PiiModel:
    """Trained PII model: estimated ``reliabilities`` by labeler name and the span classifier's ``coefficients``."""

    reliabilities: dict[str, float]
    coefficients: np.ndarray

    def spans(self, text: Column, min_score: float = 0.5) -> Column:
        """Return all PII spans (``kind``, ``start``, ``end``, ``is_base``, ``score``), sorted by kind and start.

        Offsets are zero-based, end-exclusive and in code points. Base spans are always included with a score of 1.
        Candidates must reach ``min_score`` and not overlap another returned span. Null or empty text yields no spans.
        """

        @arrow_udf(from_arrow_type(pa.list_(_SPAN_TYPE)))
        def detect_pii(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self._spans(text.as_py() or "", min_score) for text in texts],
                pa.list_(_SPAN_TYPE),
            )

        return detect_pii(make_valid_utf8(text))

    def _spans(self, text: str, min_score: float) -> list[tuple]:
        base_spans, candidates = find_spans(text)
        detections = [(*span, True, 1.0) for span in base_spans]
        last_end = 0
        for span in sorted(candidates, key=lambda span: (span.start, -span.end)):
            mention = Mention.at(text, span)
            score = float(
                sigmoid(
                    self.coefficients[
                        _extract_features(mention, _apply_labelers(mention))
                    ].sum()
                )
            )
            if score >= min_score and span.start >= last_end:
                detections.append((*span, False, score))
                last_end = span.end
        return sorted(detections, key=lambda span: (KINDS.index(span[0]), span[1]))


def train(documents: DataFrame, max_examples: int = 50_000) -> PiiModel:
    """Train a PII model on the ``text`` column. Null texts are ignored, and duplicate rows each contribute votes.

    Reliabilities are estimated from all votes in the corpus. The classifier is fitted on at most ``max_examples``
    distinct spans, sampled by hash. It is initialised with the label model's weights and keeps them if no spans exist.
    """
    texts_df = documents.select(make_valid_utf8("text").alias("text"))
    with scratch_folder(documents.sparkSession) as scratch:
        votes_df = store(
            texts_df.mapInArrow(_label_batches, from_arrow_schema(_VOTES_SCHEMA)),
            scratch,
        )
        # Safe to collect: at most two rows for each of the 3 ** len(LABELERS) vote patterns.
        patterns = (
            votes_df.groupBy("votes", "is_base")
            .count()
            .orderBy("votes", "is_base")
            .toArrow()
        )
        sample = (
            votes_df.distinct()
            .orderBy(xxhash64("features", "is_base"))
            .limit(max_examples)
            .toArrow()
        )
    reliabilities = estimate_reliabilities(
        *_unpack_votes(patterns), patterns["count"].to_numpy()
    )

    initial_weights = np.zeros(_NUM_FEATURES)
    initial_weights[: 1 + 2 * len(LABELERS)] = [
        _PRIOR_LOG_ODDS,
        *np.outer(_log_odds(reliabilities), [1, -1]).ravel(),
    ]
    targets = {
        "target": _chances(*_unpack_votes(sample), reliabilities),
        "weight": np.ones(len(sample)),
    }
    coefficients = Examples.of(
        pa.table({"features": sample["features"], **targets})
    ).fit(initial_weights, l2=1.0)
    return PiiModel(
        dict(zip(LABELERS, reliabilities.tolist(), strict=True)), coefficients
    )


def estimate_reliabilities(
    votes: np.ndarray, is_known_pii: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, from the patterns in ``votes`` and their ``counts``.

    Rows flagged by ``is_known_pii`` are treated as known positives. Estimates are clipped to a minimum of 0.5.
    """
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(_MAX_PASSES):
        probs = _chances(votes, is_known_pii, reliabilities)[:, None]
        n_correct = (
            counts @ ((votes > 0) * probs + (votes < 0) * (1 - probs))
            + _PRIOR_VOTES * _PRIOR_RELIABILITY
        )
        previous = reliabilities
        reliabilities = (n_correct / (counts @ (votes != 0) + _PRIOR_VOTES)).clip(
            min=0.5
        )
        if np.allclose(previous, reliabilities, rtol=0, atol=1e-9):
            break
    return reliabilities


def redacted(text: Column, spans: Column) -> Column:
    """Replace each span with a ``[kind]`` placeholder, merging overlapping spans. Null text stays null."""

    @arrow_udf("string")
    def redact(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_text, texts.to_pylist(), span_lists.to_pylist()), pa.string()
        )

    return redact(make_valid_utf8(text), spans)


def _redact_text(text: str | None, spans: list[dict]) -> str | None:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind']}]"]
        cursor = max(cursor, span["end"])
    return text and "".join(parts) + text[cursor:]


def _label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in (text.as_py() or "" for text in batch["text"]):
            for is_base, spans in zip((True, False), find_spans(text), strict=True):
                for mention in (Mention.at(text, span) for span in spans):
                    votes = _apply_labelers(mention)
                    rows.append(
                        {
                            "votes": votes,
                            "is_base": is_base,
                            "features": _extract_features(mention, votes),
                        }
                    )
        yield pa.RecordBatch.from_pylist(rows, _VOTES_SCHEMA)


def _apply_labelers(mention: Mention) -> list[int]:
    return [labeler(mention) for labeler in LABELERS.values()]


def _extract_features(mention: Mention, votes: list[int]) -> list[int]:
    """Return feature indices for the intercept, each non-zero vote, and the hashed kind, shape and preceding words."""
    shape = re.sub(r"\d+", "9", re.sub(r"[^\W\d]+", "a", mention.text))
    names = ["", f"shape {shape}", *[f"after {word}" for word in mention.before[-2:]]]
    reserved = 1 + 2 * len(LABELERS)
    hashed = [
        reserved
        + zlib.crc32(f"{mention.kind} {name}".encode()) % (_NUM_FEATURES - reserved)
        for name in names
    ]
    return [
        0,
        *[1 + 2 * index + (vote < 0) for index, vote in enumerate(votes) if vote],
        *hashed,
    ]


def _unpack_votes(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return (
        pc.list_flatten(table["votes"]).to_numpy().reshape(-1, len(LABELERS)),
        table["is_base"].to_numpy(),
    )


def _log_odds(probs: np.ndarray) -> np.ndarray:
    return np.log(probs / (1 - probs))


def _chances(
    votes: np.ndarray, is_known_pii: np.ndarray, reliabilities: np.ndarray
) -> np.ndarray:
    return np.where(
        is_known_pii, 1.0, sigmoid(_PRIOR_LOG_ODDS + votes @ _log_odds(reliabilities))
    )
