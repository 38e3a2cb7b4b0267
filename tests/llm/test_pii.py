"""All names, addresses, numbers and credentials in these tests are synthetic."""

import hashlib
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from feedgate.llm import jobs, pii
from feedgate.llm.pii_candidates import BASE_KINDS, find_spans
from tests.llm.corpora import make_documents_df, make_edge_case_rows, sample_rows


def reference_base_spans(text):
    def extract_digits(candidate):
        return [int(character) for character in candidate if character in "0123456789"]

    def is_valid_card_number(candidate):
        reversed_digits = extract_digits(candidate)[::-1]
        luhn_sum = sum(reversed_digits[::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in reversed_digits[1::2]
        )
        return 13 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        (r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
        (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda candidate: 9 <= len(extract_digits(candidate)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in zip(BASE_KINDS, rules, strict=True)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def redact_texts(spark, texts, model=None):
    documents_df = make_documents_df(spark, enumerate(texts))
    text_col = col("text")
    spans = (model or pii.train(documents_df)).spans(text_col)
    return [
        row[0] for row in documents_df.select(pii.redacted(text_col, spans)).collect()
    ]


def test_job_base_spans_match_reference(spark, sample_dir):
    texts = dict(sample_rows(spark, sample_dir, "documents", "doc_id", "text"))
    for row in jobs.personal_data(spark, sample_dir).collect():
        text = texts.pop(row.doc_id)
        expected = reference_base_spans(text)
        serialized = [":".join(map(str, span)) for span in expected]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in expected) for kind in BASE_KINDS
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        spans = row.spans.split(",") if row.spans else []
        assert spans[: len(serialized)] == serialized
        assert len(spans) - len(serialized) == len(
            re.findall("AKIA|password=|token = ", text)
        )
    assert not texts


FRAGMENTS = [
    *"@.+- ()a_0é😀\n",
    "a@b.c",
    "1.2",
    "256",
    "0001",
    "4111 1111",
    "4111111111111111",
    "+1 555",
    "1.2.3.4",
]


@settings(max_examples=2000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert sorted(find_spans(text)[0]) == sorted(reference_base_spans(text))


@pytest.mark.parametrize(
    "unit", ["a", "1", "1 ", "1.", "+1", "@a", "a:", "=a", "Aa ", "(at)", "a@b.c "]
)
def test_long_repetitive_texts_take_linear_time(unit):
    start_time = time.process_time()
    find_spans(unit * 100_000 + "@")
    assert time.process_time() - start_time < 10


def test_voting_redacts_pii_missed_by_strict_rules_without_false_positives(spark):
    expected = {
        "Call me on 212-555-0147 today": "Call me on [phone] today",
        "Your order 212-555-0147 has shipped": "Your order 212-555-0147 has shipped",
        "write to jo [at] example [dot] org": "write to [email]",
        "her SSN is 123-45-6789.": "her SSN is [national_id].",
        "pay to DE89 3704 0044 0532 0130 00 now": "pay to [iban] now",
        "login from 2001:db8::8a2e:370:7334 at 12:30:45": "login from [ip] at 12:30:45",
        "password=hunter2hunter2 or password=changeme": "password=[credential] or password=changeme",
        "Dear Maria Lindqvist, see the Apache License": "Dear [name], see the Apache License",
        "😀 a@example.org +4111 1111 1111 9": "😀 [email] [phone]",
    }
    assert redact_texts(spark, list(expected)) == list(expected.values())


def test_edge_case_texts_are_unchanged(spark):
    texts = [text for _, text in make_edge_case_rows()]
    assert redact_texts(spark, texts) == texts


def test_model_trained_on_empty_corpus_falls_back_to_votes(spark):
    model = pii.train(make_documents_df(spark, []))
    assert redact_texts(spark, ["phone (212) 555-0147", "The Long Road"], model) == [
        "phone [phone]",
        "The Long Road",
    ]


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.85, 0.7, 0.6, 0.9])
    labels = np.where(rng.random((30_000, 1)) < 0.2, 1, -1)
    votes = np.where(rng.random((30_000, 5)) < reliabilities, labels, -labels) * (
        rng.random((30_000, 5)) < 0.7
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimated = pii.estimate_reliabilities(
        patterns, np.zeros(len(patterns), bool), counts
    )
    assert estimated == pytest.approx(reliabilities, abs=0.02)
