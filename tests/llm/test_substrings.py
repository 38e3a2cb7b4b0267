import hashlib
import math
import random
import re
from collections import Counter

import pytest

from feedgate.llm import jobs, substrings
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    sample_rows,
)


def brute_force_passage_dedup(rows, window=20):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: math.inf if row[0] is None else row[0]
    ):
        words, removed_indices = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_indices.update(range(start, start + window))
            seen.add(ngram)
        deduped_text = " ".join(
            word for index, word in enumerate(words) if index not in removed_indices
        )
        results[doc_id, text] = (doc_id, len(words), len(removed_indices), deduped_text)
    return Counter(results[row] for row in rows)


def run_passage_dedup(spark, rows, **options):
    return Counter(
        map(
            tuple,
            substrings.drop_duplicate_passages(
                make_documents_df(spark, rows), **options
            ).collect(),
        )
    )


def test_job_matches_brute_force(spark, sample_dir):
    expected = brute_force_passage_dedup(
        sample_rows(spark, sample_dir, "documents", "doc_id", "text")
    )
    digests = {
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest()) for row in expected
    }
    assert (
        set(map(tuple, jobs.repeated_passages(spark, sample_dir).collect())) == digests
    )


def test_passage_boundaries_and_edge_cases_match_brute_force(spark, either_join):
    passage = generate_text(1, 60).split()
    rows = [
        (5, " ".join(passage)),
        (6, " ".join(passage[:19])),
        (7, "before " + "\n\t".join(passage[3:23]) + " after"),
        (2, " ".join(passage[30:55])),
        (8, " ".join(passage).upper()),
        (9, "ñ 東京 " * 30),
        (10, f"{generate_text(2, 25)} between {generate_text(2, 25)}"),
        (11, generate_text(911, 30)),
        *[
            (
                100 + i,
                f"{generate_text(i + 50, i % 9)} {generate_text(3, 45)} {generate_text(i + 500, i % 7)}",
            )
            for i in range(80)
        ],
        *make_edge_case_rows(),
    ]
    actual = run_passage_dedup(spark, rows, shard_bytes=50_000, hot_anchor_rows=30)
    assert actual == brute_force_passage_dedup(rows)
    assert actual[7, 22, 20, "before after"] == actual[9, 60, 58, "ñ 東京"] == 1


@pytest.mark.parametrize(
    ("window", "hot_anchor_rows"), [(1, 500), (4, 500), (9, 3), (9, 10**6)]
)
def test_removes_overlapping_duplicates_across_shards_and_automata(
    spark, window, hot_anchor_rows
):
    rng = random.Random(window)
    rows = [
        (i, " ".join(rng.choices(["a", "aa", "é"], k=rng.randrange(70))))
        for i in range(120)
    ]
    options = {
        "shard_bytes": 2_000,
        "automaton_bytes": 500,
        "hot_anchor_rows": hot_anchor_rows,
    }
    assert run_passage_dedup(
        spark, rows, window_words=window, **options
    ) == brute_force_passage_dedup(rows, window)


def test_empty_corpus_returns_no_rows(spark):
    assert run_passage_dedup(spark, []) == {}
