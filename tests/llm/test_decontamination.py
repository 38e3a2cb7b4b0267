import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from feedgate.llm import decontamination, jobs
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    sample_rows,
)

ITEM_SCHEMA = "item_id long, text string"


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def brute_force_contamination(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, min(len(words), 1))):
            ngram_index[tuple(words[start : start + 10])].add(item_id)
    lengths = {len(ngram) for ngram in ngram_index}
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions |= set(range(start, start + length))
                    item_ids |= matched_ids - {None}
        yield doc_id, len(words), tuple(sorted(hit_positions)), tuple(sorted(item_ids))


def run_decontamination(spark, rows, items):
    results = decontamination.detect_contamination(
        make_documents_df(spark, rows), spark.createDataFrame(items, ITEM_SCHEMA)
    ).collect()
    return Counter(
        (r.doc_id, r.n_words, tuple(r.hit_words), tuple(r.item_ids)) for r in results
    )


def test_job_matches_brute_force_without_python_udfs(spark, sample_dir, stored_plans):
    rows = sample_rows(spark, sample_dir, "documents", "doc_id", "text")
    expected = {
        (
            doc_id,
            n_words,
            len(hits),
            len(item_ids),
            hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            bool(hits),
        )
        for doc_id, n_words, hits, item_ids in brute_force_contamination(
            rows, sample_rows(spark, sample_dir, "benchmark", "item_id", "text")
        )
    }
    result_df = jobs.benchmark_overlap(spark, sample_dir)
    assert set(map(tuple, result_df.collect())) == expected
    assert any(row[-1] for row in expected)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        "".join([*stored_plans, get_physical_plan(result_df)]),
    )


def test_ngram_boundaries_and_edge_case_rows(spark, either_join):
    item_words = generate_text(1, 30).split()
    items = [
        (1, " ".join(item_words)),
        (1, " ".join(item_words)),
        (10, " ".join(item_words[5:20])),
        (2, "École Straße"),
        (3, None),
    ]
    items += [
        (4, "?!"),
        (None, generate_text(911, 12)),
        (5, generate_text(906, 25)),
        (6, "οδος"),
    ]
    rows = [
        (1, " ".join(item_words[:9])),
        (2, " ".join(item_words[:10])),
        (3, generate_text(2, 7) + " " + ",\n".join(item_words[-10:]).upper()),
        (4, " ".join([*item_words[:12], "break", *item_words[12:]])),
        (5, "école straße ÉCOLE STRASSE"),
        *make_edge_case_rows(),
    ]
    actual = run_decontamination(spark, rows, items)
    assert actual == Counter(brute_force_contamination(rows, items))
    assert {row[0] for row in actual if row[2]} == {2, 3, 4, 905, 906, None}


@pytest.mark.parametrize("alphabet", ["ab", "abcde"])
def test_varying_item_lengths_with_hash_ties(spark, alphabet):
    rng = random.Random(alphabet)
    items = [
        (n, " ".join(rng.choices(alphabet + "z" * (n < 3), k=n))) for n in range(1, 15)
    ] + [(20, "a " * 10)]
    rows = [
        (i, " ".join(rng.choices(alphabet, k=rng.randrange(80)))) for i in range(150)
    ]
    rows += [(200, "a " * 40), *[(300 + n, text) for n, text in items]]
    assert run_decontamination(spark, rows, items) == Counter(
        brute_force_contamination(rows, items)
    )


def test_only_contaminated_rows_are_dropped(spark):
    documents_df = make_documents_df(spark, make_edge_case_rows())
    clean_df = decontamination.drop_contaminated(
        documents_df, spark.createDataFrame([(1, generate_text(909, 15))], ITEM_SCHEMA)
    )
    assert clean_df.columns == documents_df.columns
    assert Counter(make_edge_case_rows()) - Counter(
        row[:2] for row in clean_df.collect()
    ) == {(909, generate_text(909, 40)): 1}


def test_empty_tables(spark):
    assert run_decontamination(spark, [], [(1, "some words")]) == {}
    assert run_decontamination(spark, [(1, "some words")], []) == {(1, 2, (), ()): 1}
