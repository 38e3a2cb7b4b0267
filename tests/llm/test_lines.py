import math
import random
import re
import uuid
from collections import Counter
from itertools import combinations_with_replacement, product

import pytest
import regex
from pyspark.sql.functions import col

from feedgate.llm import frames, jobs, lines
from feedgate.sources.workspace import scratch_folder
from tests.llm.corpora import (
    brute_force_components,
    make_documents_df,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    sample_rows,
)


def normalised(line):
    return " ".join(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))


def edit_distance(a, b):
    row = range(len(b) + 1)
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def brute_force_line_dedup(rows, percent=80):
    def is_similar(a, b):
        max_edits = (100 - percent) * max(len(a), len(b)) // 100
        return abs(len(a) - len(b)) <= max_edits and edit_distance(a, b) <= max_edits

    lines_by_row = {row: [] if row[1] is None else row[1].split("\n") for row in rows}
    clusters = brute_force_components(
        {normalised(line) for doc_lines in lines_by_row.values() for line in doc_lines}
        - {""},
        is_similar,
    )
    seen, results = set(), {}
    for row in sorted(
        lines_by_row, key=lambda row: math.inf if row[0] is None else row[0]
    ):
        removed = []
        for line_idx, line in enumerate(map(normalised, lines_by_row[row])):
            removed += [line_idx] * (line in seen)
            seen |= clusters.get(line, set())
        text = row[1] and "\n".join(
            line
            for line_idx, line in enumerate(lines_by_row[row])
            if line_idx not in removed
        )
        results[row] = (row[0], len(lines_by_row[row]), tuple(removed), text)
    return Counter(results[row] for row in rows)


def run_line_dedup(spark, rows, **options):
    results = lines.drop_duplicate_lines(
        make_documents_df(spark, rows), **options
    ).collect()
    return Counter(
        (r.doc_id, r.n_lines, tuple(r.removed_lines), r.text) for r in results
    )


def test_duplicates_near_duplicates_and_edge_cases_match_brute_force(spark):
    footer = generate_text(1, 40)
    rows = [
        (100 + i, f"{generate_text(i + 10, 12)}\n{footer} {i}") for i in range(40)
    ] + make_edge_case_rows()
    rows += [
        (1, "All rights reserved.\n\n---\nown\n\n---\nall  RIGHTS, reserved!\r\n"),
        (2, "All rights reserved"),
    ]
    actual = run_line_dedup(spark, rows)
    assert actual == brute_force_line_dedup(rows)
    assert (
        actual[1, 8, (6,), "All rights reserved.\n\n---\nown\n\n---\n"]
        == actual[2, 1, (0,), ""]
        == 1
    )
    assert sum(row[2] == (1,) for row in actual) >= 35


@pytest.mark.parametrize("tile_rows", [3, 1000])
def test_lines_near_similarity_threshold_match_brute_force(
    spark, monkeypatch, tile_rows
):
    monkeypatch.setattr(lines, "TILE_ROWS", tile_rows)
    # Synthetic test data with intentional misspellings.
    texts = ["copyright", "copyrigth", "copyrights", "sign in here", "sing in here"]
    texts += [
        "abcdefgh",
        "abcdefghij",
        "mnopqrs",
        "mnopqrstuv",
        "東京都の天気予報",
        "東京都の天気情報",
    ]
    for seed in range(12):
        words = generate_text(seed, 16).split()
        new_words = generate_text(100 + seed, 4).split()
        edited_words = [
            words[:6] + new_words[:3] + words[9:],
            words + new_words,
            words[3:],
        ][seed % 3]
        texts += [" ".join(words), " ".join(edited_words)]
    rows = list(enumerate(texts))
    actual = run_line_dedup(spark, rows)
    assert actual == brute_force_line_dedup(rows)
    assert sum(row[2] == (0,) for row in actual) >= 12


def test_lines_dissimilar_to_first_in_bucket_are_still_clustered(spark, either_join):
    # Fingerprints ignore word order, so only edit distance distinguishes these lines.
    rng, rows = random.Random(0), []
    for cluster_id in range(3):
        words = rng.sample(generate_text(1, 16).split(), 16)
        for step in range(0, 12, 2):
            words[step], words[step + 1] = words[step + 1], words[step]
            rows.append((10 * step + cluster_id, " ".join(words)))
    actual = run_line_dedup(spark, rows, min_similarity=0.85)
    assert actual == brute_force_line_dedup(rows, percent=85)
    assert {row[0] for row in actual if not row[2]} == {0, 1, 2}


def test_similarity_filter_matches_edit_distance_with_common_prefixes_and_suffixes(
    spark,
):
    texts = [
        " ".join(words)
        for size in (1, 2, 3)
        for words in product(["a", "ab", "béa"], repeat=size)
    ]
    pairs = list(combinations_with_replacement(range(len(texts)), 2))
    lines_df = spark.createDataFrame(list(enumerate(texts)), "place long, line string")
    similar_pairs = lines._filter_similar_pairs(
        spark.createDataFrame(pairs, "a long, b long"), lines_df, 0.6
    ).collect()

    def is_similar(a, b):
        return 10 * edit_distance(a, b) <= 4 * max(len(a), len(b))

    assert sorted(map(tuple, similar_pairs)) == [
        (a, b) for a, b in pairs if is_similar(texts[a], texts[b])
    ]


def test_char_histogram_bound_prunes_dissimilar_lines_and_never_exceeds_edit_distance(
    spark,
):
    # Synthetic test data: random characters, some repeated often enough to saturate a histogram bin.
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aaaaghoz?é 東😀", k=rng.randrange(1, 50)))
        for _ in range(30)
    ]
    texts += ["g" * 8, "g" * 30, "sign in here", "privacy note"]
    histogram_cols = lines._char_histogram("line")
    lines_df = (
        make_documents_df(spark, list(enumerate(texts)))
        .select(col("text").alias("line"))
        .withColumns(histogram_cols)
    )
    pairs_df = lines_df.crossJoin(
        lines_df.select(lines._alias_as_other(lines_df.columns))
    )
    bounds = {
        (a, b): n
        for a, b, n in pairs_df.select(
            "line", "other_line", lines._count_surplus_chars([*histogram_cols])
        ).collect()
    }
    assert all(bound <= edit_distance(a, b) for (a, b), bound in bounds.items())
    assert bounds["sign in here", "privacy note"] == 7


@pytest.mark.parametrize("width", [1, 3, 4, 6])
def test_popcount_lower_bound_undercounts_only_bits_shared_by_four_values(spark, width):
    rng = random.Random(0)
    columns = [f"number_{i}" for i in range(width)]
    rows = [[rng.getrandbits(64) - 2**63 for _ in columns] for _ in range(50)] + [
        [-1] * width,
        [0] * width,
    ]
    df = spark.createDataFrame(rows, columns)
    for *values, bound in df.select(
        *columns, lines._popcount_lower_bound(columns)
    ).collect():
        unsigned = [value % 2**64 for value in values] + [0] * 3
        assert (
            bound
            == sum(map(int.bit_count, unsigned))
            - (unsigned[0] & unsigned[1] & unsigned[2] & unsigned[3]).bit_count()
        )


def test_missing_chunk_count_prunes_only_dissimilar_lines(spark):
    # Synthetic test data: random strings with substrings inserted, deleted and replaced.
    rng = random.Random(0)
    alphabet = "abcdefghé 東😀𠀀"
    rows = []
    for _ in range(300):
        a = b = "".join(rng.choices(alphabet, k=rng.randrange(1, 60)))
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(b) + 1)
            b = (
                b[:pos]
                + "".join(rng.choices(alphabet, k=rng.randrange(5)))
                + b[pos + rng.randrange(5) :]
            )
        rows += [(a, b, edit_distance(a, b)), (b, a, edit_distance(a, b))]
    dissimilar_pairs = [
        (generate_text(seed, 80)[:300], generate_text(seed + 50, 80)[:300], 60)
        for seed in range(5)
    ]
    pairs_df = spark.createDataFrame(
        rows + dissimilar_pairs, "a string, b string, allowed int"
    )
    rejected_df = pairs_df.where(
        lines._count_missing_chunks(pairs_df.a, pairs_df.b, pairs_df.allowed)
        > pairs_df.allowed
    )
    assert sorted(map(tuple, rejected_df.collect())) == sorted(dissimilar_pairs)


@pytest.mark.parametrize("tile_rows", [7, 1000])
def test_batched_lines_of_similar_length_are_paired_exactly_once(
    spark, monkeypatch, tile_rows
):
    def has_same_mark(prefix):
        return col(f"{prefix}mark") == col("other_mark")

    monkeypatch.setattr(lines, "TILE_ROWS", tile_rows)
    rows = [
        (line_id, 30 + line_id % 13, line_id % 47, line_id // 2)
        for line_id in range(600)
    ]
    lines_df = spark.createDataFrame(
        rows, "place long, n_chars int, mark long, family long"
    )
    with scratch_folder(spark) as scratch:
        pairs = lines._find_pairs_by_length(
            lines_df, has_same_mark, ["mark"], 0.8, scratch
        ).collect()
    assert sorted((pair.place, pair.other_place) for pair in pairs) == [
        (a, b)
        for (a, chars_a, mark_a, family_a), (b, chars_b, mark_b, family_b) in product(
            rows, rows
        )
        if mark_a == mark_b and family_a != family_b
        if (chars_b, family_b) < (chars_a, family_a) and 5 * chars_b >= 4 * chars_a
    ]


def test_pairs_failing_edit_distance_check_are_not_materialized(spark, monkeypatch):
    def materialize_spy(df, scratch):
        materialized_df = materialize(df, scratch)
        row_counts.append(materialized_df.count())
        return materialized_df

    row_counts, materialize = [], frames.materialize
    monkeypatch.setattr(frames, "materialize", materialize_spy)
    # Fingerprints ignore word order, so every pair of these lines is a candidate.
    rng = random.Random(0)
    words = generate_text(1, 16).split()
    rows = [(doc_id, " ".join(rng.sample(words, 16))) for doc_id in range(40)]
    assert run_line_dedup(spark, rows, blocks=8) == brute_force_line_dedup(rows)
    assert max(row_counts) <= 8 * len(rows)


def test_removes_very_long_near_duplicate_with_word_inserted_in_middle(spark):
    words = [f"w{i}" for i in range(100_000)]
    rows = [
        (1, " ".join(words)),
        (2, " ".join([*words[:50_000], "more", *words[50_000:]])),
    ]
    assert {row[0]: row[2] for row in run_line_dedup(spark, rows)} == {1: (), 2: (0,)}


def test_job_deduplicates_lines_without_python_udfs(spark, sample_dir, stored_plans):
    result_df = jobs.repeated_lines(spark, sample_dir)
    originals = dict(sample_rows(spark, sample_dir, "documents", "doc_id", "text"))
    rows = result_df.collect()
    output_counts = Counter(
        normalised(line) for row in rows for line in row.text.split("\n")
    )
    input_lines = {
        normalised(line) for text in originals.values() for line in text.split("\n")
    }
    assert {line for line, n in output_counts.items() if n > 1} <= {""}
    assert 0.9 * len(input_lines) < len(output_counts.keys() - {""}) < len(input_lines)
    for row in rows:
        original_lines = originals.pop(row.doc_id).split("\n")
        expected_lines = [
            line
            for line_idx, line in enumerate(original_lines)
            if line_idx not in row.removed_lines
        ]
        assert row.text == "\n".join(expected_lines)
    assert not originals
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        "".join([*stored_plans, get_physical_plan(result_df)]),
    )


def test_empty_corpus_returns_no_rows(spark):
    assert run_line_dedup(spark, []) == {}
