import math
from collections import defaultdict

import numpy as np
import pytest

from feedgate.llm import jobs, neighbours
from tests.llm.corpora import sample_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def recall_against_brute_force(rows, results, k=5):
    """Return recall@k against brute-force cosine search, asserting that scores are exact and ranks follow them."""
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    results_by_query = defaultdict(list)
    hits = 0
    for row in results:
        results_by_query[row.query_id].append(row)
    for query_id, top_k in results_by_query.items():
        similarities = dict(
            zip(
                ids.tolist(),
                (unit_vectors * unit_vectors[ids == query_id]).sum(axis=1).tolist(),
                strict=True,
            )
        )
        del similarities[query_id]
        assert [row.rank for row in top_k] == list(range(1, k + 1))
        assert top_k == sorted(top_k, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in top_k] == pytest.approx(
            [similarities[row.vec_id] for row in top_k], abs=1e-12
        )
        hits += len(
            {row.vec_id for row in top_k}
            & set(sorted(similarities, key=lambda i: (-similarities[i], i))[:k])
        )
    return hits / k / len(results_by_query)


def test_job_meets_recall_target(spark, sample_dir):
    rows = sample_rows(spark, sample_dir, "embeddings", "vec_id", "embedding")
    results = jobs.nearest_embeddings(spark, sample_dir).collect()
    assert {row.query_id for row in results} == {
        vec_id for vec_id, _ in rows if vec_id % 50 == 0
    }
    assert recall_against_brute_force(rows, results) >= 0.9


def test_handles_skew_from_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 40))[rng.integers(20, size=1500)] + 0.4 * rng.normal(
        size=(1500, 40)
    )
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA).selectExpr(
        "*", "1 AS list", "2 AS score", "3 AS rotated"
    )
    queries_df = vectors_df.filter("vec_id % 5 = 0")
    results = neighbours.nearest_neighbours(
        vectors_df, queries_df, sample_rows=600, cell_rows=64
    ).collect()
    assert recall_against_brute_force(rows, results) >= 0.95
    assert [row.vec_id for row in results if row.query_id == 15] == [0, 3, 6, 9, 12]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [1e200, 1e200]),
        (3, [-1e-200, 0.0]),
        (3, [-1e-200, 0.0]),
        (1, [2.0, 5.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    vectors_df = spark.createDataFrame(
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.1])],
        VECTOR_SCHEMA,
    )
    results = neighbours.nearest_neighbours(vectors_df, vectors_df).collect()
    assert [row[:3] for row in results] == [
        (1, 1, 2),
        (1, 2, 3),
        (2, 1, 1),
        (2, 2, 3),
        (3, 1, 2),
        (3, 2, 1),
    ]
    assert [row.score for row in results[:2]] == pytest.approx([math.sqrt(0.5), -1])


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_no_candidates_returns_empty_result(spark, rows):
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    result_df = neighbours.nearest_neighbours(vectors_df, vectors_df)
    assert (result_df.columns, result_df.collect()) == (
        ["query_id", "rank", "vec_id", "score"],
        [],
    )


def test_partial_distance_prunes_candidate_early():
    # Both are within the radius, but the first has all its distance in one block, which is very unlikely after rotation.
    candidates = np.zeros((2, 256), np.float32)
    candidates[0, :16], candidates[1] = 0.2, 0.05
    _, retained_indices = neighbours.AdaptiveScan(k=1).survivors(
        np.zeros((1, 256), np.float32), np.ones(1), candidates
    )
    assert retained_indices.tolist() == [1]
