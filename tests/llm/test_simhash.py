import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from feedgate.llm import jobs, simhash
from feedgate.llm.components import connected_components
from tests.llm.corpora import (
    brute_force_components,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    sample_rows,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * bits.count("1") > len(hashes)]
            for bits in zip(*hashes, strict=True)
        ),
        2,
    )


def brute_force_clusters(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    clusters = brute_force_components(
        {value for _, value in fingerprints}, lambda a, b: (a ^ b).bit_count() <= 2
    )
    return Counter(
        (
            doc_id,
            value,
            min(
                (
                    i
                    for i, other in fingerprints
                    if other in clusters[value] and i is not None
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    )


def make_near_duplicates():
    base = generate_text(1, 900).split()
    return [
        (i, " ".join([*base[: 3 * i], f"edit{i}", *base[3 * i + 1 :]]))
        for i in range(150)
    ]


def test_job_matches_brute_force(spark, sample_dir):
    rows = jobs.simhash_groups(spark, sample_dir).collect()
    actual = Counter(
        (row.doc_id, int(row.fingerprint, 16), row.component_id) for row in rows
    )
    assert actual == brute_force_clusters(
        sample_rows(spark, sample_dir, "documents", "doc_id", "text")
    )


def test_near_duplicates_and_edge_cases_match_brute_force(spark, either_join):
    rows = (
        make_near_duplicates()
        + make_edge_case_rows()
        + [(200, "One"), (201, "one  TWO"), (202, "ONE\ntwo")]
    )
    actual = simhash.find_near_duplicates(make_documents_df(spark, rows)).collect()
    assert Counter(
        (r.doc_id, r.fingerprint % 2**64, r.component_id) for r in actual
    ) == brute_force_clusters(rows)
    assert len({r.fingerprint for r in actual if r.component_id == 0}) > 10


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    rows = make_near_duplicates() + make_edge_case_rows()
    documents_df = make_documents_df(spark, rows)
    deduped_df = simhash.drop_near_duplicates(documents_df)
    clusters = brute_force_components(
        {reference_fingerprint(text) for _, text in rows},
        lambda a, b: (a ^ b).bit_count() <= 2,
    )
    assert deduped_df.columns == documents_df.columns
    cluster_keys = [
        min(clusters[reference_fingerprint(row.text)]) for row in deduped_df.collect()
    ]
    assert sorted(cluster_keys) == sorted(set(map(min, clusters.values())))
    assert {row.doc_id for row in deduped_df.collect()} == {
        component for _, _, component in brute_force_clusters(rows)
    }


def test_empty_corpus_has_no_clusters(spark):
    assert simhash.find_near_duplicates(make_documents_df(spark, [])).collect() == []


@settings(max_examples=40)
@given(
    st.integers(0, 2**64 - 1),
    st.lists(st.sets(st.integers(0, 63), max_size=4), max_size=40),
    st.integers(0, 4),
)
def test_pivot_edges_preserve_connected_components(base, bit_flips, max_distance):
    values = sorted(
        {base ^ sum(1 << bit for bit in bits) for bits in bit_flips} | {base}
    )
    fingerprints = np.array(values, np.uint64).view(np.int64)
    pivots = simhash.Pivots.draw(max_distance)
    cells = pivots.cells(fingerprints)
    endpoints = pivots.spanning_links(
        cells.ravel(), np.repeat(fingerprints, cells.shape[1])
    )
    edges = {
        frozenset(pair)
        for pair in zip(
            *[nodes.view(np.uint64).tolist() for nodes in endpoints], strict=True
        )
    }
    expected = brute_force_components(
        values, lambda a, b: (a ^ b).bit_count() <= max_distance
    )
    assert brute_force_components(values, lambda a, b: {a, b} in edges) == expected


def test_cell_can_span_arrow_batches(spark):
    # Consecutive values share only the cells that exclude the first two bit families.
    values = [0, 0b11, 0b1100011]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    try:
        edges = simhash.fingerprint_links(
            spark.createDataFrame(zip(values), "fingerprint long"), 2
        ).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {node for edge in edges for node in edge} == set(values)


def test_skewed_cell_is_split_without_losing_connectivity(spark):
    # These fingerprints differ only in the first two bit families, so one cell contains them all.
    rng = random.Random(0)
    bits = [bit for bit in range(64) if bit % 5 < 2]
    values = {sum(1 << bit for bit in rng.sample(bits, 5)) for _ in range(600)}
    fingerprints_df = spark.createDataFrame(zip(values), "fingerprint long").coalesce(2)
    assert (
        max(
            Counter(
                row.cell
                for row in simhash.assign_cells(fingerprints_df, 2, 200, None).collect()
            ).values()
        )
        < 300
    )
    edges = {
        frozenset(edge)
        for edge in simhash.fingerprint_links(
            fingerprints_df, 2, cell_rows=200
        ).collect()
    }
    expected = brute_force_components(values, lambda a, b: (a ^ b).bit_count() <= 2)
    assert brute_force_components(values, lambda a, b: {a, b} in edges) == expected


@pytest.mark.parametrize("shape", ["chain", "star"])
def test_connected_components_on_chain_and_star_graphs(spark, shape):
    edges = [(i, i + 1 if shape == "chain" else 0) for i in range(400)] + [
        (1000, 1001),
        (1001, 1000),
        (7, 7),
    ]
    random.Random(0).shuffle(edges)
    component_by_node = dict(
        connected_components(
            spark.createDataFrame(edges, "a long, b long")
        ).table.collect()
    )
    assert sorted(Counter(component_by_node.values()).values()) == [
        2,
        401 if shape == "chain" else 400,
    ]
    assert component_by_node[1000] == component_by_node[1001]
