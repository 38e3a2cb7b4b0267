from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min

from feedgate.llm import jobs, packing
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    sample_rows,
)


@pytest.fixture(scope="module")
def tokenizer():
    return jobs.load_default_tokenizer()


@pytest.fixture(scope="module")
def encoders(tokenizer):
    return tokenizer.encoder(), tokenizer.encoding().encode_ordinary


def extract_segments(table, length, end_id):
    """Yield (doc_id, offset, token_ids) for each segment, validating padding and position ID resets."""
    input_ids, position_ids = (
        packing.as_matrix(table[name], length).tolist()
        for name in ("input_ids", "position_ids")
    )
    for row, row_tokens, row_positions in zip(
        table.to_pylist(), input_ids, position_ids, strict=True
    ):
        spans, padding = list(pairwise(row["cu_seqlens"])), length - row["n_tokens"]
        assert (
            row_positions
            == [position for start, end in spans for position in range(end - start)]
            + [0] * padding
        )
        assert row_tokens[row["n_tokens"] :] == [end_id] * padding
        for doc_id, offset, (start, end) in zip(
            row["doc_ids"], row["doc_offsets"], spans, strict=True
        ):
            yield doc_id, offset, tuple(row_tokens[start:end])


def test_written_job_output_decodes_to_original_texts(
    spark, sample_dir, tmp_path, tokenizer
):
    jobs.packed_tokens(spark, sample_dir).write.parquet(str(tmp_path / "packed"))
    table = pq.read_table(tmp_path / "packed")
    tokens_by_doc = defaultdict(list)
    for doc_id, _, segment in sorted(
        extract_segments(table, jobs.SEQUENCE_LENGTH, tokenizer.end_id)
    ):
        tokens_by_doc[doc_id] += segment
    decode = tokenizer.encoding().decode
    texts = dict(sample_rows(spark, sample_dir, "documents", "doc_id", "text"))
    assert {
        doc_id: decode(token_ids[:-1]) for doc_id, token_ids in tokens_by_doc.items()
    } == texts
    assert np.mean(table["n_tokens"]) > 0.99 * jobs.SEQUENCE_LENGTH


@pytest.mark.parametrize("length", [50, 70_000])
def test_splits_only_overlong_documents_and_packs_edge_case_rows(
    spark, tokenizer, encoders, length
):
    rows = make_edge_case_rows() + [
        (1, "<|endoftext|>"),
        (2, "a" + " a" * 48),
        (3, "a" + " a" * 49),
    ]
    expected = Counter()
    for doc_id, text in rows:
        token_ids = (*encoders[1](text or ""), tokenizer.end_id)
        expected.update(
            (doc_id, start, token_ids[start : start + length])
            for start in range(0, len(token_ids), length)
        )
    table = packing.pack(make_documents_df(spark, rows), tokenizer, length).toArrow()
    assert Counter(extract_segments(table, length, tokenizer.end_id)) == expected


def test_sections_preserve_document_write_order(spark, tokenizer, root):
    documents_df = make_documents_df(
        spark, [(i, generate_text(i, 1 + i // 10)) for i in range(200)]
    )
    documents_df.select("doc_id", "text").repartitionByRange(
        12, "doc_id"
    ).write.parquet(root)
    packed_df = packing.pack(
        spark.read.parquet(root),
        tokenizer,
        256,
        section=packing.section_from_file_order(),
    )
    min_max_exprs = F.min(array_min("doc_ids")), F.max(array_max("doc_ids"))
    ranges_df = packed_df.groupBy("section").agg(*min_max_exprs).orderBy("section")
    boundaries = [doc_id for row in ranges_df.collect() for doc_id in row[1:]]
    assert len(boundaries) == 24 and boundaries == sorted(boundaries)


def test_empty_corpus_returns_no_sequences(spark, tokenizer):
    assert (
        list(
            extract_segments(
                packing.pack(make_documents_df(spark, []), tokenizer).toArrow(),
                2048,
                tokenizer.end_id,
            )
        )
        == []
    )


@settings(max_examples=1000)
@given(st.lists(st.none() | st.text("  \n\t  \x1c's1aé.東😀") | st.text(), max_size=4))
def test_encoding_by_distinct_words_equals_encoding_whole_texts(encoders, texts):
    token_ids, token_counts = encoders[0](pa.array(texts, pa.string()))
    expected = [encoders[1](text or "") for text in texts]
    assert (token_ids.tolist(), token_counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


@given(
    st.integers(1, 33).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity))
        )
    )
)
def test_segment_tree_best_fit_matches_linear_search(case):
    capacity, sizes = case
    bin_loads = []
    for size in sorted(sizes, reverse=True):
        best_fit_load = max(
            (load for load in bin_loads if load + size <= capacity), default=0
        )
        if best_fit_load:
            bin_loads.remove(best_fit_load)
        bin_loads.append(best_fit_load + size)
    sequence_ids = packing.best_fit_decreasing(np.array(sizes, np.int64), capacity)
    assert sorted(np.bincount(sequence_ids, sizes)) == sorted(bin_loads)
