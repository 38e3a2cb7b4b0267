from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text

CLEAN_ROWS = [(i, generate_text(i, 60), "en", f"source{i % 3}") for i in range(60)]


def write_data_dir(spark, path, rows):
    make_documents_df(spark, rows).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(
        [(1, generate_text(500, 30))], "item_id long, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_transforms_previous_stage_output(spark, root):
    bad_rows = [
        (100, "1234 5678"),
        (101, None),
        (102, generate_text(7, 60).upper()),
        (103, f"{generate_text(99, 40)} {generate_text(500, 12)}"),
    ]
    write_data_dir(
        spark, root, CLEAN_ROWS + [(*row, "en", "source0") for row in bad_rows]
    )
    documents_df, stage_id_counts = spark.read.parquet(f"{root}/documents.parquet"), []
    columns = documents_df.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, documents_df, root).write.parquet(f"{root}/{name}")
        documents_df = spark.read.parquet(f"{root}/{name}")
        assert documents_df.columns == columns
        stage_id_counts.append(Counter(row.doc_id for row in documents_df.collect()))
    assert [sorted(ids.elements()) for ids in stage_id_counts[:3]] == [
        [*range(60), *bad_ids] for bad_ids in ([102, 103], [103], [])
    ]
    assert Counter(doc_id % 3 for doc_id in stage_id_counts[3].elements()) == {
        0: 40,
        1: 17,
        2: 33,
    }
    assert (
        Counter(
            doc_id
            for row in corpus_pipeline.run(spark, root).collect()
            for doc_id in row.doc_ids
        )
        == stage_id_counts[3]
    )


@pytest.mark.parametrize(
    "rows", [[], [(*row, "en") for row in make_edge_case_rows()]], ids=["empty", "odd"]
)
def test_pipeline_handles_empty_and_edge_case_corpora(spark, root, rows):
    packed = corpus_pipeline.run(spark, write_data_dir(spark, root, rows)).collect()
    assert {doc_id for row in packed for doc_id in row.doc_ids} == (
        {905, 906, 907, 908, 909, None} if rows else set()
    )
