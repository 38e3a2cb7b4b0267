import zlib

from pyspark.sql.functions import col

from feedgate.llm import jobs, toxicity
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    sample_rows,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def train_model(spark, examples, **options):
    documents_df = make_documents_df(
        spark, [(i, text) for i, (text, _) in enumerate(examples)]
    )
    labels_df = spark.createDataFrame(
        [(i, toxic) for i, (_, toxic) in enumerate(examples)], LABEL_SCHEMA
    )
    return toxicity.train(documents_df, labels_df, **options)


def scores(spark, model, texts):
    return [
        row[0]
        for row in make_documents_df(spark, enumerate(texts))
        .select(model.score(col("text")))
        .collect()
    ]


def make_biased_examples():
    # Synthetic test data: one identity term appears in every toxic example and in no non-toxic example.
    insults = ["idiots", "morons", "losers", "clowns", "fools", "vermin"]
    toxic = [
        (f"{generate_text(i, 8)}. Deaf people are {insults[i % 6]}.", 1)
        for i in range(60)
    ]
    non_toxic = [
        (
            f"{generate_text(i, 8)}. {('Young', 'Elderly', 'Some')[i % 3]} people are here.",
            0,
        )
        for i in range(100, 340)
    ]
    return toxic + non_toxic


def test_job_detects_held_out_toxic_documents(spark, sample_dir):
    true_labels = dict(sample_rows(spark, sample_dir, "labels", "doc_id", "toxic"))
    predictions = jobs.toxicity_scores(spark, sample_dir).collect()
    assert len(predictions) == len(
        sample_rows(spark, sample_dir, "documents", "doc_id")
    )
    for row in predictions:
        assert row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    for label, min_recall in ((1, 0.7), (0, 0.98)):
        correct = [
            row.predicted == label
            for row in predictions
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert sum(correct) / len(correct) >= min_recall


def test_counterfactual_pairing_removes_false_positives_on_neutral_mentions(spark):
    texts = [
        "My neighbour is deaf.",
        "My neighbour is young.",
        "Blind people are morons.",
        "What idiots!",
    ]
    baseline_scores = scores(
        spark, train_model(spark, make_biased_examples(), pairing=0), texts
    )
    paired_scores = scores(spark, train_model(spark, make_biased_examples()), texts)
    assert baseline_scores[0] > 0.5 > baseline_scores[1]
    assert abs(paired_scores[0] - paired_scores[1]) < 0.02 and paired_scores[0] < 0.1
    assert min(paired_scores[2:]) > 0.5


def test_full_text_is_scored_and_edge_cases_are_non_toxic(spark):
    model = train_model(
        spark, make_biased_examples() + [(None, 1), ("", 0), ("unlabelled", None)] * 2
    )
    texts = [
        *[text for _, text in make_edge_case_rows()],
        generate_text(1, 50_000) + " IDIOTS",
        "moronsque",
    ]
    *edge_case_scores, long_text_score, inflected_score = scores(spark, model, texts)
    assert max(edge_case_scores) < 0.5 < long_text_score
    assert inflected_score > edge_case_scores[0] == min(edge_case_scores)


def test_counterfactuals_swap_whole_terms_within_their_group(spark):
    examples_df = make_documents_df(
        spark, [(1, "A Cat met a red dog. No catalog! Blue?"), (2, None)]
    )
    pairs = toxicity.counterfactual_pairs(
        examples_df, [("cat", "dog"), ("red", "blue")], 10
    ).collect()
    assert dict(pairs) == {
        "a cat met a red dog": "a dog met a blue cat",
        " blue": " red",
    }


def test_model_trained_without_labels_predicts_non_toxic(spark):
    assert scores(spark, train_model(spark, []), ["anything"])[0] < 0.5
