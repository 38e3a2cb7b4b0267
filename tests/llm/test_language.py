import zlib

import pyarrow as pa
import regex
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from feedgate.llm import jobs, language
from feedgate.llm.words import Words, iter_slices
from tests.llm.corpora import make_documents_df, make_edge_case_rows, sample_rows

TRAINING_ROWS = [
    (1, "the walking singing thing and the other thing with the king", "en"),
    (2, "die Zeitung und die Ordnung der Übung", "de"),
    (3, "дом и город", "ru"),
    (4, None, "fr"),
    (5, "no label", None),
]


def predictions(spark, model, texts):
    return [
        tuple(row[0])
        for row in make_documents_df(spark, enumerate(texts))
        .select(model.predict(col("text")))
        .collect()
    ]


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = dict(sample_rows(spark, sample_dir, "documents", "doc_id", "lang"))
    results = jobs.document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in results} == {
        i: zlib.crc32(b"%d" % i) % 4 == 2 for i in labels
    }
    correct = [row.lang_pred == labels[row.doc_id] for row in results if row.held_out]
    assert sum(correct) / len(correct) >= 0.97
    assert all(0 <= row.score <= 1 for row in results)


def test_unseen_words_back_off_to_shorter_ngrams(spark, either_join):
    model = language.train(make_documents_df(spark, TRAINING_ROWS))
    assert model.languages == ["en", "de", "ru"]
    results = predictions(
        spark,
        model,
        ["THE", "Leitung", "talking", "ü", "м", "東京", "the " + "und " * 50_000],
    )
    assert [lang for lang, _ in results] == ["en", "de", "en", "de", "ru", "en", "de"]
    assert results[5][1] == 1 / 3


def test_known_word_takes_precedence_over_ngrams(spark):
    model = language.train(
        make_documents_df(spark, [(1, "rung", "en"), (2, "rungs brung " * 100, "de")])
    )
    assert [lang for lang, _ in predictions(spark, model, ["rung", "brungs"])] == [
        "en",
        "de",
    ]


def test_word_seen_once_stays_in_vocabulary_of_large_corpus(spark):
    rows = [
        (1, "rung", "en"),
        (2, "rungs brung " * 100, "de"),
        (3, "the " * 250_000, "en"),
    ]
    model = language.train(make_documents_df(spark, rows))
    assert [lang for lang, _ in predictions(spark, model, ["rung", "brungs"])] == [
        "en",
        "de",
    ]


def test_texts_without_letters_are_undetermined_and_rejected(spark):
    documents_df = make_documents_df(
        spark, [(*row, "en") for row in make_edge_case_rows()]
    )
    model = language.train(documents_df)
    assert set(predictions(spark, model, [None, "", " ", "12 ²½ … 😀", "́"])) == {
        ("und", 0.0)
    }
    filtered_df = language.filter_by_language_score(documents_df, model)
    assert filtered_df.columns == documents_df.columns
    assert [row.doc_id for row in filtered_df.collect()] == [
        905,
        906,
        907,
        908,
        908,
        909,
        909,
        None,
    ]


def test_empty_training_set_predicts_undetermined(spark):
    assert predictions(
        spark, language.train(make_documents_df(spark, [])), ["words"]
    ) == [("und", 0.0)]


@given(st.lists(st.none() | st.text("aB é1.東́\n—😀"), max_size=6), st.integers(1, 20))
def test_batch_tokenization_matches_per_text_tokenization(texts, slice_size):
    column, actual = pa.array(texts, pa.string()), []
    for batch_slice in iter_slices(column, slice_size):
        words = Words.of(column[batch_slice])
        actual += zip(
            (words.rows + batch_slice.start).tolist(),
            words.distinct.take(words.codes).to_pylist(),
            strict=True,
        )
    word_pattern = regex.compile(r"[\p{L}\p{M}]+")
    assert actual == [
        (row, word)
        for row, text in enumerate(texts)
        for word in word_pattern.findall((text or "").lower())
    ]
