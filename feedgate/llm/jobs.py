"""Predefined corpus jobs. Each takes a Spark session and a data directory, and applies one operator to a whole table.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    get,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from feedgate.llm import (
    decontamination,
    language,
    lines,
    mixing,
    neighbours,
    packing,
    pii,
    simhash,
    substrings,
    toxicity,
)
from feedgate.llm.frames import is_in_fold
from feedgate.llm.pii_candidates import BASE_KINDS
from feedgate.llm.tokenizer import Tokenizer
from feedgate.sources.inputs import read_table

SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
BENCHMARK_WINDOW_WORDS = 10
# Decreasing, increasing and peaked schedules (mean weights 3, 1 and 2), assigned to sources round-robin.
SCHEDULE_CYCLE = ((4.0, 2.0), (0.5, 1.5), (1.5, 2.5, 1.5))
MIX_BUDGET, MAX_REPEATS = 1.5, 2
SEQUENCE_LENGTH = 2048
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def load_default_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the tokenizer from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"Pass the folder that holds {VOCABULARY_FILE}, or name it in TOKENIZER_DIR."
        )
    return Tokenizer.from_file(os.path.join(tokenizer_dir, VOCABULARY_FILE))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. One fifth of the labels are ``held_out`` to evaluate the classifier."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = is_in_fold(5, 0)
    model = toxicity.train(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored_df = documents.select(
        "doc_id", is_held_out.alias("held_out"), model.score(col("text")).alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the training curriculum: how many words to sample from each document and when, ordered by first use."""
    documents = read_table(spark, data_dir, "documents")
    plan_df = mixing.plan_mix(
        documents,
        mixing.assign_round_robin_schedules(documents, SCHEDULE_CYCLE),
        MIX_BUDGET,
        MAX_REPEATS,
    )
    return plan_df.orderBy(get("positions", 0).asc_nulls_last(), "doc_id")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is a multiple of 50, find its five nearest neighbours among all embeddings."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 50 == 0), k=5
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap the benchmark, and hash the matching item ids."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.detect_contamination(
        documents, benchmark, BENCHMARK_WINDOW_WORDS
    ).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and the smallest id among its near duplicates."""
    groups_df = simhash.find_near_duplicates(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``, with counts and a hash of the base spans."""
    documents = read_table(spark, data_dir, "documents")
    spans_df = documents.select(
        "doc_id", pii.train(documents).spans(col("text")).alias("spans")
    )
    base_spans = F.filter("spans", lambda span: span.is_base)

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    digest = sha2(format_spans(base_spans), 256).alias("base_sha256")
    return spans_df.select(
        "doc_id",
        *map(count_base_spans, BASE_KINDS),
        digest,
        format_spans("spans").alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that duplicate an earlier passage of 20+ words, and hash the remaining text."""
    deduplicated_df = substrings.drop_duplicate_passages(
        read_table(spark, data_dir, "documents"), window_words=20
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language. One quarter are ``held_out`` from training to evaluate the model."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = is_in_fold(4, 2)
    prediction = (
        language.train(documents.filter(~is_held_out))
        .predict(col("text"))
        .alias("prediction")
    )
    predictions_df = documents.select(
        "doc_id", is_held_out.alias("held_out"), prediction
    )
    return predictions_df.select(
        "doc_id",
        "held_out",
        col("prediction.lang").alias("lang_pred"),
        "prediction.score",
    )


def packed_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize all documents and pack them into training sequences."""
    return packing.pack(
        read_table(spark, data_dir, "documents"),
        load_default_tokenizer(tokenizer_dir),
        SEQUENCE_LENGTH,
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document, and report which lines were removed."""
    deduplicated_df = lines.drop_duplicate_lines(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_lines",
        size("removed_lines").alias("n_removed"),
        "removed_lines",
        "text",
    )
