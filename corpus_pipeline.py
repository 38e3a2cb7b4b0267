"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. All but the last return the columns
of ``documents``. Handling of null, empty and duplicate rows is documented on the operator that each stage calls.
"""

from __future__ import annotations

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from feedgate.llm import decontamination, jobs, language, mixing, packing, simhash
from feedgate.llm.frames import store
from feedgate.session import start_session
from feedgate.sources.inputs import read_table
from feedgate.sources.workspace import scratch_folder


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or no confident match to a language learned from the corpus."""
    return language.filter_by_language_score(docs, language.train(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), jobs.BENCHMARK_WINDOW_WORDS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share, and sort the documents into training order."""
    return mixing.mix(
        docs,
        mixing.assign_round_robin_schedules(docs, jobs.SCHEDULE_CYCLE),
        jobs.MIX_BUDGET,
        jobs.MAX_REPEATS,
    )


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences. ``section`` and ``sequence_no`` preserve the training order."""
    return packing.pack(
        docs,
        jobs.load_default_tokenizer(),
        jobs.SEQUENCE_LENGTH,
        section=packing.section_from_file_order(),
    )


STAGES = [
    ("identify_languages", identify_languages),
    ("drop_near_duplicates", drop_near_duplicates),
    ("decontaminate", decontaminate),
    ("mix_sources", mix_sources),
    ("pack_tokens", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``. Each result is written to shared storage and deleted after the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    cleanup_stack = ExitStack()
    for _, stage in STAGES:
        scratch_dir = scratch_folder(spark)
        with cleanup_stack:
            docs = store(stage(spark, docs, sf_dir), scratch_dir)
        cleanup_stack.push(scratch_dir)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the new Parquet folder for the sequences")
    args = parser.parse_args()
    run(start_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
