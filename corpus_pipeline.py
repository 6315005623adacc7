"""Build a training mixture from raw documents: ``spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER``.

Each stage takes a SparkSession, the previous stage's output and the data directory, and fits any model
it needs on its input documents. Extra columns are preserved, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, when

from fillgauge.llm.decontamination import drop_contaminated
from fillgauge.llm.language_id import filter_by_language_score, train_language_model
from fillgauge.llm.mixing import mix_sources
from fillgauge.llm.near_duplicates import drop_near_duplicates
from fillgauge.llm.queries import read_corpus_table
from fillgauge.llm.secret_scan import (
    PLACEHOLDER,
    generate_labelled_samples,
    redact_secrets,
    train_randomness_model,
)
from fillgauge.scratch import materialize, release
from fillgauge.session import build_session


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no labelled language. ``lang`` may be null."""
    return filter_by_language_score(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID (nulls last) per near-duplicate group. Null and empty texts form one group."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are retained."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for redacted texts. All rows are retained and null texts stay null."""
    redacted_df = redact_secrets(
        docs, train_randomness_model(generate_labelled_samples(docs))
    )
    redacted_length = when(col("text").contains(PLACEHOLDER), length("text"))
    return redacted_df.withColumn("n_chars", coalesce(redacted_length, "n_chars"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample large sources and upsample small ones, one row per sampled copy. Texts with no words are dropped."""
    return mix_sources(docs)


STAGES = [
    ("language_id", filter_by_language),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet on shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_index, (stage_name, stage) in enumerate(STAGES):
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir), stage_name)
        if stage_index:
            release(previous_docs)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mixture."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mixture")
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.output)
