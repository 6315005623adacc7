"""Queries that run each corpus operator with its production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from fillgauge.llm.decontamination import find_contamination
from fillgauge.llm.language_id import identify_language, train_language_model
from fillgauge.llm.lm_scoring import score_texts, train_ngram_model
from fillgauge.llm.mixing import mix_sources
from fillgauge.llm.near_duplicates import near_duplicate_groups
from fillgauge.llm.neighbours import nearest_neighbours
from fillgauge.llm.repeated_spans import remove_repeated_spans
from fillgauge.llm.secret_scan import (
    SECRET_PATTERNS,
    generate_labelled_samples,
    scan_secrets,
    train_randomness_model,
)
from fillgauge.llm.toxicity import score_toxicity, train_toxicity_model
from fillgauge.llm.unigrams import compute_unigram_scores
from fillgauge.operators.joins import lookup_join
from fillgauge.scratch import materialize
from fillgauge.session import scoped_settings


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a document is in the held-out fold. Folds depend only on the id, so are stable as the corpus grows."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the read order for a temperature-sampled source mixture, with one row per document occurrence."""
    mixture = mix_sources(read_corpus_table(spark, data_dir, "documents"))
    return mixture.select(
        "doc_id", "source", "n_tokens", "source_weight", "epoch", "position"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items, match count and maximum similarity."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents.select("doc_id", "text"), benchmark).select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").cast("long").alias("n_items"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("similarity"),
        array_join(col("matches.item_id").cast("array<string>"), ",").alias("items"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under exact unigrams and a bigram filter, with a 10% holdout."""
    documents = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(0, 10)
    )
    train_documents = documents.filter("not held_out")
    # Workers keep the filter in memory, so use small batches and finish scoring before the joins start.
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}):
        scores = score_texts(documents, train_ngram_model(train_documents)).select(
            "doc_id", "held_out", "score"
        )
        scores = materialize(scores, "scores")
        baseline = compute_unigram_scores(documents, train_documents)
    return lookup_join(baseline, scores.dropDuplicates(["doc_id"]), ["doc_id"]).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def deduplicated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes that duplicate earlier documents in spans of 50 bytes or more, and hash the rest."""
    removed_bytes = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return remove_repeated_spans(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    documents = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(1, 3)
    )
    model = train_language_model(documents.filter("not held_out"))
    return identify_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a digest of the known-pattern spans, and a list of all spans.

    Spans cover the full regex match, so an assignment's span starts at the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    documents = read_corpus_table(spark, data_dir, "documents")
    pattern_kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return scan_secrets(
        documents,
        train_randomness_model(generate_labelled_samples(documents)),
        whole_matches=True,
    ).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ],
        sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out 20% of the labels from training."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = train_toxicity_model(documents, labels.filter(~_in_fold(0, 5)))
    return score_toxicity(documents, model).select(
        "doc_id",
        _in_fold(0, 5).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings.filter(col("vec_id") % 50 == 0), embeddings, k=5
    )
