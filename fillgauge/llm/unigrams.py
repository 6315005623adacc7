"""An exact unigram model, used as a baseline for the scores of approximate models."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    size,
)

from fillgauge.llm.arrays import KeyIndex
from fillgauge.llm.ngrams import Tokens, iter_partial_counts, sum_by_text
from fillgauge.llm.texts import to_list_array, map_texts, text_or_empty
from fillgauge.operators.joins import lookup_join, union_by_name
from fillgauge.scratch import materialize


@dataclass(frozen=True)
class UnigramSmoothing:
    """Additive smoothing over the training ``vocabulary`` plus one out-of-vocabulary token."""

    tokens: int
    vocabulary: int
    pseudo_count: float = 0.1

    def probability(self, count: np.ndarray | Column) -> np.ndarray | Column:
        return (count + self.pseudo_count) / (
            self.tokens + self.pseudo_count * (self.vocabulary + 1)
        )


def count_tokens(documents: DataFrame) -> DataFrame:
    """Count the occurrences of each token in ``text`` by its 64-bit ``key``, treating nulls as empty strings."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in iter_partial_counts(batches, order=1):
            yield pa.record_batch({"key": keys.view(np.int64), "count": counts})

    partial_counts = documents.select(text_or_empty().alias("text")).mapInArrow(
        count_partition, "key long, count long"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def compute_unigram_scores(
    documents: DataFrame,
    training_documents: DataFrame,
    max_broadcast_tokens: int = 1 << 22,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` (log10 probability) per row.

    Null text is treated as empty, duplicate rows are preserved, and other columns are ignored.

    Tokens with a relative training frequency of at least ``1 / max_broadcast_tokens`` are looked up map-side,
    which bounds the lookup table at ``max_broadcast_tokens`` entries. Only rarer tokens are shuffled.
    """
    counts = materialize(count_tokens(training_documents), "unigrams")
    total_tokens, vocab_size = counts.agg(
        coalesce(F.sum("count"), lit(0)), F.count("*")
    ).first()
    smoothing = UnigramSmoothing(total_tokens, vocab_size)
    frequent_tokens = counts.filter(
        col("count") >= total_tokens / max_broadcast_tokens
    ).toArrow()
    index = KeyIndex(frequent_tokens["key"].to_numpy().view(np.uint64))
    log_probabilities = np.log10(
        smoothing.probability(frequent_tokens["count"].to_numpy())
    )

    def score_frequent_tokens(texts: pa.Array) -> pa.StructArray:
        tokens = Tokens.of(texts)
        matches, token_ids = index.find(tokens.keys)
        scores = np.zeros(len(tokens.keys))
        is_rare = np.ones(len(tokens.keys), bool)
        scores[matches], is_rare[matches] = log_probabilities[token_ids], False
        rare_keys = to_list_array(
            tokens.keys[is_rare].view(np.int64), sum_by_text(is_rare, tokens.counts)
        )
        fields = {
            "n_tokens": tokens.counts,
            "base_score": sum_by_text(scores, tokens.counts),
            "rare": rare_keys,
        }
        return pa.record_batch(fields).to_struct_array()

    scores_col = map_texts(
        score_frequent_tokens, "n_tokens long, base_score double, rare array<long>"
    )
    partial_scores = documents.select("doc_id", scores_col.alias("fields")).select(
        "doc_id", "fields.*"
    )
    # The row id distinguishes duplicate rows. Materialize it so it stays stable across downstream task retries.
    partial_scores = materialize(
        partial_scores.withColumn("row", monotonically_increasing_id()), "unigrams"
    )
    count = coalesce("count", lit(0))
    rare_scores = lookup_join(
        partial_scores.select("row", explode("rare").alias("key")), counts, ["key"]
    ).select(
        "row",
        (count > 0).cast("long").alias("n_known"),
        log10(smoothing.probability(count)).alias("base_score"),
    )
    frequent_scores = partial_scores.withColumn(
        "n_known", col("n_tokens") - size("rare")
    ).drop("rare")
    aggregations = [
        F.max("doc_id").alias("doc_id"),
        F.max("n_tokens").alias("n_tokens"),
        F.sum("n_known").alias("n_known"),
        lit(total_tokens).cast("long").alias("train_tokens"),
        F.sum("base_score").alias("base_score"),
    ]
    return (
        union_by_name(frequent_scores, rare_scores)
        .groupBy("row")
        .agg(*aggregations)
        .drop("row")
    )
