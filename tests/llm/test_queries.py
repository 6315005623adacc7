"""Test the built-in queries and the pipeline on the sample tables."""

import hashlib
import zlib

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from fillgauge.llm import queries
from tests.llm import test_near_duplicates, test_neighbours, test_repeated_spans
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def corpus(sample_dir):
    return (
        pd.read_parquet(f"{sample_dir}/documents.parquet")
        .set_index("doc_id")
        .sort_index()
    )


@pytest.fixture
def run(spark, sample_dir):
    return (
        lambda query, data_dir=sample_dir: query(spark, data_dir)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )


def assign_folds(doc_ids, num_folds):
    return np.array(
        [zlib.crc32(str(doc_id).encode()) % num_folds for doc_id in doc_ids]
    )


def test_contamination_flags_all_verbatim_matches_with_few_false_positives(
    run, corpus, sample_dir
):
    benchmark_items = pd.read_parquet(f"{sample_dir}/benchmark.parquet")["text"]
    has_verbatim_match = corpus["text"].map(
        lambda text: any(item in text for item in benchmark_items)
    )
    flagged = run(queries.benchmark_contamination)["contaminated"]
    assert (
        has_verbatim_match.any()
        and flagged[has_verbatim_match].all()
        and flagged.sum() <= 1.1 * has_verbatim_match.sum()
    )


def test_bigrams_outperform_unigrams_on_held_out_documents(run, corpus):
    scores = run(queries.language_model_scores)
    held_out = scores[scores["held_out"]]
    assert list(scores["held_out"]) == list(assign_folds(corpus.index, 10) == 0)
    assert list(scores["n_tokens"]) == [
        len(text.encode().split()) + 1 for text in corpus["text"]
    ]
    assert set(scores["train_tokens"]) == {
        scores["n_tokens"].sum() - held_out["n_tokens"].sum()
    }
    assert held_out["base_score"].sum() < held_out["score"].sum() < 0


def test_deduplicated_bytes_match_brute_force(run, corpus):
    expected = [
        [
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        ]
        for _, size, spans, retained_bytes in test_repeated_spans.brute_force_remove_spans(
            corpus["text"], 50
        )
    ]
    assert run(queries.deduplicated_bytes).values.tolist() == expected


def test_language_id_accuracy_on_held_out_documents(run, corpus):
    predictions = run(queries.document_languages)
    assert list(predictions["held_out"]) == list(assign_folds(corpus.index, 3) == 1)
    assert (predictions["lang_pred"] == corpus["lang"])[
        predictions["held_out"]
    ].mean() >= 0.98


def test_simhash_groups_match_brute_force(run):
    groups = run(queries.simhash_groups)
    expected = test_near_duplicates.brute_force_components(
        [int(hex_fingerprint, 16) for hex_fingerprint in groups["fingerprint"]], 3
    )
    assert groups["fingerprint"].str.fullmatch("[0-9a-f]{16}").all()
    assert list(groups["component_id"].items()) == expected


def test_toxicity_error_rates_on_held_out_documents(run, large_sample_dir):
    labels = pd.read_parquet(f"{large_sample_dir}/labels.parquet").set_index("doc_id")
    predictions = run(queries.toxicity_scores, large_sample_dir)
    assert list(predictions["held_out"]) == list(
        assign_folds(predictions.index, 5) == 0
    )
    positive_rates = (
        predictions[predictions["held_out"]]
        .join(labels, how="inner")
        .groupby("toxic")["predicted"]
        .mean()
    )
    assert positive_rates[0] < 0.01 and positive_rates[1] > 0.85


def test_neighbour_recall(spark, large_sample_dir):
    embeddings = pd.read_parquet(f"{large_sample_dir}/embeddings.parquet").sort_values(
        "vec_id"
    )
    true_neighbours = test_neighbours.brute_force_neighbours(
        np.stack(embeddings["embedding"]).astype(float), range(0, len(embeddings), 50)
    )
    expected_pairs = {(query_id, vec_id) for query_id, _, vec_id, _ in true_neighbours}
    actual_pairs = {
        (row.query_id, row.vec_id)
        for row in queries.embedding_neighbours(spark, large_sample_dir).collect()
    }
    assert len(actual_pairs) == len(expected_pairs) and len(
        actual_pairs & expected_pairs
    ) >= 0.9 * len(expected_pairs)


def test_balanced_sources_are_not_resampled(run, corpus):
    assert list(run(queries.source_mixture).index) == list(corpus.index)


@pytest.mark.parametrize(
    "query",
    [queries.deduplicated_bytes, queries.language_model_scores, queries.simhash_groups],
)
def test_result_is_recomputed_after_all_shuffle_output_is_lost(
    spark, sample_dir, query
):
    result = query(spark, sample_dir)
    spark_env = spark.sparkContext._jsc.sc().env()
    expected = result.toArrow()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result, expected)
