"""Toxicity scoring for deobfuscated text (see :mod:`deobfuscation`).

The features (``cues``) are the words and word prefixes most strongly associated with the label. A few
expectation-maximisation (EM) iterations of a noisy-OR model attribute each toxic text to the features that
best explain it, which downweights words that merely co-occur with them. A logistic regression maps the
total weight of a text's distinct features, and their density, to a probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, log, when

from fillgauge.llm.arrays import KeyIndex, lengths_to_parent_indices, find_run_starts
from fillgauge.llm.deobfuscation import (
    CharacterModel,
    deobfuscate_text,
    train_character_model,
)
from fillgauge.llm.sampling import bounded_sample
from fillgauge.llm.texts import Words, to_list_array, map_texts, iter_text_blocks
from fillgauge.operators.joins import broadcast_if_small
from fillgauge.scratch import materialize

_STEM_BYTES = range(4, 9)
_MIN_TOXIC_TEXTS = 2
_MIN_G_STATISTIC = 6.0
# More EM iterations would drive the weight of a toxic term to zero if it always co-occurs with another.
_CREDIT_STEPS = 5
_FEATURE_COUNTS_SCHEMA = "n_words long, cues array<long>, uses array<long>"


def _extract_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature keys of all words and word prefixes, and the document index of each."""
    keys = [words.hashes()]
    doc_indices = [words.owners]
    for prefix_length in _STEM_BYTES:
        has_prefix = words.lengths >= prefix_length
        keys.append(
            words.packed.lanes[words.starts[has_prefix]] << 8 * (8 - prefix_length)
        )
        doc_indices.append(doc_indices[0][has_prefix])
    return np.concatenate(keys), np.concatenate(doc_indices)


def _count_pairs(
    doc_indices: np.ndarray, feature_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (document, feature) pairs and their counts, sorted by document index."""
    pairs = np.sort(doc_indices << 32 | feature_ids)
    starts = find_run_starts(pairs)
    return (
        pairs[starts] >> 32,
        pairs[starts] & 0xFFFFFFFF,
        np.diff(starts, append=len(pairs)),
    )


def _count_features(texts: pa.Array, index: KeyIndex) -> pa.RecordBatch:
    """Return the word count, matched features and term frequencies of each deobfuscated text."""
    words = Words.without_punctuation(texts)
    keys, doc_indices = _extract_features(words)
    matches, matched_ids = index.find(keys)
    doc_indices, feature_ids, term_counts = _count_pairs(
        doc_indices[matches], matched_ids
    )
    lengths = np.bincount(doc_indices, minlength=len(texts))
    list_columns = {
        "cues": to_list_array(feature_ids, lengths),
        "uses": to_list_array(term_counts, lengths),
    }
    return pa.record_batch({"n_words": words.counts, **list_columns})


def _flatten_feature_counts(
    features: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    doc_indices = lengths_to_parent_indices(
        pc.list_value_length(features["cues"]).to_numpy()
    )
    return (
        doc_indices,
        pc.list_flatten(features["cues"]).to_numpy(),
        pc.list_flatten(features["uses"]).to_numpy(),
    )


def _build_regression_inputs(
    features: pa.RecordBatch | pa.Table, weights: np.ndarray
) -> np.ndarray:
    """Build the design matrix: an intercept, plus log-scaled distinct feature weight and total weight per 100 words."""
    doc_indices, feature_ids, term_counts = _flatten_feature_counts(features)
    distinct_weight, total_weight = (
        np.bincount(doc_indices, weights[feature_ids] * multiplier, len(features))
        for multiplier in (1, term_counts)
    )
    density = 100 * total_weight / (features["n_words"].to_numpy() + 1)
    return np.column_stack(
        [np.ones(len(features)), np.log1p(distinct_weight), np.log1p(density)]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier: the character model, feature index, feature weights and regression coefficients."""

    characters: CharacterModel
    cues: KeyIndex
    weights: np.ndarray
    coefficients: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        features = _count_features(self.characters.restore(texts), self.cues)
        return pa.array(
            _sigmoid(
                (
                    _build_regression_inputs(features, self.weights) * self.coefficients
                ).sum(axis=1)
            )
        )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, 2 << 20):
        keys, doc_indices = _extract_features(Words.without_punctuation(block["text"]))
        keys, feature_ids = np.unique(keys, return_inverse=True)
        doc_indices, feature_ids, _ = _count_pairs(doc_indices, feature_ids)
        toxic_counts = np.bincount(
            feature_ids[block["toxic"].to_numpy()[doc_indices] > 0], minlength=len(keys)
        )
        yield pa.record_batch(
            {
                "key": keys.view(np.int64),
                "texts": np.bincount(feature_ids),
                "toxic": toxic_counts,
            }
        )


def _select_features(examples: DataFrame, max_features: int) -> np.ndarray:
    """Return the keys of the features most overrepresented in toxic texts, ranked by the G statistic."""

    def g_test_term(observed: Column, expected_rate: float) -> Column:
        return when(
            observed > 0, 2 * observed * log(observed / (col("texts") * expected_rate))
        ).otherwise(0.0)

    base_rate = min(max(examples.agg(avg("toxic")).first()[0] or 0, 1e-9), 1 - 1e-9)
    partial_counts = examples.mapInArrow(
        _count_document_frequencies, "key long, texts long, toxic long"
    )
    counts = partial_counts.groupBy("key").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    toxic_count = col("toxic")
    g_statistic = g_test_term(toxic_count, base_rate) + g_test_term(
        col("texts") - toxic_count, 1 - base_rate
    )
    is_significant = (
        (toxic_count >= _MIN_TOXIC_TEXTS)
        & (toxic_count > base_rate * col("texts"))
        & (g_statistic >= _MIN_G_STATISTIC)
    )
    top_features = (
        counts.filter(is_significant)
        .orderBy(g_statistic.desc(), "key")
        .limit(max_features)
    )
    return top_features.toArrow()["key"].to_numpy().view(np.uint64)


def _fit_feature_weights(features: pa.Table, num_features: int) -> np.ndarray:
    """Estimate the probability that each feature makes a text toxic, smoothed with one non-toxic pseudo-count."""
    (doc_indices, feature_ids, _), labels = (
        _flatten_feature_counts(features),
        features["toxic"].to_numpy(),
    )
    doc_counts = np.bincount(feature_ids, minlength=num_features) + 1
    weights = (
        np.bincount(feature_ids, labels[doc_indices], num_features) / (doc_counts + 10)
    ) ** 2
    leak_probability = 0.01
    for _ in range(_CREDIT_STEPS):
        posterior_scale = labels / -np.expm1(
            np.bincount(doc_indices, np.log1p(-weights[feature_ids]), len(labels))
            + np.log1p(-leak_probability)
        )
        weights = (
            weights
            * np.bincount(feature_ids, posterior_scale[doc_indices], num_features)
            / doc_counts
        )
        leak_probability = (leak_probability * posterior_scale.sum() + 0.01) / (
            len(labels) + 1
        )
    return weights


def _fit_logistic_regression(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit by Newton's method, with a unit-variance Gaussian prior that treats texts with no features as non-toxic."""
    prior_mean = np.array([-2.0, 0, 0])
    coefficients = np.zeros(len(prior_mean))
    for _ in range(25):
        predictions = _sigmoid(inputs @ coefficients)
        hessian = (inputs.T * predictions * (1 - predictions)) @ inputs + np.eye(
            len(prior_mean)
        )
        coefficients -= np.linalg.solve(
            hessian, inputs.T @ (predictions - labels) + coefficients - prior_mean
        )
    return coefficients


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_features: int = 2000,
) -> ToxicityModel:
    """Train the character model on all ``documents`` and the classifier on at most ``max_examples`` labelled ones.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Nulls and unknown ids in it are ignored, conflicting labels
    resolve to toxic, and examples are deduplicated. Without toxic examples, every text gets the same low score.
    """
    character_model = train_character_model(documents)
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") != 0).cast("int").alias("toxic")
    ).dropna()
    valid_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(documents, "doc_id", "left_semi")
    )
    sampled_labels = materialize(
        bounded_sample(valid_labels, max_examples, "doc_id"), "toxicity"
    )
    examples = documents.select("doc_id", "text").join(
        broadcast_if_small(sampled_labels), "doc_id"
    )
    examples = examples.select("text", "toxic").distinct()
    examples = materialize(
        examples.select(deobfuscate_text(character_model).alias("text"), "toxic"),
        "toxicity",
    )

    keys = _select_features(examples, max_features)
    index = KeyIndex(keys)
    features_col = map_texts(
        lambda texts: _count_features(texts, index).to_struct_array(),
        _FEATURE_COUNTS_SCHEMA,
    )
    features = (
        examples.select(features_col.alias("found"), "toxic")
        .select("found.*", "toxic")
        .limit(max_examples)
        .toArrow()
    )
    weights = _fit_feature_weights(features, len(keys))
    coefficients = _fit_logistic_regression(
        _build_regression_inputs(features, weights), features["toxic"].to_numpy()
    )
    return ToxicityModel(character_model, index, weights, coefficients)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with the probability (0 to 1) that each ``text`` as a whole is toxic.

    Null and empty texts score the same as texts with no matched features. All rows, including duplicates,
    and other columns are preserved, but an existing ``score`` is overwritten. Requires no shuffle.
    """
    return documents.withColumn("score", map_texts(model.scores, "double"))
