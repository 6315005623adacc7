"""Language identification with a small byte-level convolutional network.

Texts are split into fixed-length windows. Each window's byte embeddings pass through convolution
filters of several widths, max pooling and a softmax layer to produce language probabilities. A text's
probabilities are the mean over all its windows, weighted by letter count.

An extra noise class is trained on random characters. It is never predicted, but it absorbs probability
mass for gibberish and unseen scripts, which a softmax over the languages alone would label with high
confidence.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, length, lit, struct, substring

from fillgauge.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from fillgauge.llm.sampling import uniform_hash
from fillgauge.llm.texts import (
    PackedBytes,
    map_texts,
    text_or_empty,
    with_struct_fields,
)
from fillgauge.operators.joins import broadcast_if_small
from fillgauge.scratch import materialize

UNDETERMINED = "und"

_WINDOW_BYTES = 64
_FILTER_WIDTHS = np.repeat([2, 3, 5], 16)
_MAX_FILTER_WIDTH = int(_FILTER_WIDTHS.max())
_EMBEDDING_DIM = 8
_BATCH_SIZE = 128
_NOISE_SAMPLES_PER_BATCH = 16
_EXCERPT_CHARACTERS = 1024
_LETTER = r"\p{L}"
_IS_LETTER_BYTE = np.array(
    [byte >= 128 or bytes([byte]).isalpha() for byte in range(256)]
)


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Extract a byte window at each start, with overlap for the widest filter and space padding past its end."""
    width = _WINDOW_BYTES + _MAX_FILTER_WIDTH - 1
    windows = sliding_window_view(np.pad(data, (0, width)), width)[starts]
    windows[np.arange(width) >= (ends - starts)[:, None]] = ord(" ")
    return windows


def _lower_case_bytes(texts: pa.Array) -> PackedBytes:
    """Lowercase and pack the texts, prepending a space so the first word also has a leading boundary."""
    return PackedBytes.of(
        pc.binary_join_element_wise("", pc.utf8_lower(texts).cast(pa.string()), " ")
    )


@dataclass
class ByteConvNet:
    """Byte-level CNN classifier, holding its language labels and weights."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, languages: list[str], rng: np.random.Generator) -> "ByteConvNet":
        def sample_normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        filters = (
            sample_normal(0.2, _MAX_FILTER_WIDTH * _EMBEDDING_DIM, len(_FILTER_WIDTHS))
            * cls._filter_mask()
        )
        output = sample_normal(0.1, len(_FILTER_WIDTHS), len(languages) + 1)
        return cls(
            languages,
            sample_normal(0.3, 256, _EMBEDDING_DIM),
            filters,
            output,
            sample_normal(0, len(languages) + 1),
        )

    @staticmethod
    def _filter_mask() -> np.ndarray:
        """Return a mask that zeroes weights beyond each filter's width, so all widths can share one matrix."""
        return (
            np.arange(_MAX_FILTER_WIDTH * _EMBEDDING_DIM)[:, None]
            < _FILTER_WIDTHS * _EMBEDDING_DIM
        )

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.embedding, self.filters, self.output, self.bias]

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Return convolution input patches, indexed by position and window, as a zero-copy view of the embeddings."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        return sliding_window_view(
            embedded, _MAX_FILTER_WIDTH * _EMBEDDING_DIM, axis=1
        )[:, ::_EMBEDDING_DIM].transpose(1, 0, 2)

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.output + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def window_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities for each window, with the noise class last."""
        batches = (
            windows[start : start + _BATCH_SIZE]
            for start in range(0, len(windows), _BATCH_SIZE)
        )
        return self._softmax(
            np.concatenate(
                [(self._patches(batch) @ self.filters).max(axis=0) for batch in batches]
            )
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss, in the order of :attr:`weights`."""
        patches = self._patches(windows)
        activations = patches @ self.filters
        max_positions = activations.argmax(axis=0)
        pooled = activations.max(axis=0)
        logits_grad = (
            self._softmax(pooled) - (labels[:, None] == np.arange(len(self.bias)))
        ) / len(labels)
        pooled_grad = logits_grad @ self.output.T
        rows = np.arange(len(windows))[:, None]
        filters_grad = (
            np.einsum("nfp,nf->pf", patches[max_positions, rows], pooled_grad)
            * self._filter_mask()
        )
        patch_bytes = sliding_window_view(windows, _MAX_FILTER_WIDTH, axis=1)[
            rows, max_positions
        ].ravel()
        patch_grad = (pooled_grad[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_DIM
        )
        embedding_grad = np.stack(
            [np.bincount(patch_bytes, column, 256) for column in patch_grad.T], axis=1
        )
        return [
            embedding_grad,
            filters_grad,
            pooled.T @ logits_grad,
            logits_grad.sum(axis=0),
        ]

    def text_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return one row of language probabilities per text, aggregated over all its windows."""
        packed = _lower_case_bytes(texts)
        window_counts = -(-packed.lengths // _WINDOW_BYTES)
        text_indices = lengths_to_parent_indices(window_counts)
        starts = packed.offsets[text_indices] + _WINDOW_BYTES * concat_ranges(
            0, window_counts
        )
        windows = _extract_windows(
            packed.data, starts, packed.offsets[text_indices + 1]
        )
        letter_counts = np.maximum(
            _IS_LETTER_BYTE.take(windows).sum(axis=1, keepdims=True), 1e-6
        )
        totals = np.add.reduceat(
            self.window_probabilities(windows) * letter_counts,
            lengths_to_offsets(window_counts)[:-1],
        )
        return totals[:, :-1] / totals.sum(axis=1, keepdims=True)


def _sample_excerpts(labelled: DataFrame, max_examples: int) -> pa.Table:
    """Sample about the same number of rows per language and take one excerpt from each at a random offset."""
    rows = labelled.filter(col("lang").isNotNull()).select(
        "lang", text_or_empty().alias("text")
    )
    lang_counts = materialize(rows.groupBy("lang").count(), "languages")
    quota = max_examples / max(lang_counts.count(), 1)
    sampled = rows.join(broadcast_if_small(lang_counts), "lang").filter(
        uniform_hash("text") * col("count") < quota
    )
    max_offset = greatest(length("text") - _EXCERPT_CHARACTERS, lit(0))
    excerpt = substring(
        "text",
        (uniform_hash("text", "lang") * max_offset).cast("int") + 1,
        _EXCERPT_CHARACTERS,
    )
    excerpts = sampled.select("lang", excerpt.alias("text")).distinct()
    return (
        excerpts.orderBy(uniform_hash("lang", "text"))
        .limit(max_examples)
        .filter(col("text").rlike(_LETTER))
        .toArrow()
    )


def _make_noise_windows(windows: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Replace the letters in each window with random ASCII letters or random non-ASCII bytes."""
    low, high = np.array([[ord("a"), ord("z") + 1], [128, 256]])[
        rng.integers(2, size=len(windows))
    ].T[..., None]
    return np.where(
        _IS_LETTER_BYTE.take(windows), rng.integers(low, high, windows.shape), windows
    )


def train_language_model(
    labelled: DataFrame, max_examples: int = 12_000, steps: int = 800, seed: int = 0
) -> ByteConvNet:
    """Train the model with Adam on excerpts from at most ``max_examples`` rows of ``text`` and ``lang``.

    Rows with a null ``lang`` or no letters are skipped, and duplicate rows count once. If no rows
    remain, the model has no languages and labels every text as undetermined.
    """
    examples = _sample_excerpts(labelled, max_examples)
    rng = np.random.default_rng(seed)
    languages, labels, class_counts = np.unique(
        examples["lang"].to_numpy(), return_inverse=True, return_counts=True
    )
    model = ByteConvNet.untrained(languages.tolist(), rng)
    if not len(languages):
        return model
    packed = _lower_case_bytes(examples["text"].combine_chunks())
    batches = rng.choice(
        len(labels), (steps, _BATCH_SIZE), p=1 / (class_counts[labels] * len(languages))
    )
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model.weights] for _ in range(2)
    )
    for step, batch in enumerate(batches, 1):
        starts = packed.offsets[batch] + rng.integers(
            np.maximum(packed.lengths[batch] - _WINDOW_BYTES, 0) + 1
        )
        # Randomly truncate some windows to simulate short texts.
        ends = np.minimum(
            packed.offsets[batch + 1],
            starts + rng.integers(8, 4 * _WINDOW_BYTES, _BATCH_SIZE),
        )
        windows = _extract_windows(packed.data, starts, ends)
        batch_labels = labels[batch]
        windows[:_NOISE_SAMPLES_PER_BATCH] = _make_noise_windows(
            windows[:_NOISE_SAMPLES_PER_BATCH], rng
        )
        batch_labels[:_NOISE_SAMPLES_PER_BATCH] = len(languages)
        gradients = model.gradients(windows, batch_labels)
        step_size = (
            0.02 * (1 - (step - 1) / steps) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        )
        for weights, gradient, first_moment, second_moment in zip(
            model.weights, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model


def _build_prediction_column(model: ByteConvNet) -> Column:
    def predict(texts: pa.Array) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if model.languages:
            has_letters = pc.match_substring_regex(texts, _LETTER).to_numpy(
                zero_copy_only=False
            )
            probabilities = model.text_probabilities(texts)[has_letters]
            labels[has_letters] = np.array(model.languages, object)[
                probabilities.argmax(axis=1)
            ]
            scores[has_letters] = probabilities.max(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )

    return map_texts(predict, "lang_pred string, score double")


def identify_language(documents: DataFrame, model: ByteConvNet) -> DataFrame:
    """Add the most likely language of each full ``text`` as ``lang_pred``, and its probability as ``score``.

    Texts that are null or have no letters get ``und`` with score 0. Ties go to the language that sorts
    first. All rows are preserved, including duplicates. Existing ``lang_pred`` and ``score`` columns are
    overwritten and other columns pass through. Requires no shuffle.
    """
    return with_struct_fields(
        documents, _build_prediction_column(model), "lang_pred", "score"
    )


def filter_by_language_score(
    documents: DataFrame, model: ByteConvNet, min_score: float = 0.35
) -> DataFrame:
    """Keep rows for which :func:`identify_language` detects a language with a score of at least ``min_score``.

    Rows are returned unchanged. The default threshold keeps texts that mix two languages. Texts that are
    null or have no letters are always dropped; a model with no languages drops only those.
    """
    if not model.languages:
        return documents.filter(col("text").rlike(_LETTER))
    predictions = documents.select(
        struct("*").alias("row"), _build_prediction_column(model).alias("found")
    )
    is_confident = (col("found.lang_pred") != UNDETERMINED) & (
        col("found.score") >= min_score
    )
    return predictions.filter(is_confident).select("row.*")
