"""Text scoring with an n-gram language model backed by a log-frequency Bloom filter.

All n-grams in the training texts are counted, without pruning. Counts are pre-aggregated within each
task, so a frequent n-gram is shuffled once per few million tokens instead of once per occurrence.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_first,
    collect_set,
    inline,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from fillgauge.llm.arrays import lengths_to_offsets, find_run_starts, iter_runs
from fillgauge.llm.bloom import (
    Quantiser,
    build_segment,
    get_level_dtype,
    read_levels,
    count_keys_by_segment,
    get_key_tags,
)
from fillgauge.llm.ngrams import (
    NO_NGRAM,
    Tokens,
    is_unigram,
    iter_partial_counts,
    sum_by_text,
)
from fillgauge.llm.texts import (
    BLOCK_BYTES,
    compress_text,
    map_texts,
    pack_numbers,
    count_text_bytes,
    text_or_empty,
    unpack_numbers,
)
from fillgauge.llm.unigrams import UnigramSmoothing
from fillgauge.operators.joins import lookup_join, union_by_name
from fillgauge.scratch import materialize

_MAX_TASKS = 200_000
_BLOCKS_PER_TASK = 4
_DIGEST_BYTES = 32


@dataclass(frozen=True)
class Smoothing:
    """Witten-Bell interpolation with additively smoothed unigrams as the base distribution.

    The Bloom filter does not store how many distinct tokens follow a context. Following Heaps' law,
    this is estimated as ``diversity * sqrt(c)`` for a context seen ``c`` times.
    """

    quantiser: Quantiser
    unigrams: UnigramSmoothing
    diversity: float = 100.0

    def log10_probabilities(self, levels: np.ndarray) -> np.ndarray:
        """Return each token's log10 probability, given n-gram levels in the layout of :meth:`Tokens.ngrams`."""
        counts = self.quantiser.counts(levels[0])
        probabilities = np.minimum(self.unigrams.probability(counts), 1)
        for ngram_levels in levels[1:]:
            context_counts = np.where(ngram_levels < 0, 0, np.roll(counts, 1))
            # An n-gram cannot be more frequent than its prefix or suffix; this cap corrects most false positives.
            counts = np.minimum(
                self.quantiser.counts(ngram_levels), np.minimum(counts, context_counts)
            )
            num_successors = self.diversity * np.sqrt(np.maximum(context_counts, 1))
            probabilities = (counts + num_successors * probabilities) / (
                context_counts + num_successors
            )
        return np.log10(probabilities)


@dataclass(frozen=True)
class NgramModel:
    """A trained n-gram model. ``segments`` is a materialized table of each ``segment`` and its bit array, ``words``."""

    order: int
    smoothing: Smoothing
    segments: DataFrame
    segment_count: int
    size_bytes: int


def _pack_segment_counts(
    keys: np.ndarray, counts: np.ndarray, segment_count: int
) -> pa.RecordBatch:
    """Pack a task's sorted counts into one row per segment. Most n-grams occur once, so counts of 1 are omitted."""
    (segments, lengths), is_repeated = (
        count_keys_by_segment(keys, segment_count),
        counts > 1,
    )
    repeated_lengths = np.add.reduceat(is_repeated, lengths_to_offsets(lengths)[:-1])
    return pa.record_batch(
        {
            "segment": segments,
            "singles": pack_numbers(
                get_key_tags(keys[~is_repeated]), lengths - repeated_lengths
            ),
            "repeated": pack_numbers(get_key_tags(keys[is_repeated]), repeated_lengths),
            "counts": pack_numbers(
                counts[is_repeated].astype(np.int32), repeated_lengths
            ),
        }
    )


def _merge_segment_counts(partial_counts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Merge a segment's partial counts into distinct tags and their total counts."""
    tags = np.concatenate(
        [
            unpack_numbers(partial_counts[name], np.uint32)
            for name in ("repeated", "singles")
        ]
    )
    repeated_counts = unpack_numbers(partial_counts["counts"], np.int32)
    counts = np.append(
        repeated_counts, np.ones(len(tags) - len(repeated_counts), np.int64)
    )
    sort_indices = np.argsort(tags)
    starts = find_run_starts(tags[sort_indices])
    return tags[sort_indices[starts]], np.add.reduceat(counts[sort_indices], starts)


def train_ngram_model(
    documents: DataFrame,
    order: int = 2,
    base: float = 1.5,
    bits_per_entry: int = 10,
    segment_bytes: int = 4 << 20,
) -> NgramModel:
    """Count all n-grams up to ``order`` in each full ``text`` and store the counts in a Bloom filter.

    ``base`` is the ratio between consecutive quantised counts. With 10 ``bits_per_entry`` the false
    positive rate is about 2% per probe. Each segment covers about ``segment_bytes`` of text and is built
    by one task. Null is treated as empty text, which has one token. Duplicate rows are each counted.
    """
    if order < 1 or base <= 1:
        raise ValueError("The order must be at least 1 and the base above 1")
    texts = documents.select(text_or_empty().alias("text"))
    quantiser = Quantiser(base)
    segment_count = count_text_bytes(texts) * max(order - 1, 1) // segment_bytes + 1

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in iter_partial_counts(batches, order):
            yield _pack_segment_counts(keys, counts, segment_count)

    def build_segment_row(group: pa.Table) -> pa.Table:
        tags, counts = _merge_segment_counts(group)
        words = build_segment(tags, quantiser.levels(counts), bits_per_entry)
        unigram_counts = counts[is_unigram(tags)]
        row = {
            "words": words.tobytes(),
            "size": len(words),
            "tokens": unigram_counts.sum(),
            "vocabulary": len(unigram_counts),
        }
        return pa.Table.from_pylist([{"segment": group["segment"][0].as_py(), **row}])

    partial_counts = texts.mapInArrow(
        count_ngrams, "segment long, singles binary, repeated binary, counts binary"
    )
    by_segment = partial_counts.repartition(
        min(segment_count, _MAX_TASKS), "segment"
    ).groupBy("segment")
    segment_rows = by_segment.applyInArrow(
        build_segment_row,
        "segment long, words binary, size long, tokens long, vocabulary long",
    )
    segments = materialize(segment_rows, "ngrams")
    size, token_count, vocab_size = (
        total or 0
        for total in segments.groupBy().sum("size", "tokens", "vocabulary").first()
    )
    smoothing = Smoothing(quantiser, UnigramSmoothing(token_count, vocab_size))
    return NgramModel(
        order,
        smoothing,
        segments.select("segment", "words", "size"),
        segment_count,
        8 * size,
    )


def _compute_scores(
    texts: pa.Array,
    order: int,
    smoothing: Smoothing,
    lookup_levels: Callable[[np.ndarray], np.ndarray],
) -> pa.Array:
    """Score each text. ``lookup_levels`` returns the levels of the texts' distinct n-grams in key order."""
    tokens = Tokens.of(texts)
    keys, inverse = np.unique(tokens.ngrams(order).ravel(), return_inverse=True)
    levels = np.where(keys == NO_NGRAM, -1, lookup_levels(keys))
    return pa.array(
        sum_by_text(
            smoothing.log10_probabilities(levels[inverse].reshape(order, -1)),
            tokens.counts,
        )
    )


def _score_with_broadcast(model: NgramModel) -> Column:
    sizes = np.ones(model.segment_count, np.int64)
    for segment, size in model.segments.select("segment", "size").collect():
        sizes[segment] = size
    offsets = lengths_to_offsets(sizes)
    words = np.zeros(offsets[-1], np.uint64)
    for segment, segment_data in model.segments.select(
        "segment", "words"
    ).toLocalIterator():
        words[offsets[segment] : offsets[segment + 1]] = np.frombuffer(
            segment_data, np.uint64
        )
    broadcast_filter = model.segments.sparkSession.sparkContext.broadcast(words)
    order = model.order
    smoothing = model.smoothing
    max_level = len(model.smoothing.quantiser.bounds)

    def score_batch(texts: pa.Array) -> pa.Array:
        return _compute_scores(
            texts,
            order,
            smoothing,
            lambda keys: read_levels(broadcast_filter.value, offsets, keys, max_level),
        )

    # Every worker holds the full Bloom filter, so use smaller batches to limit memory usage.
    return map_texts(score_batch, "double", BLOCK_BYTES // 2)


def _probe_segments(
    requests: DataFrame, model: NgramModel, num_partitions: int
) -> DataFrame:
    """Look up the ``levels`` of the ``tags`` that each ``block`` requests from a ``segment``.

    Each segment is sorted ahead of its requests so that they can be streamed. A task therefore holds only
    one segment and one batch in memory, even when every block requests the same frequent n-gram.
    """
    max_level = len(model.smoothing.quantiser.bounds)

    def probe_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment_cache = {}
        empty_segment = np.zeros(1, np.uint64)
        for rows in (
            batch[run]
            for batch in batches
            for run in iter_runs(batch["segment"].to_numpy())
        ):
            segment = rows["segment"][0].as_py()
            if not rows["block"][0].is_valid:
                segment_cache = {segment: unpack_numbers(rows["words"][:1], np.uint64)}
                rows = rows[1:]
            words = segment_cache.get(segment, empty_segment)
            tags = unpack_numbers(rows["tags"], np.uint32)
            levels = read_levels(
                words, np.array([0, len(words)]), tags.astype(np.uint64), max_level
            )
            lengths = pc.binary_length(rows["tags"]).to_numpy() // tags.itemsize
            yield rows.select(["block", "segment"]).append_column(
                "levels", pack_numbers(levels, lengths)
            )

    combined = union_by_name(
        requests, model.segments.select("segment", "words")
    ).repartition(num_partitions, "segment")
    combined = combined.sortWithinPartitions("segment", asc_nulls_first("block"))
    return combined.mapInArrow(
        probe_partition, "block long, segment long, levels binary"
    )


def _score_with_shuffle(
    texts: DataFrame, model: NgramModel, block_bytes: int
) -> DataFrame:
    """Compute the ``score`` of each distinct ``digest`` and ``text`` without broadcasting the Bloom filter.

    Texts are hash-partitioned into blocks by digest. A block sends each segment one row with the tags of its
    distinct n-grams in that segment, and receives only their levels, in the same order. The result does not
    depend on row order or partitioning, so tasks are safe to retry.
    """
    order = model.order
    smoothing = model.smoothing
    segment_count = model.segment_count
    block_count = count_text_bytes(texts, per_row=_DIGEST_BYTES) // block_bytes + 1
    num_partitions = min(
        max(block_count, segment_count) // _BLOCKS_PER_TASK + 1, _MAX_TASKS
    )

    def decompress_texts(block: pa.Table) -> pa.Array:
        return pa.array(
            map(zstandard.ZstdDecompressor().decompress, block["text"].to_pylist())
        ).cast(pa.string())

    def build_requests(block: pa.Table) -> pa.Table:
        keys = np.sort(Tokens.of(decompress_texts(block)).ngrams(order), axis=None)
        keys = keys[find_run_starts(keys)]
        segments, lengths = count_keys_by_segment(keys, segment_count)
        block_ids = pa.repeat(block["block"][0], len(segments))
        return pa.table(
            {
                "block": block_ids,
                "segment": segments,
                "tags": pack_numbers(get_key_tags(keys), lengths),
            }
        )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        levels = unpack_numbers(
            responses.sort_by("segment")["levels"],
            get_level_dtype(len(smoothing.quantiser.bounds)),
        )
        scores = _compute_scores(
            decompress_texts(block), order, smoothing, lambda keys: levels
        )
        return pa.table({"digest": block["digest"], "score": scores})

    bucketed = texts.withColumns(
        {"block": pmod(xxhash64("digest"), block_count), "text": compress_text()}
    )
    # collect_set deduplicates before and after the shuffle, so heavily duplicated texts do not skew block sizes.
    deduplicated = bucketed.groupBy("block").agg(
        collect_set(struct("digest", "text")).alias("texts")
    )
    blocks = deduplicated.select("block", inline("texts")).groupBy("block")
    responses = _probe_segments(
        blocks.applyInArrow(build_requests, "block long, segment long, tags binary"),
        model,
        num_partitions,
    )
    return blocks.cogroup(responses.groupBy("block")).applyInArrow(
        score_block, "digest binary, score double"
    )


def score_texts(
    documents: DataFrame,
    model: NgramModel,
    max_broadcast_bytes: int = 256 << 20,
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Add ``score``: the model's log10 probability of each full ``text``, including its end token.

    Null is treated as empty text, and a model trained on an empty corpus scores every text 0. All rows are
    preserved, including duplicates. An existing ``score`` column is overwritten and other columns pass through.

    A Bloom filter of up to ``max_broadcast_bytes`` is broadcast to avoid a shuffle. A larger one stays
    distributed, and the distinct n-grams of each block of about ``block_bytes`` of text are shuffled to its
    segments. Both strategies produce bit-identical scores.
    """
    if model.size_bytes <= max_broadcast_bytes:
        return documents.withColumn("score", _score_with_broadcast(model))
    digest = unhex(sha2(text_or_empty(), 8 * _DIGEST_BYTES)).alias("digest")
    scores = _score_with_shuffle(
        documents.select(digest, text_or_empty().alias("text")), model, block_bytes
    )
    rows = documents.drop("score").select(struct("*").alias("row"), digest)
    return lookup_join(rows, scores, ["digest"]).select("row.*", "score")
