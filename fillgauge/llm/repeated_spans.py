"""Exact substring deduplication across documents, using one suffix array per shard.

Texts are split into fragments so that identical windows land in the same shard (see :mod:`fragments` and
:mod:`parcels`). Each shard drops fragments that cannot match, deduplicates the rest and builds a suffix array.
Longest common prefixes then group identical windows, and all but those with the smallest ``doc_id`` are marked
for removal. The result is exact over the whole corpus, regardless of the number of shards.
"""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, collect_set, desc, sort_array

from fillgauge.llm.arrays import KeyIndex, lengths_to_parent_indices, concat_ranges
from fillgauge.llm.fragments import FragmentSplitter
from fillgauge.llm.parcels import (
    NO_OWNER,
    shard_fragments,
    deduplicate_fragments,
    is_known_duplicate,
    flag_duplicate_fragments,
    unpack_fragments,
)
from fillgauge.llm.sampling import uniform_hash
from fillgauge.llm.suffix_arrays import build_plcp_array, build_suffix_array
from fillgauge.llm.texts import (
    PackedBytes,
    compress_text,
    to_list_array,
    iter_text_blocks,
    count_text_bytes,
    text_or_empty,
)
from fillgauge.scratch import materialize
from fillgauge.session import scoped_settings

_MAX_HOT_KEYS = 1 << 20
_SAMPLES_PER_HOT_KEY = 128
_MAX_TASKS = 200_000


def _find_hot_keys(
    texts: DataFrame, splitter: FragmentSplitter, max_fragments: int
) -> KeyIndex:
    """Find routing keys with more than ``max_fragments`` fragments from a sample. Errors only affect shard balance."""

    def extract_routing_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            for chunks in splitter.pieces(block):
                for width in splitter.widths[:-1]:
                    routing_keys = splitter.around_anchors(chunks, width)[
                        "route"
                    ].to_numpy()
                    yield pa.record_batch({"route": routing_keys.view(np.int64)})

    fraction = min(1, _SAMPLES_PER_HOT_KEY / max_fragments)
    key_counts = (
        texts.filter(uniform_hash("doc_id") < fraction)
        .mapInArrow(extract_routing_keys, "route long")
        .groupBy("route")
        .count()
    )
    hot_keys = key_counts.filter(col("count") > fraction * max_fragments).orderBy(
        desc("count"), "route"
    )
    return KeyIndex(
        hot_keys.limit(_MAX_HOT_KEYS).toArrow()["route"].to_numpy().view(np.uint64)
    )


def _encode_spans(
    documents: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {"doc_id": documents, "mark": starts.astype(np.int64) << 32 | ends}
    )


def _encode_fragment_spans(fragments: pa.Table) -> pa.RecordBatch:
    doc_ids, starts, lengths = (
        fragments[name].to_numpy() for name in ("doc_id", "start", "length")
    )
    return _encode_spans(doc_ids, starts, starts + lengths)


def _min_owner_per_window(
    shard: PackedBytes, owners: np.ndarray, window_size: int
) -> np.ndarray:
    """Return, for the window at each position, the smallest owner id among the fragments containing the same bytes."""
    window_counts = shard.lengths - window_size + 1
    window_owners = np.full(shard.offsets[-1], NO_OWNER)
    window_owners[concat_ranges(shard.offsets[:-1], window_counts)] = np.repeat(
        owners, window_counts
    )
    suffixes = build_suffix_array(shard)
    group_starts = np.flatnonzero(
        build_plcp_array(shard, suffixes)[suffixes] < window_size
    )
    min_owners = np.minimum.reduceat(window_owners[suffixes], group_starts)
    window_owners[suffixes] = np.repeat(
        min_owners, np.diff(group_starts, append=len(suffixes))
    )
    return window_owners


def _find_duplicate_windows(fragments: pa.Table, window_size: int) -> pa.RecordBatch:
    """Return encoded spans for runs of windows that also occur in a fragment of an earlier document."""
    distinct_strings, owners, string_idx = deduplicate_fragments(fragments)
    shard = PackedBytes.of(distinct_strings)
    doc_ids = fragments["doc_id"].to_numpy()
    window_counts = shard.lengths[string_idx] - window_size + 1
    fragment_idx = lengths_to_parent_indices(window_counts)
    window_offsets = concat_ranges(0, window_counts)
    is_duplicate = (
        _min_owner_per_window(shard, owners, window_size)[
            shard.offsets[string_idx[fragment_idx]] + window_offsets
        ]
        < doc_ids[fragment_idx]
    )
    continues_run = is_duplicate & np.roll(is_duplicate, 1) & (window_offsets > 0)
    is_run_start = is_duplicate & ~continues_run
    is_run_end = is_duplicate & ~np.roll(continues_run, -1)
    starts = fragments["start"].to_numpy()[fragment_idx[is_run_start]]
    return _encode_spans(
        doc_ids[fragment_idx[is_run_start]],
        starts + window_offsets[is_run_start],
        starts + window_offsets[is_run_end] + window_size,
    )


def _find_duplicate_spans(
    texts: DataFrame, splitter: FragmentSplitter, shard_bytes: int, fan_out: int
) -> DataFrame:
    """Return duplicate byte spans, which may overlap, as ``doc_id`` and a ``mark`` that encodes start and end."""
    windows_per_fragment = (splitter.window - splitter.anchor) / 2 + 1
    fragment_bytes = windows_per_fragment + splitter.window - 1
    num_shards = (
        int(
            count_text_bytes(texts)
            / windows_per_fragment
            * fragment_bytes
            / shard_bytes
        )
        + 1
    )
    splitter = replace(
        splitter,
        crowded=_find_hot_keys(
            texts, splitter, int(shard_bytes / fragment_bytes / 2) + 1
        ),
    )

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        buffered_bytes = 0
        buffer_limit = 3 * shard_bytes
        for incoming in unpack_fragments(batches):
            is_duplicate = is_known_duplicate(incoming)
            yield _encode_fragment_spans(incoming.filter(is_duplicate))
            buffer.append(incoming.filter(~is_duplicate))
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes > buffer_limit:
                fragments = pa.concat_tables(buffer)
                is_duplicate = flag_duplicate_fragments(fragments)
                yield _encode_fragment_spans(fragments.filter(is_duplicate))
                buffer = [fragments.filter(~is_duplicate)]
                buffered_bytes = buffer[0].nbytes
                buffer_limit = max(buffer_limit, 2 * buffer[0].nbytes)
        fragments = pa.concat_tables(buffer).combine_chunks()
        if len(fragments := fragments.filter(splitter.may_repeat(fragments))):
            yield _find_duplicate_windows(fragments, splitter.window)

    packed = shard_fragments(texts, splitter, num_shards, fan_out).repartition(
        min(num_shards, _MAX_TASKS), "shard"
    )
    return packed.groupBy("shard").applyInArrow(search_shard, "doc_id long, mark long")


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decompress = zstandard.ZstdDecompressor().decompress
    for block in iter_text_blocks(batches):
        sizes, deduplicated_texts, span_bounds = [], [], []
        for compressed, encoded_spans in zip(
            block["text"].to_pylist(), block["marks"].to_numpy(zero_copy_only=False)
        ):
            text, starts, ends = (
                decompress(compressed),
                encoded_spans >> 32,
                np.maximum.accumulate(encoded_spans & 0xFFFFFFFF),
            )
            has_gap = starts[1:] > ends[:-1]
            starts, ends = np.append(starts[:1], starts[1:][has_gap]), np.append(
                ends[:-1][has_gap], ends[-1:]
            )
            sizes.append(len(text))
            deduplicated_texts.append(
                b"".join(
                    text[end:start]
                    for end, start in zip([0, *ends], [*starts, len(text)])
                )
            )
            span_bounds.append(np.stack([starts, ends]))
        spans = pa.StructArray.from_arrays(
            list(np.hstack(span_bounds)), ["start", "end"]
        )
        removed_spans = to_list_array(
            spans, np.array([bounds.shape[1] for bounds in span_bounds])
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_bytes": sizes,
                "removed": removed_spans,
                "kept": deduplicated_texts,
            }
        )


def remove_repeated_spans(
    documents: DataFrame,
    min_bytes: int = 50,
    anchor_bytes: int = 12,
    shard_bytes: int = 8 << 20,
    fan_out: int = 1024,
) -> DataFrame:
    """Remove every span of at least ``min_bytes`` bytes that also occurs in a document with a smaller id.

    For each input row (``doc_id``, ``text``), returns ``doc_id``, ``n_bytes``, the merged ``removed`` spans
    (``start``, ``end``; UTF-8 byte offsets, end exclusive) and the remaining bytes as ``kept``, which is binary
    because a span can end inside a character. Matches are computed on the original input and never cross
    document boundaries. Text that repeats only within one document is retained.

    Texts are never truncated, and null is treated as empty. Rows that share an id are treated as copies of
    one document. Rows with a null id keep all their bytes and are excluded from matching. Other columns
    are ignored.

    The remaining arguments only affect performance. Longer anchors increase shuffle size but reduce skew.
    Each shard holds about ``shard_bytes`` of fragments, and each task writes to at most ``fan_out`` destinations.
    """
    if min(min_bytes, anchor_bytes, shard_bytes, fan_out - 1) < 1:
        raise ValueError("All sizes must be positive, and the fan-out at least 2")
    texts = documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    splitter = FragmentSplitter(min_bytes, min(anchor_bytes, min_bytes))
    duplicate_spans = _find_duplicate_spans(
        texts.filter("doc_id is not null"), splitter, shard_bytes, fan_out
    )
    spans_by_document = duplicate_spans.groupBy("doc_id").agg(
        sort_array(collect_set("mark")).alias("marks")
    )
    # Materialize the spans so the fragment shuffle files can be cleaned up before the texts are shuffled.
    with scoped_settings(
        documents.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        spans_by_document = materialize(spans_by_document, "repeats")

    joined = texts.select("doc_id", compress_text().alias("text")).join(
        spans_by_document, "doc_id", "left"
    )
    output_schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return joined.withColumn("marks", coalesce("marks", array())).mapInArrow(
        _remove_spans, output_schema
    )
