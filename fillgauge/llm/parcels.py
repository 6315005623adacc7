"""Shuffle fragments (see :mod:`fragments`) to their shards in compressed blocks.

Each task sends one block to each of a bounded number of destinations. If there are more shards than this
fan-out, the shuffle runs in several stages, each narrowing the shard range, so blocks stay large at any scale.
Every stage also flags fragments that exactly match one from an earlier document. These known duplicates are
forwarded without their payload, so a passage with millions of copies reaches its shard only a few times.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from fillgauge.llm.arrays import lengths_to_offsets, iter_runs, mix64
from fillgauge.llm.fragments import FragmentSplitter
from fillgauge.llm.texts import ZSTD_LEVEL, iter_text_blocks

NO_OWNER = np.iinfo(np.int64).max

_PACKED_FRAGMENTS_SCHEMA = "shard long, numbers binary, bytes binary"
_BUFFER_BYTES = 16 << 20
_NUMERIC_DTYPES = {
    "doc_id": np.int64,
    "start": np.int32,
    "length": np.int32,
    "pivot": np.int32,
    "route": np.uint32,
}
_KNOWN_DUPLICATE = -1


def deduplicate_fragments(
    fragments: pa.Table,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct byte strings, the owner (minimum ``doc_id``) of each, and each fragment's index into them."""
    encoded = fragments["bytes"].combine_chunks().dictionary_encode()
    owners = np.full(len(encoded.dictionary), NO_OWNER)
    indices = encoded.indices.to_numpy()
    np.minimum.at(owners, indices, fragments["doc_id"].to_numpy())
    return encoded.dictionary, owners, indices


def flag_duplicate_fragments(fragments: pa.Table) -> np.ndarray:
    """Return a mask of fragments that are identical to one with a smaller ``doc_id``."""
    _, owners, indices = deduplicate_fragments(fragments)
    return fragments["doc_id"].to_numpy() > owners[indices]


def is_known_duplicate(fragments: pa.Table) -> np.ndarray:
    """Return a mask of fragments flagged as duplicates by an earlier shuffle stage."""
    return fragments["pivot"].to_numpy() == _KNOWN_DUPLICATE


def _pack_fragments(
    fragments: pa.Table, num_shards: int, stride: int
) -> pa.RecordBatch:
    """Pack one compressed block per ``stride`` shards. Duplicates can go to any shard, so are hashed by ``doc_id``."""
    is_duplicate = is_known_duplicate(fragments) | flag_duplicate_fragments(fragments)
    metadata = {name: fragments[name].to_numpy() for name in _NUMERIC_DTYPES}
    routing_keys = np.where(
        is_duplicate, mix64(metadata["doc_id"].view(np.uint64)), metadata["route"]
    )
    metadata |= {
        "pivot": np.where(is_duplicate, _KNOWN_DUPLICATE, metadata["pivot"]),
        "route": (routing_keys % num_shards).astype(np.uint32),
    }
    targets = metadata["route"].astype(np.int64) // stride
    order = np.sort(targets << 32 | np.arange(len(targets))) & 0xFFFFFFFF
    # Numeric columns compress far better when split into byte planes.
    byte_planes = np.hstack(
        [metadata[name][order, None].view(np.uint8) for name in _NUMERIC_DTYPES]
    ).T
    payload = (
        fragments["bytes"]
        .combine_chunks()
        .take(order[~is_duplicate[order]])
        .buffers()[2]
    )
    offsets = lengths_to_offsets(np.where(is_duplicate, 0, metadata["length"])[order])
    runs = list(iter_runs(targets[order]))
    compress = zstandard.ZstdCompressor(ZSTD_LEVEL).compress
    return pa.record_batch(
        {
            "shard": [targets[order[run.start]] for run in runs],
            "numbers": [compress(byte_planes[:, run].tobytes()) for run in runs],
            "bytes": [
                compress(payload[offsets[run.start] : offsets[run.stop]])
                for run in runs
            ],
        }
    )


def _pack_tables(
    tables: Iterable[pa.Table], num_shards: int, stride: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for fragments in tables:
        buffer.append(fragments)
        if (buffered_bytes := buffered_bytes + fragments.nbytes) > _BUFFER_BYTES:
            yield _pack_fragments(pa.concat_tables(buffer), num_shards, stride)
            buffer, buffered_bytes = [], 0
            pa.default_memory_pool().release_unused()
    if any(map(len, buffer)):
        yield _pack_fragments(pa.concat_tables(buffer), num_shards, stride)


def unpack_fragments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Decompress each block into a table of fragments, whose ``route`` column now holds the shard id."""
    widths = [np.dtype(dtype).itemsize for dtype in _NUMERIC_DTYPES.values()]
    decompress = zstandard.ZstdDecompressor().decompress
    for packed_metadata, packed_payload in (
        pair for batch in batches for pair in zip(batch["numbers"], batch["bytes"])
    ):
        byte_planes = np.frombuffer(
            decompress(packed_metadata.as_py()), np.uint8
        ).reshape(sum(widths), -1)
        columns = np.split(byte_planes.T, np.cumsum(widths)[:-1], axis=1)
        metadata = {
            name: column.copy().view(dtype)[:, 0]
            for (name, dtype), column in zip(_NUMERIC_DTYPES.items(), columns)
        }
        offsets = lengths_to_offsets(
            np.where(metadata["pivot"] == _KNOWN_DUPLICATE, 0, metadata["length"])
        )
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(decompress(packed_payload.as_py())),
        ]
        yield pa.table(
            {
                "bytes": pa.Array.from_buffers(
                    pa.large_binary(), len(offsets) - 1, buffers
                ),
                **metadata,
            }
        )


def shard_fragments(
    texts: DataFrame, splitter: FragmentSplitter, num_shards: int, fan_out: int
) -> DataFrame:
    """Split ``doc_id`` and ``text`` rows into fragment blocks keyed by ``shard``. The caller does the final shuffle.

    Which duplicates a task flags depends on its input order. The input is sorted so that a task retried
    after executor loss produces the same blocks.
    """

    def shuffle_and_repack(packed: DataFrame, stride: int) -> DataFrame:
        shuffled = packed.hint("rebalance", "shard").sortWithinPartitions(
            *packed.columns
        )
        return shuffled.mapInArrow(
            lambda batches: _pack_tables(unpack_fragments(batches), num_shards, stride),
            _PACKED_FRAGMENTS_SCHEMA,
        )

    def split_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack_tables(
            (
                fragments
                for block in iter_text_blocks(batches)
                for fragments in splitter.cut(block)
            ),
            num_shards,
            strides[0],
        )

    strides = [1]
    while strides[0] * fan_out < num_shards:
        strides.insert(0, strides[0] * fan_out)
    return reduce(
        shuffle_and_repack,
        strides[1:],
        texts.sortWithinPartitions("doc_id").mapInArrow(
            split_and_pack, _PACKED_FRAGMENTS_SCHEMA
        ),
    )
