"""Utilities for passing text to NumPy in size-bounded blocks, tokenizing it and hashing the words."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
)

from fillgauge.llm.arrays import (
    GOLDEN_GAMMA,
    iter_bounded_slices,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    mix64,
)

BLOCK_BYTES = 1 << 20
ZSTD_LEVEL = 2
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Lookup tables for word bytes: any non-whitespace byte, or only letters, digits and non-ASCII bytes.
_IS_NON_SPACE_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_IS_ALPHANUMERIC_BYTE = np.array(
    [byte >= 128 or bytes([byte]).isalnum() for byte in range(256)]
)
# Punctuation and spaces from the Latin-1, General Punctuation and CJK Unicode blocks.
_UNICODE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def text_or_empty() -> Column:
    """Return the ``text`` column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col("text"), lit("")))


def count_text_bytes(documents: DataFrame, per_row: int = 0) -> int:
    """Return the total size of ``text`` in bytes, adding ``per_row`` bytes of overhead per non-null value."""
    return documents.agg(F.sum(octet_length("text") + per_row)).first()[0] or 0


def iter_block_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield slices of about ``block_bytes`` bytes that cover the array, never splitting an individual text."""
    return iter_bounded_slices(pc.binary_length(texts).to_numpy() + 1, block_bytes)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a task's record batches into blocks of about ``block_bytes`` bytes of ``text``."""
    for batch in batches:
        for block_slice in iter_block_slices(batch["text"], block_bytes):
            yield batch[block_slice]


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to blocks of the ``text`` column as an Arrow UDF, treating nulls as empty strings."""

    def convert_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[block_slice])
                for block_slice in iter_block_slices(texts, block_bytes)
            ]
        )

    # Marked nondeterministic only to stop the optimizer from inlining the UDF into filters and running it twice.
    return arrow_udf(convert_batch, return_type).asNondeterministic()(text_or_empty())


def compress_text() -> Column:
    """Compress ``text`` to a Zstandard frame, halving the size of prose versus Spark's default shuffle codec."""

    def compress(block: pa.Array) -> pa.Array:
        return pa.array(
            map(
                zstandard.ZstdCompressor(ZSTD_LEVEL).compress,
                block.cast(pa.binary()).to_pylist(),
            )
        )

    return map_texts(compress, "binary")


def with_struct_fields(
    df: DataFrame, struct_col: Column, *field_names: str
) -> DataFrame:
    """Add the given struct fields as top-level columns, replacing existing columns with the same names."""
    struct_df = df.drop(*field_names).withColumn(field_names[0], struct_col)
    return struct_df.withColumns(
        {name: col(field_names[0])[name] for name in field_names}
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into an Arrow list array with the given list lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def pack_numbers(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Pack ``values`` into byte strings of ``lengths[i]`` numbers each, which Spark transfers faster than arrays."""
    offsets = (lengths_to_offsets(lengths) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def unpack_numbers(packed: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack the output of :func:`pack_numbers` into a flat array."""
    packed = packed.combine_chunks() if isinstance(packed, pa.ChunkedArray) else packed
    return PackedBytes.of(packed).data[:-8].view(dtype)


@dataclass(frozen=True)
class PackedBytes:
    """Concatenated byte strings followed by eight zero bytes. String ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "PackedBytes":
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(np.concatenate([data, np.zeros(8, np.uint8)]), offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def lanes(self) -> np.ndarray:
        """A zero-copy view of the eight bytes starting at each position, as little-endian integers."""
        return np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

    def hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte range."""
        hashes = mix64(
            self.lanes[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        ) + lengths.astype(np.uint64)
        long_ranges = np.flatnonzero(lengths > 8)
        extra_lane_counts = (lengths[long_ranges] - 1) >> 3
        range_indices = np.repeat(long_ranges, extra_lane_counts)
        lane_offsets = 8 * concat_ranges(1, extra_lane_counts)
        lanes = self.lanes[starts[range_indices] + lane_offsets] & _LOW_BYTE_MASKS.take(
            lengths[range_indices] - lane_offsets, mode="clip"
        )
        np.add.at(
            hashes,
            range_indices,
            mix64(lanes + lane_offsets.view(np.uint64) * GOLDEN_GAMMA),
        )
        return mix64(hashes)


@dataclass(frozen=True)
class Words:
    """The words of a block of texts, in order. ``counts`` holds the number of words per text."""

    packed: PackedBytes
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Lowercase ASCII letters and tokenize on ASCII whitespace."""
        return cls._split(pc.ascii_lower(texts), _IS_NON_SPACE_BYTE)

    @classmethod
    def without_punctuation(cls, texts: pa.Array) -> "Words":
        """Lowercase and tokenize on whitespace, punctuation and ASCII symbols."""
        return cls._split(
            pc.replace_substring_regex(pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "),
            _IS_ALPHANUMERIC_BYTE,
        )

    @classmethod
    def _split(cls, texts: pa.Array, is_word_byte: np.ndarray) -> "Words":
        packed = PackedBytes.of(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        boundaries = np.flatnonzero(
            np.diff(is_word_byte.take(packed.data[:-8]), prepend=False)
        )
        starts = boundaries[::2].copy()
        return cls(
            packed,
            starts,
            boundaries[1::2] - starts,
            np.diff(np.searchsorted(starts, packed.offsets)),
        )

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return lengths_to_parent_indices(self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.packed.hashes(self.starts, self.lengths)
