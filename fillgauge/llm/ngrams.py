"""Hash tokens and n-grams to 64-bit keys.

Texts are split on whitespace, with A to Z lower-cased, and an end token is appended to each. The end token
also serves as the start-of-text context for the first word.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from fillgauge.llm.arrays import (
    combine_hashes,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)
from fillgauge.llm.texts import Words, iter_text_blocks

NO_NGRAM = 0
_END_TOKEN = 1
_KEYS_PER_BATCH = 1 << 21


def is_unigram(keys: np.ndarray) -> np.ndarray:
    """Return a mask of unigram keys. Unigram keys are odd, and higher-order n-gram keys are even."""
    return (keys & 1).astype(bool)


@dataclass(frozen=True)
class Tokens:
    """Token keys for a block of texts, in order. ``counts`` holds the number of tokens per text."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        words = Words.between_spaces(texts)
        return cls(
            np.insert(words.hashes() | 1, np.cumsum(words.counts), _END_TOKEN),
            words.counts + 1,
        )

    def ngrams(self, order: int) -> np.ndarray:
        """Return a matrix of n-gram keys up to ``order``.

        Row ``n - 1`` holds the n-gram ending at each token, or ``NO_NGRAM`` if it would cross a text boundary.
        """
        rows = [self.keys]
        positions = concat_ranges(0, self.counts)
        for context_length in range(1, order):
            ngram_keys = combine_hashes(np.roll(rows[-1], 1), self.keys) & ~np.uint64(1)
            rows.append(np.where(positions >= context_length - 1, ngram_keys, NO_NGRAM))
        return np.stack(rows)


def sum_by_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum per-token values within each text."""
    return np.add.reduceat(values, lengths_to_offsets(counts)[:-1])


def iter_partial_counts(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sorted distinct n-grams of ``text`` up to ``order`` with partial counts, a few million keys at a time."""

    def count_and_clear(blocks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        keys = np.concatenate(blocks)
        blocks.clear()
        keys.sort()
        starts = find_run_starts(keys)
        return keys[starts], np.diff(starts, append=len(keys))

    buffer = []
    for block in iter_text_blocks(batches):
        keys = Tokens.of(block["text"]).ngrams(order)
        buffer.append(keys[keys != NO_NGRAM])
        if sum(map(len, buffer)) > _KEYS_PER_BATCH:
            yield count_and_clear(buffer)
            pa.default_memory_pool().release_unused()
    if buffer:
        yield count_and_clear(buffer)
