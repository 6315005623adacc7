"""Finding benchmark items inside documents.

Windows as long as each item slide over a document, word by word, and get a weighted SimHash. The
items' fingerprints are indexed by several blocks of bits (Norouzi et al., "Fast Search in Hamming Space
with Multi-Index Hashing", 2012): a window within ``radius`` bits of an item is within ``radius // blocks``
of it in some block, so none is missed. The exact weighted Jaccard similarity of the shingles then decides.

Shingles that many items share, such as the wording of a question, weigh less. A window's similarity
cannot exceed the share of its weight that occurs in the benchmark, so windows in which that share is
below the threshold need no fingerprint. This loses no match.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from fillgauge.llm.arrays import KeyIndex, chain, offsets_of, owners_of, ranges
from fillgauge.llm.hamming import ball, distance, pack_bits, unpack_bits
from fillgauge.llm.texts import Words, list_array, map_texts, text_bytes, text_or_empty
from fillgauge.scratch import materialize, release

_MATCHES = (
    "array<struct<item_id: long, similarity: double, first_word: long, distance: int>>"
)
_MATCH = pa.struct(
    {
        "item_id": "int64",
        "similarity": "double",
        "first_word": "int64",
        "distance": "int32",
    }
)
_FULL_WEIGHT = 256
_WINDOWS_AT_ONCE = 1 << 15
# However short an item is, its fingerprint's index entries count like this much text.
_BYTES_PER_ITEM = 256


@dataclass(frozen=True)
class MatchRule:
    """When a window counts as a copy of an item. Words ignore case and punctuation.

    A shingle weighs less if several items share it and it makes up one in ``common_one_in`` or more of
    all items' shingles. There cannot be more such shingles than that, so every task can hold their weights.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 14
    blocks: int = 5
    common_one_in: int = 1 << 20

    def __post_init__(self):
        positive = min(self.shingle_words, self.blocks, self.common_one_in) >= 1
        if (
            not positive
            or not 0 < self.min_similarity <= 1
            or self.radius < 0
            or self.blocks > 64
        ):
            raise ValueError(f"Impossible rule: {self}")


def _shingles(
    hashes: np.ndarray, starts: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """The hashed shingles of texts whose words are ``counts`` hashes from ``starts`` on, and how many each has."""
    shingles = hashes
    sizes = np.maximum(counts - width + 1, 0)
    for skip in range(1, width):
        shingles = chain(shingles[:-1], hashes[skip:])
    return shingles[ranges(starts, sizes)], sizes


def _item_shingles(
    texts: pa.Array, shingle_words: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each width of shingle: the items that have it, their shingles, and how many each has."""
    words = Words.without_punctuation(texts)
    hashes = words.hashes()
    starts = offsets_of(words.counts)[:-1]
    widths = np.minimum(words.counts, shingle_words)
    for width in np.unique(widths[widths > 0]).tolist():
        chosen = np.flatnonzero(widths == width)
        yield width, chosen, *_shingles(
            hashes, starts[chosen], words.counts[chosen], width
        )


@dataclass(frozen=True)
class _ShingleWeights:
    """The weights of the shingles that are common in the whole benchmark. All others have full weight."""

    common: KeyIndex
    weights: np.ndarray

    @classmethod
    def count(cls, items: DataFrame, rule: MatchRule) -> "_ShingleWeights":
        def distinct_shingles(texts: pa.Array) -> pa.Array:
            by_item = [np.zeros(0, np.uint64)] * len(texts)
            for _, chosen, shingles, sizes in _item_shingles(texts, rule.shingle_words):
                for item, own in zip(
                    chosen, np.split(shingles, offsets_of(sizes)[1:-1])
                ):
                    by_item[item] = np.unique(own)
            return list_array(
                np.concatenate(by_item).view(np.int64),
                np.array([len(own) for own in by_item]),
            )

        shingles = items.select(
            map_texts(distinct_shingles, "array<long>").alias("keys")
        )
        uses = materialize(
            shingles.select(explode("keys").alias("key")).groupBy("key").count(),
            "contamination",
        )
        total = uses.agg(F.sum("count")).first()[0] or 0
        common = uses.filter(
            col("count") >= max(2, total / rule.common_one_in)
        ).toArrow()
        release(uses)
        weights = np.ceil(
            _FULL_WEIGHT / (1 + np.log(common["count"].to_numpy()))
        ).astype(np.int32)
        return cls(KeyIndex(common["key"].to_numpy().view(np.uint64)), weights)

    def of(self, shingles: np.ndarray) -> np.ndarray:
        weights, (found, places) = np.full(
            len(shingles), _FULL_WEIGHT, np.int32
        ), self.common.find(shingles)
        weights[found] = self.weights[places]
        return weights


def _running_votes(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Row ``i`` sums the weighted votes of the first ``i`` shingles, so any window's are a difference of two rows."""
    votes = np.zeros((len(shingles) + 1, 64), np.int32)
    votes[1:] = (2 * unpack_bits(shingles).view(np.int8) - 1) * weights[:, None]
    return np.cumsum(votes, axis=0, out=votes)


class HammingIndex:
    """Finds every stored fingerprint that has a probe's size and lies within ``radius`` bits of it."""

    def __init__(
        self, fingerprints: np.ndarray, sizes: np.ndarray, radius: int, blocks: int
    ):
        self._fingerprints = fingerprints
        self._sizes = sizes
        self._radius = radius
        self._blocks = []
        for bits in np.array_split(np.arange(64), blocks):
            mask = ((1 << len(bits)) - 1) << int(bits[0])
            flips = ball(len(bits), radius // blocks) << int(bits[0])
            keys = chain(
                sizes.view(np.uint64)[:, None], (fingerprints[:, None] ^ flips) & mask
            )
            self._blocks.append((mask, len(flips), KeyIndex(keys.ravel())))

    def search(
        self, fingerprints: np.ndarray, sizes: np.ndarray
    ) -> set[tuple[int, int, int]]:
        """The positions of probe and stored fingerprint, and their distance, for every such pair."""
        found = set()
        for mask, variants, index in self._blocks:
            for probes, entries in index.pairs(
                chain(sizes.view(np.uint64), fingerprints & mask)
            ):
                stored = entries // variants
                apart = distance(fingerprints[probes], self._fingerprints[stored])
                near = (apart <= self._radius) & (sizes[probes] == self._sizes[stored])
                found.update(
                    zip(
                        probes[near].tolist(),
                        stored[near].tolist(),
                        apart[near].tolist(),
                    )
                )
        return found


class _ItemIndex:
    """The benchmark items that have shingles of one width. Sizes of items and windows count shingles."""

    def __init__(
        self,
        ids: list[int | None],
        shingles: np.ndarray,
        sizes: np.ndarray,
        weights: _ShingleWeights,
        rule: MatchRule,
    ):
        self._item_ids = ids
        self._min_similarity = rule.min_similarity
        self._window_sizes = np.unique(sizes)
        self._items = np.split(shingles, offsets_of(sizes)[1:-1])
        self._known = KeyIndex(np.unique(shingles))
        self._weights = weights
        votes = np.array(
            [_running_votes(item, weights.of(item))[-1] > 0 for item in self._items]
        )
        self._fingerprints = HammingIndex(
            pack_bits(votes), sizes, rule.radius, rule.blocks
        )

    def _weigh(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each shingle's weight, and the same with 0 for those that none of these items has."""
        weights = self._weights.of(shingles)
        found = self._known.find(shingles)[0]
        known = np.zeros_like(weights)
        known[found] = weights[found]
        return weights, known

    def _promising_windows(
        self, weights: np.ndarray, known: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Start, end and item size of every window of one text that could reach the threshold."""
        total = offsets_of(weights)
        shared = offsets_of(known)
        step = max(1, _WINDOWS_AT_ONCE // len(self._window_sizes))
        for first in range(0, len(weights), step):
            starts, sizes = np.meshgrid(
                np.arange(first, min(first + step, len(weights))), self._window_sizes
            )
            ends = np.minimum(starts + sizes, len(weights))
            fits = (starts == 0) | (ends - starts == sizes)
            keep = fits & (
                (shared[ends] - shared[starts]) / (total[ends] - total[starts])
                >= self._min_similarity
            )
            if keep.any():
                yield starts[keep], ends[keep], sizes[keep]

    def _weighted_bag(self, shingles: np.ndarray) -> Counter:
        distinct, repeats = np.unique(shingles, return_counts=True)
        return Counter(
            dict(
                zip(distinct.tolist(), (repeats * self._weights.of(distinct)).tolist())
            )
        )

    def _search_text(self, shingles: np.ndarray) -> list[tuple]:
        weights, known = self._weigh(shingles)
        best = {}
        for starts, ends, sizes in self._promising_windows(weights, known):
            span = slice(starts.min(), ends.max())
            votes = _running_votes(shingles[span], weights[span])
            fingerprints = pack_bits(
                votes[ends - span.start] - votes[starts - span.start] > 0
            )
            nearest_first = sorted(
                self._fingerprints.search(fingerprints, sizes),
                key=lambda hit: (hit[2], hit[0]),
            )
            for window, item, apart in nearest_first:
                if item in best and best[item][0] == 1:
                    continue
                found, wanted = map(
                    self._weighted_bag,
                    (shingles[starts[window] : ends[window]], self._items[item]),
                )
                match = (
                    (found & wanted).total() / (found | wanted).total(),
                    -int(starts[window]),
                    apart,
                )
                if match[0] >= self._min_similarity:
                    best[item] = max(match, best.get(item, match))
        return [
            (self._item_ids[item], similarity, -start, apart)
            for item, (similarity, start, apart) in best.items()
        ]

    def search(
        self, shingles: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple[int, list[tuple]]]:
        """The number and the matches of each text in a block that shares a shingle with the benchmark."""
        offsets = offsets_of(sizes)
        for text in np.unique(owners_of(sizes)[self._known.find(shingles)[0]]):
            yield text, self._search_text(shingles[offsets[text] : offsets[text + 1]])


def _matches_with(items: pa.Table, weights: _ShingleWeights, rule: MatchRule) -> Column:
    indexes = {
        width: _ItemIndex(
            items["item_id"].take(chosen).to_pylist(), shingles, sizes, weights, rule
        )
        for width, chosen, shingles, sizes in _item_shingles(
            items["text"].combine_chunks(), rule.shingle_words
        )
    }

    def search(texts: pa.Array) -> pa.Array:
        block = Words.without_punctuation(texts)
        matches = [[] for _ in range(len(texts))]
        located = block.hashes(), offsets_of(block.counts)[:-1], block.counts
        for shingle_words, index in indexes.items():
            for text, found in index.search(*_shingles(*located, shingle_words)):
                matches[text] += found
        return pa.array(matches, pa.list_(_MATCH))

    return map_texts(search, _MATCHES)


def _rows_with_matches(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule, part_bytes: int
) -> DataFrame:
    items = benchmark.select(
        col("item_id").cast("long"), text_or_empty().alias("text")
    ).distinct()
    parts = -(-text_bytes(items, _BYTES_PER_ITEM) // part_bytes)
    weights = _ShingleWeights.count(items, rule)
    rows = documents.select(
        struct("*").alias("row"), array().cast(_MATCHES).alias("matches")
    )
    stored = None
    for part in range(parts):
        if part:
            # A stored table between the passes keeps a task from holding the indexes of all parts at once.
            earlier = stored
            stored = materialize(rows, "contamination")
            rows = stored
            if earlier is not None:
                release(earlier)
        chosen = items.filter(
            pmod(xxhash64("item_id", "text"), parts) == part
        ).toArrow()
        matches = sort_array(concat("matches", _matches_with(chosen, weights, rule)))
        rows = rows.select("*", "row.text").select("row", matches.alias("matches"))
    return rows


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    part_bytes: int = 2 << 20,
) -> DataFrame:
    """Add ``matches``: the rows of ``benchmark`` (``item_id``, ``text``) that each whole ``text`` contains.

    A match holds the ``item_id`` and, of its most similar window, the ``similarity``, the ``first_word``
    (from 0) and the bit ``distance``. Of equally similar windows the first counts. A text shorter than an
    item is one window, and an item shorter than a shingle must occur as it is.

    Null and empty texts match nothing, on either side. Repeated items count once, and a null ``item_id``
    is reported as null. Every document row is kept, and its other columns pass through unless one is
    named ``matches``.

    No document is shuffled. Tasks receive the index of about ``part_bytes`` of benchmark text; a larger
    benchmark takes one pass for each such part. Weights come from all of it, so parts never change a match.
    """
    rows = _rows_with_matches(documents.drop("matches"), benchmark, rule, part_bytes)
    return rows.select("row.*", "matches")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    part_bytes: int = 2 << 20,
) -> DataFrame:
    """The rows, unchanged, in which :func:`find_contamination` finds no item. Null and empty texts stay."""
    return (
        _rows_with_matches(documents, benchmark, rule, part_bytes)
        .filter(size("matches") == 0)
        .select("row.*")
    )
