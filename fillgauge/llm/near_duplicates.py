"""Near-duplicate detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints are within Hamming distance r if and only if some variant is within floor(r / 2) of one
and ceil(r / 2) of the other. Each distinct fingerprint therefore emits all variants in its Hamming ball.
The variants are shuffled, and fingerprints that collide on a variant are verified as candidate pairs.

Variants are bucketed by their prefix bits (the ``route`` column). A fingerprint's variants in the same
bucket are shuffled as one row and expanded afterwards. For radius 3, this shuffles 79 rows instead of 2,081.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from fillgauge.llm.arrays import KeyIndex, iter_bounded_slices
from fillgauge.llm.hamming import hamming_ball, hamming_distance, pack_bits, unpack_bits
from fillgauge.llm.texts import map_texts
from fillgauge.operators.graphs import connected_components
from fillgauge.operators.joins import broadcast_if_small, lookup_join
from fillgauge.scratch import materialize, materialize_with_counts

_MAX_PER_BUCKET = 8192
_VARIANTS_PER_BATCH = 1 << 18
_SHINGLES_PER_BATCH = (1 << 16) - 1


def _compute_fingerprint(text: bytes, shingle_words: int, seed: int) -> np.uint64:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bit_counts += unpack_bits(hashes[start : start + _SHINGLES_PER_BATCH]).sum(
            axis=0, dtype=np.uint16
        )
    return pack_bits(2 * bit_counts > len(hashes))[0]


def simhash(shingle_words: int = 3, seed: int = 42) -> Column:
    """Compute the SimHash of the ``text`` column: the bits set in over half of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace, with A to Z lowercased. Every occurrence of a shingle is counted. A text
    with too few words forms a single shingle, and a text that is null or has no words gets fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        values = [
            _compute_fingerprint(text, shingle_words, seed)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return map_texts(compute_fingerprints, "long")


def _prefix_bucket(prefix_bits: int) -> Column:
    return shiftrightunsigned("fingerprint", 64 - prefix_bits)


def _choose_prefix_bits(distinct_fingerprints: DataFrame, max_per_bucket: int) -> int:
    """Choose the shortest prefix that keeps buckets within ``max_per_bucket``, even with skew from near-duplicates."""
    for prefix_bits in range(12, 64, 4):
        if (
            distinct_fingerprints.groupBy(_prefix_bucket(prefix_bits))
            .count()
            .filter(col("count") > max_per_bucket)
            .isEmpty()
        ):
            return prefix_bits
    return 64


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair using union-find. Each element's root is the smallest member of its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _build_edges(
    distinct_fingerprints: DataFrame, radius: int, max_per_bucket: int
) -> DataFrame:
    """Build edges (``a``, ``b``) that yield the same connected components as all pairs within ``radius``."""
    prefix_bits = _choose_prefix_bits(distinct_fingerprints, max_per_bucket)
    inner_radius = radius // 2
    outer_radius = (radius + 1) // 2
    suffix_bits = 64 - prefix_bits
    suffix_masks = [
        hamming_ball(suffix_bits, num_flips) for num_flips in range(outer_radius + 1)
    ]

    def iter_variants(
        base_variants: np.ndarray, remaining_flips: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for num_flips, masks in enumerate(suffix_masks):
            row_indices = np.flatnonzero(remaining_flips == num_flips)
            for batch in iter_bounded_slices(
                np.full(len(row_indices), len(masks)), _VARIANTS_PER_BATCH
            ):
                yield (
                    base_variants[row_indices[batch], None] ^ masks
                ).ravel(), np.repeat(row_indices[batch], len(masks))

    def find_bucket_edges(rows: pa.Table) -> pa.Table:
        """Connect the fingerprints in a bucket that collide on a variant.

        A fingerprint with a variant in its inner ball is within ``radius`` of all fingerprints that share
        that variant, so one representative per variant is enough.
        """
        values = np.sort(rows["fingerprint"].to_numpy())
        fingerprints = values.view(np.uint64)
        bucket = rows["route"].to_numpy().view(np.uint64)
        base_variants = (bucket << suffix_bits) | (
            fingerprints & ((1 << suffix_bits) - 1)
        )
        prefix_flips = hamming_distance(base_variants, fingerprints).astype(np.int64)
        roots = np.arange(len(values))
        if len(values) > 1 and prefix_flips.min() <= inner_radius:
            inner_variants, inner_rows = map(
                np.concatenate,
                zip(*iter_variants(base_variants, inner_radius - prefix_flips)),
            )
            index = KeyIndex(inner_variants)
            for probes, probe_rows in iter_variants(
                base_variants, outer_radius - prefix_flips
            ):
                matched, match_positions = index.find(probes)
                left = probe_rows[matched]
                right = inner_rows[match_positions]
                within_radius = (
                    hamming_distance(fingerprints[left], fingerprints[right]) <= radius
                )
                roots = _union_sets(roots, left[within_radius], right[within_radius])
        is_non_root = values != values[roots]
        return pa.table({"a": values[is_non_root], "b": values[roots][is_non_root]})

    prefix_masks = explode(
        lit(hamming_ball(prefix_bits, outer_radius).view(np.int64))
    ).alias("flip")
    bucketed = distinct_fingerprints.select("fingerprint", prefix_masks).select(
        _prefix_bucket(prefix_bits).bitwiseXOR(col("flip")).alias("route"),
        "fingerprint",
    )
    return (
        bucketed.groupBy("route")
        .applyInArrow(find_bucket_edges, "a long, b long")
        .distinct()
    )


def _find_components(
    fingerprints: DataFrame, radius: int, max_per_bucket: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to its component's key (``component``) and minimum ID (``component_id``)."""
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")),
        "simhash",
    )
    components = connected_components(
        materialize(
            _build_edges(distinct_fingerprints, radius, max_per_bucket), "simhash"
        )
    )
    members = distinct_fingerprints.join(
        components, col("fingerprint") == col("node"), "left"
    ).select(
        "fingerprint", "doc_id", coalesce("component", "fingerprint").alias("component")
    )
    component_ids = members.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return lookup_join(members, component_ids, ["component"]).select(
        "fingerprint", "component", "component_id"
    )


def group_fingerprints(
    fingerprints: DataFrame, radius: int = 3, max_per_bucket: int = _MAX_PER_BUCKET
) -> DataFrame:
    """Add ``component_id``, the minimum ID in the connected component, to rows of ``doc_id`` and ``fingerprint``.

    Fingerprints are connected if their Hamming distance is at most ``radius``. ``max_per_bucket`` bounds the
    work per task and does not affect the result. The input is read twice, so it should be materialized.
    """
    groups = _find_components(fingerprints, radius, max_per_bucket).drop("component")
    return lookup_join(
        fingerprints.select("doc_id", "fingerprint"), groups, ["fingerprint"]
    )


def _materialize_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    return materialize(
        documents.select("doc_id", simhash(shingle_words).alias("fingerprint")),
        "simhash",
    )


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row of ``doc_id`` and ``text``.

    Texts are never truncated. Null and empty texts share fingerprint 0 and are matched like any others.
    Duplicate rows are preserved, null IDs are skipped when choosing ``component_id``, and other columns
    are ignored.
    """
    return group_fingerprints(
        _materialize_fingerprints(documents, shingle_words), radius
    )


def _select_group_representatives(
    documents: DataFrame, ids: DataFrame, groups: DataFrame, shingle_words: int
) -> DataFrame:
    """Select group representatives among rows with these ``ids``, recomputing fingerprints as the IDs are ambiguous."""
    rows = documents.select("doc_id", struct("*").alias("row"))
    rows = lookup_join(rows, broadcast_if_small(ids), ["doc_id"], "left_semi").select(
        "row", "row.text"
    )
    rows = lookup_join(
        rows.select("row", simhash(shingle_words).alias("fingerprint")),
        groups,
        ["fingerprint"],
    )
    row_number = F.row_number().over(
        Window.partitionBy("component").orderBy("row.text", xxhash64(to_json("row")))
    )
    return (
        rows.filter("row.doc_id <=> component_id")
        .withColumn("place", row_number)
        .filter("place = 1")
        .select("row.*")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest ID, preserving all columns.

    Null IDs sort last, and ties are broken by text in ascending order. Rows that share only an ID are
    separate documents. Null and empty texts form one group.

    Texts are not shuffled if their ID is unique and the set of IDs to drop is small enough to broadcast.
    """
    fingerprints = _materialize_fingerprints(documents, shingle_words)
    groups = _find_components(fingerprints, radius, _MAX_PER_BUCKET)
    by_id = lookup_join(fingerprints, groups, ["fingerprint"]).groupBy("doc_id")
    ids = by_id.agg(
        (count("doc_id") != 1).alias("ambiguous"),
        F.min("component_id").alias("component_id"),
    )
    ids = ids.filter("ambiguous or doc_id != component_id").drop("component_id")
    ids, counts = materialize_with_counts(
        ids, "simhash", {"ambiguous": col("ambiguous")}
    )

    docs_with_id = documents.filter("doc_id is not null")
    deduplicated = docs_with_id.join(
        broadcast_if_small(ids), docs_with_id["doc_id"] == ids["doc_id"], "left_anti"
    )
    if not counts["ambiguous"]:
        return deduplicated
    ambiguous_ids = materialize(ids.filter("ambiguous").select("doc_id"), "simhash")
    return deduplicated.union(
        _select_group_representatives(documents, ambiguous_ids, groups, shingle_words)
    )
