"""Approximate nearest neighbour search: multiprobe LSH candidates, ranked by exact cosine similarity.

Rows and probes are shuffled by hash table cell (see :mod:`stable_hashing`). A cell that is too large for
one task is split into tiles. Each task returns at most ``k`` rows per query, so the full set of candidate
pairs is never shuffled.

Both inputs have ``vec_id`` and ``embedding`` columns. A vector is dropped if it or its id is null, if it is
empty or all zeros, if a component is null or not finite, or if its dimension is not the most common one
among the rows. Duplicate rows count once, and other columns are ignored.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from fillgauge.llm.arrays import (
    iter_bounded_slices,
    lengths_to_parent_indices,
    concat_ranges,
    find_run_starts,
    iter_runs,
)
from fillgauge.llm.sampling import bounded_sample
from fillgauge.llm.stable_hashing import (
    CELL_MASK,
    HashSettings,
    StableHashes,
    fit_hashes,
)
from fillgauge.llm.texts import to_list_array
from fillgauge.operators.joins import broadcast_if_small
from fillgauge.scratch import materialize

_TILE_BYTES = 16 << 20
_ELEMENTS_PER_BATCH = 1 << 20
_ROUNDING_TOLERANCE = 1e-12
_CANDIDATE_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def _to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert embeddings to a float64 matrix, scaling each row by a power of two so squaring cannot overflow."""
    vectors = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(float)
        .reshape(len(embeddings), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _filter_valid_vectors(
    queries: DataFrame, rows: DataFrame, k: int
) -> tuple[DataFrame, DataFrame, int]:
    """Drop invalid and duplicate vectors from both inputs, and return them with the embedding dimension."""

    def drop_invalid(vectors: DataFrame) -> DataFrame:
        is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
        is_nonzero = exists("embedding", lambda value: value != 0)
        return (
            vectors.select(col("vec_id").cast("long"), "embedding")
            .filter(is_finite & is_nonzero)
            .dropna()
        )

    rows = drop_invalid(rows)
    length_counts = rows.groupBy(size("embedding").alias("length")).count()
    dimensions = (length_counts.orderBy(desc("count"), "length").first() or [1])[0]
    queries, rows = (
        df.filter(size("embedding") == dimensions).distinct()
        for df in (drop_invalid(queries), rows)
    )
    # Identical vectors tie on score, so only their k + 1 smallest ids can appear in a result.
    duplicate_rank = row_number().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    rows = (
        rows.withColumn("copy", duplicate_rank)
        .filter(col("copy") <= k + 1)
        .drop("copy")
    )
    return (
        materialize(queries, "neighbours"),
        materialize(rows, "neighbours"),
        dimensions,
    )


def _rowwise_cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise cosine similarity. Unlike a matrix product, this rounds a pair identically in any batch."""
    return (left * right).sum(axis=1) / (
        np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
    )


def _select_top_k(candidates: list[pa.Table], k: int) -> pa.Table:
    sort_keys = [
        ("query_id", "ascending"),
        ("score", "descending"),
        ("vec_id", "ascending"),
    ]
    ranked = pa.concat_tables([_CANDIDATE_SCHEMA.empty_table(), *candidates]).sort_by(
        sort_keys
    )
    starts = find_run_starts(ranked["query_id"].to_numpy())
    return ranked.filter(concat_ranges(0, np.diff(starts, append=len(ranked))) < k)


def _score_candidates(queries: pa.Table, rows: pa.Table, k: int) -> Iterator[pa.Table]:
    """Yield exact scores for pairs that a matrix product ranks in a query's running top ``k``, up to rounding error."""
    query_ids = queries["vec_id"].to_numpy()
    row_ids = rows["vec_id"].to_numpy()
    query_vectors = _to_scaled_matrix(queries["embedding"])
    row_vectors = _to_scaled_matrix(rows["embedding"])
    unit_queries = _l2_normalise(query_vectors)
    unit_rows = _l2_normalise(row_vectors)
    thresholds = np.full(len(query_vectors), -2.0)
    for query_idx, row_idx in _iter_bucket_batches(
        queries["keys"], rows["key"].to_numpy(), query_vectors.shape[1]
    ):
        approx_scores = unit_queries[query_idx] @ unit_rows[row_idx].T
        approx_scores[query_ids[query_idx, None] == row_ids[row_idx]] = -np.inf
        if len(row_idx) >= k:
            thresholds[query_idx] = np.maximum(
                thresholds[query_idx], np.partition(approx_scores, -k, axis=1)[:, -k]
            )
        pairs = np.argwhere(
            approx_scores >= thresholds[query_idx, None] - _ROUNDING_TOLERANCE
        )
        for chunk in iter_bounded_slices(
            np.full(len(pairs), query_vectors.shape[1]), _ELEMENTS_PER_BATCH
        ):
            i = query_idx[pairs[chunk, 0]]
            j = row_idx[pairs[chunk, 1]]
            yield pa.table(
                [
                    query_ids[i],
                    row_ids[j],
                    _rowwise_cosine_similarity(query_vectors[i], row_vectors[j]),
                ],
                schema=_CANDIDATE_SCHEMA,
            )


def _search_tile(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` among the rows whose ``key`` is in the query's ``keys``."""
    buffer, buffered_rows = [], 0
    for candidates in (
        _score_candidates(queries, rows, k) if len(queries) and len(rows) else []
    ):
        buffer.append(candidates)
        if (buffered_rows := buffered_rows + len(candidates)) > _ELEMENTS_PER_BATCH:
            buffer = [_select_top_k(buffer, k)]
            buffered_rows = 0
    return _select_top_k(buffer, k)


def _iter_bucket_batches(
    probes: pa.ChunkedArray, keys: np.ndarray, dimensions: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each bucket, yield the indices of the queries that probe it, in bounded batches, with its row indices."""
    probe_keys = pc.list_flatten(probes).to_numpy()
    probe_query_idx = lengths_to_parent_indices(pc.list_value_length(probes).to_numpy())
    probe_order = np.argsort(probe_keys)
    key_order = np.argsort(keys)
    probe_keys = probe_keys[probe_order]
    probe_query_idx = probe_query_idx[probe_order]
    keys = keys[key_order]
    for bucket in iter_runs(keys):
        key = keys[bucket.start]
        row_idx = key_order[bucket]
        query_idx = probe_query_idx[
            probe_keys.searchsorted(key) : probe_keys.searchsorted(key, "right")
        ]
        batch_size = max(1, _ELEMENTS_PER_BATCH // max(len(row_idx), dimensions) // 4)
        for start in range(0, len(query_idx), batch_size):
            yield query_idx[start : start + batch_size], row_idx


def _search_tiles(probes: DataFrame, entries: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` rows of ``entries`` (``cell``, ``key``) per query in ``probes`` (``cell``, ``keys``).

    In both inputs, ``query_part`` and ``row_part`` hold the cell's number of query and row partitions.
    """

    def group_by_tile(df: DataFrame, salt_col: str, replicate_col: str) -> GroupedData:
        """Hash each vector to one partition of its own side and replicate it to every partition of the other."""
        salted = df.withColumn(salt_col, pmod(xxhash64("vec_id"), col(salt_col)))
        salted = salted.withColumn(
            replicate_col, explode(sequence(lit(0), col(replicate_col) - 1))
        )
        return salted.groupBy("cell", "query_part", "row_part")

    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        return _search_tile(queries, rows, k)

    cogrouped = group_by_tile(probes, "query_part", "row_part").cogroup(
        group_by_tile(entries, "row_part", "query_part")
    )
    candidates = cogrouped.applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    # Use dense_rank so that a row found in several hash tables occupies a single rank.
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
        .distinct()
    )


def _search_cells(
    probes: DataFrame, entries: DataFrame, k: int, tile_rows: int
) -> DataFrame:
    def count_partitions(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("cell").agg(ceil(count("*") / tile_rows).alias(output_col))

    partition_counts = materialize(
        count_partitions(probes, "query_part").join(
            count_partitions(entries, "row_part"), "cell"
        ),
        "neighbours",
    )
    return _search_tiles(
        *[
            df.join(broadcast_if_small(partition_counts), "cell")
            for df in (probes, entries)
        ],
        k,
    )


def _search_brute_force(
    queries: DataFrame, rows: DataFrame, k: int, tile_rows: int
) -> DataFrame:
    constant_key = lit(0).cast("long")
    query_parts, row_parts = (
        lit(df.count() // tile_rows + 1).cast("long") for df in (queries, rows)
    )
    cell_columns = {
        "cell": constant_key,
        "query_part": query_parts,
        "row_part": row_parts,
    }
    probes = queries.withColumn("keys", array(constant_key))
    entries = rows.withColumn("key", constant_key)
    return _search_tiles(
        probes.withColumns(cell_columns), entries.withColumns(cell_columns), k
    )


def _bucket_keys(hashes: StableHashes) -> Column:
    def compute_keys(embeddings: pa.Array) -> pa.Array:
        buckets = hashes.buckets(_l2_normalise(_to_scaled_matrix(embeddings)))
        return to_list_array(buckets.ravel(), np.full(*buckets.shape))

    return arrow_udf(compute_keys, "array<long>").asNondeterministic()("embedding")


def _probes_by_cell(hashes: StableHashes) -> Column:
    def group_probes_by_cell(embeddings: pa.Array) -> pa.Array:
        keys = hashes.probes(_l2_normalise(_to_scaled_matrix(embeddings))).reshape(
            len(embeddings), -1
        )
        keys = np.take_along_axis(keys, np.argsort(keys & CELL_MASK, axis=1), axis=1)
        starts = find_run_starts(
            (keys & CELL_MASK | np.arange(len(keys))[:, None] << 32).ravel()
        )
        key_lists = to_list_array(keys.ravel(), np.diff(starts, append=keys.size))
        cells = pa.StructArray.from_arrays(
            [keys.ravel()[starts] & CELL_MASK, key_lists], ["cell", "keys"]
        )
        return to_list_array(cells, np.bincount(starts // keys.shape[1]))

    def compute_probes(embeddings: pa.Array) -> pa.Array:
        chunks = iter_bounded_slices(
            np.full(len(embeddings), len(hashes.moves) * len(hashes.shifts)),
            _ELEMENTS_PER_BATCH,
        )
        return pa.concat_arrays(
            [group_probes_by_cell(embeddings[chunk]) for chunk in chunks]
        )

    return arrow_udf(
        compute_probes, "array<struct<cell: long, keys: array<long>>>"
    ).asNondeterministic()("embedding")


def exact_neighbours(
    queries: DataFrame, rows: DataFrame, k: int = 5, tile_bytes: int = _TILE_BYTES
) -> DataFrame:
    """Compute the exact result that :func:`nearest_neighbours` approximates, by comparing every query to every row."""
    queries, rows, dimensions = _filter_valid_vectors(queries, rows, k)
    return _search_brute_force(queries, rows, k, tile_bytes // (8 * dimensions) + 1)


def nearest_neighbours(
    queries: DataFrame,
    rows: DataFrame,
    k: int = 5,
    settings: HashSettings = HashSettings(),
    sample_queries: int = 256,
    tile_bytes: int = _TILE_BYTES,
) -> DataFrame:
    """Find the approximate ``k`` nearest rows for each query.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (cosine similarity). A query never matches
    the row with its own id, and ties go to the smaller id. Queries with fewer than ``k`` LSH candidates fall
    back to brute force, so a query has fewer than ``k`` results only if no more rows exist.

    The hash tables are tuned to reach ``settings.recall`` on the exact neighbours of at most ``sample_queries``
    queries. Each task holds about ``tile_bytes`` of vectors from each input.
    """
    queries, rows, dimensions = _filter_valid_vectors(queries, rows, k)
    tile_rows = tile_bytes // (8 * dimensions) + 1
    sample = materialize(
        bounded_sample(queries, sample_queries, "vec_id", "embedding"), "neighbours"
    )
    ground_truth = materialize(
        _search_brute_force(sample, rows, k, tile_rows), "neighbours"
    )
    sample_neighbours = ground_truth.join(
        broadcast_if_small(sample.toDF("query_id", "query")), "query_id"
    )
    # Safe to broadcast and collect: each sampled query has at most k neighbours.
    pairs = (
        rows.join(broadcast(sample_neighbours), "vec_id")
        .toArrow()
        .sort_by("rank")
        .sort_by("query_id")
    )
    if not len(pairs):
        return _search_brute_force(queries, rows, k, tile_rows)
    training_vectors = (
        _l2_normalise(_to_scaled_matrix(pairs[name])) for name in ("query", "embedding")
    )
    hashes = fit_hashes(*training_vectors, rows.count(), tile_rows, settings)

    entries = rows.withColumn("key", _bucket_keys(hashes)).withColumn(
        "key", explode("key")
    )
    entries = entries.withColumn("cell", col("key").bitwiseAND(CELL_MASK))
    probes = queries.withColumn("cells", _probes_by_cell(hashes)).select(
        "vec_id", "embedding", inline("cells")
    )
    neighbours = materialize(_search_cells(probes, entries, k, tile_rows), "neighbours")

    complete_ids = neighbours.filter(col("rank") == k).select("query_id")
    fallback_queries = queries.join(complete_ids.toDF("vec_id"), "vec_id", "left_anti")
    if fallback_queries.isEmpty():
        return neighbours
    return neighbours.join(complete_ids, "query_id", "left_semi").unionByName(
        _search_brute_force(fallback_queries, rows, k, tile_rows)
    )
