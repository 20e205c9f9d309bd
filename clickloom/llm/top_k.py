"""Exact top-k inner-product search by no-random-access aggregation (Fagin, Lotem and Naor, 2001).

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size. Each task sorts its shard
along every dimension and scans the sorted lists for a whole block of queries. The per-shard top-k are then merged.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, floor, row_number, transform, when

from clickloom.llm.frames import column
from clickloom.llm.words import concat_ranges

# Bounds are checked after scanning these fractions of each list: skewed data stops early, uniform data near the end.
SCAN_FRACTIONS = (1 / 32, 1 / 4, 3 / 4, 31 / 32, 255 / 256, 1)
QUERY_BATCH_SIZE = 128
# If the block-by-shard grid has more cells than this, tasks process several cells sequentially.
MAX_TASKS = 2**16
MAX_SQUARED_NORM = 2.0**62


def quantize(vector: Column, scale: int = 1024) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if it is null, non-finite or overflows 64 bits."""
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    return transform(scaled, lambda x: when(F.abs(x) < 2.0**63, floor(x)))


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    exclude_self: bool = True,
    shard_rows: int = 8192,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Ids and components are integers (see ``quantize``), so scores are exact. Ties go to the smaller id, and a query
    with fewer than ``k`` candidates gets them all. With ``exclude_self``, candidates with the query's id are skipped.

    Rows are dropped if their id, vector or any component is null, or if their norm is 2**31 or more, where scores could
    overflow. Shorter vectors, including empty ones, are zero-padded. Duplicate candidates are ranked separately, while
    queries are deduplicated. Other columns are ignored, and empty input gives empty output.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    num_shards = max(math.ceil(candidates.count() / shard_rows), 1)
    num_blocks = max(math.ceil(queries.count() / block_rows), 1)
    valid_queries_df = _filter_valid_vectors(queries, id_col, vector_col).distinct()
    # At most k copies of a row can make the top k, so cap duplicates at k to avoid skewing the row's shard.
    counts_df = (
        _filter_valid_vectors(candidates, id_col, vector_col)
        .groupBy("id", "vector")
        .count()
    )
    capped_candidates_df = counts_df.selectExpr(
        "vector", f"explode(array_repeat(id, int(least(count, {k})))) AS id"
    )

    def search_cell(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, exclude_self)

    query_groups = _replicate_across_grid(
        valid_queries_df, "block", num_blocks, "shard", num_shards
    ).groupBy("block", "shard")
    shard_top_k_df = query_groups.cogroup(
        _replicate_across_grid(
            capped_candidates_df, "shard", num_shards, "block", num_blocks
        ).groupBy("block", "shard")
    ).applyInArrow(
        search_cell, "query_id bigint, row_hash bigint, vec_id bigint, score bigint"
    )
    rank = row_number().over(
        Window.partitionBy("query_id", "row_hash").orderBy(desc("score"), "vec_id")
    )
    return shard_top_k_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    typed_df = df.select(
        column(id_col).cast("long").alias("id"),
        column(vector_col).cast("array<long>").alias("vector"),
    )
    squared_norm = expr("aggregate(vector, 0D, (total, x) -> total + double(x) * x)")
    return typed_df.filter(col("id").isNotNull() & (squared_norm < MAX_SQUARED_NORM))


def _replicate_across_grid(
    df: DataFrame,
    bucket_col: str,
    num_buckets: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Hash-partition rows along the grid's ``bucket_col`` axis and replicate them along its ``replica_col`` axis."""
    replicated_df = df.selectExpr(
        "*",
        "xxhash64(id, vector) AS row_hash",
        f"int(pmod(xxhash64(id, vector), {num_buckets})) AS {bucket_col}",
        f"explode(sequence(0, {num_replicas - 1})) AS {replica_col}",
    )
    return replicated_df.repartition(
        min(num_buckets * num_replicas, MAX_TASKS), "block", "shard"
    )


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    results = [np.empty((4, 0), np.int64)]
    if block.num_rows and shard.num_rows:
        shard = shard.sort_by("id")
        vectors = _to_padded_matrix(
            pa.concat_arrays([*block["vector"].chunks, *shard["vector"].chunks])
        )
        sorted_lists = SortedLists(vectors[block.num_rows :])
        candidate_ids = shard["id"].to_numpy()
        query_ids = block["id"].to_numpy()
        row_hashes = block["row_hash"].to_numpy()
        for batch_idx in np.array_split(
            np.arange(block.num_rows), math.ceil(block.num_rows / QUERY_BATCH_SIZE)
        ):
            excluded = (query_ids[batch_idx, None] == candidate_ids) & exclude_self
            query_idx, candidate_idx = np.nonzero(
                sorted_lists.search(vectors[batch_idx], k, excluded)[0]
            )
            query_idx = batch_idx[query_idx]
            scores = (vectors[query_idx] * sorted_lists.vectors[candidate_idx]).sum(
                axis=1
            )
            results.append(
                np.stack(
                    [
                        query_ids[query_idx],
                        row_hashes[query_idx],
                        candidate_ids[candidate_idx],
                        scores,
                    ]
                )
            )
    return pa.table(
        list(np.hstack(results)), names=["query_id", "row_hash", "vec_id", "score"]
    )


def _to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), 1)), np.int64)
    matrix.ravel()[
        concat_ranges(np.arange(len(lengths)) * matrix.shape[1], lengths)
    ] = vectors.flatten().to_numpy()
    return matrix


class SortedLists:
    """Two descending lists per dimension: the components for positive weights, and their negations for negative."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        ascending_idx = np.argsort(vectors.T, axis=1)
        values = np.take_along_axis(vectors.T, ascending_idx, axis=1)
        self._rows = np.vstack([ascending_idx[:, ::-1], ascending_idx])
        self._values = np.vstack([values[:, ::-1], -values])

    def search(
        self, queries: np.ndarray, k: int, excluded: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each query, a mask of the top ``k`` rows that are not ``excluded`` and the scan depth reached.

        A value not yet seen in a list is bounded below by the list's minimum and above by the last value scanned.
        A query stops once no row outside its top k has an upper bound that reaches the k-th highest lower bound.
        """
        num_rows = len(self.vectors)
        weights = np.hstack([np.maximum(queries, 0), np.maximum(-queries, 0)])
        score_bound = (
            float(weights.sum(axis=1).max()) * float(np.abs(self._values).max()) + 1
        ) * num_rows
        exact_dtype = np.float64 if score_bound < 2**53 else object
        # Scale the scores to make room for a tie-breaker that favours the earlier row.
        weights = weights.astype(exact_dtype) * num_rows
        tie_breaker = np.arange(num_rows)[::-1].astype(exact_dtype)
        values = self._values.astype(exact_dtype)
        min_values = np.repeat(values[:, -1:], num_rows, axis=1)
        top_k_mask = np.zeros(excluded.shape, bool)
        depths = np.zeros(len(queries), np.int64)
        active_idx = np.arange(len(queries))
        depth = 0
        kth = max(num_rows - k, 0)
        for next_depth in sorted(
            {math.ceil(fraction * num_rows) for fraction in SCAN_FRACTIONS}
        ):
            np.put_along_axis(
                min_values,
                self._rows[:, depth:next_depth],
                values[:, depth:next_depth],
                axis=1,
            )
            depth = next_depth
            lower = weights[active_idx] @ min_values + tie_breaker
            upper = (
                weights[active_idx]
                @ np.maximum(min_values, values[:, depth - 1 : depth])
                + tie_breaker
            )
            lower[excluded[active_idx]] = -np.inf
            lower.partition(kth, axis=1)
            candidate_mask = (upper >= lower[:, kth, None]) & ~excluded[active_idx]
            is_done = candidate_mask.sum(axis=1) <= k
            top_k_mask[active_idx[is_done]], depths[active_idx[is_done]] = (
                candidate_mask[is_done],
                depth,
            )
            active_idx = active_idx[~is_done]
            if not active_idx.size:
                break
        return top_k_mask, depths
