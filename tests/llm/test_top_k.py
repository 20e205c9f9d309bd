"""Tests for exact top-k search against a brute-force reference."""

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col

from clickloom.llm.queries import nearest_embeddings
from clickloom.llm.queries_sql import NEAREST_EMBEDDINGS
from clickloom.llm.top_k import SortedLists, quantize, top_k_search
from tests.llm.corpora import create_partitioned_df, with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<bigint>"


def find_top_k_brute_force(queries, candidates, k):
    expected = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), id_)
            for id_, vector in candidates
            if id_ != query_id
        ]
        expected += [
            (query_id, rank, id_, -score)
            for rank, (score, id_) in enumerate(sorted(scores)[:k], start=1)
        ]
    return sorted(expected)


@pytest.mark.parametrize("spread", [1, 500, 2**29])
def test_sharded_search_matches_brute_force_and_breaks_ties_by_smaller_id(
    spark, spread
):
    rows = list(
        enumerate(
            np.random.default_rng(spread)
            .integers(-spread, spread + 1, (150, 5))
            .tolist()
        )
    )
    result_df = top_k_search(
        create_partitioned_df(spark, rows[::7], VECTORS_SCHEMA),
        create_partitioned_df(spark, rows, VECTORS_SCHEMA),
        6,
        shard_rows=40,
        block_rows=9,
    )
    assert sorted(map(tuple, result_df.collect())) == find_top_k_brute_force(
        rows[::7], rows, 6
    )


def test_search_terminates_early_when_few_vectors_dominate_all_dimensions():
    vectors = np.random.default_rng(1).integers(0, 10, (640, 8))
    vectors[[5, 50, 500]] += 1000
    top_k_mask, depths = SortedLists(vectors).search(
        np.ones((1, 8), np.int64), 3, np.zeros((1, 640), bool)
    )
    assert np.flatnonzero(top_k_mask[0]).tolist() == [5, 50, 500] and depths[0] == 20


def test_search_skips_invalid_rows_and_handles_ragged_and_duplicate_vectors(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (3, []), (4, [5, 5]), (4, [5, 5]), (5, [0, 0])]
    invalid_rows = [(None, [9, 9]), (6, None), (7, [1, None]), (8, [2**40, 1])]
    df = with_conflicting_columns(
        create_partitioned_df(spark, valid_rows + invalid_rows, VECTORS_SCHEMA),
        "score",
        "rank",
        "id",
        "vector",
    )
    actual = sorted(map(tuple, top_k_search(df, df, 10).collect()))
    assert actual == find_top_k_brute_force(
        valid_rows[:4] + valid_rows[5:], valid_rows, 10
    )


def test_search_returns_no_rows_for_empty_inputs_or_self_matches(spark):
    empty_df = create_partitioned_df(spark, [], VECTORS_SCHEMA)
    single_row_df = create_partitioned_df(spark, [(1, [1])], VECTORS_SCHEMA)
    assert [
        top_k_search(*pair).count()
        for pair in (
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        )
    ] == [0, 0, 0]


def test_quantize_rounds_down_and_nulls_non_finite_or_overflowing_values(spark):
    df = create_partitioned_df(
        spark,
        [([0.5, -0.0001, float("nan"), float("inf"), None, 1e30],)],
        "x array<float>",
    )
    assert df.select(quantize(col("x"))).first()[0] == [512, -1, None, None, None, None]


def test_nearest_embeddings_matches_reference_sql(spark, small_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{small_dir}/embeddings.parquet").create_view("embeddings")
    actual = sorted(map(tuple, nearest_embeddings(spark, small_dir).collect()))
    assert actual == sorted(connection.sql(NEAREST_EMBEDDINGS).fetchall())
