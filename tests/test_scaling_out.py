"""Tests for operators that avoid single-task bottlenecks, including code paths used only for large inputs."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import col

from clickloom.operators import array_sums
from clickloom.operators.lookups import join_lookup
from clickloom.operators.ordering import (
    MAX_QUANTILES,
    ValueRanges,
    with_descending_percent_rank,
    with_row_numbers,
    with_running_totals,
)
from clickloom.operators.traffic import ctr_by_context
from clickloom.operators.vocabulary import fit_vocabulary
from clickloom.plans import inputs
from clickloom.runtime import collect_bounded, new_scratch_path
from tests.comparing import assert_same_rows, get_physical_plan

DISTRIBUTIONS = {
    "one hot value": "IF(id % 3 = 0, 0.25D, hash(id) / 1e9)",
    "narrow band": "0.15D + id * 1e-15",
    "constant": "1D",
    "zeros and infinities": "get(array(0D, -0D, double('inf'), double('-inf'), 1D), int(id % 5))",
}


def values(spark, distribution):
    ids_df = spark.range(6000, numPartitions=3)
    return ids_df.selectExpr(
        "id", "nullif(id % 2, 0) AS side", f"{DISTRIBUTIONS[distribution]} AS value"
    )


@pytest.mark.parametrize("distribution", DISTRIBUTIONS)
@pytest.mark.parametrize("max_broadcast_values", [0, 6000])
def test_percent_rank_matches_unpartitioned_window(
    spark, distribution, max_broadcast_values
):
    df = values(spark, distribution)
    actual_df = with_descending_percent_rank(
        df, "value", "rank", "id", max_broadcast_values
    )
    expected_df = df.selectExpr(
        "*", "percent_rank() OVER (ORDER BY value DESC) AS rank"
    )
    assert_same_rows(actual_df.toArrow(), expected_df.toArrow())


@pytest.mark.parametrize(
    ("distribution", "direction"),
    list(zip(DISTRIBUTIONS, ["ASC", "DESC", "ASC", "DESC"])),
)
def test_running_totals_match_window_functions(spark, distribution, direction):
    df = values(spark, distribution)
    ranges = ValueRanges.fit(df, "value")
    actual_df = with_running_totals(
        df, ranges, {"ids": "id"}, ["side"], direction == "DESC", spread_by="id"
    )
    expected_df = df.selectExpr(
        "*",
        f"sum(id) OVER (PARTITION BY side ORDER BY value {direction}) AS ids_through",
        "sum(id) OVER (PARTITION BY side, value) AS ids_tied",
        "sum(id) OVER (PARTITION BY side) AS ids_total",
    )
    assert_same_rows(actual_df.toArrow(), expected_df.toArrow())


@pytest.mark.parametrize("distribution", ["one hot value", "narrow band", "constant"])
def test_window_partitions_are_not_skewed(spark, distribution):
    df = values(spark, distribution)
    partition_counts_df = (
        ValueRanges.fit(df, "value").place(df, "id").groupBy("_range", "_lane").count()
    )
    assert max(row["count"] for row in partition_counts_df.collect()) < 6000 / 12


def test_value_ranges_preserve_order_at_max_quantiles(spark):
    df = values(spark, "one hot value")
    ranges = ValueRanges.fit(df, "value", quantiles=MAX_QUANTILES)
    bucketed_pdf = ranges.place(df, "id").toPandas().sort_values("value")
    assert (
        bucketed_pdf["_range"].is_monotonic_increasing
        and bucketed_pdf["_range"].nunique() > 3000
    )


def test_rows_are_numbered_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    numbered_df = with_row_numbers(
        session.range(500).selectExpr("string(id) AS word"), [col("word")], "number"
    )
    assert sorted(numbered_df.collect()) == [
        (word, number) for number, word in enumerate(sorted(map(str, range(500))))
    ]


def test_distributed_vocabulary_fit_matches_local_fit(spark, odd_dir):
    df = inputs.load_model_rows(spark, odd_dir)
    assert_same_rows(
        fit_vocabulary(df, max_local_categories=3).toArrow(),
        fit_vocabulary(df).toArrow(),
    )


def test_lookup_above_broadcast_threshold_uses_salted_join(spark):
    df = spark.range(900).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(600).selectExpr("id AS key", "-id AS value")
    joined_df = join_lookup(df, lookup_df, ["key"], max_broadcast_bytes=100)
    assert_same_rows(joined_df.toArrow(), df.join(lookup_df, "key").toArrow())
    assert "Broadcast" not in get_physical_plan(joined_df)


@pytest.mark.parametrize(
    "limits",
    [{}, {"MAX_COLLECTED_NUMBERS": 0}, {"MAX_COLLECTED_NUMBERS": 0, "FAN_IN": 2}],
)
def test_array_sums_are_exact_with_zero_one_or_multiple_shuffles(
    spark, monkeypatch, limits
):
    def sum_partition(batches):
        total = sum(sum(batch["id"].to_pylist()) for batch in batches)
        return [total * np.array([0, 1, -(2**40)]), np.array([total / 4])]

    for name, limit in limits.items():
        monkeypatch.setattr(array_sums, name, limit)
    df = spark.range(5, numPartitions=7)
    int_sums, float_sums = array_sums.sum_over_partitions(
        df, 7, sum_partition, [3, 1], lambda index, total: total + index
    )
    assert (int_sums.tolist(), float_sums.tolist()) == ([0, 10, -10 * 2**40], [3.5])


def test_collect_bounded_raises_above_row_limit(spark):
    with pytest.raises(ValueError, match="at most 5 widgets"):
        collect_bounded(spark.range(6), 5, "widgets")


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert new_scratch_path(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    yarn_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(yarn_session, "trial")


def test_ctr_subtotals_are_unchanged_when_users_exceed_max_sorted_contexts(
    spark, small_dir
):
    df = inputs.feature_rows(spark, small_dir)
    assert_same_rows(
        ctr_by_context(df, max_sorted_contexts=5).toArrow(),
        ctr_by_context(df).toArrow(),
    )
