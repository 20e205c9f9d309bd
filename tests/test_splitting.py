"""Tests for stratified holdouts and folds, standardization and unit-variance scaling."""

import math
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from clickloom.operators.scaling import Scaling, fit_standardization, fit_unit_variance
from clickloom.operators.splitting import (
    holdout_sizes,
    stratified_folds,
    stratified_split,
    with_row_keys,
)
from clickloom.plans import inputs, preparation
from tests.comparing import assert_same_rows


@given(st.integers(1, 10**13), st.integers(1, 10**13))
def test_holdout_sizes_are_exact_and_proportional(unclicked, clicked):
    sizes = holdout_sizes({0: unclicked, 1: clicked}, 0.2)
    total = unclicked + clicked
    holdout_count = (total + 4) // 5
    assert sizes[0][0] + sizes[1][0] == holdout_count
    assert abs(sizes[1][0] * total - holdout_count * clicked) * 2 <= total
    assert [sum(sizes[0]), sum(sizes[1])] == [unclicked, clicked]


@pytest.mark.parametrize(
    ("unclicked", "clicked", "held_out"),
    [
        (0, 0, {}),
        (1, 1, {0: 1}),
        (0, 15, {1: 3}),
        (20, 1, {0: 5}),
        (40_000, 7_001, {0: 8001, 1: 1400}),
    ],
)
def test_stratified_split_holds_out_exact_count_per_label(
    spark, unclicked, clicked, held_out
):
    df = spark.range(unclicked + clicked).selectExpr(
        "id", f"int(id < {clicked}) AS clicked"
    )
    split_df = stratified_split(df)
    assert (
        dict(split_df.where("is_test").groupBy("clicked").count().collect()) == held_out
    )
    assert split_df.count() == unclicked + clicked


def test_split_depends_on_seed_but_not_partitioning(spark, odd_dir):
    df = inputs.load_model_rows(spark, odd_dir)
    baseline, repartitioned, reseeded = (
        Counter(
            stratified_split(input_df, seed=seed)
            .select("impression_id", "received_at", "is_test")
            .collect()
        )
        for input_df, seed in [
            (df, 42),
            (df.repartition(5).sortWithinPartitions("region"), 42),
            (df, 43),
        ]
    )
    assert baseline == repartitioned != reseeded


def test_heavily_duplicated_rows_are_keyed_across_partitions_and_split_proportionally(
    spark,
):
    df = spark.range(9000).selectExpr("IF(id % 3 = 0, 0, id) AS id", "0 AS clicked")
    keyed_df = with_row_keys(df, copies_per_run=100)
    assert_same_rows(keyed_df.toArrow(), with_row_keys(df).toArrow())
    assert keyed_df.select("row_key").distinct().count() == 9000
    assert (
        keyed_df.selectExpr("id", "spark_partition_id()")
        .distinct()
        .where("id = 0")
        .count()
        >= 8
    )
    assert stratified_split(df).where("id = 0 AND is_test").count() == pytest.approx(
        600, abs=70
    )


def test_holdout_is_evenly_distributed_across_impression_ids(spark, medium_dir):
    split_df = preparation.stratified_split(spark, medium_dir)
    assert_same_rows(
        split_df.drop("is_test").toArrow(),
        inputs.load_model_rows(spark, medium_dir)[split_df.columns[:3]].toArrow(),
    )
    is_test = split_df.toPandas().sort_values("impression_id").is_test
    assert is_test.sum() == math.ceil(len(is_test) / 5)
    assert is_test.rolling(2000).mean().dropna().between(0.14, 0.26).all()


def test_remainder_rows_are_assigned_to_first_folds(spark):
    folds_df = stratified_folds(
        spark.range(3003).selectExpr("id", "int(id < 1) AS clicked")
    )
    assert Counter(folds_df.select("clicked", "fold").collect()) == {
        (0, 0): 1001,
        (0, 1): 1001,
        (0, 2): 1000,
        (1, 0): 1,
    }


def test_scalers_differ_in_centering_stddev_and_constant_column_handling(
    spark, tmp_path
):
    df = spark.range(1, 4).selectExpr("id AS rising", "0.1D AS constant")
    standardization = fit_standardization(df, df.columns)
    unit_variance = fit_unit_variance(df, df.columns)
    assert standardization.apply(df).first() == pytest.approx((-math.sqrt(1.5), 0))
    assert standardization.spreads[1] == 1
    assert unit_variance.apply(df).collect() == [(1, 0), (2, 0), (3, 0)]
    unit_variance.save(spark, str(tmp_path))
    assert Scaling.load(spark, str(tmp_path)) == unit_variance
