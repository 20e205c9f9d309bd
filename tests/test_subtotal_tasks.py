"""Tests for partition sizing and skew handling in CTR subtotals."""

import re

from clickloom.operators import traffic
from tests.comparing import assert_same_rows, get_physical_plan


def test_sort_partitions_scale_with_row_count_and_subtotals_are_exact(
    spark, monkeypatch
):
    monkeypatch.setattr(traffic, "SORTED_ROWS_PER_TASK", 50, raising=False)
    num_partitions = 3 * spark.sparkContext.defaultParallelism + 1
    input_df = spark.range(50 * num_partitions).selectExpr(
        "IF(id % 4 = 0, 0, id % 97) AS user_id",
        "string(nullif(id % 3, 0)) AS region",
        "int(id % 5 = 0) AS clicked",
    )
    actual_df = traffic.ctr_by_context(input_df, ["region"]).drop("ctr")
    assert re.search(
        rf"hashpartitioning\(user_id#\w+, {num_partitions}\), REPARTITION_BY_NUM",
        get_physical_plan(actual_df),
    )
    expected_df = spark.sql(
        """SELECT IF(grouping(region) = 0, 'region', '') AS grouped_by, region, count(*) AS row_count,
        count(DISTINCT user_id) AS user_count, sum(clicked) AS click_count FROM {rows} GROUP BY CUBE (region)""",
        rows=input_df,
    )
    assert_same_rows(actual_df.toArrow(), expected_df.toArrow())


def test_only_skewed_users_are_preaggregated_by_user_and_context(spark, capsys):
    input_df = spark.range(600).selectExpr(
        "IF(id % 4 = 0, 0, nullif(id % 97, 1)) AS user_id",
        "string(nullif(id % 3, 0)) AS region",
        "int(id % 2) clicked",
    )
    actual_df = traffic.ctr_by_context(
        input_df, ["region"], max_sorted_contexts=100
    ).drop("ctr")
    actual_df.explain()
    aggregate_subplans = re.split(
        r"HashAggregate\(keys=\[user_id#\w+, region#\w+\]", capsys.readouterr().out
    )[1:]
    input_operators = {
        match[0]
        for plan in aggregate_subplans
        if (match := re.search("LeftSemi|LeftAnti|Range", plan))
    }
    assert input_operators == {"LeftSemi"}
    expected_df = spark.sql(
        """SELECT IF(grouping(region) = 0, 'region', '') AS grouped_by, region, count(*) AS row_count,
        count(DISTINCT struct(user_id)) AS user_count, sum(clicked) AS click_count
        FROM {rows} GROUP BY CUBE (region)""",
        rows=input_df,
    )
    assert_same_rows(actual_df.toArrow(), expected_df.toArrow())
