"""Tests that salted joins match unsalted joins and spread skewed keys across partitions."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from clickloom.llm.hot_keys import salted_join
from clickloom.runtime import session_settings

SHUFFLE_JOIN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = spark.range(3000).selectExpr(
        "CASE id % 4 WHEN 0 THEN 0 WHEN 1 THEN -1 WHEN 2 THEN id END AS key", "1 lane"
    )
    right_df = spark.range(200).selectExpr("nullif(id DIV 2, 7) AS key", "id AS lane_")
    salted_df = salted_join(skewed_df, right_df, "key", how)
    expected_df = skewed_df.join(right_df, "key", how)
    assert salted_df.columns == expected_df.columns and Counter(
        salted_df.collect()
    ) == Counter(expected_df.collect())


def test_hot_key_is_spread_across_partitions(spark):
    skewed_df = spark.range(40_000).selectExpr("IF(id % 2 = 0, 0, id) AS key", "id")
    with session_settings(spark, SHUFFLE_JOIN_CONF):
        joined_df = salted_join(skewed_df, spark.range(40_000).toDF("key"), "key")
        partition_sizes = Counter(
            joined_df.select(spark_partition_id()).toArrow()[0].to_pylist()
        )
    assert partition_sizes.total() == 40_000 and max(partition_sizes.values()) < 6000


def test_handles_empty_tables(spark):
    empty_df = spark.range(0).toDF("key")
    hot_key_df = spark.range(1000).selectExpr("0L AS key")
    assert (
        salted_join(empty_df, hot_key_df, "key").count()
        == salted_join(hot_key_df, empty_df, "key").count()
        == 0
    )
