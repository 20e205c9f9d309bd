"""Salted joins for skewed join keys, such as the fingerprint of a heavily duplicated text."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from clickloom.llm.frames import column, unique_column_name
from clickloom.runtime import get_parallelism

SAMPLE_ROWS_PER_TASK = 128


def salted_join(
    left_df: DataFrame, right_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join of the materialized ``left_df`` to ``right_df``, salting hot keys.

    A key with more rows than an average task gets one salt bucket per task's worth of rows, and its ``right_df`` rows
    are replicated to each bucket. Hot keys are detected by sampling, which affects load balance but never the result.
    """
    spark = left_df.sparkSession
    salt_col = unique_column_name(left_df.join(right_df, key), "lane")
    fraction = min(
        SAMPLE_ROWS_PER_TASK * get_parallelism(spark) / max(left_df.count(), 1), 1.0
    )
    sampled = left_df.select(key).sample(fraction, seed=0).groupBy(key)
    hot_keys = (
        sampled.agg(ceil(count("*") / SAMPLE_ROWS_PER_TASK).alias(salt_col))
        .filter(col(salt_col) > 1)
        .toArrow()
    )
    if hot_keys.num_rows == 0:
        return left_df.join(right_df, key, how)
    # Each hot key exceeds one task's share of the rows, so the task count bounds the number of hot keys.
    buckets_df = broadcast(spark.createDataFrame(hot_keys))
    num_buckets = coalesce(salt_col, lit(1))
    salt = xxhash64(*map(column, left_df.columns), spark_partition_id())
    salted_df = left_df.join(buckets_df, key, "left").withColumn(
        salt_col, pmod(salt, num_buckets)
    )
    replicated_df = right_df.join(buckets_df, key, "left").withColumn(
        salt_col, explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [key, salt_col], how).drop(salt_col)
