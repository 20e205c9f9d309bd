"""Exploratory traffic and CTR analysis that does not require a trained model."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import traffic
from clickloom.operators.curves import best_splits
from clickloom.operators.features import add_propensity, sample_labels
from clickloom.plans import inputs


def ctr_by_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate impressions, users and CTR by device, region, ad category and content type, with all subtotals."""
    return traffic.ctr_by_context(inputs.feature_rows(spark, data_dir))


def ctr_by_hour_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CTR for each hour of the week to validate the hardcoded peak-hour and weekend flags."""
    return traffic.ctr_by_hour_of_week(inputs.feature_rows(spark, data_dir))


def approx_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per ad category for each day and its trailing seven-day window."""
    return traffic.daily_reach(inputs.feature_rows(spark, data_dir))


def best_split_per_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the split threshold that best separates clicks from non-clicks for each numeric input."""
    return best_splits(inputs.load_model_rows(spark, data_dir))


def rule_click_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rule-based click propensity of each clean impression."""
    return add_propensity(inputs.feature_rows(spark, data_dir)).select(
        "impression_id", "received_at", "propensity"
    )


def draw_click_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample reproducible labels from the click propensity so models can be tested against a known ground truth."""
    return sample_labels(rule_click_score(spark, data_dir))
