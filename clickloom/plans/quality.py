"""Data quality reports on the raw data and the effects of cleaning."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.jobs.etl import publish_quarantine
from clickloom.operators import quality
from clickloom.plans import inputs
from clickloom.runtime import new_scratch_path
from clickloom.sources.archive import parse_archive


def rejected_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the impressions dropped during cleaning, listing all failed validation rules for each."""
    return publish_quarantine(
        inputs.load_table(spark, data_dir, "impressions"),
        new_scratch_path(spark, "quarantine"),
    )


def daily_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped, modified, untrainable, late and duplicate rows per received date."""
    return quality.daily_quality(inputs.load_table(spark, data_dir, "impressions"))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the impression log's size, CTR and maximum session length before and after cleaning."""
    return quality.dataset_summary(inputs.load_table(spark, data_dir, "impressions"))


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of each CSV file to detect upstream schema drift."""
    headers, records = parse_archive(
        inputs.load_table(spark, data_dir, "impression_lines")
    )
    return quality.infer_column_types(headers, records).withColumnRenamed(
        "source", "file_id"
    )


def approx_input_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate raw session length and historical CTR quantiles per device type to check the cleaning thresholds."""
    return quality.estimate_input_quantiles(
        inputs.load_table(spark, data_dir, "impressions")
    )


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: user IDs with at least 0.2% of the traffic, which skew profiles and segments."""
    return quality.find_heavy_hitters(inputs.load_table(spark, data_dir, "impressions"))
