"""Shared loaders for query inputs in a data directory.

Set ``costly`` when expensive per-row processing follows, so that even a table with one or two files uses every core.
"""

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import features, requests
from clickloom.operators.metrics import filter_valid_scores
from clickloom.operators.profiles import build_profiles
from clickloom.runtime import new_scratch_path, spread
from clickloom.sources.archive import (
    split_by_time,
    equal_time_boundaries,
    restore_csv_files,
)
from clickloom.sources.tables import read_table

NUM_DELIVERIES = 3


def load_table(
    spark: SparkSession, data_dir: str, table_name: str, costly: bool = False
) -> DataFrame:
    """Load a raw table."""
    df = read_table(spark, data_dir, table_name)
    return spread(df) if costly else df


def feature_rows(spark: SparkSession, data_dir: str, costly: bool = False) -> DataFrame:
    """Return the clean impressions with their row-level features."""
    return features.build_features(load_table(spark, data_dir, "impressions", costly))


def feature_path(spark: SparkSession, data_dir: str) -> str:
    """Write the feature table to a new scratch directory and return its path."""
    path = new_scratch_path(spark, "features")
    feature_rows(spark, data_dir).write.parquet(path)
    return path


def load_model_rows(
    spark: SparkSession, data_dir: str, costly: bool = False
) -> DataFrame:
    """Return the feature rows eligible for click model training."""
    return features.select_model_rows(feature_rows(spark, data_dir, costly))


def load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unranked user profiles."""
    return build_profiles(feature_rows(spark, data_dir))


def load_raw_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw scoring requests, partitioned for parallel parsing."""
    return load_table(spark, data_dir, "score_requests", costly=True)


def load_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid scoring requests with their model inputs."""
    return requests.build_request_features(load_raw_requests(spark, data_dir))


def load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the logged predictions that have a valid label and score."""
    return filter_valid_scores(load_table(spark, data_dir, "scored_labels"))


def restore_csv_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived CSV files to a new scratch directory and return its path."""
    csv_dir = new_scratch_path(spark, "csv-deliveries")
    restore_csv_files(load_table(spark, data_dir, "impression_lines"), csv_dir)
    return csv_dir


def load_deliveries(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    time_column: str = "received_at",
    costly: bool = False,
) -> list[DataFrame]:
    """Load a full table as consecutive batches that cover equal time intervals."""
    boundaries = equal_time_boundaries(
        load_table(spark, data_dir, table_name), time_column, NUM_DELIVERIES
    )
    return split_by_time(
        load_table(spark, data_dir, table_name, costly), time_column, boundaries
    )
