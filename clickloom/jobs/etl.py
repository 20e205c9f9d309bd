"""Build the feature table and ranked user profiles from raw CSV files."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators.cleaning import rejected_impressions
from clickloom.operators.features import build_features
from clickloom.operators.profiles import build_profiles, rank_by_engagement
from clickloom.sources.csv_extras import parse_all_columns
from clickloom.sources.csv_files import parse_impressions, read_csv_content
from clickloom.sources.tables import write_parquet

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class EtlReport:
    """Table paths and input and output row counts for an ETL run."""

    feature_path: str
    profile_path: str
    raw_rows: int
    feature_rows: int
    user_count: int


def publish_features(impressions: DataFrame, path: str) -> DataFrame:
    """Overwrite the feature table with the cleaned ``impressions`` and their features, and return it."""
    build_features(impressions).write.parquet(path, mode="overwrite")
    return impressions.sparkSession.read.parquet(path)


def publish_csv_features(
    spark: SparkSession, input_path: str, output_folder: str
) -> DataFrame:
    """Overwrite ``impressions`` under ``output_folder`` with features from CSV files, keeping undeclared columns."""
    content, _ = read_csv_content(spark, input_path)
    return publish_features(parse_all_columns(content), f"{output_folder}/impressions")


def publish_profiles(clean_impressions: DataFrame, path: str) -> DataFrame:
    """Overwrite the ranked profile table and return it. Accepts the feature table or cleaned rows without features."""
    return write_parquet(rank_by_engagement(build_profiles(clean_impressions)), path)


def publish_quarantine(impressions: DataFrame, path: str) -> DataFrame:
    """Overwrite the quarantine table with rejected impressions and their rejection reasons, and return it."""
    return write_parquet(rejected_impressions(impressions), path)


def run_etl(
    spark: SparkSession, input_path: str, output_folder: str, keep_extras: bool = False
) -> EtlReport:
    """Build ``impressions`` and ``user_profile`` under ``output_folder`` from the CSV files under ``input_path``.

    The files are parsed once: profiles are built from the written feature table. With ``keep_extras``, an extra pass
    infers the types of undeclared columns, which are then included in the feature table.
    """
    feature_path = f"{output_folder}/impressions"
    profile_path = f"{output_folder}/user_profile"
    content, raw_row_count = read_csv_content(spark, input_path)
    raw_impressions = (
        parse_all_columns(content)
        if keep_extras
        else parse_impressions(content).drop("source")
    )
    profiles = publish_profiles(
        publish_features(raw_impressions, feature_path), profile_path
    )
    feature_row_count, user_count = profiles.selectExpr(
        "coalesce(sum(impression_count), 0)", "count(*)"
    ).first()
    logger.info(
        "Wrote %d feature rows and %d user profiles to %s",
        feature_row_count,
        user_count,
        output_folder,
    )
    return EtlReport(
        feature_path, profile_path, raw_row_count, feature_row_count, user_count
    )
