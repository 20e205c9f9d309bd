"""Queries that ingest and export impressions and build the feature and profile tables."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.jobs import etl, incremental
from clickloom.operators.profiles import estimate_engagement
from clickloom.plans import inputs
from clickloom.runtime import new_scratch_path
from clickloom.schemas import IMPRESSION_FIELDS
from clickloom.sources import csv_files
from clickloom.sources.archive import restored_file_id


def read_impression_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every source CSV record as a typed impression, mapping columns by each file's own header."""
    impressions = csv_files.read_impression_csv(
        spark, inputs.restore_csv_folder(spark, data_dir)
    )
    return impressions.selectExpr(
        f"{restored_file_id()} AS file_id", *IMPRESSION_FIELDS
    )


def export_impression_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw impressions as CSV files and read them back."""
    path = new_scratch_path(spark, "csv-export")
    csv_files.export_impression_csv(
        inputs.load_table(spark, data_dir, "impressions", costly=True), path
    )
    return csv_files.read_exported_csv(spark, path)


def csv_etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL job on the source CSV files and return the resulting ranked profile table."""
    report = etl.run_etl(
        spark,
        inputs.restore_csv_folder(spark, data_dir),
        new_scratch_path(spark, "etl"),
    )
    return spark.read.parquet(report.profile_path)


def feature_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the training table for click models: clean impressions with their four derived features."""
    return etl.publish_features(
        inputs.load_table(spark, data_dir, "impressions"),
        new_scratch_path(spark, "features"),
    )


def user_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one behaviour profile per user, ranked by engagement."""
    return etl.publish_profiles(
        inputs.feature_rows(spark, data_dir), new_scratch_path(spark, "user-profiles")
    )


def approx_engagement_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's engagement percentile to within one point, without a global sort."""
    return estimate_engagement(inputs.feature_rows(spark, data_dir))


def upsert_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each batch into the feature table, keeping the latest version of each impression if it is valid."""
    path = new_scratch_path(spark, "upserted-features")
    for batch_id, batch_df in enumerate(
        inputs.load_deliveries(spark, data_dir, "impressions")
    ):
        incremental.upsert_features(batch_df, batch_id, path)
    return incremental.read_upserted_features(spark, path)


def merge_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ranked profiles incrementally, without rereading earlier batches."""
    batches = dict(enumerate(inputs.load_deliveries(spark, data_dir, "impressions")))
    return incremental.merge_profiles(
        spark, batches, new_scratch_path(spark, "merged-profiles")
    )
