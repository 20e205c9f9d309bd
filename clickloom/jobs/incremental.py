"""Incrementally update the feature table and user profiles, one batch at a time."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions.sql import with_expressions
from clickloom.operators.cleaning import cap_session_length, is_clean, latest_versions
from clickloom.operators.features import add_row_features, build_features
from clickloom.operators.profiles import (
    add_up_totals,
    category_totals,
    profiles_from_totals,
    rank_by_engagement,
)
from clickloom.sources.merged_table import MergedTable
from clickloom.sources.tables import write_parquet


def upsert_features(batch_df: DataFrame, batch_id: int | str, path: str) -> None:
    """Upsert raw impressions into the feature table at ``path``, keeping the last received version of each id.

    An id whose latest version is invalid is soft-deleted. That version is kept as a tombstone, so a late-arriving
    older version cannot restore the id. Batches can therefore be merged in any order.
    """
    validated = with_expressions(batch_df, is_live=is_clean(batch_df))
    versions = add_row_features(cap_session_length(validated))
    _feature_versions_table(batch_df.sparkSession, path).merge(
        latest_versions(versions), batch_id
    )


def read_upserted_features(spark: SparkSession, path: str) -> DataFrame:
    """Read the feature table maintained by ``upsert_features``, excluding tombstones."""
    return _feature_versions_table(spark, path).read().filter("is_live").drop("is_live")


def user_totals_table(spark: SparkSession, folder: str) -> MergedTable:
    """Return the table of running totals used to derive profiles without rereading impressions."""
    return MergedTable(
        spark, f"{folder}/category_totals", ["user_id", "ad_category"], add_up_totals
    )


def merge_profiles(
    spark: SparkSession, batches: Mapping[int | str, DataFrame], folder: str
) -> DataFrame:
    """Merge raw batches, keyed by batch id, into the profiles in ``folder``, then write and return the ranked profiles.

    The merge is idempotent: a batch id that was already merged is not counted again.
    """
    totals = user_totals_table(spark, folder)
    for batch_id, batch_df in batches.items():
        totals.merge(category_totals(build_features(batch_df)), batch_id)
    return write_parquet(
        rank_by_engagement(profiles_from_totals(totals.read())),
        f"{folder}/user_profile",
    )


def _feature_versions_table(spark: SparkSession, path: str) -> MergedTable:
    return MergedTable(spark, path, ["impression_id"], latest_versions)
