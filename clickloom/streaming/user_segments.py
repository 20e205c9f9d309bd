"""Streaming updates of user profiles and segments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickloom.jobs.incremental import user_totals_table
from clickloom.operators.features import build_features
from clickloom.operators.profiles import category_totals, profiles_from_totals
from clickloom.sources.merged_table import MergedTable
from clickloom.sources.model_store import load_segment_model
from clickloom.streaming.stream_setup import StreamSetup


def segment_lookup(spark: SparkSession, setup: StreamSetup) -> MergedTable:
    """Return the lookup table of each user's six profile metrics and segment."""
    return MergedTable(spark, f"{setup.output}/user_segments", ["user_id"])


def start_user_segments(
    spark: SparkSession, setup: StreamSetup, model_folder: str
) -> StreamingQuery:
    """Add each batch of impressions to the per-user running totals and upsert the affected users into the lookup table.

    Late rows are always accepted and users never expire, so totals are persisted in the table that batch merges use.
    """
    model = load_segment_model(spark, model_folder)
    totals_table = user_totals_table(spark, setup.output)
    lookup_table = segment_lookup(spark, setup)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes = totals_table.merge(category_totals(batch_df), batch_id)
        profiles = profiles_from_totals(
            totals_table.read(matching=changes.select("user_id"))
        )
        lookup_table.merge(model.assign(profiles).drop("squared_distance"), batch_id)

    return setup.start(
        build_features(setup.read_table(spark, "impressions")).writeStream.foreachBatch(
            upsert_batch
        )
    )
