"""Streaming join of logged scores to their outcomes, allowing out-of-order and arbitrarily late data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.sql import named_columns
from clickloom.runtime import cached
from clickloom.schemas import TABLE_SCHEMAS
from clickloom.sources import folders
from clickloom.sources.merged_table import MergedTable
from clickloom.streaming.stream_setup import StreamSetup

SCORE_KEY = ["impression_id", "model_name"]


def outcome_table(spark: SparkSession, setup: StreamSetup) -> MergedTable:
    """Return the table of scores in [0, 1], each left-joined to the last received record of its impression."""
    return MergedTable(spark, f"{setup.output}/score_outcomes", SCORE_KEY)


def start_score_outcomes(spark: SparkSession, setup: StreamSetup) -> StreamingQuery:
    """Read ``scored_labels`` and ``impressions`` under the landing folder, and upsert the scores that a batch affects.

    A stream-stream join cannot update emitted rows or wait indefinitely, so each side is persisted in its own table.
    """
    scores_table = MergedTable(spark, f"{setup.output}/scores", SCORE_KEY)
    records_table = MergedTable(
        spark, f"{setup.output}/records", ["impression_id"], _get_latest_records
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            new_scores = scores_table.merge(
                batch_df.filter("score IS NOT NULL").select("score.*").distinct(),
                batch_id,
            )
            new_records = _get_latest_records(
                batch_df.filter("record IS NOT NULL").select("record.*")
            )
            new_records = records_table.merge(new_records, batch_id)
        affected_ids = new_scores.select("impression_id").union(
            new_records.select("impression_id")
        )
        joined_df = scores_table.read(affected_ids).join(
            records_table.read(affected_ids), "impression_id", "left"
        )
        outcomes = joined_df.selectExpr(
            *new_scores.columns,
            "latest.user_id",
            "latest.clicked",
            "latest.received_at",
            "(has_click AND has_miss) IS TRUE AS was_revised",
        )
        outcome_table(spark, setup).merge(outcomes, batch_id)

    def read_stream(name: str) -> DataFrame:
        folders.create(spark, f"{setup.landing}/{name}")
        return (
            setup.reader(spark)
            .schema(TABLE_SCHEMAS[name])
            .parquet(f"{setup.landing}/{name}")
        )

    scores = read_stream("scored_labels").filter("score BETWEEN 0 AND 1")
    scores = scores.selectExpr(
        "struct(impression_id, model_name, scored_at, score) AS score"
    )
    record_fields = "struct(received_at, user_id, clicked) AS latest, clicked = 1 AS has_click, clicked = 0 AS has_miss"
    records = read_stream("impressions").selectExpr(
        f"struct(impression_id, {record_fields}) AS record"
    )
    return setup.start(
        scores.unionByName(records, allowMissingColumns=True).writeStream.foreachBatch(
            upsert_batch
        )
    )


def _get_latest_records(records: DataFrame) -> DataFrame:
    agg_exprs = named_columns(
        latest="max(latest)", has_click="any(has_click)", has_miss="any(has_miss)"
    )
    return records.groupBy("impression_id").agg(*agg_exprs)
