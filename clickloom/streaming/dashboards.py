"""Streaming aggregations of click-through rate (CTR) and model quality metrics.

Neither stream has a watermark: late rows always update their window, and state is retained indefinitely.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.sql import hour_start, named_columns
from clickloom.operators.cleaning import clean_impressions
from clickloom.operators.metrics import filter_valid_scores
from clickloom.operators.monitoring import sliding_window_metrics
from clickloom.sources.merged_table import MergedTable
from clickloom.streaming.stream_setup import StreamSetup


def hourly_ctr_table(spark: SparkSession, setup: StreamSetup) -> MergedTable:
    """Return the table of impressions, clicks and CTR per hour and ad category."""
    return MergedTable(spark, setup.output, ["hour_start", "ad_category"])


def start_hourly_ctr(spark: SparkSession, setup: StreamSetup) -> StreamingQuery:
    """Count distinct impressions, and those clicked in any of their versions, and upsert the hours that changed.

    Each row emits an impression event and, if clicked, a click event. Events are deduplicated before counting, so
    replays have no effect and a late click increments only the click count.
    """
    impressions = clean_impressions(setup.read_table(spark, "impressions")).filter(
        "shown_at IS NOT NULL"
    )
    events = impressions.selectExpr(
        f"{hour_start('shown_at')} AS hour_start",
        "ad_category",
        "impression_id",
        "explode(IF(clicked = 1, array(false, true), array(false))) AS is_click",
    )
    distinct_events = _deduplicate_stream(events)
    hourly_ctr = distinct_events.groupBy("hour_start", "ad_category").agg(
        *named_columns(
            impression_count="count_if(NOT is_click)",
            click_count="count_if(is_click)",
            ctr="count_if(is_click) / count_if(NOT is_click)",
        )
    )
    return setup.start_upserts(
        hourly_ctr, hourly_ctr_table(spark, setup), large_state=True
    )


def model_monitor_table(spark: SparkSession, setup: StreamSetup) -> MergedTable:
    """Return the table of quality metrics per model and 24-hour sliding window."""
    return MergedTable(spark, setup.output, ["model_name", "period_start"])


def start_model_monitor(spark: SparkSession, setup: StreamSetup) -> StreamingQuery:
    """Aggregate scored labels over 24-hour windows that slide every six hours, and upsert the changed windows."""
    window_metrics = sliding_window_metrics(
        filter_valid_scores(setup.read_table(spark, "scored_labels"))
    )
    return setup.start_upserts(window_metrics, model_monitor_table(spark, setup))


def _deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream, with a map-side pass first because streaming deduplication shuffles every row."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema.toNullable()).dropDuplicates()
