"""Point-in-time profiles: what was known about a user just before each ad was shown."""

from pyspark.sql import DataFrame

from clickloom.functions.sql import named_columns, with_expressions
from clickloom.operators.ordering import ValueRanges, over
from clickloom.runtime import materialize

# Each feature row's contribution to its user's totals.
_SUM_EXPRESSIONS = {
    "row_count": "1L",
    "click_count": "bigint(clicked)",
    "peak_count": "bigint(is_peak_hour)",
    "historical_ctr_sum": "historical_ctr",
    "session_length_sum": "session_length_sec",
}
_TOTAL_COLUMNS = (*_SUM_EXPRESSIONS, "category_count")


def profiles_as_of(features: DataFrame) -> DataFrame:
    """Return each feature row's keys, ``as_of`` and the user's profile from rows received strictly before that time.

    ``as_of`` is the earliest timestamp in any version of the impression, so no version leaks into its own history.
    If the user has no history, the two counts are 0 and the four means are null.
    """
    as_of_times = features.groupBy("impression_id").agg(
        *named_columns(as_of="min(least(shown_at, received_at))")
    )
    spine = features.select("impression_id", "received_at", "user_id").join(
        as_of_times, "impression_id"
    )
    spine = materialize(
        with_expressions(spine, moment=_epoch_microseconds("as_of")),
        "impression-starts",
    )

    # A row takes effect one microsecond after it was received. A category counts from the user's first row with it.
    events = with_expressions(
        features, moment=f"{_epoch_microseconds('received_at')} + 1"
    )
    category_first_seen = events.groupBy("user_id", "ad_category").agg(
        *named_columns(moment="min(moment)", category_count="1L")
    )
    timeline = (
        events.select("user_id", "moment", *named_columns(**_SUM_EXPRESSIONS))
        .unionByName(category_first_seen.drop("ad_category"), allowMissingColumns=True)
        .unionByName(spine.select("user_id", "moment"), allowMissingColumns=True)
    )
    totals = _cumulative_user_totals(timeline, ValueRanges.fit(spine, "moment"))
    return spine.join(totals, ["user_id", "moment"]).select(
        "impression_id",
        "received_at",
        "user_id",
        "as_of",
        *named_columns(
            avg_historical_ctr="try_divide(historical_ctr_sum, row_count)",
            observed_ctr="try_divide(click_count, row_count)",
            avg_session_length="try_divide(session_length_sum, row_count)",
            impression_count="row_count",
            distinct_categories_seen="category_count",
            peak_hour_ratio="try_divide(peak_count, row_count)",
        ),
    )


def _cumulative_user_totals(timeline: DataFrame, time_ranges: ValueRanges) -> DataFrame:
    """Compute running totals per user, partitioned by time range so that a shared user id does not cause skew.

    Totals only ever add earlier values. Subtracting later values from a grand total would leak an infinite session
    length into earlier rows.
    """
    sums = named_columns(
        **{name: f"coalesce(sum({name}), 0)" for name in _TOTAL_COLUMNS}
    )
    increments = time_ranges.place(
        materialize(timeline.groupBy("user_id", "moment").agg(*sums), "user-moments")
    )
    partition_keys = ["user_id", "_range"]
    preceding_window = over(
        ["user_id"], "_range", "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    offsets = named_columns(
        **{
            f"earlier_{name}": f"coalesce(sum({name}) {preceding_window}, 0)"
            for name in _TOTAL_COLUMNS
        }
    )
    joined = increments.join(
        increments.groupBy(*partition_keys)
        .agg(*sums)
        .select(*partition_keys, *offsets),
        partition_keys,
    )
    running_totals = {
        name: f"earlier_{name} + sum({name}) {over(partition_keys, 'moment')}"
        for name in _TOTAL_COLUMNS
    }
    return joined.select("user_id", "moment", *named_columns(**running_totals))


def _epoch_microseconds(timestamp: str) -> str:
    return f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', {timestamp})"
