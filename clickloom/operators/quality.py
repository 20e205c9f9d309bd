"""Data quality reports on the raw data: the effects of cleaning and the differences between delivered files."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickloom.functions.features import SESSION_CAP_SEC, capped_session_length
from clickloom.functions.numbers import is_decimal, is_digits
from clickloom.functions.sql import (
    array,
    double,
    is_finite,
    named_columns,
    is_in,
    stack,
    with_expressions,
)
from clickloom.operators.cleaning import is_clean, is_complete, is_in_range

LATE_ARRIVAL_THRESHOLD = "INTERVAL 1 HOUR"
CSV_TYPES = ("int", "bigint", "double", "string")
DEFAULT_PERCENTILES = (1, 25, 50, 75, 95, 99)
QUANTILE_ACCURACY = 4000


def daily_quality(impressions: DataFrame) -> DataFrame:
    """Count the rows that cleaning drops, silently modifies or keeps, plus late and duplicate rows, per delivery day.

    A dropped row counts under the first rule it fails. Rows with the same id and ``received_at`` are duplicates.
    """
    outcome = f"""CASE
        WHEN NOT {is_complete(impressions)} THEN 'incomplete'
        WHEN NOT {is_in_range("hour_of_day")} THEN 'bad_hour'
        WHEN NOT {is_in_range("historical_ctr")} THEN 'bad_ctr'
        ELSE 'kept'
    END"""
    conditions = {
        "raw_rows": "true",
        "incomplete_rows": "outcome = 'incomplete'",
        "bad_hour_rows": "outcome = 'bad_hour'",
        "bad_ctr_rows": "outcome = 'bad_ctr'",
        "kept_rows": "outcome = 'kept'",
        "capped_rows": f"outcome = 'kept' AND known_length > {double(SESSION_CAP_SEC)}",
        "defaulted_rows": "outcome = 'kept' AND known_length IS NULL",
        "untrainable_rows": "outcome = 'kept' AND (known_length <= -1 OR clicked NOT IN (0, 1))",
        "late_rows": f"received_at - {LATE_ARRIVAL_THRESHOLD} > shown_at",
    }
    checked = with_expressions(
        impressions, outcome=outcome, known_length="nanvl(session_length_sec, NULL)"
    )
    # Duplicates match on every condition, so the conditions can be shuffled as a single bitmask.
    bitmask_expr = " + ".join(
        f"IF({condition}, {2**bit}, 0)"
        for bit, condition in enumerate(conditions.values())
    )
    version_counts = checked.groupBy(
        "impression_id", "received_at", *named_columns(findings=bitmask_expr)
    ).count()
    count_exprs = {
        name: f"sum(count * getbit(findings, {bit}))"
        for bit, name in enumerate(conditions)
    }
    return version_counts.groupBy(
        *named_columns(received_date="to_date(received_at)")
    ).agg(*named_columns(**count_exprs, copied_rows="sum(count - 1)"))


def dataset_summary(impressions: DataFrame) -> DataFrame:
    """Summarize the data before and after cleaning in one scan.

    Reports the row count, distinct impressions and users, click rate and maximum session length.
    """
    flagged = with_expressions(impressions, is_kept=is_clean(impressions))
    # Unpivot each row into two: one keyed by user id, with the measures, and one keyed by impression id.
    unpivoted = flagged.selectExpr(
        "is_kept",
        "stack(2, true, user_id, clicked, nanvl(session_length_sec, NULL), false, impression_id, NULL, NULL)"
        " AS (is_user, id, label, length)",
    )
    per_id = unpivoted.groupBy("is_user", "id").agg(
        *named_columns(
            raw_rows="count(*)",
            raw_labels="count(label)",
            raw_clicks="sum(label)",
            raw_longest="max(length)",
            clean_rows="count_if(is_kept)",
            clean_clicks="sum(label) FILTER (WHERE is_kept)",
            clean_longest=f"max({capped_session_length('length')}) FILTER (WHERE is_kept AND is_user)",
        )
    )

    def build_summary_sql(stage: str, label_count_column: str) -> str:
        return f"""struct(
            '{stage}' AS stage,
            coalesce(sum({stage}_rows) FILTER (WHERE is_user), 0) AS row_count,
            count(id) FILTER (WHERE NOT is_user AND {stage}_rows > 0) AS impression_count,
            count(id) FILTER (WHERE is_user AND {stage}_rows > 0) AS user_count,
            try_divide(sum({stage}_clicks), sum({label_count_column}) FILTER (WHERE is_user)) AS click_rate,
            max({stage}_longest) AS max_session_length
        )"""

    stages = array(
        [
            build_summary_sql("raw", label_count_column="raw_labels"),
            build_summary_sql("clean", label_count_column="clean_rows"),
        ]
    )
    return per_id.selectExpr(f"{stages} AS stages").selectExpr("inline(stages)")


def csv_type_rank(text: str) -> str:
    """Return SQL for the ``CSV_TYPES`` index of the narrowest type that fits a field, or null if it is empty."""
    return f"""CASE
        WHEN {text} IS NULL OR {text} = '' THEN NULL
        WHEN {is_digits(text)} THEN CASE
            WHEN length({text}) < 10 OR double({text}) BETWEEN {-(2**31)} AND {2**31 - 1} THEN 0
            WHEN try_cast({text} AS bigint) IS NOT NULL THEN 1
            ELSE 2
        END
        WHEN {is_decimal(text)} OR trim({text}) IN ('NaN', 'Inf', '-Inf') THEN 2
        ELSE 3
    END"""


def infer_column_types(headers: DataFrame, records: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each header column of each file, and count its non-empty and empty values."""
    values = records.selectExpr("source", "posexplode(fields) AS (position, value)")
    column_stats = (
        values.selectExpr(
            "source", "position", f"{csv_type_rank('value')} AS type_rank"
        )
        .groupBy("source", "position")
        .agg(
            *named_columns(
                type_rank="max(type_rank)",
                filled="count(type_rank)",
                records="count(*)",
            )
        )
    )
    header_columns = headers.selectExpr(
        "source", "posexplode(fields) AS (position, column_name)"
    )
    return header_columns.join(column_stats, ["source", "position"], "left").selectExpr(
        *header_columns.columns,
        f"coalesce(get({array(map(repr, CSV_TYPES))}, type_rank), 'string') AS inferred_type",
        "coalesce(filled, 0) AS filled_count",
        "coalesce(records - filled, 0) AS null_count",
    )


def estimate_input_quantiles(
    impressions: DataFrame, percentiles: Sequence[int] = DEFAULT_PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the finite raw session lengths and historical click rates per device type.

    Each estimate is an observed value, with a rank error of at most 0.1% of the group size.
    """
    measures = stack(
        {name: name for name in ("session_length_sec", "historical_ctr")},
        "measure",
        "value",
    )
    probabilities = array(double(percentile / 100) for percentile in percentiles)
    sketches = (
        impressions.selectExpr("device_type", measures)
        .filter(is_finite("value"))
        .groupBy("device_type", "measure")
        .agg(
            *named_columns(
                value_count="count(*)",
                estimates=f"percentile_approx(value, {probabilities}, {QUANTILE_ACCURACY})",
            )
        )
    )
    exploded = sketches.selectExpr(
        "*",
        f"explode(map_from_arrays({array(percentiles)}, estimates)) AS (pct, estimate)",
    )
    return exploded.select("device_type", "measure", "pct", "value_count", "estimate")


def find_heavy_hitters(impressions: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find user ids with at least ``min_share`` of the rows that have a user id, typically shared or automated ids.

    Each batch emits only the ids that reach half that share within it, so any id is undercounted by less than half the
    threshold. This yields at most ``2 / min_share`` candidates with no false negatives. Only the candidates are then
    counted, so the long tail of users is never shuffled.
    """

    def count_frequent_ids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, counts = np.unique(batch["user_id"].to_numpy(), return_counts=True)
            yield pa.record_batch({"user_id": ids, "rows": counts}).filter(
                counts >= batch.num_rows * min_share / 2
            )

    users = impressions.select("user_id").filter("user_id IS NOT NULL")
    partial_counts = (
        users.mapInArrow(count_frequent_ids, "user_id bigint, rows bigint")
        .groupBy("user_id")
        .sum("rows")
    )
    candidate_ids = [
        row.user_id
        for row in partial_counts.filter(
            partial_counts[1] >= users.count() * min_share / 2
        ).collect()
    ]
    candidate_expr = f"IF({is_in('user_id', candidate_ids) if candidate_ids else 'false'}, user_id, NULL)"
    counts = users.groupBy(*named_columns(user_id=candidate_expr)).agg(
        *named_columns(estimated_rows="count(*)")
    )
    counts_with_total = counts.selectExpr(
        "collect_list(struct(*)) AS ids", "sum(estimated_rows) AS total_rows"
    )
    return counts_with_total.selectExpr("inline(ids)", "total_rows").filter(
        f"user_id IS NOT NULL AND estimated_rows / total_rows >= {double(min_share)}"
    )
