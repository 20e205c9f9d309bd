"""Exact binary classification metrics over ``(label, score)`` rows, for any grouping."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from clickloom.functions.scores import (
    CONFUSION_METRICS,
    DECISION_THRESHOLD,
    log_loss,
    predicts_click,
)
from clickloom.functions.sql import named_columns, stack, with_expressions
from clickloom.operators.cleaning import latest_versions
from clickloom.operators.ordering import ValueRanges, over
from clickloom.schemas import METRICS, CATEGORICAL_INPUTS

BY_MODEL = ("model_name",)
SUMMARY_COLUMNS = ("row_count", "click_count", "mean_score")


def filter_valid_scores(scored: DataFrame) -> DataFrame:
    """Keep the logged rows with a label of 0 or 1 and a score in [0, 1]."""
    return scored.filter("label IN (0, 1) AND score >= 0 AND score <= 1")


def count_by_score(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group and score. Tied scores are aggregated before the shuffle."""
    return scored.groupBy(*by, "score").agg(
        *named_columns(positives="count_if(label = 1)", negatives="count_if(label = 0)")
    )


def binary_metrics(
    scored: DataFrame,
    by: Sequence[str] = BY_MODEL,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute row and click counts, mean score, accuracy, precision, recall, F1, ROC-AUC and log loss per group.

    ROC-AUC is exact, gives tied scores half credit, and is null for groups with only one class.
    """
    return _metrics_from_counts(
        count_by_score(scored, by), ValueRanges.fit(scored, "score"), by, threshold
    )


def metrics_by_slice(
    scored: DataFrame,
    impressions: DataFrame,
    slices: Sequence[str] = CATEGORICAL_INPUTS,
) -> DataFrame:
    """Compute each model's metrics per value of each ``slices`` column, using the latest version of each impression."""
    by = [*BY_MODEL, "slice_name", "slice_value"]
    sliced = _join_impression_columns(scored, impressions, slices).selectExpr(
        "*", stack({name: name for name in slices}, "slice_name", "slice_value")
    )
    return _metrics_from_counts(
        _sum_label_counts(sliced, by), ValueRanges.fit(scored, "score"), by
    )


def per_user_auc(scored: DataFrame, impressions: DataFrame) -> DataFrame:
    """Compute each model's unweighted and row-weighted mean per-user AUC, over users with both labels."""
    by = [*BY_MODEL, "user_id"]
    user_counts = _join_impression_columns(scored, impressions, ["user_id"]).filter(
        "user_id IS NOT NULL"
    )
    user_metrics = _metrics_from_counts(
        _sum_label_counts(user_counts, by), ValueRanges.fit(scored, "score"), by
    ).filter("roc_auc IS NOT NULL")
    return user_metrics.groupBy(*BY_MODEL).agg(
        *named_columns(
            user_count="count(*)",
            row_count="sum(row_count)",
            mean_auc="avg(roc_auc)",
            weighted_auc="sum(roc_auc * row_count) / sum(row_count)",
        )
    )


def _join_impression_columns(
    scored: DataFrame, impressions: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join label counts to impression ``columns``, first collapsing duplicates on both sides to avoid hot keys."""
    latest = latest_versions(
        impressions.select("impression_id", "received_at", *columns)
    )
    return count_by_score(scored, ["impression_id", *BY_MODEL]).join(
        latest, "impression_id"
    )


def _sum_label_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    return counts.groupBy(*by, "score").agg(
        *named_columns(positives="sum(positives)", negatives="sum(negatives)")
    )


def _metrics_from_counts(
    counts: DataFrame,
    ranges: ValueRanges,
    by: Sequence[str],
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute metrics from the label counts per score.

    For ROC-AUC, a positive outranks the lower-scored negatives in its own range and all negatives in lower ranges.
    """
    cumulative_frame = "ROWS UNBOUNDED PRECEDING"
    scores = with_expressions(
        ranges.place(counts),
        beaten=f"sum(negatives) {over([*by, '_range'], 'score', cumulative_frame)} - negatives / 2",
    )
    per_range = scores.groupBy(*by, "_range").agg(
        *named_columns(
            positives="sum(positives)",
            negatives="sum(negatives)",
            wins="sum(positives * beaten)",
            score_sum="sum((positives + negatives) * score)",
            tp=f"sum(IF({predicts_click(threshold=threshold)}, positives, 0))",
            fp=f"sum(IF({predicts_click(threshold=threshold)}, negatives, 0))",
            loss=f"sum(positives * {log_loss(label='1')} + negatives * {log_loss(label='0')})",
        )
    )
    with_offsets = with_expressions(
        per_range,
        beaten=f"double(sum(negatives) {over(by, '_range', cumulative_frame)} - negatives)",
    )
    totals = with_offsets.groupBy(*by).agg(
        *named_columns(
            row_count="sum(positives + negatives)",
            click_count="sum(positives)",
            mean_score="sum(score_sum) / sum(positives + negatives)",
            tp="sum(tp)",
            fp="sum(fp)",
            fn="sum(positives - tp)",
            tn="sum(negatives - fp)",
            roc_auc="try_divide(sum(wins + positives * beaten), double(sum(positives)) * sum(negatives))",
            log_loss="sum(loss) / sum(positives + negatives)",
        )
    )
    return with_expressions(totals, **CONFUSION_METRICS).selectExpr(
        *by, *SUMMARY_COLUMNS, *METRICS
    )
