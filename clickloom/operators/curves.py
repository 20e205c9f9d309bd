"""Threshold-based analysis of scores and inputs: ROC curves, threshold sweeps, gain tables and best splits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from clickloom.functions.scores import CONFUSION_METRICS
from clickloom.functions.sql import named_columns, stack, with_expressions
from clickloom.operators.metrics import BY_MODEL, count_by_score
from clickloom.operators.ordering import ValueRanges, over, with_running_totals
from clickloom.runtime import materialize
from clickloom.schemas import NUMERIC_INPUTS

_LABEL_COUNTS = {"positives": "positives", "negatives": "negatives"}


def roc_curve(predictions: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute the exact ROC and precision-recall curves, with one point per distinct score and no downsampling."""
    return _cumulative_label_counts(predictions, by).selectExpr(
        *by,
        "score AS threshold",
        "positives_through AS tp",
        "negatives_through AS fp",
        "try_divide(positives_through, positives_total) AS true_positive_rate",
        "try_divide(negatives_through, negatives_total) AS false_positive_rate",
        "positives_through / (positives_through + negatives_through) AS precision",
    )


def gain_deciles(predictions: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute lift and cumulative gain for each score decile, highest scores first. Tied scores share a decile."""
    rows_above = "(positives_through + negatives_through - positives - negatives)"
    decile_expr = f"int(10 * {rows_above} DIV (positives_total + negatives_total)) + 1"
    deciles = (
        _cumulative_label_counts(predictions, by)
        .groupBy(*by, *named_columns(decile=decile_expr))
        .agg(
            *named_columns(
                row_count="sum(positives + negatives)",
                click_count="sum(positives)",
                min_score="min(score)",
            )
        )
    )
    total_rows = f"sum(row_count) {over(by)}"
    total_clicks = f"sum(click_count) {over(by)}"
    return with_expressions(
        deciles,
        captured_share=f"try_divide(sum(click_count) {over(by, 'decile')}, {total_clicks})",
        lift=f"try_divide(click_count / row_count, {total_clicks} / {total_rows})",
    )


def threshold_sweep(predictions: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute confusion counts and metrics at thresholds from 0 to 100 percent. ``is_best`` flags the highest F1."""
    # Multiplying by 100 can round across a threshold, so check the score against the candidate threshold itself.
    bin_expr = "int(rint(score * 100)) - int(score < rint(score * 100) / 100)"
    bin_counts = count_by_score(
        predictions.selectExpr(*by, "label", f"{bin_expr} AS score"), by
    )
    count_maps = bin_counts.groupBy(*by).agg(
        *named_columns(
            tally="map_from_entries(collect_list(struct(score, struct(positives, negatives))))"
        )
    )
    thresholds = count_maps.selectExpr(
        "*", "explode(sequence(0, 100)) AS threshold_pct"
    ).selectExpr(
        *by,
        "threshold_pct",
        "coalesce(tally[threshold_pct].positives, 0) AS positives",
        "coalesce(tally[threshold_pct].negatives, 0) AS negatives",
    )
    cumulative_window = over(by, "threshold_pct DESC")
    confusion_counts = thresholds.selectExpr(
        *by,
        "threshold_pct",
        f"sum(positives) {cumulative_window} AS tp",
        f"sum(negatives) {cumulative_window} AS fp",
        f"sum(positives) {over(by)} - sum(positives) {cumulative_window} AS fn",
        f"sum(negatives) {over(by)} - sum(negatives) {cumulative_window} AS tn",
    )
    metrics = with_expressions(confusion_counts, **CONFUSION_METRICS)
    return with_expressions(
        metrics, is_best=f"row_number() {over(by, 'f1 DESC, threshold_pct')} = 1"
    )


def best_splits(
    rows: DataFrame, inputs: Sequence[str] = NUMERIC_INPUTS, min_leaf_rows: int = 50
) -> DataFrame:
    """Find the threshold that minimizes Gini impurity for each numeric input, evaluating every distinct value."""
    unpivoted = rows.selectExpr(
        "clicked AS label",
        stack({name: f"double({name})" for name in inputs}, "input_name", "score"),
    )
    counts = materialize(count_by_score(unpivoted, ["input_name"]), "input-values")
    splits = with_running_totals(
        counts, ValueRanges.fit(counts, "score"), _LABEL_COUNTS, ["input_name"]
    ).selectExpr(
        "input_name",
        "score AS threshold",
        "positives_through + negatives_through AS low_rows",
        "positives_through AS low_clicks",
        "positives_total + negatives_total - positives_through - negatives_through AS high_rows",
        "positives_total - positives_through AS high_clicks",
    )
    low_gini, high_gini = (
        f"2D * {side}_clicks * ({side}_rows - {side}_clicks) / {side}_rows"
        for side in ("low", "high")
    )
    impurity = f"({low_gini} + {high_gini}) / (low_rows + high_rows) AS impurity"
    best = (
        splits.filter(f"least(low_rows, high_rows) >= {max(min_leaf_rows, 1)}")
        .groupBy("input_name")
        .agg(
            *named_columns(
                best=f"min(struct({impurity}, threshold, low_rows, low_clicks, high_rows, high_clicks))"
            )
        )
    )
    return best.select("input_name", "best.*").selectExpr(
        "input_name", "threshold", "* EXCEPT (input_name, threshold)"
    )


def _cumulative_label_counts(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    counts = count_by_score(predictions, by)
    return with_running_totals(
        counts,
        ValueRanges.fit(predictions, "score"),
        _LABEL_COUNTS,
        by,
        descending=True,
    )
