"""Model quality over time, from logged scores and labels."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import window

from clickloom.functions.scores import log_loss, predicts_click
from clickloom.functions.sql import array, double, named_columns

# Together these bound the error of each label's score CDF by 0.00075, and therefore the ROC-AUC error by 0.0015.
SUMMARY_QUANTILES = 1000
SUMMARY_ACCURACY = 4000


def sliding_window_metrics(
    scored: DataFrame,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
) -> DataFrame:
    """Compute click rate, mean score, accuracy and log loss per model and sliding window, for a batch or a stream."""
    windowed = scored.groupBy(
        "model_name", window("scored_at", window_duration, slide_duration)
    ).agg(
        *named_columns(
            row_count="count(*)",
            click_rate="avg(label)",
            mean_score="avg(score)",
            accuracy=f"avg(int(int({predicts_click()}) = label))",
            log_loss=f"avg({log_loss()})",
        )
    )
    return windowed.selectExpr(
        "model_name", "window.start AS period_start", "* EXCEPT (model_name, window)"
    )


def estimate_cumulative_auc(scored: DataFrame) -> DataFrame:
    """Estimate each model's cumulative ROC-AUC through each day, to within 0.002.

    One pass reduces each day and label to equally weighted quantiles. The error bound holds for every day, regardless
    of score distribution or drift. Each model's task then processes only two summaries per calendar day.
    """
    probabilities = array(
        double((index + 0.5) / SUMMARY_QUANTILES) for index in range(SUMMARY_QUANTILES)
    )
    summaries = scored.groupBy(
        "model_name", *named_columns(scored_date="to_date(scored_at)"), "label"
    ).agg(
        *named_columns(
            row_count="count(*)",
            points=f"percentile_approx(score, {probabilities}, {SUMMARY_ACCURACY})",
        )
    )
    schema = "model_name string, scored_date date, positives bigint, negatives bigint, roc_auc double"
    return summaries.groupBy("model_name").applyInArrow(
        _accumulate_daily_summaries, schema
    )


class _ScoreHistory:
    """Accumulated quantile summaries for one label. Sorted runs double in length, so a lookup searches only a few."""

    def __init__(self) -> None:
        self.row_count = 0
        self._runs: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, quantiles: np.ndarray, row_count: int) -> None:
        """Add a summary of ``row_count`` rows, represented by equally weighted ``quantiles``."""
        weights = np.full(len(quantiles), row_count / len(quantiles))
        while self._runs and len(self._runs[-1][0]) <= len(quantiles):
            run, cum_weights = self._runs.pop()
            quantiles = np.append(run, quantiles)
            weights = np.append(np.diff(cum_weights), weights)
        order = np.argsort(quantiles)
        self._runs.append((quantiles[order], np.append(0, weights[order].cumsum())))
        self.row_count += row_count

    def rows_below(self, scores: np.ndarray) -> float:
        """Return the number of rows with a lower score, averaged over ``scores``. Ties count as half."""
        sides = ("left", "right")
        return (
            sum(
                cum_weights[run.searchsorted(scores, side)].mean()
                for run, cum_weights in self._runs
                for side in sides
            )
            / 2
        )


def _accumulate_daily_summaries(summaries: pa.Table) -> pa.Table:
    """Accumulate one model's summaries in date order, counting concordant pairs against the other label's history."""
    negative_history = _ScoreHistory()
    positive_history = _ScoreHistory()
    concordant_pairs, metrics_by_date = 0.0, {}
    for summary in summaries.sort_by("scored_date").to_pylist():
        quantiles = np.array(summary["points"])
        row_count = summary["row_count"]
        if summary["label"]:
            concordant_pairs += row_count * negative_history.rows_below(quantiles)
            positive_history.add(quantiles, row_count)
        else:
            concordant_pairs += row_count * (
                positive_history.row_count - positive_history.rows_below(quantiles)
            )
            negative_history.add(quantiles, row_count)
        total_pairs = positive_history.row_count * negative_history.row_count
        auc = (
            float(np.clip(concordant_pairs / total_pairs, 0, 1))
            if total_pairs
            else None
        )
        metrics_by_date[summary["scored_date"]] = (
            positive_history.row_count,
            negative_history.row_count,
            auc,
        )
    positives, negatives, aucs = zip(*metrics_by_date.values())
    return pa.table(
        {
            "model_name": pa.repeat(summaries["model_name"][0], len(metrics_by_date)),
            "scored_date": list(metrics_by_date),
            "positives": positives,
            "negatives": negatives,
            "roc_auc": pa.array(aucs, pa.float64()),
        }
    )
