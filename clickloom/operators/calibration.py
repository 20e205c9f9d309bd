"""Probability calibration: reliability tables and isotonic regression from scores to click rates."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickloom.functions.sql import named_columns, with_expressions
from clickloom.operators.metrics import BY_MODEL, count_by_score
from clickloom.operators.ordering import ValueRanges, over

RANGES_PER_MERGE = 128


def calibration_table(
    predictions: DataFrame, by: Sequence[str] = BY_MODEL, bin_count: int = 20
) -> DataFrame:
    """Compare mean score to click rate in equal-width score bins, with each group's expected calibration error."""
    bin_expr = f"int(least(floor({bin_count} * score), {bin_count - 1}))"
    bin_stats = predictions.groupBy(*by, *named_columns(band=bin_expr)).agg(
        *named_columns(
            row_count="count(*)", mean_score="avg(score)", click_rate="avg(label)"
        )
    )
    weighted_error = f"sum(row_count * abs(mean_score - click_rate)) {over(by)}"
    return with_expressions(
        bin_stats, calibration_error=f"{weighted_error} / sum(row_count) {over(by)}"
    )


def isotonic_calibration(
    predictions: DataFrame,
    by: Sequence[str] = BY_MODEL,
    ranges_per_merge: int = RANGES_PER_MERGE,
) -> DataFrame:
    """Fit the exact isotonic regression of label on score, as score blocks with strictly increasing click rates.

    Adjacent violators may be pooled in any order. Each score range is pooled by its own task, and adjacent ranges
    are then merged level by level. Only pooled blocks reach the next level, and there are few of them because their
    rates must be distinct.
    """
    ranges = ValueRanges.fit(predictions, "score")
    blocks = ranges.place(count_by_score(predictions, by)).selectExpr(
        *by,
        "_range",
        "score AS min_score",
        "score AS max_score",
        "positives + negatives AS row_count",
        "positives AS click_count",
    )
    schema = blocks.schema.toNullable()
    remaining_ranges = ranges.count
    blocks = blocks.groupBy(*by, "_range").applyInArrow(
        _pool_adjacent_violators, schema
    )
    while remaining_ranges > 1:
        remaining_ranges = math.ceil(remaining_ranges / ranges_per_merge)
        merged = with_expressions(blocks, _range=f"int(_range DIV {ranges_per_merge})")
        blocks = merged.groupBy(*by, "_range").applyInArrow(
            _pool_adjacent_violators, schema
        )
    return blocks.selectExpr(
        *by,
        f"row_number() {over(by, 'min_score')} AS block_no",
        "min_score",
        "max_score",
        "row_count",
        "click_count",
        "click_count / row_count AS calibrated",
    )


def _pool_adjacent_violators(blocks: pa.Table) -> pa.Table:
    """Merge adjacent blocks until their click rates are strictly increasing."""
    blocks = blocks.sort_by("min_score")
    rows = blocks["row_count"].to_numpy()
    clicks = blocks["click_count"].to_numpy()
    first_idx = np.arange(len(rows))
    while not (is_increasing := np.diff(clicks / rows, prepend=-1) > 0).all():
        starts = np.flatnonzero(is_increasing)
        first_idx, rows, clicks = (
            first_idx[starts],
            np.add.reduceat(rows, starts),
            np.add.reduceat(clicks, starts),
        )
    last_idx = np.append(first_idx[1:], blocks.num_rows) - 1
    pooled = {name: blocks[name].take(first_idx) for name in blocks.column_names}
    return pa.table(
        pooled
        | {
            "max_score": blocks["max_score"].take(last_idx),
            "row_count": rows,
            "click_count": clicks,
        }
    )
