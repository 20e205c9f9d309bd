"""Exact ranks and running totals without sorting a whole table, or one large group, in a single task.

The sort column is range-partitioned at its quantiles. A window runs within each range and is offset by the totals of
the preceding ranges, a few numbers per range. The boundaries only balance the load; results never depend on them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from clickloom.functions.sql import array, double, named_columns, with_expressions
from clickloom.runtime import materialize, get_parallelism

RANGES_PER_TASK = 4
MAX_QUANTILES = 16_384
SKETCH_GROUPS = 128
MAX_BROADCAST_VALUES = 500_000
_IS_RANGE_BOUNDARY = "_range % 2 = 1"


@dataclass(frozen=True)
class ValueRanges:
    """Ordered ranges with roughly equal row counts, over a numeric column that has no nulls or NaNs.

    Each boundary in ``cuts`` is a range of its own, between two open ranges. ``weights`` counts the quantiles equal to
    each boundary: a value found in a third of all rows gets a third of the quantiles.
    """

    column: str
    row_count: int
    cuts: tuple[float, ...]
    weights: tuple[int, ...]

    @classmethod
    def fit(
        cls, df: DataFrame, column: str, quantiles: int | None = None
    ) -> "ValueRanges":
        """Estimate the range boundaries in one pass over the column.

        ``approxQuantile`` would merge the sketches of all partitions in one task. Here groups of partitions are
        sketched in parallel, and only their quantiles are merged.
        """
        num_quantiles = quantiles or min(
            RANGES_PER_TASK * get_parallelism(df.sparkSession), MAX_QUANTILES
        )
        probabilities = (np.arange(num_quantiles) + 0.5) / num_quantiles
        sketch_expr = f"percentile_approx(double({column}), {array(map(double, probabilities))}, {4 * num_quantiles})"
        grouped = df.selectExpr(
            column, f"spark_partition_id() % {SKETCH_GROUPS} AS _group"
        ).groupBy("_group")
        sketches = grouped.agg(
            *named_columns(row_count="count(*)", points=sketch_expr)
        ).toArrow()
        if sketches.num_rows == 0:
            return cls(column, 0, (0.0,), (num_quantiles,))
        group_sizes = sketches["row_count"].to_numpy()
        group_quantiles = sketches["points"].combine_chunks().flatten().to_numpy()
        merged_quantiles = np.quantile(
            group_quantiles,
            probabilities,
            weights=group_sizes.repeat(num_quantiles),
            method="inverted_cdf",
        )
        boundaries, weights = np.unique(merged_quantiles, return_counts=True)
        return cls(
            column,
            int(group_sizes.sum()),
            tuple(boundaries.tolist()),
            tuple(weights.tolist()),
        )

    @property
    def count(self) -> int:
        """The number of ranges."""
        return 2 * len(self.cuts) + 1

    def place(self, df: DataFrame, spread_by: str | None = None) -> DataFrame:
        """Add the range index ``_range``, which increases with the value and is odd on a boundary, and the salt ``_lane``.

        Rows on a boundary are all tied and need no sorting, so they are salted by a hash of the ``spread_by`` column.
        """
        boundaries = array(map(double, self.cuts))
        binary_search_steps = array(
            2**power for power in reversed(range(len(self.cuts).bit_length()))
        )
        step_expr = f"IF({self.column} >= get({boundaries}, _found + _step - 1), _found + _step, _found)"
        indexed = df.selectExpr(
            "*",
            f"aggregate({binary_search_steps}, 0, (_found, _step) -> {step_expr}) AS _reached",
        )
        is_on_boundary = f"{self.column} <=> get({boundaries}, _reached - 1)"
        salt_expr = (
            f"pmod(xxhash64({spread_by}), get({array(self.weights)}, _reached - 1))"
        )
        return indexed.selectExpr(
            "* EXCEPT (_reached)",
            f"coalesce(2 * _reached - int({is_on_boundary}), 0) AS _range",
            (
                f"coalesce(IF({is_on_boundary}, int({salt_expr}), 0), 0) AS _lane"
                if spread_by
                else "0 AS _lane"
            ),
        )


def over(partition_by: Sequence[str], order_by: str = "", frame: str = "") -> str:
    """Build a SQL window clause."""
    clauses = [
        f"PARTITION BY {', '.join(partition_by)}" if partition_by else "",
        order_by and f"ORDER BY {order_by}",
        frame,
    ]
    return f"OVER ({' '.join(clauses)})"


def with_running_totals(
    df: DataFrame,
    ranges: ValueRanges,
    measures: Mapping[str, str],
    by: Sequence[str],
    descending: bool = False,
    spread_by: str | None = None,
) -> DataFrame:
    """Add running totals of ``measures``, ordered by ``ranges.column`` within each ``by`` group.

    Each name in ``measures`` adds ``NAME_through`` (preceding and tied rows, including the current one), ``NAME_tied``
    (tied rows only) and ``NAME_total`` (the whole group). Pass ``spread_by`` unless values are distinct within a group.
    """
    direction = "DESC" if descending else "ASC"
    range_order = f"_range {direction}"
    value_order = f"{ranges.column} {direction}"
    peer_frame = "RANGE BETWEEN CURRENT ROW AND CURRENT ROW"
    group_keys = ["_group"]
    bucket_keys = ["_range", "_lane", "_group"]

    cross_bucket_exprs = {}
    within_bucket_exprs = {}
    output_exprs = {}
    for name, expr in measures.items():
        cross_bucket_exprs |= {
            f"_{name}_through_range": f"sum({name}) {over(group_keys, range_order)}",
            f"_{name}_in_range": f"sum({name}) {over(group_keys, range_order, peer_frame)}",
            f"_{name}_in_group": f"sum({name}) {over(group_keys)}",
        }
        within_bucket_exprs |= {
            f"_{name}_through_value": f"sum({expr}) {over(bucket_keys, value_order)}",
            f"_{name}_at_value": f"sum({expr}) {over(bucket_keys, value_order, peer_frame)}",
        }
        # Rows on a boundary are tied across all salt values, so only the cross-bucket sums apply.
        output_exprs |= {
            f"{name}_through": f"_{name}_through_range - IF({_IS_RANGE_BOUNDARY}, 0, _{name}_in_range - _{name}_through_value)",
            f"{name}_tied": f"IF({_IS_RANGE_BOUNDARY}, _{name}_in_range, _{name}_at_value)",
            f"{name}_total": f"_{name}_in_group",
        }

    # Wrap the group keys in a struct to make the join null-safe.
    bucketed = with_expressions(
        ranges.place(df, spread_by), _group=f"struct({', '.join(by)})"
    )
    bucket_sums = bucketed.groupBy(*bucket_keys).agg(
        *named_columns(**{name: f"sum({expr})" for name, expr in measures.items()})
    )
    joined = with_expressions(bucketed, **within_bucket_exprs).join(
        bucket_sums.select(*bucket_keys, *named_columns(**cross_bucket_exprs)),
        bucket_keys,
        "left",
    )
    return joined.select(*df.columns, *named_columns(**output_exprs))


def with_descending_percent_rank(
    df: DataFrame,
    column: str,
    output_column: str,
    spread_by: str,
    max_broadcast_values: int = MAX_BROADCAST_VALUES,
) -> DataFrame:
    """Add ``percent_rank() OVER (ORDER BY column DESC)`` to a materialized table.

    If the column has low cardinality, as a ratio of small counts does, its ranks are broadcast to avoid shuffling the
    rows. Otherwise the rows are sorted within value ranges.
    """
    value_counts = df.groupBy(column).count().limit(max_broadcast_values + 1).toArrow()
    if value_counts.num_rows > max_broadcast_values:
        ranges = ValueRanges.fit(df, column)
        running_counts = with_running_totals(
            df, ranges, {"rows": "1"}, by=(), descending=True, spread_by=spread_by
        )
        return running_counts.selectExpr(
            *df.columns,
            f"(rows_through - rows_tied) / greatest(rows_total - 1, 1) AS {output_column}",
        )
    values, counts = value_counts.sort_by([(column, "descending")]).columns
    counts = counts.to_numpy()
    ranks = pa.table(
        {
            column: values,
            output_column: (counts.cumsum() - counts) / max(counts.sum() - 1, 1),
        }
    )
    return df.join(
        broadcast(df.sparkSession.createDataFrame(ranks)), column, "left"
    ).select(*df.columns, output_column)


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column], output_column: str
) -> DataFrame:
    """Add zero-based row numbers for sort keys of any type, using a range-partitioned sort and partition offsets."""
    ordered = df.orderBy(*order_by).selectExpr(
        "*", "spark_partition_id() AS _piece", "monotonically_increasing_id() AS _place"
    )
    materialized = materialize(ordered, "numbered-rows")
    partitions = sorted(
        materialized.groupBy("_piece")
        .agg(*named_columns(start="min(_place)", size="count(*)"))
        .collect()
    )
    starts = accumulate((partition.size for partition in partitions), initial=0)
    offsets = {
        partition["_piece"]: start - partition.start
        for partition, start in zip(partitions, starts)
    }
    offsets_expr = array(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    return materialized.selectExpr(
        "* EXCEPT (_piece, _place)",
        f"_place + get({offsets_expr}, _piece) AS {output_column}",
    )
