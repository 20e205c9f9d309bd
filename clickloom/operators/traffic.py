"""Click-through rate (CTR) and reach of clean impressions, by context and over time."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from clickloom.functions.features import peak_hour_flag, weekend_flag
from clickloom.functions.sql import array, named_columns, with_expressions

CONTEXT_COLUMNS = ("device_type", "region", "ad_category", "content_type")
MAX_CONTEXT_COLUMNS = 6
MAX_SORTED_CONTEXTS = 100_000
SORTED_ROWS_PER_TASK = 2**18
# Theta sketches of 2**13 hashes: exact for small audiences, about 1% standard error for large ones.
HLL_LG_CONFIG_K = 13


def ctr_by_context(
    clean: DataFrame,
    columns: Sequence[str] = CONTEXT_COLUMNS,
    max_sorted_contexts: int = MAX_SORTED_CONTEXTS,
) -> DataFrame:
    """Return the row count, exact distinct user count, click count and CTR for every grouping set of ``columns``.

    ``grouped_by`` names the grouping set, which distinguishes a null value from a subtotal. ``cube`` with a distinct
    count would shuffle every row once per grouping set. Instead, each user's first row in each group is flagged.
    The flags are additive, so only the finest-grained aggregates are replicated. Flagging sorts a user's rows in one
    task, so the few hot keys with more than ``max_sorted_contexts`` rows are handled separately: they are
    pre-aggregated by context and then replicated per grouping set.

    A flagging task buffers its rows once per sort order, which takes many times their shuffle size, so the number of
    partitions is derived from the row count. The rows are shuffled unaggregated: pre-aggregating by user and context
    would build a hash table nearly as large as the input, in a fixed number of tasks.
    """
    impressions = clean.select(
        "user_id", *columns, *named_columns(row_count="1L", click_count="clicked")
    )
    sum_aggs = named_columns(row_count="sum(row_count)", click_count="sum(click_count)")
    user_counts_expr = array(
        f"sum(getbit(marks, {subset_id}))" for subset_id in range(2 ** len(columns))
    )
    hot_keys = broadcast(
        impressions.groupBy("user_id").count().filter(f"count > {max_sorted_contexts}")
    )
    num_partitions = max(
        math.ceil(clean.count() / SORTED_ROWS_PER_TASK),
        clean.sparkSession.sparkContext.defaultParallelism,
    )
    flagged_df = _mark_first_occurrences(
        impressions.join(hot_keys, "user_id", "left_anti").repartition(
            num_partitions, "user_id"
        ),
        columns,
    )
    base_totals = flagged_df.groupBy(*columns).agg(
        *sum_aggs, *named_columns(marks=user_counts_expr)
    )

    is_grouped = {
        column: f"getbit(subset, {bit}) = 1" for bit, column in enumerate(columns)
    }
    name_exprs = ", ".join(
        f"IF({is_grouped[column]}, '{column}', NULL)" for column in columns
    )
    value_exprs = {
        column: f"IF({is_grouped[column]}, {column}, NULL)" for column in columns
    }
    group_keys = named_columns(
        grouped_by=f"concat_ws(',', {name_exprs})", **value_exprs
    )
    exploded_df = base_totals.selectExpr(
        "*", "posexplode_outer(marks) AS (subset, user_count)"
    )
    subsets_expr = f"explode({array(range(2 ** len(columns)))}) AS subset"
    hot_base_totals = (
        impressions.join(hot_keys, "user_id", "left_semi")
        .groupBy("user_id", *columns)
        .agg(*sum_aggs)
    )
    hot_exploded_df = hot_base_totals.selectExpr("*", subsets_expr)
    hot_totals = (
        hot_exploded_df.groupBy(*group_keys, "user_id")
        .agg(*sum_aggs, *named_columns(user_count="1L"))
        .drop("user_id")
    )
    partial_totals = exploded_df.select(
        *group_keys, "row_count", "click_count", "user_count"
    ).union(hot_totals)
    return partial_totals.groupBy("grouped_by", *columns).agg(
        *named_columns(
            **{
                metric: f"sum({metric})"
                for metric in ("row_count", "user_count", "click_count")
            }
        ),
        *named_columns(ctr="sum(click_count) / sum(row_count)"),
    )


def _mark_first_occurrences(
    impressions: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add the bitmask ``marks``, with one bit per subset of ``columns``, set on a user's first row in each group.

    With a user's rows sorted, a new group for any prefix of the sort key starts wherever that prefix changes.
    """
    if len(columns) > MAX_CONTEXT_COLUMNS:
        raise ValueError(f"Subtotals are limited to {MAX_CONTEXT_COLUMNS} columns.")
    flagged_df = with_expressions(impressions, marks="0L")
    for chain in _prefix_chains(columns):
        sort_key = ", ".join(chain[-1])
        flag_exprs = ["marks"]
        for prefix in chain:
            is_same_group = " AND ".join(
                [
                    "previous IS NOT NULL",
                    *(f"previous.{name} <=> {name}" for name in prefix),
                ]
            )
            subset_id = sum(2 ** columns.index(name) for name in prefix)
            flag_exprs.append(f"IF({is_same_group}, 0, shiftleft(1L, {subset_id}))")
        lag_expr = (
            f"lag(struct({sort_key})) OVER (PARTITION BY user_id ORDER BY {sort_key})"
        )
        flagged_df = with_expressions(
            with_expressions(flagged_df, previous=lag_expr),
            marks=" | ".join(flag_exprs),
        )
    return flagged_df


def _prefix_chains(columns: Sequence[str]) -> list[list[tuple[str, ...]]]:
    """Arrange all subsets of ``columns`` as prefixes of the fewest possible sort orders (six for four columns)."""
    chains = [[()]]
    for column in columns:
        extended = [[*chain, (*chain[-1], column)] for chain in chains]
        chains = extended + [
            [(column, *prefix) for prefix in chain[:-1]]
            for chain in chains
            if len(chain) > 1
        ]
    return chains


def ctr_by_hour_of_week(clean: DataFrame) -> DataFrame:
    """Return the CTR, lift over the overall CTR, and peak and weekend flags for each logged day of week and hour."""
    hourly_stats = clean.groupBy("day_of_week", "hour_of_day").agg(
        *named_columns(
            is_peak_hour=peak_hour_flag(),
            is_weekend=weekend_flag(),
            row_count="count(*)",
            click_count="sum(clicked)",
            ctr="sum(clicked) / count(*)",
        )
    )
    overall_ctr = hourly_stats.selectExpr(
        "sum(row_count) AS shown", "sum(click_count) AS clicks"
    ).selectExpr("clicks / shown")
    with_baseline_df = hourly_stats.withColumn("overall_ctr", overall_ctr.scalar())
    return with_expressions(with_baseline_df, lift="try_divide(ctr, overall_ctr)").drop(
        "overall_ctr"
    )


def daily_reach(clean: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Estimate distinct users per ad category for each received date and its trailing window (a week by default).

    A single scan builds daily sketches, which are then unioned for each window. A theta sketch retains the smallest
    hashes, so estimates are unaffected by duplicates or row order.
    """
    daily_sketches = clean.groupBy(
        *named_columns(day="to_date(received_at)"), "ad_category"
    ).agg(
        *named_columns(
            row_count="count(*)", users=f"theta_sketch_agg(user_id, {HLL_LG_CONFIG_K})"
        )
    )
    exploded_df = daily_sketches.selectExpr(
        "*", f"explode(sequence(0, {trailing_days - 1})) AS age"
    )
    reach = exploded_df.groupBy(
        *named_columns(received_date="date_add(day, age)"), "ad_category"
    ).agg(
        *named_columns(
            row_count="max(IF(age = 0, row_count, NULL))",
            daily_users="max(IF(age = 0, theta_sketch_estimate(users), NULL))",
            weekly_users=f"theta_sketch_estimate(theta_union_agg(users, {HLL_LG_CONFIG_K}))",
        )
    )
    return reach.filter("row_count IS NOT NULL")
