"""Per-user behaviour profiles and the engagement ranking.

Profiles are built from totals per user and ad category. Those totals are aggregated on the map side, so a shared id
with billions of rows shuffles only a few, and they can be merged across deliveries without losing the distinct count.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from clickloom.functions.sql import array, double, named_columns
from clickloom.operators.ordering import ValueRanges, with_descending_percent_rank
from clickloom.runtime import materialize

TOTAL_COLUMNS = (
    "row_count",
    "click_count",
    "peak_count",
    "historical_ctr_sum",
    "session_length_sum",
)
RANKING_QUANTILES = 400


def category_totals(
    clean_impressions: DataFrame, by: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Compute additive totals per ``by`` group and ad category. ``peak_count`` is 0 if ``is_peak_hour`` is absent."""
    peak_flag = "is_peak_hour" if "is_peak_hour" in clean_impressions.columns else "0"
    return clean_impressions.groupBy(*by, "ad_category").agg(
        *named_columns(
            row_count="count(*)",
            click_count="sum(clicked)",
            peak_count=f"sum({peak_flag})",
            historical_ctr_sum="sum(historical_ctr)",
            session_length_sum="sum(session_length_sec)",
        )
    )


def add_up_totals(totals: DataFrame) -> DataFrame:
    """Combine the ``category_totals`` of several deliveries."""
    return totals.groupBy("user_id", "ad_category").agg(
        *named_columns(**{name: f"sum({name})" for name in TOTAL_COLUMNS})
    )


def profiles_from_totals(
    totals: DataFrame, by: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Compute the six profile measures from ``category_totals``."""
    return totals.groupBy(*by).agg(
        *named_columns(
            avg_historical_ctr="sum(historical_ctr_sum) / sum(row_count)",
            observed_ctr="sum(click_count) / sum(row_count)",
            avg_session_length="sum(session_length_sum) / sum(row_count)",
            impression_count="sum(row_count)",
            distinct_categories_seen="count(ad_category)",
            peak_hour_ratio="sum(peak_count) / sum(row_count)",
        )
    )


def build_profiles(
    clean_impressions: DataFrame, by: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Build one profile per user, or per finer ``by`` group, from clean impressions or the feature table."""
    return profiles_from_totals(category_totals(clean_impressions, by), by)


def rank_by_engagement(profiles: DataFrame) -> DataFrame:
    """Add ``engagement_percentile``: the share of other users with a higher ``observed_ctr``. 0 is the most engaged."""
    materialized = materialize(profiles, "profiles")
    return with_descending_percent_rank(
        materialized, "observed_ctr", "engagement_percentile", spread_by="user_id"
    )


def estimate_engagement(clean_impressions: DataFrame) -> DataFrame:
    """Compute each user's exact ``observed_ctr`` and an ``engagement_percentile`` within 0.01, without a global sort.

    The percentile is the share of evenly spaced quantiles that lie above the user's rate.
    """
    click_rates = materialize(
        clean_impressions.groupBy("user_id").agg(
            *named_columns(observed_ctr="avg(clicked)")
        ),
        "click-rates",
    )
    ranges = ValueRanges.fit(click_rates, "observed_ctr", RANKING_QUANTILES)
    scale = ranges.row_count / max(ranges.row_count - 1, 1) / RANKING_QUANTILES
    percentiles = [
        min((RANKING_QUANTILES - cum_weight) * scale, 1)
        for cum_weight in accumulate(ranges.weights, initial=0)
    ]
    percentile_expr = f"get({array(map(double, percentiles))}, int((_range + 1) DIV 2))"
    return ranges.place(click_rates).selectExpr(
        "user_id", "observed_ctr", f"{percentile_expr} AS engagement_percentile"
    )
