"""User segment reports: silhouette scores, summary statistics, top users, CTR by category and weekly transitions."""

from pyspark.sql import DataFrame

from clickloom.functions.sql import (
    array,
    double,
    named_columns,
    week_start,
    with_expressions,
)
from clickloom.models.segments import (
    SegmentModel,
    filter_finite_profiles,
    squared_distance,
)
from clickloom.operators.profiles import (
    build_profiles,
    category_totals,
    profiles_from_totals,
)
from clickloom.runtime import materialize
from clickloom.schemas import PROFILE_MEASURES


def segment_silhouettes(profiles: DataFrame, model: SegmentModel) -> list[dict]:
    """Return ``user_count``, ``silhouette`` and ``overall_silhouette`` for each non-empty segment.

    Uses squared Euclidean distance. A user's mean squared distance to a segment's members equals the squared distance
    to their centroid plus their variance, so two passes over the finite ``profiles`` avoid pairwise comparisons.
    A single-user segment scores 0. The silhouette is ``None`` when there is only one segment.
    """
    users = model.with_nearest_center(profiles)
    variance_expr = " + ".join(f"var_pop({column})" for column in model.SCALED_COLUMNS)
    mean_expr = array(f"avg({column})" for column in model.SCALED_COLUMNS)
    segments = (
        users.groupBy("segment")
        .agg(
            *named_columns(
                user_count="count(*)", mean=mean_expr, variance=variance_expr
            )
        )
        .collect()
    )

    silhouettes, overall_score = {}, None
    if len(segments) > 1:
        distance_exprs = {}
        intra_exprs = []
        inter_exprs = []
        for index, segment in enumerate(segments):
            distance_exprs[f"to_{index}"] = (
                f"{squared_distance(segment.mean)} + {double(segment.variance)}"
            )
            distance_excluding_self = f"try_divide(to_{index} * {segment.user_count}, {segment.user_count - 1})"
            intra_exprs.append(
                f"IF(segment = {segment.segment}, {distance_excluding_self}, NULL)"
            )
            inter_exprs.append(f"IF(segment = {segment.segment}, NULL, to_{index})")
        distances_df = with_expressions(users, **distance_exprs).selectExpr(
            "segment",
            f"coalesce({', '.join(intra_exprs)}) AS own",
            f"least({', '.join(inter_exprs)}) AS other",
        )
        silhouette_expr = (
            "avg(coalesce(try_divide(other - own, greatest(own, other)), 0))"
        )
        silhouettes = dict(
            distances_df.groupBy("segment")
            .agg(*named_columns(silhouette=silhouette_expr))
            .collect()
        )
        weighted_sum = sum(
            silhouettes[segment.segment] * segment.user_count for segment in segments
        )
        overall_score = weighted_sum / sum(segment.user_count for segment in segments)
    return [
        {
            "segment": segment.segment,
            "user_count": segment.user_count,
            "silhouette": silhouettes.get(segment.segment),
            "overall_silhouette": overall_score,
        }
        for segment in segments
    ]


def overall_silhouette(profiles: DataFrame, model: SegmentModel) -> float | None:
    """Return the mean silhouette score across all users."""
    return next(
        (
            segment["overall_silhouette"]
            for segment in segment_silhouettes(profiles, model)
        ),
        None,
    )


def summarize_segments(ranked_profiles: DataFrame, model: SegmentModel) -> DataFrame:
    """Return the size, traffic and mean profile of each segment, including empty segments."""
    mean_columns = [
        *(measure for measure in PROFILE_MEASURES if measure != "impression_count"),
        "engagement_percentile",
    ]
    users = filter_finite_profiles(ranked_profiles)
    # The exact median stores one frequency per distinct count, and n impressions yield at most sqrt(2n) such counts.
    traffic_aggs = named_columns(
        users="count(*)",
        impressions="sum(impression_count)",
        median="median(impression_count)",
    )
    mean_aggs = named_columns(**{column: f"avg({column})" for column in mean_columns})
    segment_stats = (
        model.assign(users).groupBy("segment").agg(*traffic_aggs, *mean_aggs)
    )
    segments = model.to_frame(users.sparkSession).join(segment_stats, "segment", "left")
    return segments.withColumn(
        "all_users", users.selectExpr("count(*)").scalar()
    ).selectExpr(
        "segment",
        "coalesce(users, 0) AS user_count",
        "coalesce(try_divide(users, all_users), 0) AS user_share",
        "coalesce(impressions, 0) AS total_impressions",
        "median AS median_impressions",
        *mean_columns,
    )


def top_users(
    ranked_profiles: DataFrame,
    model: SegmentModel,
    limit: int = 100,
    min_impressions: int = 10,
) -> DataFrame:
    """Return the most engaged users in each segment. Each task shuffles only its local top ``limit`` per segment."""
    users = model.assign(
        filter_finite_profiles(ranked_profiles).filter(
            f"impression_count >= {min_impressions}"
        )
    )
    rank_expr = "row_number() OVER (PARTITION BY segment ORDER BY observed_ctr DESC, impression_count DESC, user_id)"
    return users.selectExpr(
        "segment",
        f"{rank_expr} AS position",
        "user_id",
        "observed_ctr",
        "impression_count",
        "engagement_percentile",
    ).filter(f"position <= {limit}")


def category_ctr(features_df: DataFrame, model: SegmentModel) -> DataFrame:
    """Return the CTR per segment and ad category, with its lift over the segment's overall CTR.

    Impressions are pre-aggregated by user and category before the join, so no user becomes a hot key.
    """
    totals = materialize(category_totals(features_df), "category-totals")
    segments = model.assign(
        filter_finite_profiles(profiles_from_totals(totals))
    ).select("user_id", "segment")
    category_stats = (
        totals.join(segments, "user_id")
        .groupBy("segment", "ad_category")
        .agg(
            *named_columns(
                row_count="sum(row_count)",
                user_count="count(*)",
                click_count="sum(click_count)",
            )
        )
    )
    segment_ctr_expr = "sum(click_count) OVER (PARTITION BY segment) / sum(row_count) OVER (PARTITION BY segment)"
    ctr_expr = "click_count / row_count"
    return with_expressions(
        category_stats, ctr=ctr_expr, lift=f"try_divide({ctr_expr}, {segment_ctr_expr})"
    )


def weekly_segment_transitions(
    features_df: DataFrame, model: SegmentModel
) -> DataFrame:
    """Count week-over-week segment transitions. A null ``to_segment`` means the user was inactive the next week."""
    dated_df = with_expressions(
        features_df.filter("shown_at IS NOT NULL"), week_start=week_start("shown_at")
    )
    weekly_segments = model.assign(
        filter_finite_profiles(build_profiles(dated_df, ["user_id", "week_start"]))
    )
    user_window = "OVER (PARTITION BY user_id ORDER BY week_start)"
    next_segment = f"IF(lead(week_start) {user_window} = date_add(week_start, 7), lead(segment) {user_window}, NULL)"
    transitions = (
        weekly_segments.selectExpr(
            "week_start", "segment AS from_segment", f"{next_segment} AS to_segment"
        )
        .groupBy("week_start", "from_segment", "to_segment")
        .agg(*named_columns(user_count="count(*)"))
    )
    return with_expressions(
        transitions,
        move_share="user_count / sum(user_count) OVER (PARTITION BY week_start, from_segment)",
    )
