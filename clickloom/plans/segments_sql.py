"""DuckDB SQL reference queries for the ``segments`` results that do not depend on model fitting."""

from clickloom.plans.inputs_sql import FEATURE_ROWS, PROFILE_AGGREGATES, RANKED_PROFILES

PROFILE_MEASURE_COLUMNS = """
    avg_historical_ctr, observed_ctr, avg_session_length, impression_count, distinct_categories_seen, peak_hour_ratio
"""


def assign_segments_sql(profiles_query: str) -> str:
    """Return SQL that selects finite profiles and adds their scaled ``point`` and nearest saved centroid."""
    return f"""
        SELECT * EXCLUDE (nearest), nearest.segment, nearest.squared_distance
        FROM (
            SELECT *, list_min([
                {{'squared_distance': list_distance(point, saved.center) ** 2, 'segment': saved.segment}}
                FOR saved IN centers
            ]) AS nearest
            FROM (
                SELECT *, [value / centers[1].divisors[place] FOR value, place IN [{PROFILE_MEASURE_COLUMNS}]] AS point
                FROM (SELECT *, (SELECT list(saved_centers) FROM saved_centers) AS centers FROM ({profiles_query}))
                WHERE isfinite(avg_session_length)
            )
        )
    """


ASSIGNED_USERS = assign_segments_sql(RANKED_PROFILES)

SCALED_PROFILES = f"""
    SELECT user_id, IF(
        min(COLUMNS(* EXCLUDE user_id)) OVER () = max(COLUMNS(* EXCLUDE user_id)) OVER (),
        0,
        COLUMNS(* EXCLUDE user_id) / stddev_samp(COLUMNS(* EXCLUDE user_id)) OVER ()
    )
    FROM (SELECT user_id, {PROFILE_MEASURE_COLUMNS} FROM ({RANKED_PROFILES}) WHERE isfinite(avg_session_length))
"""

NEAREST_CENTERS = f"SELECT user_id, segment, squared_distance FROM ({ASSIGNED_USERS})"

SEGMENT_SUMMARY = f"""
    SELECT segment, count(user_id) AS user_count,
        coalesce(count(user_id) / nullif(sum(count(user_id)) OVER (), 0), 0) AS user_share,
        coalesce(sum(impression_count), 0)::BIGINT AS total_impressions, median(impression_count) AS median_impressions,
        avg(avg_historical_ctr) AS avg_historical_ctr, avg(observed_ctr) AS observed_ctr,
        avg(avg_session_length) AS avg_session_length, avg(distinct_categories_seen) AS distinct_categories_seen,
        avg(peak_hour_ratio) AS peak_hour_ratio, avg(engagement_percentile) AS engagement_percentile
    FROM saved_centers LEFT JOIN ({ASSIGNED_USERS}) USING (segment) GROUP BY segment
"""

TOP_USERS = f"""
    SELECT segment,
        (row_number() OVER (PARTITION BY segment ORDER BY observed_ctr DESC, impression_count DESC, user_id))::INT
            AS position,
        user_id, observed_ctr, impression_count, engagement_percentile
    FROM ({ASSIGNED_USERS}) WHERE impression_count >= 10 QUALIFY position <= 100
"""

SEGMENT_CATEGORY_CTR = f"""
    SELECT *, ctr / nullif(sum(click_count) OVER whole / sum(row_count) OVER whole, 0) AS lift
    FROM (
        SELECT segment, ad_category, count(*) AS row_count, count(DISTINCT user_id) AS user_count,
            sum(clicked)::BIGINT AS click_count, avg(clicked) AS ctr
        FROM ({FEATURE_ROWS}) JOIN ({NEAREST_CENTERS}) USING (user_id) GROUP BY ALL
    )
    WINDOW whole AS (PARTITION BY segment)
"""

WEEKLY_PROFILES = f"""
    SELECT user_id, date_trunc('week', shown_at)::DATE AS week_start, {PROFILE_AGGREGATES}
    FROM ({FEATURE_ROWS}) WHERE shown_at IS NOT NULL GROUP BY ALL
"""

WEEKLY_SEGMENT_TRANSITIONS = f"""
    WITH weeks AS (SELECT user_id, week_start, segment FROM ({assign_segments_sql(WEEKLY_PROFILES)}))
    SELECT *, user_count / sum(user_count) OVER (PARTITION BY week_start, from_segment) AS move_share
    FROM (
        SELECT earlier.week_start, earlier.segment AS from_segment, later.segment AS to_segment, count(*) AS user_count
        FROM weeks earlier
        LEFT JOIN weeks later ON later.user_id = earlier.user_id AND later.week_start = earlier.week_start + 7
        GROUP BY ALL
    )
"""
