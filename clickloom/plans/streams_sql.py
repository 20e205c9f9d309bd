"""DuckDB SQL reference queries for ``streams``."""

from clickloom.plans.evaluation_sql import LOG_LOSS
from clickloom.plans.inputs_sql import (
    FEATURE_ROWS,
    RANKED_PROFILES,
    VALID_SCORES,
    VALID_REQUESTS,
    saved_model_ctes,
)
from clickloom.plans.segments_sql import NEAREST_CENTERS
from clickloom.plans.serving_sql import REQUEST_PREDICTIONS

TIMESTAMPED_PREDICTIONS = f"""
    SELECT request_id, received_at, click_probability, model_used, errors
    FROM ({REQUEST_PREDICTIONS}) JOIN score_requests USING (request_id)
"""

ROLLOVER_PREDICTIONS = f"""
    {saved_model_ctes(VALID_REQUESTS)}
    SELECT request_id, round(score, 6) AS click_probability, model_name AS model_used
    FROM numbered JOIN tree_scores USING (row_no)
    WHERE (model_name = 'decision_tree') = (received_at < (SELECT max(received_at)::DATE - 6 FROM score_requests))
"""

PROFILES_WITH_SEGMENTS = f"""
    SELECT * EXCLUDE (engagement_percentile, squared_distance)
    FROM ({RANKED_PROFILES}) LEFT JOIN ({NEAREST_CENTERS}) USING (user_id)
"""

HOURLY_CTR = f"""
    SELECT date_trunc('hour', shown_at) AS hour_start, ad_category, count(DISTINCT impression_id) AS impression_count,
        count(DISTINCT impression_id) FILTER (clicked = 1) AS click_count, click_count / impression_count AS ctr
    FROM ({FEATURE_ROWS}) WHERE shown_at IS NOT NULL GROUP BY hour_start, ad_category
"""

SLIDING_WINDOW_METRICS = f"""
    SELECT model_name, time_bucket(INTERVAL 6 HOUR, scored_at) - to_hours(hours_back) AS period_start,
        count(*) AS row_count, avg(label) AS click_rate, avg(score) AS mean_score,
        avg(((score >= 0.5) = (label = 1))::INT) AS accuracy, {LOG_LOSS} AS log_loss
    FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM ({VALID_SCORES})) GROUP BY ALL
"""

SCORE_OUTCOMES = """
WITH scores AS (
    SELECT DISTINCT impression_id, model_name, scored_at, score FROM scored_labels WHERE score BETWEEN 0 AND 1
), outcomes AS (
    SELECT impression_id, user_id, clicked, received_at,
        bool_or(clicked = 0) OVER versions AND bool_or(clicked = 1) OVER versions AS was_revised
    FROM impressions WINDOW versions AS (PARTITION BY impression_id)
    QUALIFY row_number() OVER (PARTITION BY impression_id ORDER BY received_at DESC) = 1
)
SELECT * REPLACE (was_revised IS TRUE AS was_revised) FROM scores LEFT JOIN outcomes USING (impression_id)
"""
