"""DuckDB SQL equivalents of the ``traffic`` queries."""

from clickloom.plans.inputs_sql import UNPIVOT_NUMERIC_INPUTS, FEATURE_ROWS, MODEL_ROWS

CTR_BY_CONTEXT = f"""
    SELECT concat_ws(',',
            IF(grouping(device_type) = 0, 'device_type', NULL), IF(grouping(region) = 0, 'region', NULL),
            IF(grouping(ad_category) = 0, 'ad_category', NULL), IF(grouping(content_type) = 0, 'content_type', NULL)
        ) AS grouped_by,
        device_type, region, ad_category, content_type, count(*) AS row_count, count(DISTINCT user_id) AS user_count,
        sum(clicked)::BIGINT AS click_count, avg(clicked) AS ctr
    FROM ({FEATURE_ROWS}) GROUP BY CUBE (device_type, region, ad_category, content_type) HAVING count(*) > 0
"""

CTR_BY_HOUR_OF_WEEK = f"""
    WITH features AS ({FEATURE_ROWS})
    SELECT day_of_week, hour_of_day, is_peak_hour, is_weekend, count(*) AS row_count,
        sum(clicked)::BIGINT AS click_count, avg(clicked) AS ctr,
        avg(clicked) / nullif((SELECT avg(clicked) FROM features), 0) AS lift
    FROM features GROUP BY day_of_week, hour_of_day, is_peak_hour, is_weekend
"""

BEST_SPLITS = f"""
    WITH occurring AS (
        SELECT input_name, value AS threshold, count(*) AS shown, sum(clicked) AS clicks
        FROM (SELECT clicked, {UNPIVOT_NUMERIC_INPUTS} FROM ({MODEL_ROWS})) GROUP BY ALL
    ), sides AS (
        SELECT input_name, threshold, (sum(shown) OVER low)::BIGINT AS low_rows,
            (sum(clicks) OVER low)::BIGINT AS low_clicks, (sum(shown) OVER whole)::BIGINT - low_rows AS high_rows,
            (sum(clicks) OVER whole)::BIGINT - low_clicks AS high_clicks
        FROM occurring WINDOW whole AS (PARTITION BY input_name), low AS (PARTITION BY input_name ORDER BY threshold)
    )
    SELECT DISTINCT ON (input_name) input_name, threshold,
        2 * (low_clicks * (1 - low_clicks / low_rows) + high_clicks * (1 - high_clicks / high_rows))
            / (low_rows + high_rows) AS impurity,
        low_rows, low_clicks, high_rows, high_clicks
    FROM sides WHERE low_rows >= 50 AND high_rows >= 50 ORDER BY round(impurity, 14), threshold
"""

CLICK_PROPENSITIES = f"""
    SELECT impression_id, received_at, least(0.95, greatest(0.005,
        0.05::DOUBLE + 0.06 * is_peak_hour + 0.02 * is_weekend
        + CASE device_type WHEN 'flagship_android' THEN 0.04 WHEN 'ios' THEN 0.05 ELSE 0 END
        + IF(ad_category IN ('gaming', 'entertainment'), 0.03, 0) + IF(content_type = 'lockscreen', 0.02, 0)
        + historical_ctr / 2 + least(0.05, greatest(0, session_length_sec / 6000))
    )) AS propensity
    FROM ({FEATURE_ROWS})
"""

SAMPLED_LABELS = f"""
    SELECT *, ('0x' || left(md5('42:click:' || impression_id), 8))::BIGINT / 4294967296 AS draw,
        (draw < propensity)::INT AS drawn_label
    FROM ({CLICK_PROPENSITIES})
"""
