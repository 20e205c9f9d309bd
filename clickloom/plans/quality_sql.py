"""DuckDB SQL reference queries for ``quality``."""

from clickloom.plans.inputs_sql import CSV_FIELDS, DECIMAL_PATTERN, FEATURE_ROWS

IMPRESSIONS_WITH_REASONS = """
    SELECT *, concat_ws(',',
        CASE WHEN user_id IS NULL THEN 'user_id:missing' END,
        CASE WHEN device_type IS NULL THEN 'device_type:missing' END,
        CASE WHEN hour_of_day IS NULL THEN 'hour_of_day:missing'
            WHEN hour_of_day NOT BETWEEN 0 AND 23 THEN 'hour_of_day:range' END,
        CASE WHEN day_of_week IS NULL THEN 'day_of_week:missing' END,
        CASE WHEN ad_category IS NULL THEN 'ad_category:missing' END,
        CASE WHEN historical_ctr IS NULL OR isnan(historical_ctr) THEN 'historical_ctr:missing'
            WHEN historical_ctr NOT BETWEEN 0 AND 1 THEN 'historical_ctr:range' END,
        CASE WHEN clicked IS NULL THEN 'clicked:missing' END
    ) AS reasons
    FROM impressions
"""

REJECTED_IMPRESSIONS = f"SELECT * FROM ({IMPRESSIONS_WITH_REASONS}) WHERE reasons != ''"

DAILY_QUALITY = f"""
    SELECT received_at::DATE AS received_date, count(*) AS raw_rows,
        count(*) FILTER (reasons LIKE '%missing%') AS incomplete_rows,
        count(*) FILTER (reasons NOT LIKE '%missing%' AND reasons LIKE 'hour_of_day%') AS bad_hour_rows,
        count(*) FILTER (reasons = 'historical_ctr:range') AS bad_ctr_rows,
        count(*) FILTER (reasons = '') AS kept_rows,
        count(*) FILTER (reasons = '' AND session_length_sec > 5000 AND NOT isnan(session_length_sec)) AS capped_rows,
        count(*) FILTER (reasons = '' AND (session_length_sec IS NULL OR isnan(session_length_sec))) AS defaulted_rows,
        count(*) FILTER (reasons = '' AND (session_length_sec <= -1 OR clicked NOT IN (0, 1))) AS untrainable_rows,
        count(*) FILTER (received_at > shown_at + INTERVAL 1 HOUR) AS late_rows,
        count(*) - count(DISTINCT judged) AS copied_rows
    FROM ({IMPRESSIONS_WITH_REASONS}) judged GROUP BY ALL
"""

DATASET_SUMMARY = " UNION ALL ".join(
    f"""
        SELECT '{stage}' AS stage, count(*) AS row_count, count(DISTINCT impression_id) AS impression_count,
            count(DISTINCT user_id) AS user_count, avg(clicked) AS click_rate,
            max(session_length_sec) FILTER (NOT isnan(session_length_sec)) AS max_session_length
        FROM {relation}
    """
    for stage, relation in {"raw": "impressions", "clean": f"({FEATURE_ROWS})"}.items()
)

CSV_COLUMN_TYPES = rf"""
    WITH fields AS ({CSV_FIELDS}), filled AS (
        SELECT file_id, position, count(*) AS filled_count,
            CASE
                WHEN bool_and(is_digits AND try_cast(value AS INT) IS NOT NULL) THEN 'int'
                WHEN bool_and(is_digits AND try_cast(value AS BIGINT) IS NOT NULL) THEN 'bigint'
                WHEN bool_and(regexp_full_match(value, '{DECIMAL_PATTERN}| *(NaN|-?Inf) *')) THEN 'double'
            END AS inferred_type
        FROM (SELECT *, regexp_full_match(value, ' *[+-]?\d+ *') AS is_digits FROM fields)
        WHERE line_no > 0 AND value != '' GROUP BY ALL
    ), sizes AS (SELECT file_id, count(DISTINCT line_no) - 1 AS records FROM fields GROUP BY ALL)
    SELECT file_id, position, value AS column_name, coalesce(inferred_type, 'string') AS inferred_type,
        coalesce(filled_count, 0) AS filled_count, records - coalesce(filled_count, 0) AS null_count
    FROM fields JOIN sizes USING (file_id) LEFT JOIN filled USING (file_id, position) WHERE line_no = 0
"""

HEAVY_USERS = """
    SELECT user_id, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
    FROM impressions WHERE user_id IS NOT NULL GROUP BY user_id QUALIFY 500 * estimated_rows >= total_rows
"""
