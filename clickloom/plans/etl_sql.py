"""DuckDB reference SQL for the ``etl`` queries."""

from clickloom.plans.inputs_sql import (
    CSV_FIELDS,
    DECIMAL_PATTERN,
    features_sql,
    ranked_profiles_sql,
)

CSV_IMPRESSIONS = f"""
    WITH fields AS ({CSV_FIELDS}), named AS (
        SELECT file_id, record.line_no, header.value AS name, nullif(record.value, '') AS text,
            CASE WHEN regexp_full_match(text, '{DECIMAL_PATTERN}') AND isfinite(TRY_CAST(text AS DOUBLE))
                THEN text::DOUBLE END AS number,
            CASE WHEN number = floor(number) THEN try_cast(text AS BIGINT) END AS whole
        FROM (FROM fields WHERE line_no > 0) record
        LEFT JOIN (FROM fields WHERE line_no = 0) header USING (file_id, position)
    )
    SELECT file_id,
        max(whole) FILTER (name = 'impression_id') AS impression_id,
        max(whole) FILTER (name = 'user_id') AS user_id,
        max(text) FILTER (name = 'device_type') AS device_type,
        max(text) FILTER (name = 'os_version') AS os_version,
        max(text) FILTER (name = 'region') AS region,
        max(try_cast(whole AS INT)) FILTER (name = 'hour_of_day') AS hour_of_day,
        max(try_cast(whole AS INT)) FILTER (name = 'day_of_week') AS day_of_week,
        max(text) FILTER (name = 'ad_category') AS ad_category,
        max(text) FILTER (name = 'content_type') AS content_type,
        max(number) FILTER (name = 'historical_ctr') AS historical_ctr,
        max(number) FILTER (name = 'session_length_sec') AS session_length_sec,
        max(try_cast(whole AS INT)) FILTER (name = 'clicked') AS clicked
    FROM named GROUP BY file_id, line_no
"""

CSV_FEATURE_ROWS = features_sql(
    f"(SELECT * EXCLUDE (file_id) FROM ({CSV_IMPRESSIONS}))"
)

CSV_RANKED_PROFILES = ranked_profiles_sql(CSV_FEATURE_ROWS)

EXPORTED_IMPRESSIONS = """
    SELECT * EXCLUDE (shown_at, received_at) REPLACE (
        nullif(device_type, '') AS device_type, nullif(os_version, '') AS os_version, nullif(region, '') AS region,
        nullif(ad_category, '') AS ad_category, nullif(content_type, '') AS content_type
    )
    FROM impressions
"""

LATEST_IMPRESSIONS = (
    "SELECT DISTINCT ON (impression_id) * FROM impressions ORDER BY received_at DESC"
)

LATEST_FEATURE_ROWS = features_sql(f"({LATEST_IMPRESSIONS})")
