"""DuckDB SQL reference queries for ``serving``."""

from clickloom.plans.inputs_sql import (
    VALIDATED_REQUESTS,
    UNPIVOT_NUMERIC_INPUTS,
    UNPIVOT_CATEGORICAL_INPUTS,
    FEATURE_ROWS,
    MODEL_ROWS,
    VALID_REQUESTS,
    saved_model_ctes,
)

REQUEST_VALIDATION_RESULTS = (
    f"SELECT request_id, errors = '' AS is_valid, errors FROM ({VALIDATED_REQUESTS})"
)

REQUEST_ERRORS = f"""
    SELECT received_date, caller, error, count(*) AS request_count, count(*) / max(all_requests) AS error_share,
        min(request_id) AS first_request_id
    FROM (
        SELECT request_id, received_at::DATE AS received_date, caller, unnest(string_split(errors, ',')) AS error,
            count(*) OVER (PARTITION BY received_at::DATE, caller) AS all_requests
        FROM ({VALIDATED_REQUESTS})
    )
    WHERE error != '' GROUP BY ALL
"""

REQUEST_PREDICTIONS = f"""
    {saved_model_ctes(VALID_REQUESTS)}
    SELECT request_id, round(score, 6) AS click_probability, model_name AS model_used, errors
    FROM ({VALIDATED_REQUESTS})
    LEFT JOIN (FROM numbered JOIN tree_scores USING (row_no) WHERE model_name = 'random_forest') USING (request_id)
"""

SCORABLE_ROWS = f"SELECT * FROM ({FEATURE_ROWS}) WHERE session_length_log IS NOT NULL"

IMPRESSION_FOREST_SCORES = f"""
    {saved_model_ctes(SCORABLE_ROWS)}
    SELECT impression_id, received_at, received_at::DATE AS received_date, round(score, 6) AS click_probability,
        model_name AS model_used
    FROM numbered JOIN tree_scores USING (row_no) WHERE model_name = 'random_forest'
    UNION ALL
    SELECT impression_id, received_at, received_at::DATE, NULL, NULL
    FROM ({FEATURE_ROWS}) WHERE session_length_log IS NULL
"""

IMPRESSION_NETWORK_SCORES = f"""
    {saved_model_ctes(SCORABLE_ROWS)}
    SELECT impression_id, received_at, score FROM numbered JOIN network_scores USING (row_no)
"""

CATEGORY_CANDIDATES = f"""
    WITH requests AS (SELECT *, 'ad_category' AS input_name FROM ({VALID_REQUESTS}))
    SELECT *, false AS is_candidate FROM requests
    UNION ALL
    SELECT requests.* REPLACE (category AS ad_category), true FROM requests JOIN model_inputs USING (input_name)
"""

BEST_CATEGORIES = f"""
    {saved_model_ctes(CATEGORY_CANDIDATES)}
    SELECT request_id, max(ad_category) FILTER (NOT is_candidate) AS requested_category,
        max(round(score, 6)) FILTER (NOT is_candidate) AS requested_probability,
        first(ad_category ORDER BY round(score, 6) DESC, ad_category) FILTER (is_candidate) AS best_category,
        max(round(score, 6)) FILTER (is_candidate) AS best_probability
    FROM numbered JOIN tree_scores USING (row_no) WHERE model_name = 'random_forest' GROUP BY request_id
"""

SCORE_CONTRIBUTIONS = f"""
    {saved_model_ctes(VALID_REQUESTS)},
    roots AS (FROM nodes WHERE position = 0 AND model_name = 'random_forest'), credits AS (
        SELECT row_no, parent.slot, child.click_rate - parent.click_rate AS credit
        FROM (SELECT row_no, unnest(path[:-2]) AS parent_id, unnest(path[2:]) AS child_id FROM walks)
        JOIN nodes parent ON parent.node_id = parent_id JOIN nodes child ON child.node_id = child_id
        WHERE parent.model_name = 'random_forest'
        UNION ALL
        SELECT row_no, slot, 0 FROM entries
    )
    SELECT request_id, input_name, sum(credit) / (SELECT count(*) FROM roots) AS contribution,
        (SELECT avg(click_rate) FROM roots) AS base_rate
    FROM credits JOIN model_inputs USING (slot) JOIN numbered USING (row_no) GROUP BY request_id, input_name
"""

SHADOW_SCORE_DIFFS = f"""
    {saved_model_ctes(VALID_REQUESTS)}, scores AS (FROM tree_scores UNION ALL FROM network_scores)
    SELECT received_at::DATE AS received_date, other.model_name AS challenger, count(*) AS request_count,
        avg(served.score) AS mean_served, avg(other.score) AS mean_challenger,
        avg(abs(served.score - other.score)) AS mean_gap, max(abs(served.score - other.score)) AS max_gap,
        count(*) FILTER ((served.score >= 0.5) != (other.score >= 0.5)) AS flipped_count
    FROM numbered JOIN scores served USING (row_no) JOIN scores other USING (row_no)
    WHERE served.model_name = 'random_forest' AND other.model_name != 'random_forest' GROUP BY ALL
"""

UNSEEN_CATEGORIES = f"""
    WITH requests AS ({VALID_REQUESTS})
    SELECT input_name, category, count(*) AS request_count, count(*) / (SELECT count(*) FROM requests) AS request_share,
        min(received_at) AS first_seen, max(received_at) AS last_seen
    FROM (SELECT received_at, {UNPIVOT_CATEGORICAL_INPUTS} FROM requests) ANTI JOIN model_inputs USING (input_name, category)
    GROUP BY input_name, category
"""

STABILITY_INDEXES = f"""
    WITH sides AS (
        SELECT *, true AS is_training FROM ({MODEL_ROWS})
        UNION ALL BY NAME
        SELECT *, false AS is_training FROM ({VALID_REQUESTS})
    ), binned AS (
        SELECT is_training, {UNPIVOT_CATEGORICAL_INPUTS} FROM sides
        UNION ALL
        SELECT is_training, input_name,
            floor(value * CASE input_name WHEN 'historical_ctr' THEN 50 WHEN 'session_length_log' THEN 2 ELSE 1 END)
                ::BIGINT::VARCHAR
        FROM (SELECT is_training, {UNPIVOT_NUMERIC_INPUTS} FROM sides)
    ), bins AS (
        SELECT input_name, count(*) FILTER (is_training) AS trained, count(*) FILTER (NOT is_training) AS requested
        FROM binned GROUP BY input_name, category
    ), shares AS (
        SELECT input_name, count(*) OVER input AS bin_count, (sum(trained) OVER input)::BIGINT AS train_rows,
            (sum(requested) OVER input)::BIGINT AS request_rows,
            (trained + 0.5::DOUBLE) / (train_rows + 0.5 * bin_count) AS p,
            (requested + 0.5::DOUBLE) / (request_rows + 0.5 * bin_count) AS q
        FROM bins WINDOW input AS (PARTITION BY input_name)
    )
    SELECT input_name, bin_count, train_rows, request_rows, sum((q - p) * ln(q / p)) AS stability_index
    FROM shares GROUP BY ALL
"""
