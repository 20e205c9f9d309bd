"""DuckDB SQL equivalents of the ``training`` queries whose results do not depend on model fitting."""

from clickloom.plans.inputs_sql import MODEL_ROWS, saved_model_ctes

LEAF_RATES = f"""
    {saved_model_ctes(MODEL_ROWS)}, traffic AS (
        SELECT node_id, count(*) AS shown, sum(clicked)::BIGINT AS clicks
        FROM walks JOIN numbered USING (row_no) GROUP BY ALL
    )
    SELECT tree_id, position::INT AS node_position, coalesce(shown, 0) AS row_count, coalesce(clicks, 0) AS click_count,
        click_rate AS saved_rate, coalesce(clicks / shown, click_rate) AS new_rate
    FROM nodes LEFT JOIN traffic USING (node_id) WHERE slot = -1
"""
