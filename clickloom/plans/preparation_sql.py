"""DuckDB SQL reference queries for ``preparation``."""

from clickloom.plans.inputs_sql import (
    UNPIVOT_NUMERIC_INPUTS,
    UNPIVOT_CATEGORICAL_INPUTS,
    MODEL_ROWS,
    NUMERIC_COLUMNS,
    NUMERIC_NAMES,
    CATEGORICAL_COLUMNS,
    CATEGORICAL_NAMES,
    VALID_REQUESTS,
)

REQUEST_INPUTS = f"SELECT request_id, {CATEGORICAL_COLUMNS}, {NUMERIC_COLUMNS} FROM ({VALID_REQUESTS})"

VOCABULARY = f"""
    SELECT row_number() OVER (ORDER BY list_position({CATEGORICAL_NAMES}, input_name), category NULLS LAST) - 1 AS slot,
        input_name, category, count(*) AS row_count
    FROM (SELECT {UNPIVOT_CATEGORICAL_INPUTS} FROM ({MODEL_ROWS})) GROUP BY input_name, category
"""

REQUEST_VECTOR_ENTRIES = f"""
    WITH vocabulary AS ({VOCABULARY}), requests AS ({VALID_REQUESTS})
    SELECT request_id, slot, 1::DOUBLE AS value
    FROM (SELECT request_id, {UNPIVOT_CATEGORICAL_INPUTS} FROM requests) JOIN vocabulary USING (input_name, category)
    UNION ALL
    SELECT request_id, (SELECT count(*) FROM vocabulary) + list_position({NUMERIC_NAMES}, input_name) - 1, value
    FROM (SELECT request_id, {UNPIVOT_NUMERIC_INPUTS} FROM requests) WHERE value != 0
"""

STANDARDIZED_REQUESTS = f"""
    WITH moments AS (
        SELECT input_name, avg(value) AS center, IF(min(value) = max(value), 1, stddev_pop(value)) AS spread
        FROM (SELECT {UNPIVOT_NUMERIC_INPUTS} FROM ({MODEL_ROWS})) GROUP BY ALL
    ), standardized AS (
        SELECT request_id, input_name, (value - center) / spread AS value
        FROM (SELECT request_id, {UNPIVOT_NUMERIC_INPUTS} FROM ({VALID_REQUESTS})) JOIN moments USING (input_name)
    )
    PIVOT standardized ON input_name IN ({NUMERIC_COLUMNS}) USING first(value)
"""
