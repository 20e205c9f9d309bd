"""The views that many queries start from, stated independently in DuckDB SQL.

The ``*_sql`` modules say what each query must return, in the plainest SQL and with no regard for scale. The tests
run them over views named like the tables and compare.
"""

CLEAN_CONDITION = """
    user_id IS NOT NULL AND device_type IS NOT NULL AND day_of_week IS NOT NULL AND ad_category IS NOT NULL
    AND clicked IS NOT NULL AND hour_of_day BETWEEN 0 AND 23 AND historical_ctr BETWEEN 0 AND 1
    AND NOT isnan(historical_ctr)
"""

DERIVED_COLUMNS = """
    (hour_of_day IN (8, 9, 18, 19, 20, 21))::INT AS is_peak_hour,
    (day_of_week IN (5, 6))::INT AS is_weekend,
    CASE WHEN device_type IN ('flagship_android', 'ios') THEN 3 WHEN device_type = 'mid_android' THEN 2 ELSE 1 END
        AS device_tier,
    CASE WHEN session_length_sec > -1 THEN ln(1 + session_length_sec) END AS session_length_log
"""

MAX_TREE_DEPTH = 10
DECIMAL_PATTERN = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
CATEGORICAL_COLUMNS = "device_type, os_version, region, ad_category, content_type"
CATEGORICAL_NAMES = (
    "['device_type', 'os_version', 'region', 'ad_category', 'content_type']"
)
NUMERIC_COLUMNS = "hour_of_day, day_of_week, historical_ctr, session_length_log, is_peak_hour, is_weekend, device_tier"
NUMERIC_NAMES = str(NUMERIC_COLUMNS.split(", "))
UNPIVOT_CATEGORICAL_INPUTS = f"unnest({CATEGORICAL_NAMES}) AS input_name, unnest([{CATEGORICAL_COLUMNS}]) AS category"
UNPIVOT_NUMERIC_INPUTS = (
    f"unnest({NUMERIC_NAMES}) AS input_name, unnest([{NUMERIC_COLUMNS}]) AS value"
)


def features_sql(impressions: str) -> str:
    """The feature table of a relation of raw impressions."""
    return f"""
        SELECT *, {DERIVED_COLUMNS}
        FROM (
            SELECT * REPLACE (IF(session_length_sec < 5000, session_length_sec, 5000) AS session_length_sec)
            FROM {impressions} WHERE {CLEAN_CONDITION}
        )
    """


FEATURE_ROWS = features_sql("impressions")

MODEL_ROWS = f"SELECT * FROM ({FEATURE_ROWS}) WHERE clicked IN (0, 1) AND session_length_log IS NOT NULL"

PROFILE_AGGREGATES = """
    avg(historical_ctr) AS avg_historical_ctr, sum(clicked)::DOUBLE / count(*) AS observed_ctr,
    avg(session_length_sec) AS avg_session_length, count(*) AS impression_count,
    count(DISTINCT ad_category) AS distinct_categories_seen, avg(is_peak_hour) AS peak_hour_ratio
"""


def ranked_profiles_sql(features: str) -> str:
    """The ranked user profiles of a query for feature rows."""
    return f"""
        SELECT *, percent_rank() OVER (ORDER BY observed_ctr DESC) AS engagement_percentile
        FROM (SELECT user_id, {PROFILE_AGGREGATES} FROM ({features}) GROUP BY user_id)
    """


RANKED_PROFILES = ranked_profiles_sql(FEATURE_ROWS)

CSV_FIELDS = """
    SELECT file_id, line_no, (position - 1)::INT AS position,
        IF(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field) AS value
    FROM (
        SELECT file_id, line_no, unnest(fields) AS field, generate_subscripts(fields, 1) AS position
        FROM (
            SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS fields
            FROM impression_lines WHERE trim(line_text, ' ') != ''
        )
    )
"""

VALID_SCORES = "SELECT * FROM scored_labels WHERE label IN (0, 1) AND score BETWEEN 0 AND 1 AND NOT isnan(score)"

VALIDATED_REQUESTS = f"""
    WITH rules(place, field, kind, high) AS (
        VALUES (1, 'device_type', 'text', NULL), (2, 'os_version', 'text', NULL), (3, 'region', 'text', NULL),
            (4, 'ad_category', 'text', NULL), (5, 'content_type', 'text', NULL), (6, 'hour_of_day', 'whole', 23),
            (7, 'day_of_week', 'whole', 6), (8, 'historical_ctr', 'number', 1),
            (9, 'session_length_sec', 'number', NULL)
    ), objects AS (
        SELECT request_id, CASE WHEN json_valid(body) THEN IF(json_type(body) = 'OBJECT', body, NULL) END AS object
        FROM score_requests
    ), fields AS (
        SELECT *, json_type(object, '$.' || field) AS json_kind, json_extract_string(object, '$.' || field) AS text,
            CASE
                WHEN json_kind = 'BOOLEAN' THEN (text = 'true')::DOUBLE
                WHEN regexp_full_match(text, '{DECIMAL_PATTERN}') THEN text::DOUBLE
            END AS number,
            CASE
                WHEN coalesce(json_kind, 'NULL') = 'NULL' THEN 'missing'
                WHEN kind = 'text' THEN IF(json_kind = 'VARCHAR', NULL, 'type')
                WHEN number IS NULL OR (kind = 'whole' AND number != floor(number)) THEN 'type'
                WHEN number < 0 OR number > high THEN 'range'
            END AS fault
        FROM (SELECT *, unnest(range(1, 10)) AS place FROM objects) JOIN rules USING (place)
    ), findings AS (
        SELECT request_id, list(text ORDER BY place) AS texts, list(number ORDER BY place) AS numbers,
            IF(count(object) = 0, 'body:malformed', coalesce(string_agg(field || ':' || fault, ',' ORDER BY place), ''))
                AS errors
        FROM fields GROUP BY request_id
    )
    SELECT * FROM score_requests JOIN findings USING (request_id)
"""

VALID_REQUESTS = f"""
    SELECT *, {DERIVED_COLUMNS}
    FROM (
        SELECT request_id, received_at, texts[1] AS device_type, texts[2] AS os_version, texts[3] AS region,
            texts[4] AS ad_category, texts[5] AS content_type, try_cast(numbers[6] AS INT) AS hour_of_day,
            try_cast(numbers[7] AS INT) AS day_of_week, numbers[8] AS historical_ctr, numbers[9] AS session_length_sec
        FROM ({VALIDATED_REQUESTS}) WHERE errors = ''
    )
"""


def saved_model_ctes(rows: str) -> str:
    """A WITH clause that applies the saved models to a query for rows with the twelve inputs.

    It defines ``numbered`` (the rows with a ``row_no``), ``nodes``, ``walks`` (each row's ``path`` of node ids through
    each tree, ending in the leaf ``node_id``), ``tree_scores`` and ``network_scores``.
    """
    walks = "SELECT row_no, vector, node_id, node_id AS node_0 FROM (SELECT *, unnest(roots) AS node_id FROM vectors)"
    walks = f"SELECT *, (SELECT list(links ORDER BY node_id) FROM links) AS links FROM ({walks})"
    for depth in range(1, MAX_TREE_DEPTH + 1):
        step = "IF(vector[link.slot + 1] <= link.threshold, link.low_id, link.high_id)"
        walks = f"SELECT *, links[node_id] AS link FROM ({walks})"
        walks = f"SELECT * EXCLUDE (link, node_id), {step} AS node_id FROM ({walks})"
        walks = f"SELECT *, node_id AS node_{depth} FROM ({walks})"
    path = ", ".join(f"node_{depth}" for depth in range(MAX_TREE_DEPTH + 1))
    return f"""
        WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM ({rows})),
        nodes AS MATERIALIZED (
            SELECT *, row_number() OVER (ORDER BY tree_id, position) AS node_id
            FROM (
                SELECT tree_id, model_name, generate_subscripts(nodes, 1) - 1 AS position,
                    unnest(nodes, recursive := true)
                FROM saved_trees
            )
        ), links AS (
            SELECT node_id, slot, threshold, IF(slot = -1, node_id, node_id - position + low_child) AS low_id,
                IF(slot = -1, node_id, node_id - position + high_child) AS high_id
            FROM nodes
        ), entries AS (
            SELECT row_no, slot, center, spread, (given.category IS NOT DISTINCT FROM known.category)::DOUBLE AS value
            FROM (SELECT row_no, {UNPIVOT_CATEGORICAL_INPUTS} FROM numbered) given JOIN model_inputs known USING (input_name)
            UNION ALL
            SELECT row_no, slot, center, spread, value
            FROM (SELECT row_no, {UNPIVOT_NUMERIC_INPUTS} FROM numbered) JOIN model_inputs USING (input_name)
        ), vectors AS MATERIALIZED (
            SELECT row_no, list(value ORDER BY slot) AS vector, 1 AS layer_no,
                list((value - center) / spread ORDER BY slot) AS outputs,
                (SELECT list(node_id) FROM nodes WHERE position = 0) AS roots
            FROM entries GROUP BY row_no
        ), walks AS (
            SELECT row_no, node_id, [{path}] AS path FROM ({walks})
        ), tree_scores AS (
            SELECT row_no, model_name, avg(click_rate) AS score FROM walks JOIN nodes USING (node_id) GROUP BY ALL
        ), first_layer AS (
            SELECT row_no, list(greatest(bias + list_dot_product(outputs, weights), 0) ORDER BY unit_no) AS outputs,
                2 AS layer_no
            FROM vectors JOIN saved_network USING (layer_no) GROUP BY row_no
        ), second_layer AS (
            SELECT row_no, list(greatest(bias + list_dot_product(outputs, weights), 0) ORDER BY unit_no) AS outputs,
                3 AS layer_no
            FROM first_layer JOIN saved_network USING (layer_no) GROUP BY row_no
        ), network_scores AS (
            SELECT row_no, 'neural_net' AS model_name,
                1 / (1 + exp(-bias - list_dot_product(outputs, weights))) AS score
            FROM second_layer JOIN saved_network USING (layer_no)
        )
    """
