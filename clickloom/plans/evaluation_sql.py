"""DuckDB reference SQL for the ``evaluation`` queries."""

from clickloom.plans.etl_sql import LATEST_IMPRESSIONS
from clickloom.plans.inputs_sql import UNPIVOT_CATEGORICAL_INPUTS, VALID_SCORES

CLIPPED_SCORE = "least(greatest(score, 2 ** (-52)), 1 - 2 ** (-52))"
LOG_LOSS = f"avg(-ln(IF(label = 1, {CLIPPED_SCORE}, 1 - {CLIPPED_SCORE})))"

CONFUSION_METRICS = """
    (tp + tn) / (tp + fp + fn + tn) AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
"""


def confusion_counts_sql(threshold: str) -> str:
    """Return SQL aggregates for ``tp``, ``fp``, ``fn`` and ``tn`` at ``threshold``."""
    return f"""
        count(*) FILTER (label = 1 AND score >= {threshold}) AS tp,
        count(*) FILTER (label = 0 AND score >= {threshold}) AS fp,
        count(*) FILTER (label = 1 AND score < {threshold}) AS fn,
        count(*) FILTER (label = 0 AND score < {threshold}) AS tn
    """


def metrics_sql(scores_query: str, group_keys: str) -> str:
    """Return SQL for the row count and six metrics per group of ``scores_query``. ROC-AUC uses the rank-sum formula."""
    return f"""
        SELECT {group_keys}, row_count, {CONFUSION_METRICS},
            (rank_sum - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0) AS roc_auc, log_loss
        FROM (
            SELECT {group_keys}, count(*) AS row_count, {confusion_counts_sql("0.5")}, sum(label * mid_rank) AS rank_sum,
                {LOG_LOSS} AS log_loss
            FROM (
                SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
                FROM ({scores_query}) WINDOW rising AS (PARTITION BY {group_keys} ORDER BY score)
            )
            GROUP BY ALL
        )
    """


MODEL_METRICS = metrics_sql(VALID_SCORES, "model_name")

SHARED_HOLDOUT = f"""
    FROM (SELECT DISTINCT * FROM ({VALID_SCORES}) WHERE model_name IN ('decision_tree', 'random_forest'))
    QUALIFY count(*) OVER (PARTITION BY impression_id, label) = 2
"""

MODEL_SELECTION = f"""
    SELECT model_name, coalesce(row_count, 0) AS holdout_rows, roc_auc,
        roc_auc IS NOT NULL AND row_number() OVER (ORDER BY roc_auc DESC, model_name) = 1 AS is_best
    FROM (VALUES ('decision_tree'), ('random_forest')) candidates(model_name)
    LEFT JOIN ({metrics_sql(SHARED_HOLDOUT, "model_name")}) USING (model_name)
"""

MATCHED_SCORES = (
    f"FROM ({VALID_SCORES}) JOIN ({LATEST_IMPRESSIONS}) USING (impression_id)"
)

SLICE_METRICS = f"""
    SELECT * RENAME (input_name AS slice_name, category AS slice_value)
    FROM ({metrics_sql(f"SELECT *, {UNPIVOT_CATEGORICAL_INPUTS} {MATCHED_SCORES}", "model_name, input_name, category")})
"""

PER_USER_AUC = f"""
    SELECT model_name, count(*) AS user_count, sum(row_count)::BIGINT AS row_count, avg(roc_auc) AS mean_auc,
        sum(roc_auc * row_count) / sum(row_count) AS weighted_auc
    FROM ({metrics_sql(MATCHED_SCORES, "model_name, user_id")})
    WHERE user_id IS NOT NULL AND roc_auc IS NOT NULL GROUP BY model_name
"""

THRESHOLD_SWEEP = f"""
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold_pct) = 1 AS is_best
    FROM (
        SELECT *, {CONFUSION_METRICS}
        FROM (
            SELECT model_name, threshold_pct, {confusion_counts_sql("threshold_pct::DOUBLE / 100")}
            FROM (SELECT *, unnest(range(101))::INT AS threshold_pct FROM ({VALID_SCORES})) GROUP BY ALL
        )
    )
"""

ROC_CURVES = f"""
    SELECT DISTINCT model_name, score AS threshold, (sum(label) OVER falling)::BIGINT AS tp,
        (sum(1 - label) OVER falling)::BIGINT AS fp, tp / nullif(sum(label) OVER whole, 0) AS true_positive_rate,
        fp / nullif(sum(1 - label) OVER whole, 0) AS false_positive_rate, tp / (tp + fp) AS precision
    FROM ({VALID_SCORES})
    WINDOW whole AS (PARTITION BY model_name), falling AS (PARTITION BY model_name ORDER BY score DESC)
"""

GAIN_DECILES = f"""
    SELECT *,
        sum(click_count) OVER (whole ORDER BY decile) / nullif(sum(click_count) OVER whole, 0) AS captured_share,
        click_count / row_count / nullif(sum(click_count) OVER whole / sum(row_count) OVER whole, 0) AS lift
    FROM (
        SELECT model_name, decile, count(*) AS row_count, sum(label)::BIGINT AS click_count, min(score) AS min_score
        FROM (
            SELECT *, (10 * (rank() OVER (model ORDER BY score DESC) - 1) // count(*) OVER model)::INT + 1 AS decile
            FROM ({VALID_SCORES}) WINDOW model AS (PARTITION BY model_name)
        )
        GROUP BY ALL
    )
    WINDOW whole AS (PARTITION BY model_name)
"""

CALIBRATION_BANDS = f"""
    SELECT *, sum(row_count * abs(mean_score - click_rate)) OVER whole / sum(row_count) OVER whole AS calibration_error
    FROM (
        SELECT model_name, least(floor(20 * score), 19)::INT AS band, count(*) AS row_count, avg(score) AS mean_score,
            avg(label) AS click_rate
        FROM ({VALID_SCORES}) GROUP BY ALL
    )
    WINDOW whole AS (PARTITION BY model_name)
"""


def placement_value_sql(score_column: str) -> str:
    """Return SQL for a row's DeLong placement value under one model, from its overall and within-label midranks."""
    pair_partition = "PARTITION BY model_a, model_b"
    label_partition = "PARTITION BY model_a, model_b, label"
    mid_rank = "(rank() OVER ({0} ORDER BY {1}) + count(*) OVER ({0} ORDER BY {1})) / 2"
    opposite_label_count = f"nullif(count(*) OVER ({pair_partition}) - count(*) OVER ({label_partition}), 0)"
    fraction_below = f"({mid_rank.format(pair_partition, score_column)} - {mid_rank.format(label_partition, score_column)}) / {opposite_label_count}"
    return f"IF(label = 1, {fraction_below}, 1 - {fraction_below})"


PAIRED_AUC_TESTS = f"""
    WITH once AS (SELECT DISTINCT * FROM ({VALID_SCORES})), shared AS (
        SELECT a.model_name AS model_a, b.model_name AS model_b, label, a.score AS score_a, b.score AS score_b
        FROM once a JOIN once b USING (impression_id, label) WHERE a.model_name < b.model_name
    )
    SELECT model_a, model_b, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
        avg(a) FILTER (label = 1) AS auc_a, avg(b) FILTER (label = 1) AS auc_b,
        sqrt(var_samp(a - b) FILTER (label = 1) / positives + var_samp(a - b) FILTER (label = 0) / negatives)
            AS std_error,
        abs(auc_a - auc_b) > 1.96 * std_error AS is_significant
    FROM (SELECT *, {placement_value_sql("score_a")} AS a, {placement_value_sql("score_b")} AS b FROM shared)
    GROUP BY model_a, model_b HAVING positives >= 2 AND negatives >= 2
"""
