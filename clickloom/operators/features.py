"""Feature engineering that turns clean impressions into training rows for click models."""

from pyspark.sql import DataFrame

from clickloom.functions import features
from clickloom.functions.draws import portable_uniform
from clickloom.functions.propensity import click_propensity
from clickloom.functions.sql import with_expressions
from clickloom.operators.cleaning import clean_impressions
from clickloom.schemas import MODEL_INPUTS, SEED

IDENTITY_COLUMNS = ("impression_id", "received_at")
# The source column that each row-level feature is derived from.
FEATURE_SOURCES = {
    "is_peak_hour": "hour_of_day",
    "is_weekend": "day_of_week",
    "device_tier": "device_type",
    "session_length_log": "session_length_sec",
}


def add_row_features(rows: DataFrame) -> DataFrame:
    """Add ``is_peak_hour``, ``is_weekend``, ``device_tier`` and ``session_length_log`` to impressions or requests."""
    return with_expressions(
        rows,
        is_peak_hour=features.peak_hour_flag(),
        is_weekend=features.weekend_flag(),
        device_tier=features.device_tier(),
        session_length_log=features.session_length_log(),
    )


def build_features(impressions: DataFrame) -> DataFrame:
    """Build the feature table by cleaning impressions and adding row-level features."""
    return add_row_features(clean_impressions(impressions))


def select_model_rows(feature_rows: DataFrame) -> DataFrame:
    """Filter to trainable rows and select their identity columns, the twelve model inputs and the label.

    Cleaning does not reject labels other than 0 and 1, or negative session lengths whose log transform is undefined.
    """
    identity_columns = [
        column for column in IDENTITY_COLUMNS if column in feature_rows.columns
    ]
    trainable_rows = feature_rows.filter(
        "clicked IN (0, 1) AND session_length_log IS NOT NULL"
    )
    return trainable_rows.selectExpr(*identity_columns, *MODEL_INPUTS, "clicked")


def add_propensity(impressions: DataFrame) -> DataFrame:
    """Add the rule-based click ``propensity`` to clean impressions."""
    return with_expressions(impressions, propensity=click_propensity())


def sample_labels(
    rows: DataFrame, probability: str = "propensity", seed: int = SEED
) -> DataFrame:
    """Add a uniform ``draw``, deterministic per ``impression_id``, and a Bernoulli ``drawn_label``.

    The label is 1 if ``draw`` is below ``probability``.
    """
    rows_with_draw = with_expressions(
        rows, draw=portable_uniform("impression_id", "click", seed)
    )
    return with_expressions(rows_with_draw, drawn_label=f"int(draw < {probability})")
