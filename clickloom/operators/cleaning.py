"""Validation, cleaning and deduplication of raw impressions."""

from pyspark.sql import DataFrame

from clickloom.functions.features import SESSION_CAP_SEC, capped_session_length
from clickloom.functions.sql import with_expressions

# Every impression must have these columns. Only the two in VALID_RANGES are validated further; bounds are inclusive.
REQUIRED_COLUMNS = (
    "user_id",
    "device_type",
    "hour_of_day",
    "day_of_week",
    "ad_category",
    "historical_ctr",
    "clicked",
)
VALID_RANGES = {"hour_of_day": (0, 23), "historical_ctr": (0, 1)}


def is_present(impressions: DataFrame, column: str) -> str:
    """Return a SQL predicate checking that a column is neither null nor NaN."""
    can_be_nan = impressions.schema[column].dataType.typeName() in ("float", "double")
    return (
        f"({column} IS NOT NULL AND NOT isnan({column}))"
        if can_be_nan
        else f"({column} IS NOT NULL)"
    )


def is_complete(impressions: DataFrame) -> str:
    """Return a SQL predicate checking that every required column is populated."""
    return f"({' AND '.join(is_present(impressions, column) for column in REQUIRED_COLUMNS)})"


def is_in_range(column: str) -> str:
    """Return a SQL predicate checking that a column is within its valid range."""
    low, high = VALID_RANGES[column]
    return f"({column} >= {low} AND {column} <= {high})"


def is_clean(impressions: DataFrame) -> str:
    """Return a SQL predicate checking that a row passes all validation rules. It never evaluates to null."""
    return (
        f"({' AND '.join([is_complete(impressions), *map(is_in_range, VALID_RANGES)])})"
    )


def drop_incomplete(impressions: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN in a required column."""
    return impressions.filter(is_complete(impressions))


def filter_valid_hour(impressions: DataFrame) -> DataFrame:
    """Keep rows whose hour is between 0 and 23, inclusive."""
    return impressions.filter(is_in_range("hour_of_day"))


def filter_valid_ctr(impressions: DataFrame) -> DataFrame:
    """Keep rows whose historical CTR is between 0 and 1, inclusive."""
    return impressions.filter(is_in_range("historical_ctr"))


def cap_session_length(
    impressions: DataFrame, cap: float = SESSION_CAP_SEC
) -> DataFrame:
    """Cap session lengths, filling missing values with the cap."""
    return with_expressions(
        impressions, session_length_sec=capped_session_length(cap=cap)
    )


def clean_impressions(impressions: DataFrame) -> DataFrame:
    """Drop incomplete and out-of-range rows and cap session lengths. Duplicates and other columns are preserved."""
    return cap_session_length(
        filter_valid_ctr(filter_valid_hour(drop_incomplete(impressions)))
    )


def rejected_impressions(impressions: DataFrame) -> DataFrame:
    """The rows that cleaning drops, with ``reasons`` such as ``user_id:missing,hour_of_day:range``."""

    def build_reason_expr(column: str) -> str:
        out_of_range = (
            f"WHEN NOT {is_in_range(column)} THEN '{column}:range'"
            if column in VALID_RANGES
            else ""
        )
        return f"CASE WHEN NOT {is_present(impressions, column)} THEN '{column}:missing' {out_of_range} END"

    reasons = f"concat_ws(',', {', '.join(map(build_reason_expr, REQUIRED_COLUMNS))})"
    return with_expressions(
        impressions.filter(f"NOT {is_clean(impressions)}"), reasons=reasons
    )


def latest_versions(impressions: DataFrame) -> DataFrame:
    """Deduplicate by ``impression_id``, keeping the most recently received row.

    Spark applies a rank limit within each partition before the shuffle, so heavily duplicated keys do not cause skew.
    """
    recency_rank = (
        "row_number() OVER (PARTITION BY impression_id ORDER BY received_at DESC)"
    )
    return (
        with_expressions(impressions, _recency=recency_rank)
        .filter("_recency = 1")
        .drop("_recency")
    )
