"""Build a lookalike campaign audience from the users who clicked an ad category."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickloom.functions.sql import array
from clickloom.models.segments import filter_finite_profiles
from clickloom.operators.neighbours import mean_nearest_distances
from clickloom.operators.ordering import with_row_numbers
from clickloom.operators.scaling import fit_unit_variance
from clickloom.runtime import scratch_tables
from clickloom.schemas import PROFILE_MEASURES

NUM_NEIGHBOURS = 5


def build_audience(
    spark: SparkSession,
    feature_path: str,
    profile_path: str,
    audience_path: str,
    ad_category: str,
    share: float = 0.1,
) -> DataFrame:
    """Return all non-clickers of ``ad_category``, ranked by mean ``distance`` to their five nearest clickers.

    The closest ``share`` of them (rounded up, ties broken by lowest user id) are flagged ``in_audience`` and overwrite
    the table at ``audience_path``. Distances are exact and computed on finite profiles scaled to unit variance.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"share must lie between 0 and 1, not {share}.")
    profiles = filter_finite_profiles(spark.read.parquet(profile_path))
    points = (
        fit_unit_variance(profiles)
        .apply(profiles)
        .selectExpr("user_id", f"{array(PROFILE_MEASURES)} AS point")
    )
    clicks = spark.read.parquet(feature_path).filter(
        (col("ad_category") == ad_category) & (col("clicked") == 1)
    )
    with scratch_tables(spark, "audience") as materialize:
        users = materialize(
            points.join(
                clicks.select("user_id", "clicked").distinct(), "user_id", "left"
            )
        )
        candidates = users.filter("clicked IS NULL")
        distances = candidates.join(
            mean_nearest_distances(
                candidates, users.filter("clicked = 1"), NUM_NEIGHBOURS
            ),
            "point",
        )
        order_by = [col("distance"), col("user_id")]
        ranked = with_row_numbers(
            distances.select("user_id", "distance"), order_by, "place"
        )
    audience_size = math.ceil(ranked.count() * Fraction(str(share)))
    flagged_users = ranked.selectExpr(
        "user_id", "distance", f"place < {audience_size} AS in_audience"
    )
    flagged_users.filter("in_audience").drop("in_audience").write.parquet(
        audience_path, mode="overwrite"
    )
    return flagged_users
