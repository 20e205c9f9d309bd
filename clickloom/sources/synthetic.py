"""Seeded synthetic traffic with a known click propensity, for demos, load tests and validating model training."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions import draws
from clickloom.functions.propensity import click_propensity
from clickloom.functions.sql import clip, with_expressions
from clickloom.schemas import IMPRESSION_FIELDS, SEED

# Values of each categorical column, with their relative sampling weights.
CATEGORY_WEIGHTS = {
    "device_type": {
        "low_end_android": 0.30,
        "mid_android": 0.35,
        "flagship_android": 0.20,
        "ios": 0.15,
    },
    "os_version": dict.fromkeys(["v10", "v11", "v12", "v13", "v14"], 1),
    "region": dict.fromkeys(["north", "south", "east", "west", "central"], 1),
    "ad_category": dict.fromkeys(
        ["finance", "gaming", "ecommerce", "entertainment", "news", "travel"], 1
    ),
    "content_type": dict.fromkeys(["lockscreen", "in_feed", "video", "story"], 1),
}
IMPRESSIONS_PER_USER = 4


def generate_impressions(
    spark: SparkSession, row_count: int, seed: int = SEED
) -> DataFrame:
    """Generate raw impressions with IDs 1 to ``row_count``, for demos and tests.

    Each row depends only on its ID, ``row_count`` and the seed, never on partitioning.
    """
    uniform = partial(draws.uniform, "impression_id", seed=seed)
    normal = partial(draws.normal, "impression_id", seed=seed)
    user_count = max(row_count // IMPRESSIONS_PER_USER, 1)
    df = with_expressions(
        spark.range(1, row_count + 1).toDF("impression_id"),
        user_id=f"1 + {draws.uniform_int(uniform('user'), user_count)}",
        hour_of_day=f"int({draws.uniform_int(uniform('hour'), 24)})",
        day_of_week=f"int({draws.uniform_int(uniform('day'), 7)})",
        historical_ctr=clip(normal("history", mean=0.08, deviation=0.05), 0, 0.6),
        session_length_sec=clip(
            draws.exponential(uniform("session"), mean=180), 1, 5000
        ),
        **{
            name: draws.weighted_choice(uniform(name), weights)
            for name, weights in CATEGORY_WEIGHTS.items()
        },
    )
    propensity = click_propensity(noise=normal("noise", mean=0, deviation=0.02))
    return with_expressions(
        df, clicked=f"int({uniform('click')} < {propensity})"
    ).selectExpr(*IMPRESSION_FIELDS)
