"""Fit user segments and publish the segment assignments."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from operator import call

from pyspark.sql import DataFrame, SparkSession

from clickloom.models.segments import (
    SEGMENT_COUNT,
    SegmentModel,
    filter_finite_profiles,
    fit_segments,
)
from clickloom.operators.history import profiles_as_of
from clickloom.operators.segments import overall_silhouette
from clickloom.runtime import run_concurrently
from clickloom.schemas import SEED
from clickloom.sources.model_store import load_segment_model, save_segment_model
from clickloom.sources.tables import write_parquet

logger = logging.getLogger(__name__)

LOOKUP_TABLE = "user_segments"
MODEL_FOLDER = "segment_model"


@dataclass(frozen=True)
class SegmentationResult:
    """A fitted model and its silhouette score, which is None if all users are in one segment."""

    model: SegmentModel
    silhouette: float | None


def publish_segments(
    profiles: DataFrame, model: SegmentModel, output_folder: str
) -> DataFrame:
    """Overwrite the ``(user_id, segment)`` lookup table for profiles with finite values, and return it."""
    lookup = model.assign(filter_finite_profiles(profiles)).selectExpr(
        "user_id", "int(segment) AS segment"
    )
    return write_parquet(lookup, f"{output_folder}/{LOOKUP_TABLE}")


def publish_profile_history(
    feature_rows: DataFrame, model: SegmentModel, path: str
) -> DataFrame:
    """Overwrite and return the point-in-time table of user profiles and segments as of just before each impression."""
    return write_parquet(
        model.assign(profiles_as_of(feature_rows)).drop("squared_distance"), path
    )


def segment_users(
    spark: SparkSession,
    profile_path: str,
    output_folder: str,
    k: int = SEGMENT_COUNT,
    seed: int = SEED,
) -> SegmentationResult:
    """Cluster the profile table, and write ``user_segments`` and ``segment_model`` under ``output_folder``.

    The lookup table is built from the reloaded model, so it is consistent with later assignments by the saved model.
    """
    profiles = filter_finite_profiles(spark.read.parquet(profile_path))
    (model,) = fit_segments(profiles, [k], seed)

    def publish() -> None:
        save_segment_model(spark, model, f"{output_folder}/{MODEL_FOLDER}")
        publish_segments(
            profiles,
            load_segment_model(spark, f"{output_folder}/{MODEL_FOLDER}"),
            output_folder,
        )

    _, silhouette = run_concurrently(
        spark, call, [publish, lambda: overall_silhouette(profiles, model)]
    )
    logger.info("Fitted %d segments with silhouette %s", len(model.centers), silhouette)
    return SegmentationResult(model, silhouette)


def choose_segment_count(
    profiles: DataFrame,
    output_folder: str,
    k_values: Sequence[int] = range(2, 9),
    seed: int = SEED,
) -> tuple[int, dict[int, SegmentationResult]]:
    """Cluster materialized, finite profiles for each k, and save the model with the best silhouette score.

    Returns the best k and the results for every k. Ties are broken by the smallest k.
    """
    spark = profiles.sparkSession
    models = fit_segments(profiles, k_values, seed)
    silhouettes = run_concurrently(
        spark, lambda model: overall_silhouette(profiles, model), models
    )
    results = dict(zip(k_values, map(SegmentationResult, models, silhouettes)))
    scored_k_values = sorted(k for k in k_values if results[k].silhouette is not None)
    best_k = max(
        scored_k_values, key=lambda k: results[k].silhouette, default=min(k_values)
    )
    save_segment_model(spark, results[best_k].model, f"{output_folder}/{MODEL_FOLDER}")
    return best_k, results
