"""User segmentation: model fitting, segment assignment and reporting."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clickloom.functions.sql import double
from clickloom.jobs import audiences, segmentation
from clickloom.models.segments import filter_finite_profiles, refine_segments
from clickloom.operators import segments
from clickloom.operators.profiles import rank_by_engagement
from clickloom.operators.scaling import fit_unit_variance
from clickloom.plans import inputs
from clickloom.runtime import materialize, new_scratch_path, create_small_df
from clickloom.schemas import PROFILE_MEASURES
from clickloom.sources.model_store import load_segment_model, save_segment_model
from clickloom.sources.tables import write_parquet


def scale_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale finite user profiles for clustering by dividing each measure by its sample standard deviation."""
    profiles_df = _materialize_profiles(spark, data_dir)
    return fit_unit_variance(profiles_df).apply(profiles_df)


def segment_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments, save the model and lookup, and return the lookup with the silhouette score."""
    output_dir = new_scratch_path(spark, "segments")
    write_parquet(inputs.load_profiles(spark, data_dir), f"{output_dir}/user_profile")
    result = segmentation.segment_users(spark, f"{output_dir}/user_profile", output_dir)
    lookup_df = spark.read.parquet(f"{output_dir}/{segmentation.LOOKUP_TABLE}")
    return lookup_df.withColumn("silhouette", lit(result.silhouette).cast("double"))


def choose_segment_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segment assignments for k = 2 to 8, flagging and saving the fit with the best silhouette score."""
    profiles_df = _materialize_profiles(spark, data_dir)
    best_k, results_by_k = segmentation.choose_segment_count(
        profiles_df, new_scratch_path(spark, "segments")
    )
    assignment_dfs = (
        result.model.assign(profiles_df).selectExpr(
            f"{k} AS k",
            "user_id",
            "int(segment) AS segment",
            f"{double(result.silhouette)} AS silhouette",
            f"{k == best_k} AS is_best",
        )
        for k, result in results_by_k.items()
    )
    return reduce(DataFrame.union, assignment_dfs)


def assign_saved_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to the nearest saved centroid and write the segment and squared distance."""
    users_df = load_segment_model(spark, data_dir).assign(
        filter_finite_profiles(inputs.load_profiles(spark, data_dir))
    )
    return write_parquet(
        users_df.select("user_id", "segment", "squared_distance"),
        new_scratch_path(spark, "user-segments"),
    )


def saved_segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved segment's silhouette score on the current user profiles."""
    results = segments.segment_silhouettes(
        _materialize_profiles(spark, data_dir), load_segment_model(spark, data_dir)
    )
    schema = "segment bigint, user_count bigint, silhouette double, overall_silhouette double"
    return create_small_df(spark, results, schema)


def refine_segment_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the saved centroids on the current user profiles, save them, and return them in unscaled units."""
    model, iterations, user_counts = refine_segments(
        _materialize_profiles(spark, data_dir), load_segment_model(spark, data_dir)
    )
    save_segment_model(spark, model, new_scratch_path(spark, "refined-segments"))
    center_rows = (
        {"segment": segment, "rounds": iterations, "user_count": user_counts[segment]}
        | {
            measure: value * divisor
            for measure, value, divisor in zip(PROFILE_MEASURES, center, model.divisors)
        }
        for segment, center in model.centers.items()
    )
    measures_ddl = ", ".join(f"{measure} double" for measure in PROFILE_MEASURES)
    return create_small_df(
        spark,
        center_rows,
        f"segment bigint, rounds int, user_count bigint, {measures_ddl}",
    )


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the user count, impression volume and average profile of each saved segment."""
    ranked_df = rank_by_engagement(inputs.load_profiles(spark, data_dir))
    return segments.summarize_segments(ranked_df, load_segment_model(spark, data_dir))


def top_users_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 users by engagement in each saved segment, among those with at least 10 impressions."""
    ranked_df = rank_by_engagement(inputs.load_profiles(spark, data_dir))
    return segments.top_users(ranked_df, load_segment_model(spark, data_dir))


def segment_category_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CTR per saved segment and ad category, with lift over the segment's overall CTR."""
    return segments.category_ctr(
        inputs.feature_rows(spark, data_dir), load_segment_model(spark, data_dir)
    )


def weekly_segment_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count week-over-week user transitions between saved segments, including users who become inactive."""
    return segments.weekly_segment_transitions(
        inputs.feature_rows(spark, data_dir), load_segment_model(spark, data_dir)
    )


def profile_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each clean impression with its user's profile and saved segment as of just before it was shown."""
    model = load_segment_model(spark, data_dir)
    path = new_scratch_path(spark, "profile-history")
    return segmentation.publish_profile_history(
        inputs.feature_rows(spark, data_dir), model, path
    )


def lookalike_audience_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score non-seed users by similarity to those who clicked a gaming ad and publish the top 10% as an audience."""
    output_dir = new_scratch_path(spark, "audience")
    feature_path = inputs.feature_path(spark, data_dir)
    write_parquet(inputs.load_profiles(spark, data_dir), f"{output_dir}/user_profile")
    return audiences.build_audience(
        spark,
        feature_path,
        f"{output_dir}/user_profile",
        f"{output_dir}/audience",
        "gaming",
        0.1,
    )


def _materialize_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        filter_finite_profiles(inputs.load_profiles(spark, data_dir)), "finite-profiles"
    )
