"""Feature preprocessing: train/test split, category vocabulary and scaling, fitted on impressions only."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import splitting
from clickloom.operators.scaling import fit_standardization
from clickloom.operators.vocabulary import encode_sparse, fit_vocabulary
from clickloom.plans import inputs
from clickloom.runtime import new_scratch_path
from clickloom.schemas import MODEL_INPUTS, NUMERIC_INPUTS
from clickloom.sources.tables import write_parquet


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign exactly 20% of the model rows to the test set, stratified by click label."""
    split_df = splitting.stratified_split(inputs.load_model_rows(spark, data_dir))
    return split_df.select("impression_id", "received_at", "clicked", "is_test")


def fit_category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the vocabulary that maps each value of the five categorical inputs to a feature index."""
    return write_parquet(
        fit_vocabulary(inputs.load_model_rows(spark, data_dir)),
        new_scratch_path(spark, "vocabulary"),
    )


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve model inputs for each valid request."""
    return inputs.load_valid_requests(spark, data_dir).selectExpr(
        "request_id", *MODEL_INPUTS
    )


def encode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid request's non-zero feature vector entries, using a vocabulary fitted on impressions."""
    vocabulary = fit_vocabulary(inputs.load_model_rows(spark, data_dir))
    return encode_sparse(
        inputs.load_valid_requests(spark, data_dir), vocabulary, "request_id"
    )


def standardize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a standard scaler on the model rows, save it, and apply it to the numeric inputs of valid requests."""
    scaler = fit_standardization(inputs.load_model_rows(spark, data_dir))
    scaler.save(spark, new_scratch_path(spark, "standardization"))
    scaled_df = scaler.apply(
        inputs.load_valid_requests(spark, data_dir).selectExpr(
            "request_id", *NUMERIC_INPUTS
        )
    )
    return scaled_df if scaler.row_count else scaled_df.filter("false")
