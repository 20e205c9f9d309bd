"""Score requests and impressions with a saved click model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions.sql import with_expressions
from clickloom.models.inference import ClickModel, with_predictions
from clickloom.operators.features import add_row_features
from clickloom.operators.requests import validate_requests
from clickloom.runtime import scratch_tables
from clickloom.sources.model_store import load_model
from clickloom.sources.tables import write_parquet
from clickloom.sources.text_lines import number_lines, with_file_metadata

LINE_RESPONSE_SCHEMA = "file string, line_no bigint, click_probability double, model_used string, errors string, line string"


def build_responses(requests: DataFrame, model: ClickModel) -> DataFrame:
    """Return one response per batch or streaming request: a probability and model name, or validation errors."""
    return _validate_and_score(requests, model).select(
        "request_id", "received_at", "click_probability", "model_used", "errors"
    )


def partition_requests_by_validity(
    requests: DataFrame, output_folder: str
) -> DataFrame:
    """Write valid requests with typed fields to ``is_valid=true`` under ``output_folder``, and rejected ones with
    body and errors to ``is_valid=false``. Returns both partitions."""
    validated = with_expressions(
        validate_requests(requests), body="IF(is_valid, NULL, body)"
    )
    return write_parquet(validated, output_folder, partition_by=["is_valid"])


def score_requests(
    requests: DataFrame,
    model_folder: str,
    output_folder: str,
    model_name: str | None = None,
) -> DataFrame:
    """Score a batch of requests with the saved model, and return all responses.

    Predictions go to ``outcome=scored`` under ``output_folder``, and rejected requests to ``outcome=rejected``.
    """
    responses = build_responses(
        requests, load_model(requests.sparkSession, model_folder, model_name)
    )
    responses_with_outcome = with_expressions(
        responses, outcome="IF(errors = '', 'scored', 'rejected')"
    )
    return write_parquet(
        responses_with_outcome, output_folder, partition_by=["outcome"]
    ).drop("outcome")


def write_line_responses(
    lines: DataFrame, model: ClickModel, output_folder: str
) -> None:
    """Score each non-blank line from ``with_file_metadata``, and write JSON Lines with the source file and line number.

    Predictions go to ``outcome=scored``, and rejected lines, with their text, to ``outcome=rejected``.
    """
    with scratch_tables(lines.sparkSession, "request-lines") as materialize:
        requests = (
            number_lines(lines, materialize)
            .filter("trim(line) != ''")
            .withColumnRenamed("line", "body")
        )
        responses = _validate_and_score(requests, model).selectExpr(
            "file",
            "line_no",
            "click_probability",
            "model_used",
            "errors",
            "IF(is_valid, NULL, body) AS line",
            "IF(is_valid, 'scored', 'rejected') AS outcome",
        )
        responses.write.partitionBy("outcome").json(output_folder, mode="overwrite")


def read_line_responses(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the predictions and rejections written by a batch run or a stream."""
    return spark.read.json(
        output_folder, LINE_RESPONSE_SCHEMA, recursiveFileLookup=True
    )


def score_json_lines(
    spark: SparkSession,
    input_folder: str,
    model_folder: str,
    output_folder: str,
    model_name: str | None = None,
) -> DataFrame:
    """Score the JSON Lines files under ``input_folder`` with the saved model, and return all responses."""
    model = load_model(spark, model_folder, model_name)
    write_line_responses(
        with_file_metadata(spark.read.text(input_folder, recursiveFileLookup=True)),
        model,
        output_folder,
    )
    return read_line_responses(spark, output_folder)


def backfill_scores(
    feature_rows: DataFrame, model: ClickModel, path: str, day: date | None = None
) -> DataFrame:
    """Score the feature table, write to ``path`` partitioned by ``received_date``, and return all stored scores.

    Only the scored partitions are overwritten. If ``day`` is given, only that partition is overwritten, even if it
    has no rows left.
    """
    dated_rows = with_expressions(feature_rows, received_date="to_date(received_at)")
    scores = with_predictions(dated_rows, model).selectExpr(
        "impression_id",
        "received_at",
        "received_date",
        "click_probability",
        "model_used",
    )
    if day is None:
        writer = scores.hint("rebalance", "received_date").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(path, mode="overwrite", partitionBy="received_date")
    else:
        day_start = f"TIMESTAMP_NTZ '{day}'"
        day_scores = scores.filter(
            f"received_at >= {day_start} AND received_at < {day_start} + INTERVAL 1 DAY"
        )
        day_scores.drop("received_date").write.parquet(
            f"{path}/received_date={day}", mode="overwrite"
        )
    return (
        scores.sparkSession.read.schema(scores.schema)
        .parquet(path)
        .selectExpr(*scores.columns)
    )


def _validate_and_score(requests: DataFrame, model: ClickModel) -> DataFrame:
    return with_predictions(
        add_row_features(validate_requests(requests)), model, where="is_valid"
    )
