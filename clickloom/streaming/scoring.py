"""Streaming jobs that score incoming requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickloom.jobs.scoring import build_responses, write_line_responses
from clickloom.sources import folders
from clickloom.sources.model_store import load_model
from clickloom.sources.text_lines import with_file_metadata
from clickloom.streaming.stream_setup import StreamSetup


def start_scoring(
    spark: SparkSession,
    setup: StreamSetup,
    model_folder: str,
    name: str | None = None,
    valid_only: bool = False,
) -> StreamingQuery:
    """Append one response per request to the Parquet table ``setup.output``.

    Invalid requests get a response listing their errors, or are dropped if ``valid_only`` is set.

    The model is loaded once at startup. To deploy a new model, stop the stream, save the model to ``model_folder``
    and restart. Earlier requests are not rescored.
    """
    model = load_model(spark, model_folder, name)
    responses = build_responses(setup.read_table(spark, "score_requests"), model)
    if valid_only:
        responses = responses.filter("errors = ''")
    return setup.start(
        responses.writeStream.format("parquet").option("path", setup.output)
    )


def start_line_scoring(
    spark: SparkSession, setup: StreamSetup, model_folder: str, name: str | None = None
) -> StreamingQuery:
    """Score incoming JSON Lines files. This is the streaming equivalent of ``score_json_lines``."""
    model = load_model(spark, model_folder, name)

    def score(lines: DataFrame, batch_id: int) -> None:
        # Each micro-batch overwrites its own partition, so replays are idempotent.
        write_line_responses(lines, model, f"{setup.output}/batch={batch_id}")

    folders.create(spark, setup.output)
    return setup.start(
        with_file_metadata(
            setup.reader(spark).text(setup.landing)
        ).writeStream.foreachBatch(score)
    )
