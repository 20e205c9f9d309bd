"""Streaming job that cleans incoming CSV files and builds features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickloom.operators.features import build_features
from clickloom.runtime import cached
from clickloom.schemas import IMPRESSION_SCHEMA, ROW_FEATURES_SCHEMA
from clickloom.sources import csv_files, folders
from clickloom.streaming.stream_setup import StreamSetup


def start_csv_features(spark: SparkSession, setup: StreamSetup) -> StreamingQuery:
    """Parse each landing file using its own header and append the cleaned records to the feature table."""

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        with cached(csv_files.describe_files(lines)) as files:
            (width,) = files.selectExpr(csv_files.MAX_HEADER_WIDTH_SQL).first()
            # Header lines are parsed along with the records. They have no numeric values, so cleaning drops them.
            content = csv_files.CsvContent(
                csv_files.split_headers(files, width),
                csv_files.split_lines(lines, width),
            )
            impressions = csv_files.parse_impressions(content)
            # Each micro-batch overwrites its own partition, so replays are idempotent.
            features = build_features(impressions.drop("source"))
            features.write.parquet(f"{setup.output}/batch={batch_id}", mode="overwrite")

    folders.create(spark, setup.output)
    lines = csv_files.select_nonblank_lines(setup.reader(spark).text(setup.landing))
    return setup.start(lines.writeStream.foreachBatch(process_batch))


def read_streamed_features(spark: SparkSession, setup: StreamSetup) -> DataFrame:
    """Read the features that the stream has written so far."""
    return (
        spark.read.schema(f"{IMPRESSION_SCHEMA}, {ROW_FEATURES_SCHEMA}")
        .parquet(setup.output)
        .drop("batch")
    )
