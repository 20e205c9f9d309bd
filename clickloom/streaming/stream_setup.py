"""Shared streaming configuration: folders, triggers and state stores."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from clickloom.runtime import session_settings
from clickloom.schemas import TABLE_SCHEMAS
from clickloom.sources.merged_table import MergedTable

# By default Spark silently skips files last modified more than a week before the newest file.
_MAX_FILE_AGE = "36500d"
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamSetup:
    """A stream's landing, output and checkpoint locations. The output and checkpoint must always be used together.

    With a trigger ``interval`` such as ``"1 minute"``, the stream runs until stopped. Without one, it processes the
    available files and exits, which suits scheduled runs. Stateful streams use ``state_partitions`` partitions,
    defaulting to the session's shuffle partitions; that number is fixed on the first run.
    """

    landing: str
    output: str
    checkpoint: str
    interval: str | None = None
    max_files_per_batch: int = 10_000
    state_partitions: int | None = None

    @classmethod
    def under(cls, folder: str, state_partitions: int | None = None) -> "StreamSetup":
        """Create a setup with its landing, output and checkpoint locations under ``folder``."""
        return cls(
            f"{folder}/landing",
            f"{folder}/output",
            f"{folder}/checkpoint",
            state_partitions=state_partitions,
        )

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader that recursively reads all files in the landing folder."""
        return spark.readStream.options(
            recursiveFileLookup=True,
            maxFileAge=_MAX_FILE_AGE,
            maxFilesPerTrigger=self.max_files_per_batch,
        )

    def read_table(self, spark: SparkSession, name: str) -> DataFrame:
        """Stream Parquet files from the landing folder using the declared schema of table ``name``."""
        return self.reader(spark).schema(TABLE_SCHEMAS[name]).parquet(self.landing)

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start or resume a stream."""
        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger_options)
            .start()
        )

    def start_upserts(
        self, aggregates: DataFrame, table: MergedTable, large_state: bool = False
    ) -> StreamingQuery:
        """Start or resume a streaming aggregation whose changed rows are upserted into ``table``.

        With ``large_state``, state is stored off-heap in RocksDB unless the session sets its own state store provider.
        """
        spark = aggregates.sparkSession
        settings = {
            key: spark.conf.get(key, value)
            for key, value in _ROCKSDB_STATE_SETTINGS.items()
            if large_state
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with session_settings(spark, settings):
            return self.start(
                aggregates.writeStream.outputMode("update").foreachBatch(table.merge)
            )
