"""Log replay: restore CSV files from archived lines and replay tables as a sequence of batches."""

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions.sql import with_expressions
from clickloom.runtime import run_concurrently, spread
from clickloom.sources import folders
from clickloom.sources.csv_files import (
    MAX_HEADER_WIDTH_SQL,
    CsvContent,
    split_headers,
    split_lines,
)

LINES_PER_CHUNK = 100_000
# Streams ignore directories with a leading underscore, so a batch staged here can be published atomically.
_STAGING_FOLDER = "_drafts"


def parse_archive(archive: DataFrame) -> CsvContent:
    """Parse a ``(file_id, line_no, line_text)`` archive into headers and records without restoring the files."""
    lines = archive.selectExpr("file_id AS source", "line_no", "line_text AS line")
    header_lines = lines.filter("line_no = 0")
    (width,) = header_lines.selectExpr(MAX_HEADER_WIDTH_SQL).first()
    records = split_lines(
        spread(lines.filter("line_no > 0 AND trim(line) != ''")), width
    )
    return CsvContent(
        split_headers(header_lines, width), records.select("source", "fields")
    )


def restore_csv_files(
    archive: DataFrame,
    path: str,
    num_batches: int = 1,
    lines_per_piece: int = LINES_PER_CHUNK,
) -> None:
    """Write all archived lines as CSV files under ``path/delivery=D/file_id=N/``.

    Large files are split into chunks that each repeat the header, so no single task has to write a whole file.
    """
    lines = archive.selectExpr(
        "file_id", f"line_no DIV {lines_per_piece} AS piece", "line_no", "line_text"
    )
    headerless_chunks = (
        lines.filter(f"line_no >= {lines_per_piece}")
        .select("file_id", "piece")
        .distinct()
    )
    repeated_headers = headerless_chunks.join(archive.filter("line_no = 0"), "file_id")
    chunks = with_expressions(
        lines.unionByName(repeated_headers),
        delivery=f"pmod(hash(file_id), {num_batches})",
    )
    partition_columns = ["delivery", "file_id", "piece"]
    sorted_lines = (
        chunks.repartition(*partition_columns)
        .sortWithinPartitions(*partition_columns, "line_no")
        .drop("line_no")
    )
    sorted_lines.write.mode("overwrite").option("maxRecordsPerFile", 0).partitionBy(
        *partition_columns
    ).text(path)


def restored_file_id(path_column: str = "source") -> str:
    """Return a SQL expression that extracts ``file_id`` from a restored file's path."""
    return f"bigint(substring_index(substring_index({path_column}, '/file_id=', -1), '/', 1))"


def equal_time_boundaries(df: DataFrame, column: str, periods: int) -> list[datetime]:
    """Return the timestamps that split the time range of ``column`` into equal-length periods."""
    min_ts, max_ts = df.selectExpr(f"min({column})", f"max({column})").first()
    if min_ts is None:
        return []
    return [
        min_ts + (max_ts - min_ts) * period / periods for period in range(1, periods)
    ]


def split_by_time(
    df: DataFrame, column: str, boundaries: Sequence[datetime]
) -> list[DataFrame]:
    """Split ``df`` into consecutive batches on a non-null ``timestamp_ntz`` column."""
    literals = [f"TIMESTAMP_NTZ '{boundary.isoformat(' ')}'" for boundary in boundaries]
    lower_bounds = ["true", *(f"{column} >= {literal}" for literal in literals)]
    upper_bounds = [*(f"{column} < {literal}" for literal in literals), "true"]
    return [
        df.filter(f"{lower} AND {upper}")
        for lower, upper in zip(lower_bounds, upper_bounds)
    ]


def land_parquet(batches: Sequence[DataFrame], landing_dir: str) -> Iterator[int]:
    """Publish batches to a stream's landing directory one at a time, yielding each index after it is published."""
    spark = batches[0].sparkSession

    def stage_batch(index: int) -> None:
        batches[index].write.parquet(
            f"{landing_dir}/{_STAGING_FOLDER}/delivery={index}"
        )

    run_concurrently(spark, stage_batch, range(len(batches)))
    return _publish_staged_deliveries(spark, landing_dir, len(batches))


def land_csv_files(
    archive: DataFrame, landing_dir: str, num_batches: int
) -> Iterator[int]:
    """Hash-partition the archived CSV files into ``num_batches`` batches and publish them like ``land_parquet``."""
    restore_csv_files(archive, f"{landing_dir}/{_STAGING_FOLDER}", num_batches)
    return _publish_staged_deliveries(archive.sparkSession, landing_dir, num_batches)


def _publish_staged_deliveries(
    spark: SparkSession, landing_dir: str, num_batches: int
) -> Iterator[int]:
    for index in range(num_batches):
        staging_path = f"{landing_dir}/{_STAGING_FOLDER}/delivery={index}"
        if folders.exists(spark, staging_path):
            folders.publish(spark, staging_path, f"{landing_dir}/delivery-{index}")
        yield index
