"""Distributed line numbering for text files, without reading a whole file in a single task."""

from pyspark.sql import DataFrame

from clickloom.functions.sql import named_columns
from clickloom.operators.lookups import join_lookup
from clickloom.runtime import Materializer


def with_file_metadata(df: DataFrame) -> DataFrame:
    """Select each ``line`` of a batch or streaming text source with its ``file`` path and ``split`` offset."""
    return df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "value AS line",
    )


def number_lines(lines: DataFrame, store: Materializer) -> DataFrame:
    """Return ``file``, 1-based ``line_no`` and ``line``.

    ``lines`` must be the unfiltered, unshuffled output of ``with_file_metadata``.
    """
    df = store(lines.selectExpr("*", "monotonically_increasing_id() AS place"))
    splits = df.groupBy("file", "split").agg(
        *named_columns(size="count(*)", last="max(place)")
    )
    offsets = splits.selectExpr(
        "file",
        "split",
        "sum(size) OVER (PARTITION BY file ORDER BY split) - last AS shift",
    )
    return join_lookup(df, store(offsets), ["file", "split"]).selectExpr(
        "file", "place + shift AS line_no", "line"
    )
