"""DataFrame helpers for adding result columns without name collisions and for taking bounded samples."""

import json
import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    concat_ws,
    from_json,
    inline,
    lit,
    make_valid_utf8,
    md5,
    shiftrightunsigned,
    struct,
    unhex,
    xxhash64,
)

from clickloom.runtime import materialize

NARROW_ROWS_PER_FILE = 2**19


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def typed_literal(value: object, data_type: str) -> Column:
    """Convert nested lists and dictionaries to a single literal of ``data_type``."""
    return from_json(lit(json.dumps(value)), data_type)


def clean_text(name: str) -> Column:
    """Return a text column with invalid UTF-8 repaired and nulls replaced by empty strings."""
    return coalesce(make_valid_utf8(column(name)), lit(""))


def row_key(id_col: str, text_col: str) -> Column:
    """Build a 16-byte key that distinguishes documents even with null or duplicate ids. Duplicate rows share a key."""
    return unhex(md5(concat_ws(":", xxhash64(column(id_col)), column(text_col))))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of ``df`` not in ``names``, matching case-insensitively as Spark does."""
    excluded_names = {name.lower() for name in names}
    return [column(name) for name in df.columns if name.lower() not in excluded_names]


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of ``struct_expr`` as columns. A generator stops downstream filters from re-evaluating it."""
    field_names = df.select(struct_expr).schema[0].dataType.names
    return df.select(*columns_except(df, field_names), inline(array(struct_expr)))


def left_join_on_key(
    df: DataFrame, join_key: Column, results_df: DataFrame
) -> DataFrame:
    """Left join on ``join_key == results_df.key``, adding the other columns of ``results_df`` (null if unmatched)."""
    struct_col = unique_column_name(df, "result")
    value_cols = [name for name in results_df.columns if name != "key"]
    joined_df = df.join(
        results_df.select(struct("*").alias(struct_col)),
        join_key == col(struct_col)["key"],
        "left",
    )
    return joined_df.select(
        *columns_except(df, value_cols),
        *[col(struct_col)[c].alias(c) for c in value_cols]
    )


def compact_partitions(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce roughly ``row_count`` narrow rows before writing, since shuffle partitions are sized for full texts."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(math.ceil(row_count / NARROW_ROWS_PER_FILE), parallelism))


def bounded_sample(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows, selected and ordered by hash.

    The input is prefiltered because a limit alone would fetch ``max_rows`` rows from every partition.
    """
    row_hash = shiftrightunsigned(xxhash64(*map(column, df.columns), lit(seed)), 1)
    return (
        df.filter(row_hash / 2.0**63 <= 1.5 * max_rows / max(df.count(), 1))
        .distinct()
        .orderBy(row_hash)
        .limit(max_rows)
    )


def sample_labels(
    labels_df: DataFrame, id_col: str, label_col: str, max_rows: int, seed: int
) -> DataFrame:
    """Sample at most ``max_rows`` labelled ids by hash, returning ``key`` and boolean ``label`` with a broadcast hint.

    Null ids, labels other than 0 and 1, and ids with conflicting labels are dropped.
    """
    typed_df = labels_df.select(
        column(id_col).alias("key"), column(label_col).try_cast("double").alias("label")
    )
    means_df = (
        typed_df.filter("key IS NOT NULL AND label IN (0, 1)")
        .groupBy("key")
        .agg(avg("label").alias("label"))
    )
    valid_df = means_df.filter("label IN (0, 1)").selectExpr(
        "key", "label = 1 AS label"
    )
    return broadcast(
        materialize(bounded_sample(valid_df, max_rows, seed), "label-sample")
    )
