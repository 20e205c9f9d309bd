"""I/O helpers for Parquet tables and JSON reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickloom.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in a data or model folder."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    df.write.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_json(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the JSON Lines report at ``path`` and return a DataFrame that reads it back."""
    df.write.json(path, mode="overwrite", ignoreNullFields=False)
    return df.sparkSession.read.schema(df.schema).json(path)
