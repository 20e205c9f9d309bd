"""Spark session utilities: shared scratch storage, caching, materialization and bounded collects."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickloom.sources import folders
from clickloom.sources.tables import write_parquet

Item = TypeVar("Item")
Result = TypeVar("Result")
Materializer = Callable[[DataFrame], DataFrame]

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8
# For a session dedicated to these jobs. Training and streaming repeat their query plans, and with these settings the
# code generated for a plan is compiled once rather than for every cached table and micro-batch.
APPLICATION_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}
_SETTINGS_LOCK = threading.RLock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickloom-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` as a Parquet table in the shared directory, so the result survives executor loss.

    The table is private to this application and is deleted when the application exits.
    """
    spark = rows.sparkSession
    return write_parquet(
        rows, folders.create_temporary(spark, get_shared_folder(spark), purpose)
    )


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a scoped ``materialize`` function whose tables are deleted when the context exits."""
    with folders.temporary(spark, get_shared_folder(spark), purpose) as scratch_dir:
        yield lambda rows: write_parquet(rows, f"{scratch_dir}/{uuid.uuid4().hex}")


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Keep the block short: its lock blocks overrides in other threads."""
    with _SETTINGS_LOCK:
        previous = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lineage is preserved, so lost partitions are recomputed."""
    # Without this, a small aggregate would be cached in as many partitions as the largest shuffle needs.
    with session_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small file scan across all cores before expensive per-row work. Large scans are unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= num_cores else df.repartition(num_cores)


def get_parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a shuffle stage in this session."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def collect_bounded(rows: DataFrame, limit: int, description: str) -> pa.Table:
    """Collect a small DataFrame, such as model parameters, as an Arrow table. Raise if it exceeds ``limit`` rows."""
    table = rows.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise ValueError(
            f"Expected at most {limit:,} {description}, but there are more."
        )
    return table


def create_small_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few local records. Keys not in ``schema`` are ignored."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct)), struct
    ).coalesce(1)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent job per item in a thread pool, overlapping their stages to reduce executor idle time."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
