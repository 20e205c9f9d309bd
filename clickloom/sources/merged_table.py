"""A keyed Parquet table with batch upserts whose cost scales with batch size rather than table size."""

from collections.abc import Callable, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickloom.functions.sql import with_expressions
from clickloom.sources import folders
from clickloom.sources.journal import Journal
from clickloom.sources.tables import write_parquet

# Newer batch groups are compacted with an older one once their total size reaches this multiple of its size.
COMPACTION_RATIO = 3

Transform = Callable[[DataFrame], DataFrame]


class BatchGroup(NamedTuple):
    """The ID and size in bytes of a directory that stores one or more consecutive batches."""

    folder: int
    size: int


class MergedTable:
    """A merge-on-read table that commits each batch separately and exactly once. Reads return one row per key.

    ``combine`` reduces rows to one per key and must be associative and commutative. By default, rows are
    deduplicated by key, keeping the row from the latest batch.

    Batch groups are compacted as they grow, so rewrites per row and groups scanned per read are both logarithmic.
    A merge writes only to unused directories and then commits the new groups to the journal, so a failure at any
    point leaves the previous version intact. A reader's snapshot stays valid until the second subsequent merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        combine: Transform | None = None,
    ):
        self._spark = spark
        self._path = path
        self._key = key
        self._combine = combine
        self._journal = Journal(spark, f"{path}/_batches")

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the latest committed snapshot, optionally filtered to the keys in ``matching``."""
        state = self._journal.latest()
        if state is None:
            raise FileNotFoundError(f"No batch has been merged into {self._path} yet.")
        df = self._scan(
            [BatchGroup(*group) for group in state["runs"]],
            StructType.fromJson(state["schema"]),
        )
        if matching is not None:
            df = df.join(matching, matching.columns, "left_semi").select(*df.columns)
        return self._resolve(df)

    def merge(self, changes: DataFrame, batch_id: int | str) -> DataFrame:
        """Upsert ``changes`` (one row per key) unless this batch is already committed. Return the changes as written.

        A replayed batch is written but not committed, because a stateful stream only advances when its output is read.
        """
        state = self._journal.latest() or {"runs": [], "batches": 0}
        groups = [BatchGroup(*group) for group in state["runs"]]
        used_ids = {group.folder for group in groups}
        free_ids = (group_id for group_id in count() if group_id not in used_ids)

        def write_group(df: DataFrame) -> tuple[BatchGroup, DataFrame]:
            path = f"{self._path}/run-{(group_id := next(free_ids))}"
            written_df = write_parquet(
                with_expressions(df, _batch=f"{state['batches']}L"), path
            )
            return BatchGroup(group_id, folders.size(self._spark, path)), written_df

        new_group, written_df = write_group(changes)
        if not self._journal.has(batch_id):
            groups.append(new_group)
            for index, group in enumerate(groups[:-1]):
                if (
                    sum(newer.size for newer in groups[index + 1 :])
                    >= COMPACTION_RATIO * group.size
                ):
                    groups[index:] = [
                        write_group(
                            self._resolve(self._scan(groups[index:], written_df.schema))
                        )[0]
                    ]
                    break
            entry = {
                "runs": groups,
                "batches": state["batches"] + 1,
                "schema": written_df.schema.jsonValue(),
            }
            self._journal.record(batch_id, entry)
        return written_df.drop("_batch")

    def _scan(self, groups: Sequence[BatchGroup], schema: StructType) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            *(f"{self._path}/run-{group.folder}" for group in groups)
        )

    def _resolve(self, df: DataFrame) -> DataFrame:
        if self._combine:
            return self._combine(df.drop("_batch"))
        recency_rank = f"row_number() OVER (PARTITION BY {', '.join(self._key)} ORDER BY _batch DESC)"
        return (
            with_expressions(df, _batch=recency_rank)
            .filter("_batch = 1")
            .drop("_batch")
        )
