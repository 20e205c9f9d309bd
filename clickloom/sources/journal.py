"""A durable commit log of a job's completed steps."""

import uuid
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession

from clickloom.sources import folders


class Journal:
    """A commit log of numbered JSON entries, one per completed step, that lets a job resume after an interruption.

    Entries are committed atomically. Only one writer is supported at a time. The directory is never listed: entries
    are numbered consecutively, so the latest is found by binary search, and each earlier step has a marker file.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = path

    def latest(self) -> dict[str, Any] | None:
        """Return the latest entry, or ``None`` if the journal is empty."""
        return self._entry(self._count() - 1)

    def has(self, step: int | str) -> bool:
        """Return whether ``step`` has been committed."""
        if folders.exists(self._spark, self._marker(step)):
            return True
        latest = self.latest()
        return latest is not None and str(latest["step"]) == str(step)

    def record(self, step: int | str, entry: dict[str, Any]) -> None:
        """Commit ``step`` by appending ``entry`` to the journal."""
        index = self._count()
        if previous := self._entry(index - 1):
            folders.write_json_document(
                self._spark, self._marker(previous["step"]), {"entry": index - 1}
            )
        staging_path = f"{self._folder}/{uuid.uuid4().hex}.draft"
        folders.write_json_document(self._spark, staging_path, {"step": step, **entry})
        folders.publish(self._spark, staging_path, self._path(index))

    def _count(self) -> int:
        def is_missing(index: int) -> bool:
            return not folders.exists(self._spark, self._path(index))

        upper_bound = 0
        while not is_missing(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(
            range(upper_bound), True, lo=(upper_bound + 1) // 2, key=is_missing
        )

    def _entry(self, index: int) -> dict[str, Any] | None:
        return (
            folders.read_json_document(self._spark, self._path(index))
            if index >= 0
            else None
        )

    def _path(self, index: int) -> str:
        return f"{self._folder}/{index:012d}.json"

    def _marker(self, step: int | str) -> str:
        return f"{self._folder}/{uuid.uuid5(uuid.NAMESPACE_OID, str(step)).hex}.done"
