"""Arrays and priority queues that spill to disk when they exceed a task's memory budget.

Like Spark's own spill files, these are private to one task and stored in the executor's local directory. They are
anonymous temporary files, so they are cleaned up with the task and rebuilt if it is retried.
"""

import os
import tempfile
from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
from numpy.typing import DTypeLike


@dataclass(frozen=True)
class MemoryBudget:
    """The in-memory byte limit per array or queue, and the number of items processed per chunk."""

    resident_bytes: int = 48 * 2**20
    chunk: int = 2**17

    def array(self, length: int, dtype: DTypeLike) -> np.ndarray:
        """Allocate a zero-filled array, backed by a memory-mapped file if it exceeds the budget."""
        if length * np.dtype(dtype).itemsize <= self.resident_bytes:
            return np.zeros(length, dtype)
        with _spill_file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length))

    def slices(self, length: int, start: int = 0) -> Iterator[slice]:
        """Yield chunk-sized slices covering ``[start, length)``."""
        return (
            slice(offset, min(offset + self.chunk, length))
            for offset in range(start, length, self.chunk)
        )


class SpillingQueue:
    """A bulk priority queue over small integer priorities, FIFO within each priority."""

    def __init__(self, budget: MemoryBudget, dtype: DTypeLike = np.int64) -> None:
        self._budget = budget
        self._dtype = np.dtype(dtype)
        self._runs: dict[int, deque[np.ndarray | range]] = defaultdict(deque)
        self._file: BinaryIO | None = None
        self._resident_bytes = 0

    def push(self, priorities: np.ndarray, items: np.ndarray) -> None:
        """Enqueue items that are already grouped by priority."""
        starts = np.flatnonzero(priorities[1:] != priorities[:-1]) + 1
        for start, end in zip(
            [0, *starts], [*starts, len(items)] if len(items) else []
        ):
            self.append(items[start:end], int(priorities[start]))

    def append(self, items: np.ndarray, priority: int = 0) -> None:
        """Enqueue items of one priority. Runs that do not fit in memory are spilled and tracked as file ranges."""
        for chunk_slice in self._budget.slices(len(items)):
            run = items[chunk_slice].astype(self._dtype)
            if self._resident_bytes + run.nbytes <= self._budget.resident_bytes:
                self._resident_bytes += run.nbytes
            else:
                self._file = self._file or _spill_file()
                start = self._file.seek(0, os.SEEK_END) // self._dtype.itemsize
                self._file.write(run.tobytes())
                run = range(start, start + len(run))
            self._runs[priority].append(run)

    def drain(self, priority: int) -> Iterator[np.ndarray]:
        """Dequeue the items of one priority in roughly chunk-sized batches, including any pushed during iteration."""
        runs = self._runs[priority]
        while runs:
            loaded_runs, num_items = [], 0
            while runs and num_items < self._budget.chunk:
                loaded_runs.append(self._load(runs.popleft()))
                num_items += len(loaded_runs[-1])
            yield np.concatenate(loaded_runs)

    def pop_all(self, priority: int = 0) -> np.ndarray:
        """Dequeue all items of one priority into a single array, memory-mapped if it exceeds the budget."""
        items = self._budget.array(sum(map(len, self._runs[priority])), self._dtype)
        offset = 0
        for chunk in self.drain(priority):
            items[offset : offset + len(chunk)] = chunk
            offset += len(chunk)
        return items

    def _load(self, run: np.ndarray | range) -> np.ndarray:
        if isinstance(run, range):
            self._file.seek(run.start * self._dtype.itemsize)
            return np.frombuffer(
                self._file.read(len(run) * self._dtype.itemsize), self._dtype
            )
        self._resident_bytes -= run.nbytes
        return run

    def __del__(self) -> None:
        if self._file:
            self._file.close()


def _spill_file() -> BinaryIO:
    return tempfile.TemporaryFile(
        dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
    )
