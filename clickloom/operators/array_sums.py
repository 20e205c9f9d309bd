"""Element-wise sums of NumPy arrays across partitions: the reduce step of every training pass."""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickloom.functions.sql import with_expressions

FAN_IN = 256
MAX_COLLECTED_NUMBERS = 2**19

PartitionAggregator = Callable[[Iterator[pa.RecordBatch]], Sequence[np.ndarray]]
Finalizer = Callable[[int, np.ndarray], np.ndarray]


def keep_sum(_index: int, total: np.ndarray) -> np.ndarray:
    """Return the sum unchanged. This is the default ``Finalizer``."""
    return total


def sum_over_partitions(
    rows: DataFrame,
    partitions: int,
    aggregate: PartitionAggregator,
    lengths: Sequence[int],
    finalize: Finalizer = keep_sum,
) -> list[np.ndarray]:
    """Sum per-partition arrays and return ``finalize(index, sum)`` for each array index.

    ``aggregate`` reduces each partition to flat arrays of ``lengths``. Small results are collected and summed on the
    driver. Otherwise a tree aggregation shuffles the arrays by index, merging ``FAN_IN`` partitions at a time, and
    the task that computes a final sum also finalizes it. This bounds the load on each process as the table grows.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {
                "index": range(len(lengths)),
                "numbers": [_serialize_array(array) for array in aggregate(batches)],
            }
        )

    partial_sums = rows.mapInArrow(aggregate_partition, "index bigint, numbers binary")
    if partitions * sum(lengths) <= MAX_COLLECTED_NUMBERS:
        sums = [np.zeros(length, np.int64) for length in lengths]
        for index, numbers in _collect_arrays(partial_sums):
            sums[index] = sums[index] + numbers
        return [finalize(index, total) for index, total in enumerate(sums)]

    partial_sums = with_expressions(partial_sums, lane="spark_partition_id()")
    while partitions > FAN_IN:
        partitions = math.ceil(partitions / FAN_IN)
        partial_sums = _sum_by_bucket(partial_sums, partitions, keep_sum)
    results = dict(_collect_arrays(_sum_by_bucket(partial_sums, 1, finalize)))
    return [results[index] for index in range(len(lengths))]


def _sum_by_bucket(
    partial_sums: DataFrame, lanes: int, finalize: Finalizer
) -> DataFrame:
    def sum_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total = sum(map(_deserialize_array, batch["numbers"]), total)
            index = batch["index"][:1]
            bucket = batch["lane"][:1]
        yield pa.record_batch(
            {
                "index": index,
                "numbers": [_serialize_array(finalize(index[0].as_py(), total))],
                "lane": bucket,
            }
        )

    groups = with_expressions(partial_sums, lane=f"lane % {lanes}").groupBy(
        "index", "lane"
    )
    return groups.applyInArrow(sum_group, "index bigint, numbers binary, lane int")


def _collect_arrays(arrays: DataFrame) -> Iterator[tuple[int, np.ndarray]]:
    table = arrays.toArrow()
    return zip(table["index"].to_pylist(), map(_deserialize_array, table["numbers"]))


def _serialize_array(numbers: np.ndarray) -> bytes:
    """Serialize an array as raw bytes followed by its dtype code, downcasting integers to the smallest safe type."""
    if numbers.dtype.kind == "i":
        numbers = numbers.astype(np.min_scalar_type(-1 - np.abs(numbers).max()))
    return numbers.tobytes() + numbers.dtype.char.encode()


def _deserialize_array(packed: pa.BinaryScalar) -> np.ndarray:
    payload = packed.as_py()
    numbers = np.frombuffer(payload[:-1], chr(payload[-1]))
    return numbers.astype(np.int64 if numbers.dtype.kind == "i" else np.float64)
