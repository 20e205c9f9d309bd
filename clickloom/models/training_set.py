"""Model rows, encoded once and cached across the cluster for iterative training."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from operator import call
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickloom.models.encoding import (
    ENCODED_ROW,
    MAX_MODEL_BYTES,
    Encoding,
    Slot,
    rebatch,
)
from clickloom.operators.array_sums import Finalizer, keep_sum, sum_over_partitions
from clickloom.operators.scaling import fit_standardization
from clickloom.operators.vocabulary import collect_categories
from clickloom.runtime import cached, run_concurrently, spread
from clickloom.schemas import MODEL_INPUTS, NUMERIC_INPUTS

BLOCK_ROWS = 32_768
# Repartitioning whole blocks only balances the shards if each shard receives many blocks.
MIN_EVEN_SHARD_BLOCKS = 8
MAX_EVEN_SHARD_BLOCKS = 64

Blocks = Iterator[np.ndarray]
BlockTransform = Callable[[np.ndarray], np.ndarray]


class Examples(NamedTuple):
    """Materialized model rows with a ``row_key``, along with their encoding and their row and click counts."""

    rows: DataFrame
    encoding: Encoding
    row_count: int
    click_count: int

    @classmethod
    def of(cls, keyed_rows: DataFrame, encoding: Encoding | None = None) -> "Examples":
        """Count rows and clicks, and fit an ``encoding`` if none is given.

        A fitted encoding has one slot per category, followed by the standardized numeric inputs. The numeric and
        categorical scans read different columns, so they run concurrently without duplicating work.
        """
        scans = [
            lambda: fit_standardization(keyed_rows, (*NUMERIC_INPUTS, "clicked")),
            lambda: [] if encoding else collect_categories(keyed_rows, MAX_MODEL_BYTES),
        ]
        scaling, categories = run_concurrently(keyed_rows.sparkSession, call, scans)
        numeric_slots = [
            Slot(name, "", *stats)
            for name, *stats in zip(NUMERIC_INPUTS, scaling.centers, scaling.spreads)
        ]
        encoding = encoding or Encoding(
            (*(Slot(*entry) for entry in categories), *numeric_slots)
        )
        return cls(
            keyed_rows,
            encoding,
            scaling.row_count,
            round(scaling.row_count * scaling.centers[-1]),
        )

    @property
    def has_both_labels(self) -> bool:
        """Whether the rows include both positive and negative labels."""
        return 0 < self.click_count < self.row_count


@dataclass(frozen=True)
class TrainingSet:
    """Blocks of encoded, labeled rows in ``shard_count`` partitions, stored as records of ``row_type``."""

    encoding: Encoding
    blocks: DataFrame
    shard_count: int
    row_type: np.dtype = ENCODED_ROW

    def totals(
        self,
        aggregate: Callable[[Blocks], Sequence[np.ndarray]],
        lengths: Sequence[int],
        finalize: Finalizer = keep_sum,
    ) -> list[np.ndarray]:
        """Reduce each shard to arrays of ``lengths`` with ``aggregate``, then sum and finalize them, in one pass."""
        row_type = self.row_type

        def aggregate_shard(batches: Iterator[pa.RecordBatch]) -> Sequence[np.ndarray]:
            return aggregate(
                np.frombuffer(block.as_buffer(), row_type)
                for batch in batches
                for block in batch["block"]
            )

        return sum_over_partitions(
            self.blocks, self.shard_count, aggregate_shard, lengths, finalize
        )

    def total(
        self, aggregate: Callable[[Blocks], np.ndarray], length: int
    ) -> np.ndarray:
        """Sum a single array across all shards in one pass."""
        return self.totals(lambda blocks: [aggregate(blocks)], [length])[0]


@contextmanager
def shuffled_training_set(
    examples: Examples, shard_count: int, condense: BlockTransform = np.asarray
) -> Iterator[TrainingSet]:
    """Shuffle rows into random shards whose contents and order depend only on the row keys and ``shard_count``."""
    inputs = examples.rows.selectExpr(*MODEL_INPUTS, "clicked", "row_key")
    shards = inputs.repartition(shard_count, "row_key").sortWithinPartitions("row_key")
    with cached(_encoded_blocks(shards, examples.encoding, condense)) as blocks:
        yield TrainingSet(
            examples.encoding,
            blocks,
            shard_count,
            condense(np.empty(0, ENCODED_ROW)).dtype,
        )


@contextmanager
def unshuffled_training_set(
    rows: DataFrame, encoding: Encoding, condense: BlockTransform = np.asarray
) -> Iterator[TrainingSet]:
    """Encode model rows without shuffling by key, for passes that do not depend on row order or partitioning.

    ``condense`` transforms the encoded rows before they are cached, so that no pass has to repeat that work.
    """
    inputs = spread(
        rows.selectExpr(
            *MODEL_INPUTS,
            "clicked",
            "row_key" if "row_key" in rows.columns else "0L row_key",
        )
    )
    with cached(_encoded_blocks(inputs, encoding, condense)) as blocks:
        yield TrainingSet(
            encoding,
            blocks,
            blocks.rdd.getNumPartitions(),
            condense(np.empty(0, ENCODED_ROW)).dtype,
        )


@contextmanager
def even_training_set(
    examples: Examples, condense: BlockTransform = np.asarray
) -> Iterator[TrainingSet]:
    """Like ``unshuffled_training_set``, but rebalance the blocks across cores when there are enough of them.

    Input files rarely divide evenly among the cores, so every pass would otherwise wait for a few straggler tasks.
    """
    cores = examples.rows.sparkSession.sparkContext.defaultParallelism
    blocks_per_core = examples.row_count / BLOCK_ROWS / cores
    if blocks_per_core < MIN_EVEN_SHARD_BLOCKS:
        with unshuffled_training_set(
            examples.rows, examples.encoding, condense
        ) as training:
            yield training
        return
    shard_count = cores * math.ceil(blocks_per_core / MAX_EVEN_SHARD_BLOCKS)
    # Build blocks directly from the materialized rows, so a retried task shuffles identical blocks.
    inputs = examples.rows.selectExpr(*MODEL_INPUTS, "clicked", "row_key")
    with cached(
        _encoded_blocks(inputs, examples.encoding, condense).repartition(shard_count)
    ) as blocks:
        yield TrainingSet(
            examples.encoding,
            blocks,
            shard_count,
            condense(np.empty(0, ENCODED_ROW)).dtype,
        )


def _encoded_blocks(
    rows: DataFrame, encoding: Encoding, condense: BlockTransform = np.asarray
) -> DataFrame:
    return rows.mapInArrow(
        partial(_pack_blocks, encoding, condense, BLOCK_ROWS), "block binary"
    )


def _pack_blocks(
    encoding: Encoding,
    condense: BlockTransform,
    block_rows: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Encode a partition and serialize it in blocks of ``block_rows``, regardless of the input batch size."""

    def encode_batch(batch: pa.RecordBatch) -> np.ndarray:
        rows = encoding.encode(batch)
        rows["label"] = batch["clicked"].to_numpy()
        rows["key"] = batch["row_key"].to_numpy().view(np.uint64)
        return rows

    for block in rebatch(map(encode_batch, batches), block_rows):
        yield pa.record_batch({"block": [condense(block).tobytes()]})
