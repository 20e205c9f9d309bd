"""Feature encoding: convert the twelve input columns into a click model's feature vector."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickloom.schemas import MODEL_INPUTS, NUMERIC_INPUTS, CATEGORICAL_INPUTS

# Models are serialized to every task, so the encoding and the parameters are each limited to this size.
MAX_MODEL_BYTES = 256 * 2**20

# Compact row format: the one-hot slot index of each categorical input (-1 for none) and the numeric inputs.
# The label and row key are populated only for training rows.
ENCODED_ROW = np.dtype(
    [
        ("numbers", np.float64, len(NUMERIC_INPUTS)),
        ("key", np.uint64),
        ("slots", np.int32, len(CATEGORICAL_INPUTS)),
        ("label", np.uint8),
    ],
    align=True,
)


class Slot(NamedTuple):
    """One element of the feature vector: a one-hot category indicator or a numeric input."""

    input_name: str
    category: str | None = ""
    center: float = 0.0
    spread: float = 1.0


@dataclass(frozen=True)
class Encoding:
    """The ordered slots of a feature vector. An out-of-vocabulary category is encoded as all zeros for its input."""

    slots: tuple[Slot, ...]

    @property
    def width(self) -> int:
        """The length of the feature vector."""
        return len(self.slots)

    @cached_property
    def number_slots(self) -> list[int]:
        """The slot index of each numeric input."""
        return [self.slots_of(name)[0] for name in NUMERIC_INPUTS]

    @cached_property
    def centers_and_spreads(self) -> np.ndarray:
        """The per-slot centers and scales used for standardization: ``(value - center) / scale``."""
        return np.array(
            [[slot.center for slot in self.slots], [slot.spread for slot in self.slots]]
        )

    @cached_property
    def _categories(self) -> list[tuple[pa.Array, np.ndarray]]:
        """The vocabulary and slot indices of each categorical input, with a trailing -1 for unknown categories."""
        return [
            (
                pa.array(
                    [self.slots[index].category for index in indices], pa.string()
                ),
                np.append(indices, -1),
            )
            for indices in map(self.slots_of, CATEGORICAL_INPUTS)
        ]

    def slots_of(self, input_name: str) -> list[int]:
        """Return the slot indices for ``input_name``."""
        return [
            index
            for index, slot in enumerate(self.slots)
            if slot.input_name == input_name
        ]

    def input_of_slots(self) -> np.ndarray:
        """Return the index in ``MODEL_INPUTS`` of each slot's input."""
        return np.array([MODEL_INPUTS.index(slot.input_name) for slot in self.slots])

    def encode(self, batch: pa.RecordBatch) -> np.ndarray:
        """Encode a batch with the twelve input columns as ``ENCODED_ROW`` records. Numeric nulls become NaN."""
        rows = np.zeros(batch.num_rows, ENCODED_ROW)
        for column, (name, (categories, slots)) in enumerate(
            zip(CATEGORICAL_INPUTS, self._categories)
        ):
            category_indices = pc.index_in(
                batch[name], categories, skip_nulls=False
            ).fill_null(len(categories))
            rows["slots"][:, column] = slots[category_indices.to_numpy()]
        for column, name in enumerate(NUMERIC_INPUTS):
            rows["numbers"][:, column] = batch[name].to_numpy(zero_copy_only=False)
        return rows

    def slots_in_use(self, rows: np.ndarray) -> np.ndarray:
        """Return the slots that can be nonzero in standardized ``rows``, a small set regardless of vocabulary size."""
        in_use = np.append(self.centers_and_spreads[0] != 0, False)
        in_use[rows["slots"]] = in_use[self.number_slots] = True
        return np.flatnonzero(in_use[:-1])

    def vectors(
        self, rows: np.ndarray, slots: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Build unscaled feature vectors, optionally restricted to ``slots``, which must include all numeric slots."""
        columns = np.full(self.width + 1, -1)
        width = len(columns[:-1][slots])
        columns[:-1][slots] = np.arange(width)
        vectors = np.zeros((len(rows), width))
        one_hot_cols = columns[rows["slots"]]
        vectors.ravel()[
            (one_hot_cols + np.arange(len(rows))[:, None] * width)[one_hot_cols >= 0]
        ] = 1
        vectors[:, columns[self.number_slots]] = rows["numbers"]
        return vectors

    def standardized(
        self, rows: np.ndarray, slots: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return ``vectors`` with every slot centered and scaled."""
        centers, scales = self.centers_and_spreads[:, slots]
        return (self.vectors(rows, slots) - centers) / scales

    def narrowed(self, rows: np.ndarray) -> np.ndarray:
        """Downcast encoded rows to about half their size, using standardized float32 values and small slot indices."""
        numeric_field = ("numbers", np.float32, len(NUMERIC_INPUTS))
        slots_field = (
            "slots",
            np.min_scalar_type(-self.width),
            len(CATEGORICAL_INPUTS),
        )
        records = np.empty(
            len(rows),
            [("key", np.uint64), numeric_field, slots_field, ("label", np.uint8)],
        )
        centers, scales = self.centers_and_spreads[:, self.number_slots]
        records["numbers"] = (rows["numbers"] - centers) / scales
        records["key"], records["slots"], records["label"] = (
            rows["key"],
            rows["slots"],
            rows["label"],
        )
        return records

    def narrow_vectors(self, records: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Build float32 ``standardized`` vectors from ``narrowed`` rows and their ``slots_in_use``."""
        centers, scales = self.centers_and_spreads[:, slots]
        off_values, on_values = (
            ((value - centers) / scales).astype(np.float32) for value in (0, 1)
        )
        columns = np.full(self.width + 1, -1)
        columns[slots] = np.arange(len(slots))
        vectors = np.tile(off_values, (len(records), 1))
        one_hot_cols = columns.take(records["slots"].T)
        mask = one_hot_cols >= 0
        vectors.ravel()[
            (one_hot_cols + np.arange(0, vectors.size, len(slots)))[mask]
        ] = on_values[one_hot_cols[mask]]
        vectors[:, columns[self.number_slots]] = records["numbers"]
        return vectors


def iter_blocks(rows: np.ndarray, batch_size: int) -> Iterator[np.ndarray]:
    """Yield consecutive slices of at most ``batch_size`` rows."""
    return (
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    )


def rebatch(batches: Iterable[np.ndarray], batch_size: int) -> Iterator[np.ndarray]:
    """Regroup rows into batches of ``batch_size``. The last batch may be smaller."""
    pending, count = [], 0
    for batch in batches:
        pending.append(batch)
        count += len(batch)
        if count >= batch_size:
            rows = np.concatenate(pending, dtype=batch.dtype)
            cutoff = count - count % batch_size
            pending = [rows[cutoff:].copy()]
            count = count - cutoff
            yield from iter_blocks(rows[:cutoff], batch_size)
    if count:
        yield np.concatenate(pending, dtype=pending[0].dtype)
