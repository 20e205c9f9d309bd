"""Tests for the compact row encoding, used because training rereads cached rows several times per epoch."""

import numpy as np
import pytest
from clickloom.models.encoding import ENCODED_ROW, Encoding, Slot
from clickloom.schemas import NUMERIC_INPUTS, CATEGORICAL_INPUTS


@pytest.mark.parametrize("width", [12, 128, 129])
def test_compact_rows_reproduce_standardized_vectors_exactly(width):
    rng = np.random.default_rng(width)
    rows = np.zeros(20, ENCODED_ROW)
    numeric_slots = [Slot(name, rng.normal(), 0.7) for name in NUMERIC_INPUTS]
    categorical_slots = [
        Slot(CATEGORICAL_INPUTS[0], str(i), i % 3 / 7, 0.3)
        for i in range(width - len(numeric_slots))
    ]
    encoding = Encoding((*numeric_slots, *categorical_slots))
    rows["numbers"] = rng.normal(size=rows["numbers"].shape)
    rows["slots"] = rng.integers(len(numeric_slots), width, rows["slots"].shape)
    rows["slots"][0, :2] = -1, width - 1
    compact_rows = encoding.narrowed(rows)
    expected = encoding.standardized(rows, encoding.slots_in_use(rows)).astype(
        np.float32
    )
    np.testing.assert_array_equal(
        encoding.narrow_vectors(compact_rows, encoding.slots_in_use(compact_rows)),
        expected,
        strict=True,
    )
