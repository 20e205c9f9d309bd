"""Partial dependence: how a model's mean score responds to one request field (Friedman, 2001)."""

from collections.abc import Iterator, Sequence
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, expr, inline, lit

from clickloom.functions.sql import named_columns
from clickloom.models.encoding import rebatch
from clickloom.models.inference import ClickModel, with_scores
from clickloom.models.trees import LEAF, TreeModel
from clickloom.operators.features import FEATURE_SOURCES, add_row_features
from clickloom.operators.requests import REQUEST_FIELDS
from clickloom.runtime import create_small_df
from clickloom.schemas import MODEL_INPUTS, CATEGORICAL_INPUTS

GridPoint = tuple[str, str]

NUMERIC_GRID = {
    "hour_of_day": range(24),
    "day_of_week": range(7),
    "historical_ctr": (0, 0.02, 0.05, 0.1, 0.2, 0.6),
    "session_length_sec": (1, 30, 100, 300, 1000, 5000),
}
REQUESTS_PER_TRAVERSAL = 2**17
_CACHED_SPLITS = 2**11
_BASELINE = ("", "")
_FIELDS = (_BASELINE[0], *REQUEST_FIELDS)
# Field-by-input mask: true where the model input depends on the request field.
_FIELD_INPUT_MASK = np.array(
    [
        [FEATURE_SOURCES.get(name, name) == field for name in MODEL_INPUTS]
        for field in _FIELDS
    ]
)
_PARTIAL_SUMS_SCHEMA = "field_name string, field_value string, requests bigint, scored bigint, score double"
_RESULT_SCHEMA = "field_name string, field_value string, request_count bigint, mean_probability double, base_probability double"


def partial_dependence(requests: DataFrame, model: ClickModel) -> DataFrame:
    """Return the mean score of valid requests at each (field, value) grid point, with the unmodified baseline mean.

    Categorical fields use the model's categories as their grid. Derived features are recomputed from the overridden
    field. The whole grid is evaluated in one pass, and tasks emit only partial sums per grid point. Tree models compute
    all sums in one traversal; other models score a copy of each request per grid point.
    """
    grid = [
        slot[:2]
        for slot in model.encoding.slots
        if slot.input_name in CATEGORICAL_INPUTS and slot.category is not None
    ]
    grid += [
        (name, str(value)) for name, values in NUMERIC_GRID.items() for value in values
    ]
    score_grid = (
        _score_by_leaves if isinstance(model, TreeModel) else _score_brute_force
    )
    scored_df = score_grid(requests.select(*REQUEST_FIELDS), model, [_BASELINE, *grid])
    agg_exprs = named_columns(
        request_count="sum(requests)",
        mean_probability="try_divide(sum(score), sum(scored))",
    )
    means = sorted(
        scored_df.groupBy("field_name", "field_value").agg(*agg_exprs).collect()
    )
    records = (
        row.asDict() | {"base_probability": means[0].mean_probability}
        for row in means[1:]
    )
    return create_small_df(requests.sparkSession, records, _RESULT_SCHEMA)


def _expand_over_grid(requests: DataFrame, trials: Sequence[GridPoint]) -> DataFrame:
    """Explode each request into one row per grid point, overriding that field and recomputing derived features."""
    names, values = (lit(list(column)) for column in zip(*trials))
    exploded_df = requests.select(
        "*", inline(arrays_zip(names, values)).alias("field_name", "field_value")
    )
    overrides = {
        name: expr(f"IF(field_name = '{name}', CAST(field_value AS {dtype}), {name})")
        for name, dtype in requests.dtypes
    }
    return add_row_features(exploded_df.withColumns(overrides))


def _score_brute_force(
    requests: DataFrame, model: ClickModel, trials: Sequence[GridPoint]
) -> DataFrame:
    scored_df = with_scores(_expand_over_grid(requests, trials), model)
    return scored_df.select(
        "field_name",
        "field_value",
        *named_columns(requests="1", scored="int(score IS NOT NULL)"),
        "score",
    )


def _score_by_leaves(
    requests: DataFrame, model: TreeModel, trials: Sequence[GridPoint]
) -> DataFrame:
    null_row_df = requests.sparkSession.range(1, numPartitions=1).select(
        *(lit(None).cast(dtype).alias(name) for name, dtype in requests.dtypes)
    )
    sum_scores = partial(
        _sum_leaf_rates,
        model,
        _expand_over_grid(null_row_df, trials)
        .toArrow()
        .combine_chunks()
        .to_batches()[0],
    )
    return (
        add_row_features(requests)
        .select(*MODEL_INPUTS)
        .mapInArrow(sum_scores, _PARTIAL_SUMS_SCHEMA)
    )


def _sum_leaf_rates(
    model: TreeModel, trials: pa.RecordBatch, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the exact sum of scores at each grid point for each batch of requests.

    A modified request reaches a leaf if the grid value satisfies the path's splits on its field and the request
    satisfies all other splits. Requests are therefore counted once per leaf and field, regardless of grid size.
    """
    field_indices = np.array(
        [_FIELDS.index(name) for name in trials["field_name"].to_pylist()]
    )
    grid_rows = model.encoding.encode(trials)
    field_mask = field_indices == np.arange(len(_FIELDS))[:, None]
    for rows in rebatch(map(model.encoding.encode, batches), REQUESTS_PER_TRAVERSAL):
        # A request with a missing numeric input is scored only at grid points that supply that input.
        has_score = ~(
            ~_FIELD_INPUT_MASK[:, len(CATEGORICAL_INPUTS) :]
            @ np.isnan(rows["numbers"]).T
        )
        traversals = _leaf_bitmaps(
            model, rows, has_score, _FIELD_INPUT_MASK
        ), _leaf_bitmaps(model, grid_rows, field_mask, ~_FIELD_INPUT_MASK)
        sums = np.zeros(len(field_indices))
        for (rate, request_bitmap), (_, grid_bitmap) in zip(*traversals):
            reaches_leaf = np.unpackbits(
                np.bitwise_or.reduce(grid_bitmap).view(np.uint8),
                count=len(field_indices),
            )
            sums += (
                rate
                * np.bitwise_count(request_bitmap).sum(axis=1)[field_indices]
                * reaches_leaf
            )
        counts = {
            "requests": np.full(len(field_indices), len(rows)),
            "scored": has_score.sum(axis=1)[field_indices],
        }
        keys = {name: trials[name] for name in ("field_name", "field_value")}
        yield pa.record_batch(keys | counts | {"score": sums / len(model.roots)})


def _leaf_bitmaps(
    model: TreeModel, rows: np.ndarray, row_mask: np.ndarray, is_ignored: np.ndarray
) -> Iterator[tuple[float, np.ndarray]]:
    """Yield each leaf's click rate and a per-field bitmap of the rows in ``row_mask`` that can reach it.

    If a split's input is ignored for a field, all rows follow both branches for that field.
    """
    nodes = model.nodes
    slot_to_input = model.encoding.input_of_slots()
    numeric_cols = dict(zip(model.encoding.number_slots, rows["numbers"].T.copy()))
    slots = rows["slots"].T.copy()
    ignored_fields = [np.flatnonzero(field_mask) for field_mask in is_ignored.T]
    root_bitmap = _pack_bits(row_mask)

    @lru_cache(_CACHED_SPLITS)
    def evaluate_split(slot: int, threshold: float) -> np.ndarray:
        return _pack_bits(
            (
                numeric_cols[slot]
                if slot in numeric_cols
                else (slots == slot).any(axis=0)
            )
            > threshold
        )

    for root in model.roots.tolist():
        stack = [(0, root_bitmap)]
        while stack:
            node, bitmap = stack.pop()
            slot, threshold, low_child, high_child, rate = nodes.item(root + node)
            if slot == LEAF:
                yield rate, bitmap
                continue
            high_bitmap = bitmap & evaluate_split(slot, threshold)
            low_bitmap = bitmap ^ high_bitmap
            field_indices = ignored_fields[slot_to_input[slot]]
            low_bitmap[field_indices] = high_bitmap[field_indices] = bitmap[
                field_indices
            ]
            stack += (low_child, low_bitmap), (high_child, high_bitmap)


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis of a boolean array into 64-bit words."""
    packed = np.packbits(flags, axis=-1)
    padding = np.zeros((*flags.shape[:-1], -packed.shape[-1] % 8), np.uint8)
    return np.ascontiguousarray(np.concatenate([packed, padding], axis=-1)).view(
        np.uint64
    )
