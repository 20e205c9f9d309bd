"""Stratified holdouts and folds with exact sizes that do not depend on row order or partitioning.

Each row gets a pseudo-random key, and each split is a contiguous key range within a label. Split boundaries are
found from histograms of key prefixes, which avoids sorting the rows.
"""

import math
from collections.abc import Callable, Mapping
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from clickloom.functions.sql import named_columns, with_expressions
from clickloom.runtime import Materializer, materialize, get_parallelism
from clickloom.schemas import SEED

DUPLICATES_PER_CHUNK = 65_536
# Number of low-order key bits dropped in each successive histogram pass.
PREFIX_SHIFTS = (54, 36, 18, 0)

SplitSizeFn = Callable[[Mapping[int, int]], Mapping[int, list[int]]]


def with_row_keys(
    df: DataFrame, seed: int = SEED, copies_per_run: int = DUPLICATES_PER_CHUNK
) -> DataFrame:
    """Add ``row_key``, a 64-bit hash of the seed, the row's values and its index among duplicate rows.

    To avoid skew, duplicates are counted and then indexed in chunks of ``copies_per_run`` distributed across tasks.
    """
    columns = [f"`{column}`" for column in df.columns]
    duplicate_counts = df.groupBy(*columns).agg(*named_columns(_copies="count(*)"))
    extra_chunks = duplicate_counts.filter(f"_copies > {copies_per_run}").selectExpr(
        "*",
        f"explode(sequence({copies_per_run}L, _copies - 1, {copies_per_run}L)) AS _first",
    )
    chunks = duplicate_counts.selectExpr("*", "0L AS _first").union(
        extra_chunks.repartition(get_parallelism(df.sparkSession))
    )
    indexed_df = chunks.selectExpr(
        "*",
        f"explode(sequence(_first, least(_first + {copies_per_run}, _copies) - 1)) AS _copy",
    )
    hash_inputs = ", ".join(f"{column} IS NULL, {column}" for column in columns)
    return indexed_df.selectExpr(
        *columns, f"xxhash64({seed}, {hash_inputs}, _copy) AS row_key"
    )


def stratified_split(
    df: DataFrame,
    test_share: float = 0.2,
    seed: int = SEED,
    label_column: str = "clicked",
    store: Materializer | None = None,
) -> DataFrame:
    """Add ``row_key`` and ``is_test``, which is true for exactly ``test_share`` of the rows, rounded up.

    ``label_column`` must be a non-null integer column. The holdout is allocated proportionally across its values
    using the largest remainder method. The keyed rows are materialized with ``store`` if given, and otherwise
    persist until the application ends.
    """
    if not 0 < test_share < 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}.")
    split_df = _assign_stratified_splits(
        df, label_column, seed, lambda counts: holdout_sizes(counts, test_share), store
    )
    return split_df.selectExpr("* EXCEPT (_part)", "_part = 0 AS is_test")


def stratified_folds(
    df: DataFrame, num_folds: int = 3, seed: int = SEED, label_column: str = "clicked"
) -> DataFrame:
    """Add ``row_key`` and ``fold``. Each label is split evenly, with any remainder assigned to the first folds."""

    def compute_fold_sizes(counts: Mapping[int, int]) -> dict[int, list[int]]:
        return {
            label: [len(range(fold, count, num_folds)) for fold in range(num_folds)]
            for label, count in counts.items()
        }

    return _assign_stratified_splits(
        df, label_column, seed, compute_fold_sizes
    ).withColumnRenamed("_part", "fold")


def holdout_sizes(counts: Mapping[int, int], test_share: float) -> dict[int, list[int]]:
    """Return the holdout and training sizes for each label. Ties between remainders go to the lower label."""
    total = sum(counts.values())
    holdout_size = math.ceil(total * Fraction(str(test_share)))
    quotas = {label: holdout_size * count // total for label, count in counts.items()}
    labels_by_remainder = sorted(
        counts, key=lambda label: (-(holdout_size * counts[label] % total), label)
    )
    for label in labels_by_remainder[: holdout_size - sum(quotas.values())]:
        quotas[label] += 1
    return {label: [quota, counts[label] - quota] for label, quota in quotas.items()}


class _PrefixCounts(NamedTuple):
    """Histogram of row keys by label and key prefix, sorted by ascending prefix."""

    shift: int
    labels: np.ndarray
    prefixes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, keyed_df: DataFrame, label_column: str, shift: int) -> "_PrefixCounts":
        prefixes = keyed_df.selectExpr(
            label_column, f"shiftright(row_key, {shift}) AS prefix"
        )
        table = (
            prefixes.groupBy(label_column, "prefix").count().toArrow().sort_by("prefix")
        )
        return cls(shift, *(column.to_numpy() for column in table.columns))


class _Boundary(NamedTuple):
    """A split boundary after the first ``wanted`` of a label's ``present`` keys in the range ``[low, high]``."""

    label: int
    wanted: int
    present: int
    low: int = -(2**63)
    high: int = 2**63 - 1

    @property
    def is_settled(self) -> bool:
        return self.wanted in (0, self.present)

    def narrow(self, histogram: _PrefixCounts) -> "_Boundary":
        if self.is_settled:
            return self
        shift = histogram.shift
        mask = (histogram.prefixes >= self.low >> shift) & (
            histogram.prefixes <= self.high >> shift
        )
        mask &= histogram.labels == self.label
        counts = histogram.counts[mask]
        bucket = int(np.searchsorted(counts.cumsum(), self.wanted))
        low = int(histogram.prefixes[mask][bucket]) << shift
        return _Boundary(
            self.label,
            self.wanted - int(counts[:bucket].sum()),
            int(counts[bucket]),
            low,
            low + 2**shift - 1,
        )


def _assign_stratified_splits(
    df: DataFrame,
    label_column: str,
    seed: int,
    split_size_fn: SplitSizeFn,
    store: Materializer | None = None,
) -> DataFrame:
    """Add ``row_key`` and the split index ``_part``, using the per-label split sizes from ``split_size_fn``."""
    keyed_df = with_row_keys(df, seed)
    keyed_df = store(keyed_df) if store else materialize(keyed_df, "keyed-rows")
    histogram = _PrefixCounts.of(keyed_df, label_column, PREFIX_SHIFTS[0])
    counts = {
        int(label): int(histogram.counts[histogram.labels == label].sum())
        for label in np.unique(histogram.labels)
    }
    boundaries = [
        _Boundary(label, target_rank, counts[label]).narrow(histogram)
        for label, sizes in split_size_fn(counts).items()
        for target_rank in accumulate(sizes[:-1])
    ]
    for shift in PREFIX_SHIFTS[1:]:
        unresolved_ranges = [
            f"row_key BETWEEN {bound.low}L AND {bound.high}L"
            for bound in boundaries
            if not bound.is_settled
        ]
        if not unresolved_ranges:
            break
        histogram = _PrefixCounts.of(
            keyed_df.filter(" OR ".join(unresolved_ranges)), label_column, shift
        )
        boundaries = [bound.narrow(histogram) for bound in boundaries]
    past_boundary_exprs = [
        f"int({label_column} = {bound.label} AND ({bound.wanted} = 0 OR row_key > {bound.high}L))"
        for bound in boundaries
    ]
    return with_expressions(keyed_df, _part=" + ".join(past_boundary_exprs) or "0")
