"""Join-based one-hot encoding: fit a vocabulary table of any size and use it to build sparse feature vectors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, expr

from clickloom.functions.sql import array, named_columns, stack
from clickloom.operators.lookups import join_lookup
from clickloom.operators.ordering import with_row_numbers
from clickloom.runtime import create_small_df
from clickloom.schemas import NUMERIC_INPUTS, CATEGORICAL_INPUTS

VOCABULARY_SCHEMA = "slot bigint, input_name string, category string, row_count bigint"
MAX_LOCAL_CATEGORIES = 20_000
BYTES_PER_SLOT = 48


def unpivot_categories(df: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot the categorical inputs into ``(input_name, category)`` rows, retaining ``id_columns``."""
    return df.selectExpr(
        *id_columns,
        stack({name: name for name in CATEGORICAL_INPUTS}, "input_name", "category"),
    )


def count_categories(df: DataFrame) -> DataFrame:
    """Return the ``row_count`` for each value of each categorical input. Null counts as a separate category."""
    return (
        unpivot_categories(df)
        .groupBy("input_name", "category")
        .agg(*named_columns(row_count="count(*)"))
    )


def slot_order() -> list[Column]:
    """Return the sort keys for slot assignment: input position, then category by code point with nulls last."""
    return [
        expr(f"array_position({array(map(repr, CATEGORICAL_INPUTS))}, input_name)"),
        asc_nulls_last("category"),
    ]


def fit_vocabulary(
    df: DataFrame, max_local_categories: int = MAX_LOCAL_CATEGORIES
) -> DataFrame:
    """Assign a feature vector index (``slot``) to every category in ``df``, regardless of frequency.

    Up to ``max_local_categories`` categories are indexed on the driver; larger vocabularies use a distributed sort.
    """
    counts = count_categories(df)
    local_counts = (
        counts.orderBy(*slot_order()).limit(max_local_categories + 1).toArrow()
    )
    if local_counts.num_rows > max_local_categories:
        return with_row_numbers(counts, slot_order(), "slot").select(
            "slot", *counts.columns
        )
    entries = (
        {"slot": slot, **entry} for slot, entry in enumerate(local_counts.to_pylist())
    )
    return create_small_df(df.sparkSession, entries, VOCABULARY_SCHEMA)


def collect_categories(df: DataFrame, max_bytes: int) -> list[tuple[str, str | None]]:
    """Collect all ``(input_name, category)`` pairs in slot order, checking the size of a large vocabulary first."""
    sorted_df = unpivot_categories(df).distinct().orderBy(*slot_order())
    entries = sorted_df.limit(MAX_LOCAL_CATEGORIES + 1).toArrow()
    if entries.num_rows > MAX_LOCAL_CATEGORIES:
        (size_bytes,) = sorted_df.selectExpr(
            f"sum(coalesce(octet_length(category), 0) + {BYTES_PER_SLOT})"
        ).first()
        if size_bytes > max_bytes:
            raise ValueError(
                f"The categories take {size_bytes:,} bytes, but a model has room for {max_bytes:,}."
            )
        entries = sorted_df.toArrow()
    return list(zip(*entries.to_pydict().values()))


def encode_sparse(df: DataFrame, vocabulary: DataFrame, key: str) -> DataFrame:
    """Return the non-zero entries of each row's feature vector as ``(key, slot, value)`` rows.

    Numeric inputs are unscaled and occupy the slots after the vocabulary. Unseen categories produce no entry.
    """
    first_numeric_slot = vocabulary.count()
    numeric_slots = (
        {"slot": slot, "input_name": name}
        for slot, name in enumerate(NUMERIC_INPUTS, start=first_numeric_slot)
    )
    slots = vocabulary.unionByName(
        create_small_df(df.sparkSession, numeric_slots, VOCABULARY_SCHEMA)
    )
    value_exprs = {name: f"{name}, 1D" for name in CATEGORICAL_INPUTS} | {
        name: f"NULL, double({name})" for name in NUMERIC_INPUTS
    }
    entries = df.selectExpr(
        key, stack(value_exprs, "input_name", "category", "value")
    ).filter("value != 0")
    # The join key is null-safe: concat_ws omits the separator for a null category, so it only matches another null.
    join_key_expr = "concat_ws('=', input_name, category) AS slot_name"
    lookup = slots.selectExpr(join_key_expr, "slot")
    return join_lookup(
        entries.selectExpr(key, join_key_expr, "value"), lookup, ["slot_name"]
    ).select(key, "slot", "value")
