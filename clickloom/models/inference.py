"""Click model inference on batch and streaming DataFrames with the twelve input columns. Scoring needs no shuffle."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    create_map,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from clickloom.functions.scores import predicts_click, served_probability
from clickloom.functions.sql import array, clip, double, named_columns, with_expressions
from clickloom.models.encoding import Encoding
from clickloom.models.network import NetworkModel
from clickloom.models.training_set import TrainingSet
from clickloom.models.trees import TreeModel
from clickloom.schemas import MODEL_INPUTS, CATEGORICAL_INPUTS

ArrayModel = TreeModel | NetworkModel


@dataclass(frozen=True)
class EstimatorModel:
    """A fitted MLlib classifier or regressor over the standardized feature vectors of ``encoding``."""

    name: str
    encoding: Encoding
    pipeline: PipelineModel


ClickModel = ArrayModel | EstimatorModel


def encoded_input_column(
    encoding: Encoding,
    batch_fn: Callable[[np.ndarray], np.ndarray],
    return_type: str,
    where: str = "true",
) -> Column:
    """Build a column by applying ``batch_fn`` to batches of encoded rows.

    Rows that fail ``where`` or have a missing numeric input get null and are never passed to ``batch_fn``.
    """

    @arrow_udf(return_type)
    def apply_model(inputs: pa.Array, matches_filter: pa.Array) -> pa.Array:
        rows = encoding.encode(pa.RecordBatch.from_struct_array(inputs))
        is_valid = matches_filter.to_numpy(zero_copy_only=False) & ~np.isnan(
            rows["numbers"]
        ).any(axis=1)
        if not is_valid.any():
            return pa.nulls(len(rows))
        results = batch_fn(rows.compress(is_valid))
        if results.ndim == 2:
            offsets = np.arange(len(results) + 1, dtype=np.int32) * results.shape[1]
            results = pa.ListArray.from_arrays(offsets, results.ravel())
        return pa.array(results).take(pa.array(is_valid.cumsum() - 1, mask=~is_valid))

    return apply_model(
        expr(f"struct({', '.join(MODEL_INPUTS)})"), expr(f"({where}) IS TRUE")
    )


def score(model: ArrayModel, where: str = "true") -> Column:
    """Return the model's unrounded click probability."""
    return encoded_input_column(model.encoding, model.predict, "double", where)


def input_vector(encoding: Encoding, where: str = "true") -> Column:
    """Return the standardized feature vector as an array column."""
    return encoded_input_column(encoding, encoding.standardized, "array<double>", where)


def with_scores(
    df: DataFrame, model: ClickModel, output_col: str = "score", where: str = "true"
) -> DataFrame:
    """Add a score column for any model type. Regressor predictions are clipped to [0, 1]."""
    if not isinstance(model, EstimatorModel):
        return df.withColumn(output_col, score(model, where))
    encoded_df = df.select(
        struct("*").alias("_row"), input_vector(model.encoding, where).alias("_inputs")
    )
    features = coalesce("_inputs", array_repeat(lit(0.0), model.encoding.width))
    predictions_df = model.pipeline.transform(
        encoded_df.withColumn("features", array_to_vector(features))
    )
    is_classifier = "probability" in predictions_df.columns
    probability = (
        vector_to_array(col("probability"))[1]
        if is_classifier
        else expr(clip("prediction", 0, 1))
    )
    return predictions_df.select(
        "_row.*", when(isnotnull("_inputs"), probability).alias(output_col)
    )


def leaf_index(tree: TreeModel) -> Column:
    """Return the index of the leaf that each row reaches in a single tree."""
    return encoded_input_column(
        tree.encoding, lambda rows: tree.leaves(rows)[0].astype(np.int32), "int"
    )


def with_predictions(
    df: DataFrame, model: ClickModel, where: str = "true"
) -> DataFrame:
    """Add ``click_probability``, rounded to six decimal places, and ``model_used``.

    Both are null for rows that fail ``where`` or have a missing numeric input.
    """
    scored_df = with_scores(df, model, "_score", where).withColumn(
        "_model", lit(model.name)
    )
    return scored_df.selectExpr(
        "* EXCEPT (_score, _model)",
        f"{served_probability('_score')} AS click_probability",
        "IF(_score IS NOT NULL, _model, NULL) AS model_used",
    )


def explain_scores(df: DataFrame, model: TreeModel, key_col: str) -> DataFrame:
    """Return one ``contribution`` row per key and input. A key's contributions plus ``base_rate`` equal its score."""
    explained_df = df.select(
        key_col,
        encoded_input_column(
            model.encoding, model.contributions, "array<double>"
        ).alias("parts"),
    )
    # Use an outer explode: before an inner one, Catalyst would add a filter that evaluates the model a second time.
    return explained_df.selectExpr(
        key_col, "posexplode_outer(parts) AS (place, contribution)"
    ).selectExpr(
        key_col,
        f"get({array(map(repr, MODEL_INPUTS))}, place) AS input_name",
        "contribution",
        f"{double(model.nodes['click_rate'][model.roots].mean())} AS base_rate",
    )


def best_categories(df: DataFrame, model: ArrayModel, key_col: str) -> DataFrame:
    """Return each row's requested ad category and the highest-scoring category in the model's vocabulary.

    Scores are compared at serving precision (six decimal places). Ties go to the first category in code point order.
    """
    encoding = model.encoding
    column = CATEGORICAL_INPUTS.index("ad_category")
    category_to_slot = {
        encoding.slots[slot].category: slot for slot in encoding.slots_of("ad_category")
    }
    candidates = sorted(
        category for category in category_to_slot if category is not None
    )

    def score_requested_and_candidates(batch: np.ndarray) -> np.ndarray:
        scores = np.full((len(batch), 1 + len(candidates)), np.nan)
        candidate_batch = batch.copy()
        for index, category in enumerate(candidates, start=1):
            candidate_batch["slots"][:, column] = category_to_slot[category]
            scores[:, index] = model.predict(candidate_batch)
            is_requested = batch["slots"][:, column] == category_to_slot[category]
            scores[is_requested, 0] = scores[is_requested, index]
        if (is_unscored := np.isnan(scores[:, 0])).any():
            scores[is_unscored, 0] = model.predict(batch[is_unscored])
        return scores

    scored_df = df.withColumn(
        "scores",
        encoded_input_column(encoding, score_requested_and_candidates, "array<double>"),
    )
    rounded_df = scored_df.select(
        key_col,
        lit(candidates).alias("candidates"),
        *named_columns(
            requested_category="ad_category",
            requested_probability=served_probability("scores[0]"),
            offers=array(
                served_probability(f"scores[{index + 1}]")
                for index in range(len(candidates))
            ),
        ),
    )
    return rounded_df.selectExpr(
        "* EXCEPT (candidates, offers)",
        "get(candidates, int(array_position(offers, array_max(offers))) - 1) AS best_category",
        "array_max(offers) AS best_probability",
    )


def shadow_comparison(
    requests: DataFrame, champion: ArrayModel, challengers: Sequence[ArrayModel]
) -> DataFrame:
    """Aggregate score differences and flipped predictions against the champion model, by day and challenger."""
    challenger_scores = create_map(
        *(column for model in challengers for column in (lit(model.name), score(model)))
    )
    scored_df = requests.withColumns(
        {"served": score(champion), "challengers": challenger_scores}
    )
    pairs_df = scored_df.selectExpr(
        "to_date(received_at) AS received_date",
        "served",
        "explode_outer(challengers) AS (challenger, proposed)",
    )
    return (
        with_expressions(pairs_df, gap="abs(proposed - served)")
        .groupBy("received_date", "challenger")
        .agg(
            *named_columns(
                request_count="count(*)",
                mean_served="avg(served)",
                mean_challenger="avg(proposed)",
                mean_gap="avg(gap)",
                max_gap="max(gap)",
                flipped_count=f"count_if({predicts_click('served')} != {predicts_click('proposed')})",
            )
        )
    )


def count_node_rows_and_clicks(
    training_set: TrainingSet, model: TreeModel
) -> tuple[np.ndarray, np.ndarray]:
    """Count the rows and clicks whose traversal ends at each node of the model."""
    node_count = len(model.nodes)

    def count_shard(batches: Iterator[np.ndarray]) -> np.ndarray:
        counts = np.zeros((2, node_count), np.int64)
        for rows in batches:
            for label in (0, 1):
                for leaves in model.walk(rows[rows["label"] == label]):
                    counts[label] += np.bincount(leaves.ravel(), minlength=node_count)
        return counts.ravel()

    non_clicks, clicks = training_set.total(count_shard, 2 * node_count).reshape(
        2, node_count
    )
    return non_clicks + clicks, clicks
