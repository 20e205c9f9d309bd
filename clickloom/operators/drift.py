"""Feature drift between a model's training data and live requests."""

from pyspark.sql import DataFrame

from clickloom.functions.sql import named_columns, stack
from clickloom.operators.vocabulary import unpivot_categories
from clickloom.runtime import materialize
from clickloom.schemas import NUMERIC_INPUTS, CATEGORICAL_INPUTS

# Bins per unit for the continuous inputs. All other inputs get one bin per distinct value.
BINS_PER_UNIT = {"historical_ctr": 50, "session_length_log": 2}


def population_stability_index(training: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of each model input, smoothing both counts in every bin by 0.5.

    Both distributions sum to 1, so the dataset sizes cancel out of the logarithm and one aggregation over the bins
    is enough.
    """
    bin_exprs = {name: f"{name}, NULL" for name in CATEGORICAL_INPUTS} | {
        name: f"NULL, floor({BINS_PER_UNIT.get(name, 1)}D * {name})"
        for name in NUMERIC_INPUTS
    }
    stack_expr = stack(bin_exprs, "input_name", "text_bin", "number_bin")
    combined = training.selectExpr("true AS is_training", stack_expr).union(
        requests.selectExpr("false", stack_expr)
    )
    counts = combined.groupBy("input_name", "text_bin", "number_bin").agg(
        *named_columns(
            trained="count_if(is_training)", requested="count_if(NOT is_training)"
        )
    )

    def mean_log_ratio(count_column: str) -> str:
        return f"sum(({count_column} + 0.5D) * ln((requested + 0.5D) / (trained + 0.5D))) / sum({count_column} + 0.5D)"

    return counts.groupBy("input_name").agg(
        *named_columns(
            bin_count="count(*)",
            train_rows="sum(trained)",
            request_rows="sum(requested)",
            stability_index=f"greatest({mean_log_ratio('requested')} - {mean_log_ratio('trained')}, 0D)",
        )
    )


def find_unseen_categories(requests: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Find the out-of-vocabulary categories in valid requests, which the model ignores.

    ``vocabulary`` holds the known ``(input_name, category)`` pairs.
    """
    category_stats = (
        unpivot_categories(requests, "received_at")
        .groupBy("input_name", "category")
        .agg(
            *named_columns(
                request_count="count(*)",
                first_seen="min(received_at)",
                last_seen="max(received_at)",
            )
        )
    )
    materialized = materialize(category_stats, "request-categories")
    total_requests = materialized.selectExpr(
        f"sum(request_count) DIV {len(CATEGORICAL_INPUTS)}"
    ).scalar()
    unseen = materialized.join(
        vocabulary, ["input_name", "category"], "left_anti"
    ).withColumn("all_requests", total_requests)
    return unseen.selectExpr(
        "input_name",
        "category",
        "request_count",
        "request_count / all_requests AS request_share",
        "first_seen",
        "last_seen",
    )
