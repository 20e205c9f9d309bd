"""Cross-validation and weekly backtesting to estimate the decision tree's out-of-sample performance."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from statistics import fmean

from pyspark.sql import DataFrame

from clickloom.functions.sql import week_start, with_expressions
from clickloom.jobs.training import Results, evaluate_scores
from clickloom.models.inference import score
from clickloom.models.training_set import Examples
from clickloom.models.tree_training import (
    DECISION_TREE,
    TreeSettings,
    fit_tree_models,
    train_tree_ensembles,
)
from clickloom.operators.comparison import best_by_auc
from clickloom.operators.splitting import stratified_folds, with_row_keys
from clickloom.runtime import (
    collect_bounded,
    run_concurrently,
    materialize,
    create_small_df,
)
from clickloom.schemas import SEED

TREE_DEPTHS = (2, 4, 6, 8, 10)
MAX_BACKTEST_WEEKS = 5200


def cross_validate_depth(
    df: DataFrame,
    depths: Sequence[int] = TREE_DEPTHS,
    num_folds: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Return the decision tree's ROC-AUC for each depth and stratified fold, flagging the best depth.

    A shallower tree is a truncation of a deeper one, so each fold trains one tree and scores it at every depth.
    """
    spark = df.sparkSession
    folds_df = stratified_folds(df, num_folds, seed)

    def evaluate_fold(fold: int) -> dict[int, Results]:
        train_examples = Examples.of(folds_df.filter(f"fold != {fold}"))
        (tree,) = train_tree_ensembles(
            train_examples, [replace(DECISION_TREE, max_depth=max(depths))], seed
        )
        default_results = dict.fromkeys(
            depths, {"test_rows": 0, "test_clicks": 0, "roc_auc": None}
        )
        scores = {depth: score(tree.model(depth)) for depth in depths}
        return default_results | evaluate_scores(
            folds_df.filter(f"fold = {fold}"), scores
        )

    results = run_concurrently(spark, evaluate_fold, range(num_folds))
    aucs = {
        depth: [fold_results[depth]["roc_auc"] for fold_results in results]
        for depth in sorted(depths)
    }
    mean_aucs = {
        depth: None if None in values else fmean(values)
        for depth, values in aucs.items()
    }
    best_depth = best_by_auc(mean_aucs)
    records = (
        {
            "max_depth": depth,
            "fold": fold,
            "mean_auc": mean_auc,
            "is_best": depth == best_depth,
            **results[fold][depth],
        }
        for depth, mean_auc in mean_aucs.items()
        for fold in range(num_folds)
    )
    base_schema = "max_depth int, fold int, test_rows bigint, test_clicks bigint"
    return create_small_df(
        spark,
        records,
        f"{base_schema}, roc_auc double, mean_auc double, is_best boolean",
    )


def backtest_weekly(
    df: DataFrame, settings: TreeSettings = DECISION_TREE, seed: int = SEED
) -> DataFrame:
    """Run an expanding-window backtest, scoring each week after the first with a model trained on all earlier rows.

    The vocabulary and thresholds are refitted for each week to prevent leakage from later rows.
    """
    spark = df.sparkSession
    dated_df = materialize(
        with_expressions(with_row_keys(df, seed), week=week_start("received_at")),
        "dated-rows",
    )
    weekly_counts = collect_bounded(
        dated_df.groupBy("week").count(), MAX_BACKTEST_WEEKS, "weeks to replay"
    )
    row_counts = {row["week"]: row["count"] for row in weekly_counts.to_pylist()}

    def evaluate_week(week: date) -> Results:
        (model,) = fit_tree_models(
            Examples.of(dated_df.filter(f"week < DATE '{week}'")), [settings], seed
        )
        results = evaluate_scores(
            dated_df.filter(f"week = DATE '{week}'"), {week: score(model)}
        )[week]
        train_rows = sum(
            count for other_week, count in row_counts.items() if other_week < week
        )
        return {"week_start": week, "train_rows": train_rows, **results}

    base_schema = (
        "week_start date, train_rows bigint, test_rows bigint, test_clicks bigint"
    )
    records = run_concurrently(spark, evaluate_week, sorted(row_counts)[1:])
    return create_small_df(
        spark,
        records,
        f"{base_schema}, mean_score double, roc_auc double, log_loss double",
    )
