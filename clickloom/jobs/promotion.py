"""Retrain the random forest, and promote it only if it outperforms the served model on the latest week."""

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from clickloom.jobs.training import evaluate_models
from clickloom.models.training_set import Examples
from clickloom.models.tree_training import RANDOM_FOREST, TreeSettings, fit_tree_models
from clickloom.operators.features import select_model_rows
from clickloom.operators.splitting import with_row_keys
from clickloom.runtime import scratch_tables
from clickloom.schemas import METRICS, SEED
from clickloom.sources import folders
from clickloom.sources.model_store import load_model, save_model

logger = logging.getLogger(__name__)

TEST_DAYS = 7


@dataclass(frozen=True)
class PromotionResult:
    """Test metrics for both models, the promotion decision, and the ROC-AUC of the model served afterwards."""

    train_rows: int
    test_rows: int
    incumbent_auc: float | None
    incumbent_log_loss: float | None
    challenger_auc: float | None
    challenger_log_loss: float | None
    is_promoted: bool
    served_auc: float | None


def promote_model(
    spark: SparkSession,
    feature_path: str,
    serving_path: str,
    settings: TreeSettings = RANDOM_FOREST,
    seed: int = SEED,
) -> PromotionResult:
    """Fit a challenger with the last seven days held out, and deploy it if its holdout ROC-AUC beats the incumbent's.

    A challenger is trained only if the training rows contain both labels. The decision is written to ``promotion.json``
    under ``serving_path``. If the job is interrupted at any point, one of the two models is still served intact.
    """
    models = {"incumbent": load_model(spark, serving_path)}
    default_results = dict.fromkeys(
        ("incumbent", "challenger", "served"), dict.fromkeys(METRICS)
    )
    with scratch_tables(spark, "promotion") as materialize:
        rows = materialize(
            with_row_keys(select_model_rows(spark.read.parquet(feature_path)), seed)
        )
        epoch_day = "unix_date(to_date(received_at))"
        row_count, last_day = rows.selectExpr(
            "count(*)", f"coalesce(max({epoch_day}), 0)"
        ).first()
        is_test = f"{epoch_day} > {last_day - TEST_DAYS}"
        training_set = Examples.of(rows.filter(f"NOT ({is_test})"))
        if training_set.has_both_labels:
            (models["challenger"],) = fit_tree_models(training_set, [settings], seed)
        results = default_results | evaluate_models(rows.filter(is_test), models)
        incumbent_metrics = results["incumbent"]
        challenger_metrics = results["challenger"]
        is_promoted = (
            challenger_metrics["roc_auc"] is not None
            and challenger_metrics["roc_auc"] > incumbent_metrics["roc_auc"]
        )
        if is_promoted:
            save_model(spark, models["challenger"], serving_path)
        results |= evaluate_models(
            rows.filter(is_test), {"served": load_model(spark, serving_path)}
        )
    promotion = PromotionResult(
        train_rows=training_set.row_count,
        test_rows=row_count - training_set.row_count,
        incumbent_auc=incumbent_metrics["roc_auc"],
        incumbent_log_loss=incumbent_metrics["log_loss"],
        challenger_auc=challenger_metrics["roc_auc"],
        challenger_log_loss=challenger_metrics["log_loss"],
        is_promoted=is_promoted,
        served_auc=results["served"]["roc_auc"],
    )
    folders.write_json_document(
        spark, f"{serving_path}/promotion.json", asdict(promotion)
    )
    logger.info(
        "%s serves from %s",
        "The challenger" if is_promoted else "The incumbent still",
        serving_path,
    )
    return promotion
