"""Run batch jobs, the scoring stream and predefined queries from the command line."""

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from clickloom.jobs import (
    audiences,
    end_to_end,
    etl,
    promotion,
    scoring,
    segmentation,
    training,
)
from clickloom.models.network_training import NetworkSettings
from clickloom.models.segments import SEGMENT_COUNT
from clickloom.plans.catalog import all_queries
from clickloom.runtime import APPLICATION_SETTINGS
from clickloom.schemas import SEED, TABLE_SCHEMAS
from clickloom.sources.csv_files import export_impression_csv
from clickloom.sources.synthetic import generate_impressions
from clickloom.sources.tables import write_parquet
from clickloom.streaming.scoring import start_scoring
from clickloom.streaming.stream_setup import StreamSetup

OPTIONS = {
    "input": {
        "required": True,
        "help": "CSV file, or folder of CSV files, with raw impressions",
    },
    "features": {"required": True, "help": "Parquet feature table"},
    "profiles": {"required": True, "help": "Parquet user profile table"},
    "requests": {"required": True, "help": "Parquet table of scoring requests"},
    "lines": {
        "required": True,
        "help": "folder of files with one JSON request per line",
    },
    "extras": {
        "action": "store_true",
        "help": "keep undeclared CSV columns, with inferred types",
    },
    "category": {
        "required": True,
        "help": "ad category whose clickers the audience should resemble",
    },
    "share": {
        "type": float,
        "default": 0.1,
        "help": "share of the other users to take",
    },
    "model": {"required": True, "help": "model folder"},
    "output": {"required": True, "help": "folder to write to"},
    "name": {"help": "which model to use if the folder holds several"},
    "landing": {
        "required": True,
        "help": "folder in which Parquet files of requests arrive",
    },
    "checkpoint": {
        "required": True,
        "help": "folder in which the stream keeps its progress",
    },
    "interval": {
        "help": "keep running and look for files this often, such as '10 seconds'"
    },
    "query": {
        "required": True,
        "choices": all_queries(),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "data": {"required": True, "help": "folder with the tables as NAME.parquet"},
    "rows": {"type": int, "default": 200_000, "help": "number of impressions"},
    "seed": {"type": int, "default": SEED, "help": "seed of all random draws"},
    "k": {"type": int, "default": SEGMENT_COUNT, "help": "number of segments"},
    "epochs": {
        "type": int,
        "default": NetworkSettings.epochs,
        "help": "passes of the network over the training rows",
    },
}


def _run_generate(
    spark: SparkSession, output: str, rows: int, seed: int
) -> dict[str, Any]:
    """Write synthetic impressions as CSV files."""
    impressions = generate_impressions(spark, rows, seed)
    export_impression_csv(impressions, output)
    return (
        impressions.selectExpr("count(*) AS row_count", "avg(clicked) AS click_rate")
        .first()
        .asDict()
    )


def _run_etl(
    spark: SparkSession, input_path: str, output: str, extras: bool
) -> dict[str, Any]:
    """Build the feature table and ranked user profiles from CSV files."""
    return asdict(etl.run_etl(spark, input_path, output, extras))


def _run_segmentation(
    spark: SparkSession, profiles: str, output: str, k: int
) -> dict[str, Any]:
    """Cluster user profiles, and save the lookup table and the model."""
    return {
        "silhouette": segmentation.segment_users(spark, profiles, output, k).silhouette
    }


def _train_trees(spark: SparkSession, features: str, model: str) -> dict[str, Any]:
    """Train a decision tree and a random forest, and save the better one."""
    report = training.train_tree_models(spark, features, model)
    return {"best_model": report.winner.name, "results": report.results}


def _train_network(
    spark: SparkSession, features: str, model: str, epochs: int
) -> dict[str, Any]:
    """Train and save the neural click model."""
    report = training.train_network(spark, features, model, epochs)
    return {"train_losses": report.losses, "results": report.results}


def _run_promotion(spark: SparkSession, features: str, model: str) -> dict[str, Any]:
    """Retrain the random forest, and promote it if it outperforms the served model on the latest week."""
    return asdict(promotion.promote_model(spark, features, model))


def _run_audience(
    spark: SparkSession,
    features: str,
    profiles: str,
    output: str,
    category: str,
    share: float,
) -> dict:
    """Write a lookalike audience based on the users who clicked an ad category."""
    users = audiences.build_audience(spark, features, profiles, output, category, share)
    return {"audience_size": users.filter("in_audience").count()}


def _score_lines(
    spark: SparkSession, lines: str, model: str, output: str, name: str | None
) -> dict[str, Any]:
    """Validate and score requests from JSON Lines files."""
    return _count_outcomes(scoring.score_json_lines(spark, lines, model, output, name))


def _score(
    spark: SparkSession, requests: str, model: str, output: str, name: str | None
) -> dict[str, Any]:
    """Validate and score a table of requests."""
    requests_df = spark.read.schema(TABLE_SCHEMAS["score_requests"]).parquet(requests)
    return _count_outcomes(scoring.score_requests(requests_df, model, output, name))


def _count_outcomes(responses: DataFrame) -> dict[str, Any]:
    return (
        responses.selectExpr(
            "count_if(errors = '') AS scored", "count_if(errors != '') AS rejected"
        )
        .first()
        .asDict()
    )


def _score_stream(
    spark: SparkSession,
    landing: str,
    model: str,
    output: str,
    checkpoint: str,
    interval: str | None,
    name: str | None,
) -> dict[str, Any]:
    """Score the requests that arrived since the last run, or keep scoring at a trigger interval."""
    start_scoring(
        spark, StreamSetup(landing, output, checkpoint, interval), model, name
    ).awaitTermination()
    return {"output": output}


def _run_report(
    spark: SparkSession, query: str, data: str, output: str
) -> dict[str, Any]:
    """Run a predefined query over a data folder and write its result as Parquet."""
    result = write_parquet(all_queries()[query](spark, data), output)
    return {"row_count": result.count(), "columns": result.columns}


def _run_pipeline(
    spark: SparkSession, input_path: str, output: str, k: int, epochs: int
) -> dict[str, Any]:
    """Run the full pipeline, from CSV files to segments and all three click models."""
    return asdict(end_to_end.run_all(spark, input_path, output, k, epochs))


COMMANDS = {
    "generate": (_run_generate, ["output", "rows", "seed"]),
    "etl": (_run_etl, ["input", "output", "extras"]),
    "segment": (_run_segmentation, ["profiles", "output", "k"]),
    "train-trees": (_train_trees, ["features", "model"]),
    "train-network": (_train_network, ["features", "model", "epochs"]),
    "promote": (_run_promotion, ["features", "model"]),
    "audience": (
        _run_audience,
        ["features", "profiles", "output", "category", "share"],
    ),
    "score-lines": (_score_lines, ["lines", "model", "output", "name"]),
    "score": (_score, ["requests", "model", "output", "name"]),
    "score-stream": (
        _score_stream,
        ["landing", "model", "output", "checkpoint", "interval", "name"],
    ),
    "report": (_run_report, ["query", "data", "output"]),
    "run": (_run_pipeline, ["input", "output", "k", "epochs"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print its summary as JSON. Cluster settings come from ``spark-submit``."""
    parser = argparse.ArgumentParser(prog="clickloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (job, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("clickloom").setLevel(logging.INFO)
    job, options = COMMANDS[args.command]
    settings = APPLICATION_SETTINGS | {"spark.ui.enabled": "false"}
    spark = SparkSession.builder.appName("clickloom").config(map=settings).getOrCreate()
    print(
        json.dumps(job(spark, *(getattr(args, option) for option in options)), indent=2)
    )
