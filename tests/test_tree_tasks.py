"""Tests that tree training uses evenly sized shards regardless of input partitioning."""

import numpy as np

from clickloom.models import training_set, tree_training
from clickloom.models.tree_training import TreeSettings, fit_tree_models
from tests.builders import make_model_rows, make_examples, make_learnable_impressions

FOREST_SETTINGS = TreeSettings("forest", max_depth=2, min_leaf_rows=5, tree_count=8)


def test_skewed_partitions_are_rebalanced_and_produce_same_forest(spark, monkeypatch):
    parallelism = spark.sparkContext.defaultParallelism
    examples = make_examples(
        make_model_rows(spark, make_learnable_impressions(400 * parallelism))
    )
    (expected,) = fit_tree_models(examples, [FOREST_SETTINGS])
    skewed_examples = examples._replace(
        rows=examples.rows.repartition(parallelism + 1, "clicked").localCheckpoint()
    )
    original_find_splits = tree_training._find_splits
    rows_per_shard = []

    def spy_find_splits(training, grid, levels):
        shards = training.blocks.selectExpr(
            "spark_partition_id() AS shard", "length(block) AS bytes"
        ).groupBy("shard")
        rows_per_shard[:] = [
            num_bytes // training.row_type.itemsize
            for _, num_bytes in shards.sum("bytes").collect()
        ]
        return original_find_splits(training, grid, levels)

    monkeypatch.setattr(training_set, "BLOCK_ROWS", 4)
    monkeypatch.setattr(tree_training, "_find_splits", spy_find_splits)
    (actual,) = fit_tree_models(skewed_examples, [FOREST_SETTINGS])
    assert (
        len(rows_per_shard) == 2 * parallelism
        and sum(rows_per_shard) == 400 * parallelism
        and max(rows_per_shard) <= 220
    )
    np.testing.assert_array_equal(actual.nodes, expected.nodes)
