"""Tests for importance resampling: sampling distribution and held-out accuracy on synthetic low-quality text."""

import numpy as np
import pytest
from pyspark.sql.functions import length, log

from clickloom.llm.queries import quality_selection
from clickloom.llm.resampling import (
    ImportanceModel,
    classify_quality,
    importance_resample,
)
from tests.llm.corpora import (
    create_documents_df,
    create_partitioned_df,
    preserves_input_columns,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


class WeightByLength(ImportanceModel):
    def log_weight(self, text):
        return log(length(text))


def generate_corrupted_text(seed):
    """Generate deliberately corrupted synthetic text."""
    words = generate_text(seed, 150).split()
    return [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(np.repeat(words[:10], 15)),
    ][seed % 3]


def test_samples_exactly_k_rows_proportional_to_weight_regardless_of_partitioning(
    spark,
):
    rows = [(doc_id, "xxxx" if doc_id % 2 else "x") for doc_id in range(20_000)]
    samples = [
        sorted(
            importance_resample(
                create_documents_df(spark, rows, num_partitions),
                WeightByLength(None),
                0.03,
            )
            .filter("keep")
            .collect()
        )
        for num_partitions in (1, 5)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 600
    assert np.mean([row.doc_id % 2 for row in samples[0]]) == pytest.approx(
        0.8, abs=0.05
    )


def test_rejects_corrupted_text_and_keeps_clean_text_on_held_out_data(spark):
    rows = [
        (
            doc_id,
            (
                generate_text(doc_id, 150)
                if doc_id % 5
                else generate_corrupted_text(doc_id)
            ),
        )
        for doc_id in range(1500)
    ]
    labels_df = create_partitioned_df(
        spark, [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(1000)], LABELS_SCHEMA
    )
    held_out = (
        classify_quality(create_documents_df(spark, rows), labels_df)
        .filter("doc_id >= 1000")
        .collect()
    )
    assert all(row.keep for row in held_out if row.doc_id % 5)
    assert np.mean([row.keep for row in held_out if row.doc_id % 5 == 0]) < 0.25
    assert all((row.log_weight > 0) == (row.doc_id % 5 > 0) for row in held_out)


def test_handles_edge_case_rows_and_labels(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows()), "KEEP", "log_weight", "label"
    )
    labels = [
        (904, 1),
        (904, 1),
        (905, 0),
        (906, 1),
        (906, 0),
        (907, None),
        (None, 1),
        (903, 7),
        (1, 1),
    ]
    rows = classify_quality(
        docs_df, create_partitioned_df(spark, labels, LABELS_SCHEMA)
    ).collect()
    assert len(rows) == len(make_edge_case_rows()) and preserves_input_columns(rows)
    assert {row.log_weight for row in rows if not (row.text or "").strip()} == {0}
    assert len({(row.log_weight, row.keep) for row in rows if row.doc_id == 906}) == 1


def test_keeps_all_rows_without_labels_and_handles_empty_table(spark):
    empty_labels_df = create_partitioned_df(spark, [], LABELS_SCHEMA)
    assert classify_quality(
        create_documents_df(spark, make_edge_case_rows()), empty_labels_df
    ).filter("keep").count() == len(make_edge_case_rows())
    assert (
        classify_quality(create_documents_df(spark, []), empty_labels_df).count() == 0
    )


def test_quality_selection_agrees_with_labels(spark, medium_dir):
    keep_by_doc_id = {
        row.doc_id: row.keep for row in quality_selection(spark, medium_dir).collect()
    }
    labels = read_sample_rows(medium_dir, "labels")
    false_positive_rate, recall = (
        np.mean(
            [keep_by_doc_id[row["doc_id"]] for row in labels if row["quality"] == label]
        )
        for label in (0, 1)
    )
    assert recall > 0.99 and false_positive_rate < 0.35
