"""Integration tests for the corpus pipeline stages."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from clickloom.llm.queries import read_corpus_table
from clickloom.runtime import materialize
from tests.llm.corpora import (
    make_edge_case_rows,
    read_sample_rows,
    with_conflicting_columns,
)


def test_each_stage_processes_previous_stage_output(spark, medium_dir):
    docs_df = with_conflicting_columns(
        read_corpus_table(spark, medium_dir, "documents"), "keep", "leaks", "size"
    )
    snapshots = [dict(docs_df.select("doc_id", "text").collect())]
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, medium_dir), name)
        snapshots.append(dict(docs_df.select("doc_id", "text").collect()))
        assert (
            tuple(docs_df.columns[:5]) == corpus_pipeline.DOCUMENT_COLUMNS
            and snapshots[-1].keys() <= snapshots[-2].keys()
        )
    raw, selected, deduplicated, decontaminated, redacted, _ = snapshots

    assert 0.8 * len(raw) < len(selected) < 0.95 * len(raw)
    assert (
        0.9 * len(set(selected.values()))
        < len(set(deduplicated.values()))
        == len(deduplicated)
        < len(selected)
    )
    items = [row["text"] for row in read_sample_rows(medium_dir, "benchmark")]
    assert 0.9 * len(deduplicated) < len(decontaminated) < len(
        deduplicated
    ) and not any(item in text for text in decontaminated.values() for item in items)
    assert redacted != decontaminated
    assert redacted == {
        doc_id: re.sub("[0-9a-fA-F]{40}", "[REDACTED]", text)
        for doc_id, text in decontaminated.items()
    }
    output_rows = docs_df.collect()
    assert all(row.n_chars == len(row.text) for row in output_rows) and max(
        row.epoch for row in output_rows
    ) in (1, 2)
    assert sum(row.size for row in output_rows) == pytest.approx(
        sum(len(text.split()) for text in redacted.values()), rel=0.03
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_pipeline_handles_edge_case_rows_and_empty_tables(
    spark, small_dir, tmp_path, rows
):
    for name in ("documents", "labels", "benchmark"):
        records = [
            {"doc_id": doc_id, "text": text}
            for doc_id, text in rows
            if name == "documents"
        ]
        table = pa.Table.from_pylist(
            records, pq.read_schema(f"{small_dir}/{name}.parquet")
        )
        pq.write_table(table, tmp_path / f"{name}.parquet")
    output_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted((row.doc_id for row in output_rows), key=str) == (
        [903, 904, 905, 906, 907, 907, None] if rows else []
    )
