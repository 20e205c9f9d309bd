"""Tests for weakly supervised toxicity classification. All abusive text in this file is synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clickloom.llm.label_model import LabelModel
from clickloom.llm.queries import toxicity_scores
from clickloom.llm.toxicity import fit_toxicity, score_toxicity
from clickloom.llm.voters import Voters
from clickloom.llm.words import Words
from tests.llm.corpora import (
    create_documents_df,
    create_partitioned_df,
    preserves_input_columns,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
SYNTHETIC_SLURS = ["grokk", "snarf", "blorp", "vexx"]


def generate_text_with_terms(seed, terms):
    rng = random.Random(seed)
    words = generate_text(seed, 100).split()
    for term in rng.choices(terms, k=4):
        words.insert(rng.randrange(100), term)
    return " ".join(words)


def test_label_model_recovers_accuracies_and_voter_correlation_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(40_000) < 0.2
    recalls = np.array([0.8, 0.6, 0.5, 0.7, 0.3])
    false_positive_rates = np.array([0.02, 0.05, 0.01, 0.03, 0.15])
    votes = rng.random((len(true_labels), 5)) < np.where(
        true_labels[:, None], recalls, false_positive_rates
    )
    correlated_votes = votes[:, 4] ^ (rng.random(len(true_labels)) < 0.02)
    patterns, counts = np.unique(
        np.column_stack([votes, correlated_votes]).astype(np.int8),
        axis=0,
        return_counts=True,
    )
    model = LabelModel.fit(patterns, counts, np.full(len(counts), np.nan))
    assert model.recalls[:5] == pytest.approx(recalls, abs=0.03)
    assert model.precisions[:5] == pytest.approx(
        [true_labels[positive_mask].mean() for positive_mask in votes.T], abs=0.03
    )
    assert model.parents[5] == 4 or model.parents[4] == 5
    assert model.posterior(np.array([[0, 0, 0, 0, 1, 1]]))[0] < 0.05


def test_lexicon_adds_predictive_words_and_drops_benign_words_despite_duplicate_texts(
    spark,
):
    rows = [
        (generate_text_with_terms(seed, SYNTHETIC_SLURS), True) for seed in range(20)
    ] + [("some harmless words", True)] * 50
    rows += [(generate_text(seed, 300) + " trash", False) for seed in range(100, 300)]
    lexicon_hashes = Voters.fit(
        create_partitioned_df(spark, rows, "text string, label boolean")
    ).words
    assert np.isin(
        Words.with_stems(pa.array(SYNTHETIC_SLURS)).hashes, lexicon_hashes
    ).all()
    assert np.isin(
        Words.of(pa.array(["some harmless words trash idiot"])).hashes, lexicon_hashes
    ).tolist() == [0, 0, 0, 0, 1]


def test_terms_learned_from_labels_are_detected_in_unseen_documents(spark):
    docs_df = create_documents_df(
        spark,
        [
            (
                n,
                (
                    generate_text(n, 100)
                    if n % 8
                    else generate_text_with_terms(n, SYNTHETIC_SLURS)
                ),
            )
            for n in range(800)
        ],
    )
    model = fit_toxicity(
        docs_df,
        create_partitioned_df(
            spark, [(n, int(n % 8 == 0)) for n in range(400)], LABELS_SCHEMA
        ),
    )
    test_df = create_documents_df(
        spark,
        [
            (
                n,
                (
                    generate_text(n, 100)
                    if n % 8
                    else generate_text_with_terms(n, SYNTHETIC_SLURS)
                ),
            )
            for n in range(800, 1200)
        ],
    )
    assert (
        np.mean(
            [
                row.is_toxic == (row.doc_id % 8 == 0)
                for row in score_toxicity(test_df, model).collect()
            ]
        )
        > 0.99
    )


def test_classifier_learns_out_of_lexicon_terms_without_labels(spark):
    abusive_text = " you stupid idiot, shut up, trash"
    docs_df = create_documents_df(
        spark,
        [
            (
                n,
                (
                    generate_text(n, 100)
                    if n % 8
                    else generate_text_with_terms(n, ["grokk"]) + abusive_text
                ),
            )
            for n in range(400)
        ],
    )
    model = fit_toxicity(docs_df, create_partitioned_df(spark, [], LABELS_SCHEMA))
    test_df = create_documents_df(
        spark,
        enumerate(
            [
                generate_text(1000, 100),
                generate_text(1000, 100) + " grokk" * 30,
                abusive_text,
            ]
        ),
    )
    assert [
        row.is_toxic
        for row in score_toxicity(test_df, model).orderBy("doc_id").collect()
    ] == [False, True, True]


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows()), "Score", "is_toxic", "label"
    )
    labels_df = create_partitioned_df(
        spark,
        [(900, 1), (904, 0), (906, 1), (906, 0), (907, None), (None, 1)],
        LABELS_SCHEMA,
    )
    actual = score_toxicity(docs_df, fit_toxicity(docs_df, labels_df)).collect()
    assert (
        len(actual) == len(make_edge_case_rows())
        and preserves_input_columns(actual)
        and all(0 <= row.score < 0.7 for row in actual)
    )
    empty_df = create_documents_df(spark, [])
    assert score_toxicity(empty_df, fit_toxicity(empty_df, labels_df)).count() == 0


def test_toxicity_scores_classifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    labels = read_sample_rows(medium_dir, "labels")
    held_out_labels = {
        row["doc_id"]: row["toxic"]
        for row in labels
        if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    }
    rows_by_doc_id = {
        row.doc_id: row for row in toxicity_scores(spark, medium_dir).collect()
    }
    assert all(
        rows_by_doc_id[row["doc_id"]].held_out == (row["doc_id"] in held_out_labels)
        for row in labels
    )
    assert (
        np.mean(
            [
                rows_by_doc_id[doc_id].predicted == label
                for doc_id, label in held_out_labels.items()
            ]
        )
        > 0.97
    )

    flipped_labels = [
        row | {"toxic": row["toxic"] ^ (row["doc_id"] in held_out_labels)}
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    assert {
        row.doc_id: row for row in toxicity_scores(spark, str(tmp_path)).collect()
    } == rows_by_doc_id
