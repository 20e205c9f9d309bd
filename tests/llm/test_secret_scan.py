"""Tests for secret scanning. All credentials in this file are fake and grant no access."""

import hashlib
import random
import re

import numpy as np
import pytest

from clickloom.llm.char_network import BEFORE, BODY, CharNetwork, encode
from clickloom.llm.queries import secret_report
from clickloom.llm.secret_examples import FINDINGS_SCHEMA, generate_synthetic_findings
from clickloom.llm.secret_scan import SecretModel, redact_secrets, scan_secrets
from tests.llm.corpora import (
    create_documents_df,
    create_partitioned_df,
    preserves_input_columns,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

HEX = "0f1e2d3c4b5a69788796a5b4c3d2e1f0"
TOKEN = "ghp_Zq8Lm3Xv9Rt2Wk7Yb4Nc6Hd1Jf5Gs0PaUe"
SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


@pytest.fixture(scope="module")
def corpus(spark):
    return create_documents_df(
        spark, [(doc_id, generate_text(doc_id, 80)) for doc_id in range(200)]
    )


@pytest.fixture(scope="module")
def model(corpus):
    return SecretModel.fit(generate_synthetic_findings(corpus))


def firm_spans(text, assignment_group=2):
    assignments = (
        m
        for m in re.finditer(SECRET_ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 8
    )
    spans = [
        (m.start(assignment_group), 0, m.end(assignment_group), "assign")
        for m in assignments
    ]
    spans += [
        (m.start(), 1, m.end(), "access")
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        (m.start(), 2, m.end(), "hex")
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 32
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(spans)]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = CharNetwork(
        *[
            weights.astype(np.float64)
            for weights in vars(CharNetwork.random(rng)).values()
        ]
    )
    char_codes = rng.integers(0, 128, (5, 72))
    labels = np.array([0, 1, 1, 0, 1])

    def compute_loss():
        logits = network.logits(char_codes)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for weights, gradient in zip(
        vars(network).values(), network.gradients(char_codes, labels)
    ):
        step = rng.normal(0, 1e-8, weights.shape)
        loss_before = compute_loss()
        weights += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_encode_does_not_truncate_long_candidates():
    body_windows = encode("", "a" * 100 + "b", "")[:, BEFORE : BEFORE + BODY]
    assert body_windows.shape == (3, BODY) and body_windows[-1, -1] == ord("b")


def test_model_meets_recall_target_and_is_calibrated_on_held_out_findings(
    corpus, model
):
    rows = generate_synthetic_findings(corpus, count=1500, seed=7).collect()
    probabilities = model.probabilities(row[:3] for row in rows)
    labels = np.array([row.is_secret for row in rows])
    predictions = probabilities >= model.threshold
    assert predictions[labels].mean() >= 0.95 and labels[predictions].mean() >= 0.97
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.02)


def test_higher_min_recall_lowers_threshold(corpus):
    findings_df = generate_synthetic_findings(corpus, count=300)
    assert (
        SecretModel.fit(findings_df, min_recall=1).threshold
        < SecretModel.fit(findings_df, min_recall=0.5).threshold
    )


def test_scan_keeps_rule_based_spans_and_adds_model_detections(spark, model):
    texts = [
        f"😀 Token = \"{HEX}\" and AKIAMADEUP0000TEST and passwd: short, api_key='changeme-please'",
        f"to\N{KELVIN SIGN}en=abcd.efgh {HEX[:-1]} AKIA123 secret=token=abcdefgh",
        f"{generate_text(1, 60_000)} {TOKEN} {generate_text(2, 5)}",
        f"{generate_text(3, 9)} bacedifo_guhaje_kilomuna_pequiro {generate_text(4, 9)}",
    ]
    rows = (
        scan_secrets(create_documents_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        [tuple(secret[:3]) for secret in row.secrets if secret.is_firm] for row in rows
    ] == list(map(firm_spans, texts))
    assert [
        [row.text[secret.start : secret.end] for secret in row.secrets]
        for row in rows[2:]
    ] == [[TOKEN], []]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, model):
    texts = [f'é token = "{HEX}" and {HEX}', HEX, "plain", "", None]
    rows = (
        redact_secrets(create_documents_df(spark, enumerate(texts)), model, "#")
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == ['é token = "#" and #', "#", "plain", "", None]


def test_handles_edge_case_rows_and_empty_tables(spark, model):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows() + [(None, HEX)] * 2), "Secrets"
    )
    rows = scan_secrets(docs_df, model).collect()
    assert sorted(len(row.secrets) for row in rows) == [0] * len(
        make_edge_case_rows()
    ) + [1, 1] and preserves_input_columns(rows)
    empty_df = create_documents_df(spark, [])
    assert (
        scan_secrets(
            empty_df, SecretModel.fit(generate_synthetic_findings(empty_df, count=50))
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="each label"):
        SecretModel.fit(
            create_partitioned_df(
                spark,
                [(None, None, None, True), ("a", "b", "c", None)],
                FINDINGS_SCHEMA,
            )
        )


def test_secret_report_hashes_rule_based_spans(spark, medium_dir):
    spans_by_doc_id = {
        row["doc_id"]: firm_spans(row["text"], assignment_group=0)
        for row in read_sample_rows(medium_dir, "documents")
    }
    rows = secret_report(spark, medium_dir).collect()
    assert len(rows) == len(spans_by_doc_id) and any(spans_by_doc_id.values())
    for row in rows:
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans_by_doc_id[row.doc_id]
        )
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(
            map(serialized_spans.count, ("assign", "access", "hex"))
        )
        assert (row.base_sha256, row.spans) == (
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )


def test_secret_report_starts_assignment_spans_at_key_name_and_sorts_by_start(
    spark, tmp_path
):
    texts = [
        f'😀 Token = "{HEX}"',
        "AKIAMADEUP000TOKEN=abcdefgh",
        "passwd: short",
        None,
    ]
    create_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = secret_report(spark, str(tmp_path)).orderBy("doc_id").collect()
    expected = ["assign:2:43,hex:11:43", "access:0:18,assign:13:27", "", ""]
    assert [row.base_sha256 for row in rows] == [
        hashlib.sha256(serialized_spans.encode()).hexdigest()
        for serialized_spans in expected
    ]
    assert [
        ",".join(re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans))
        for row in rows
    ] == expected


def test_secret_report_matches_reference_scan_on_fuzzed_credentials(spark, tmp_path):
    # Synthetic inputs: credential fragments mixed with characters that have unusual case mappings or encoded widths.
    key_names = [
        "password",
        "PassWD",
        "secret",
        "TOKEN",
        "api_key",
        "ApiKey",
        "to\u212aen",
        "\u017fecret",
        "ap\u0130key",
    ]
    separators = ["=", ":", ' = "', "':  '", "\t=", "=\n", "\u00a0=", "==", ""]
    values = [
        HEX,
        HEX[:31],
        HEX.upper(),
        "AKIA" + "0" * 11,
        "AKIA" + "Z" * 12,
        "akia" + "0" * 12,
        "x" * 7,
        "+/_.=-a1",
    ]
    fillers = [
        "",
        "",
        " ",
        "\0",
        "\r\n",
        "😀",
        "ß",
        "e\u0301",
        "\ufeff",
        "\uffff",
        "\U0010ffff",
    ]
    rng = random.Random(0)
    texts = [
        None,
        *(
            "".join(map(rng.choice, [fillers, key_names, separators, values] * (n % 9)))
            for n in range(3000)
        ),
    ]
    texts.append("".join(texts[1:]))
    create_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for text, row in zip(
        texts,
        secret_report(spark, str(tmp_path)).orderBy("doc_id").collect(),
        strict=True,
    ):
        spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in firm_spans(text or "", assignment_group=0)
        ]
        serialized_spans = ",".join(spans)
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(
            map(serialized_spans.count, ("assign", "access", "hex"))
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(","))
