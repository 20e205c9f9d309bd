"""Secret detection and redaction: patterns find candidates, and a character-level network scores each in context."""

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct

from clickloom.llm.char_network import AFTER, BEFORE, CharNetwork, encode
from clickloom.llm.frames import bounded_sample, column, clean_text, with_struct_fields
from clickloom.llm.optimizer import logistic_loss, minimize, sigmoid
from clickloom.llm.secret_candidates import RULES, Candidate, find_candidates
from clickloom.llm.words import arrow_type, text_udf

CALIBRATION_STRIDE = 4
_SECRETS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, probability: double, is_firm: boolean, "
    "match_start: bigint>>"
)


@dataclass(frozen=True)
class SecretModel:
    """A character-level network with its Platt scaling parameters and decision threshold."""

    network: CharNetwork
    slope: float
    intercept: float
    threshold: float

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        min_recall: float = 0.98,
        max_findings: int = 20_000,
        epochs: int = 6,
        seed: int = 42,
    ) -> "SecretModel":
        """Train on a hash-based sample of at most ``max_findings`` distinct ``(before, candidate, after, is_secret)``.

        Every fourth finding of each label is held out to calibrate the logits (Platt, 1999) and to select the highest
        threshold that still achieves ``min_recall``. Unlabelled findings are skipped and null strings are treated as
        empty. Raises ``ValueError`` if either label has fewer than two findings.
        """
        text_cols = [
            clean_text(name).alias(name) for name in ("before", "candidate", "after")
        ]
        labelled_df = findings.select(
            *text_cols, col("is_secret").cast("boolean")
        ).dropna()
        rows = bounded_sample(labelled_df, max_findings, seed).collect()
        labels = np.array([row.is_secret for row in rows], bool)
        if min(labels.sum(), (~labels).sum()) < 2 or not 0 < min_recall <= 1:
            raise ValueError(
                "Training needs two findings or more of each label, and a min_recall within 0..1."
            )
        holdout_idx = np.concatenate(
            [
                np.flatnonzero(labels == label)[::CALIBRATION_STRIDE]
                for label in (False, True)
            ]
        )
        train_idx = np.setdiff1d(np.arange(len(rows)), holdout_idx)
        encoded = [encode(*rows[i][:3]) for i in train_idx]
        network = CharNetwork.fit(
            np.vstack(encoded),
            labels[train_idx].repeat(list(map(len, encoded))),
            epochs,
            seed,
        )

        logits = _max_logits(network, (rows[i][:3] for i in holdout_idx))
        slope, intercept = _fit_platt_scaling(logits, labels[holdout_idx])
        positive_probs = np.sort(
            sigmoid(slope * logits[labels[holdout_idx]] + intercept)
        )
        return cls(
            network,
            slope,
            intercept,
            float(positive_probs[-math.ceil(min_recall * len(positive_probs))]),
        )

    def probabilities(self, findings: Iterable[tuple[str, str, str]]) -> np.ndarray:
        """Return the calibrated probability that the candidate is a secret for each ``(before, candidate, after)``."""
        return sigmoid(
            self.slope * _max_logits(self.network, findings) + self.intercept
        )

    def judge(self, text: str, candidates: list[Candidate]) -> list[dict]:
        """Return the candidates to report as secrets.

        Matches of ``is_firm`` rules are always reported. Others must meet the threshold and extend past the spans
        already reported.
        """
        spans = ((candidate.start, candidate.end) for candidate in candidates)
        findings = (
            (text[max(pos - BEFORE, 0) : pos], text[pos:end], text[end : end + AFTER])
            for pos, end in spans
        )
        secrets, reported_end = [], 0
        for (start, rule_idx, end, match_start), probability in zip(
            candidates, self.probabilities(findings).tolist()
        ):
            kind = RULES[rule_idx].kind
            is_firm = RULES[rule_idx].is_firm
            if is_firm or (probability >= self.threshold and end > reported_end):
                span = {"start": start, "end": end, "match_start": match_start}
                secrets.append(
                    {
                        "kind": kind,
                        "probability": probability,
                        "is_firm": is_firm,
                        **span,
                    }
                )
                reported_end = max(reported_end, end)
        return secrets


def scan_secrets(
    docs: DataFrame, model: SecretModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``secrets`` array of ``(kind, start, end, probability, is_firm, match_start)``, sorted by start, then rule.

    Offsets are in code points, and the secret spans ``[start, end)``. ``match_start`` is the start of the full pattern
    match, which includes the variable name in an assignment.

    Null and empty texts get an empty array. Long texts and candidates are not truncated. Duplicate rows are preserved,
    empty input gives empty output, and an existing ``secrets`` column is overwritten.
    """
    secrets_type = arrow_type(_SECRETS_SCHEMA)

    def scan_batch(texts: pa.Array) -> pa.Array:
        secrets_by_row = {
            i: model.judge(text, candidates)
            for i, text, candidates in find_candidates(texts)
        }
        return pa.array(
            [secrets_by_row.get(i, []) for i in range(len(texts))], secrets_type
        )

    return with_struct_fields(
        docs,
        struct(
            text_udf(scan_batch, _SECRETS_SCHEMA)(clean_text(text_col)).alias("secrets")
        ),
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    marker: str = "[REDACTED]",
    text_col: str = "text",
) -> DataFrame:
    """Replace secrets found by ``scan_secrets`` with ``marker``, merging overlapping spans. Null texts stay null."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted = [None] * len(texts)
        for i, text, candidates in find_candidates(texts):
            segments, cursor = [], 0
            for secret in model.judge(text, candidates):
                if secret["start"] >= cursor:
                    segments.append(text[cursor : secret["start"]])
                cursor = max(cursor, secret["end"])
            redacted[i] = marker.join([*segments, text[cursor:]]) if segments else None
        return pa.array(redacted, pa.string())

    return docs.withColumn(
        text_col,
        coalesce(
            text_udf(redact_batch, "string")(clean_text(text_col)), column(text_col)
        ),
    )


def _max_logits(
    network: CharNetwork, findings: Iterable[tuple[str, str, str]]
) -> np.ndarray:
    """Return the maximum logit over each finding's encoded rows."""
    encoded = [encode(*finding) for finding in findings]
    offsets = np.cumsum([0, *map(len, encoded[:-1])])
    return np.maximum.reduceat(network.logits(np.vstack(encoded)), offsets).astype(
        np.float64
    )


def _fit_platt_scaling(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept. Label smoothing keeps the optimum finite on separable data."""
    targets = np.where(
        labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
    )
    inputs = np.column_stack([logits, np.ones(len(logits))])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, errors = logistic_loss(inputs @ params, targets)
        return loss, errors @ inputs

    return tuple(minimize(objective, 2).tolist())
