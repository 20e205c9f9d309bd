"""Data selection with importance resampling, or DSIR (Xie, Santurkar, Ma and Liang, 2023).

The target and raw corpora are each modelled as a distribution over hashed unigrams and bigrams. A document's
importance weight is its likelihood ratio under the two models. Adding Gumbel noise to the log weights and taking the
top ``k`` gives a weighted sample without replacement.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, log, shiftrightunsigned, struct, xxhash64

from clickloom.llm.frames import (
    column,
    sample_labels,
    clean_text,
    unique_column_name,
    with_struct_fields,
)
from clickloom.llm.words import MULTIPLIER, Words, mix_hash, text_chunks, text_udf
from clickloom.operators.array_sums import sum_over_partitions
from clickloom.operators.ordering import ValueRanges, with_running_totals
from clickloom.runtime import scratch_tables

BUCKET_BITS = 14
# The target model is smoothed with the raw model as a prior, weighted as this many n-grams.
PRIOR_NGRAMS = 2**19
# Log ratios are quantized to multiples of this, so per-document sums are exact regardless of batching.
LOG_UNIT = 2.0**-20
_REPEAT_TOKEN = 1


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratio of target to raw probability for each hash bucket, in units of ``LOG_UNIT``."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls, target: DataFrame, raw: DataFrame, text_col: str = "text"
    ) -> "ImportanceModel":
        """Fit the model on the n-gram counts of both DataFrames. An empty target gives every text a weight of 1."""
        raw_counts = _count_ngrams(raw, text_col)
        target_counts = _count_ngrams(target, text_col)
        raw_probs = (raw_counts + 1) / (raw_counts + 1).sum()
        target_probs = (target_counts + PRIOR_NGRAMS * raw_probs) / (
            target_counts.sum() + PRIOR_NGRAMS
        )
        return cls(
            np.rint(np.log(target_probs / raw_probs) / LOG_UNIT).astype(np.int32)
        )

    def log_weight(self, text: Column) -> Column:
        """Return the log-likelihood ratio of a text, or 0 if it has no words."""
        log_ratios = self.log_ratios

        def compute_log_weights(texts: pa.Array) -> pa.Array:
            words = Words.of(texts, verbatim=True)
            return pa.array(
                words.totals(log_ratios[_ngram_buckets(words)].sum(axis=0)) * LOG_UNIT
            )

        return text_udf(compute_log_weights, "double")(text)


def importance_resample(
    docs: DataFrame,
    model: ImportanceModel,
    share: float,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``log_weight`` and ``keep``, which flags a Gumbel top-k sample with ``k = ceil(share * row count)``.

    The exact k-th highest score is computed from the scores alone. Weights are then recomputed to avoid shuffling text.

    Noise is derived from a hash of the id and text, so results are deterministic and null ids are supported. Duplicate
    rows tie, and all ties at the threshold are kept. Null and empty texts have a log weight of 0, and long texts are
    not truncated. Empty input produces empty output. Existing columns with the output names are replaced.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must be 0 to 1.")
    row_hash = xxhash64(column(id_col), clean_text(text_col), lit(seed))
    gumbel = -log(-log((shiftrightunsigned(row_hash, 12) + 0.5) / 2.0**52))
    noise_col = unique_column_name(docs, "noise")
    weighted = with_struct_fields(
        docs,
        struct(
            model.log_weight(clean_text(text_col)).alias("log_weight"),
            gumbel.alias(noise_col),
        ),
    )
    score = col("log_weight") + col(noise_col)
    with scratch_tables(docs.sparkSession, "resampling") as store:
        scores = store(weighted.select(score.alias("key")))
        ranges = ValueRanges.fit(scores, "key")
        ranked = with_running_totals(
            scores.groupBy("key").count(),
            ranges,
            {"rows": "count"},
            by=(),
            descending=True,
        )
        sample = ranked.filter(
            f"rows_through - rows_tied < {math.ceil(round(share * ranges.row_count, 6))}"
        )
        threshold = sample.selectExpr("coalesce(min(key), double('inf'))").first()[0]
    return with_struct_fields(
        weighted, struct((score >= threshold).alias("keep"))
    ).drop(noise_col)


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_labelled: int = 200_000,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Run ``importance_resample``, targeting the documents labelled 1 in a sample of up to ``max_labelled`` labels.

    The sampling fraction is the positive label rate plus two standard errors, so that sampling error in the labels does
    not drop good documents. If there are no usable labels (see ``sample_labels``), every document is kept.
    """
    sample = sample_labels(labels, id_col, label_col, max_labelled, seed)
    texts = docs.select(column(id_col).alias("key"), column(text_col).alias("text"))
    labelled = texts.join(sample, "key")
    count, positive_rate = labelled.selectExpr("count(*)", "avg(int(label))").first()
    share = (
        min(
            positive_rate + 2 * math.sqrt(positive_rate * (1 - positive_rate) / count),
            1,
        )
        if count
        else 1
    )
    return importance_resample(
        docs,
        ImportanceModel.fit(labelled.filter("label"), texts),
        share,
        seed,
        id_col,
        text_col,
    )


def _ngram_buckets(words: Words) -> np.ndarray:
    """Return the hash buckets of each token's unigram and of the bigram ending at that token.

    A token equal to its predecessor is replaced with ``_REPEAT_TOKEN``, as hashing would obscure the repetition rate.
    """
    is_first = np.zeros(len(words.hashes) + 1, bool)
    is_first[words.bounds] = True
    has_prev = ~is_first[:-1]
    tokens = np.where(
        has_prev & (words.hashes == np.roll(words.hashes, 1)),
        np.uint64(_REPEAT_TOKEN),
        words.hashes,
    )
    bigrams = mix_hash(np.roll(tokens, 1) * has_prev * np.uint64(MULTIPLIER) + tokens)
    return np.stack([tokens, bigrams]).view(np.int64) & (2**BUCKET_BITS - 1)


def _count_ngrams(docs: DataFrame, text_col: str) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
        counts = np.zeros(2**BUCKET_BITS, np.int64)
        for batch in batches:
            for chunk in text_chunks(batch[0]):
                counts += np.bincount(
                    _ngram_buckets(Words.of(chunk, verbatim=True)).ravel(),
                    minlength=len(counts),
                )
        return [counts]

    texts = docs.select(clean_text(text_col).alias("text"))
    return sum_over_partitions(
        texts, texts.rdd.getNumPartitions(), count_partition, [2**BUCKET_BITS]
    )[0]
