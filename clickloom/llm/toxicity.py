"""Toxicity scoring with weak supervision.

Weak voters (labelling functions) are applied to every document. A label model, fitted to the vote patterns of the whole
corpus, estimates their accuracies and correlations and combines their votes into a probability. A linear classifier
over hashed words and stems is trained on these soft labels, so it generalizes to words that no voter covers.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, xxhash64

from clickloom.llm.frames import column, sample_labels, clean_text, with_struct_fields
from clickloom.llm.label_model import LabelModel
from clickloom.llm.optimizer import logistic_loss, minimize, sigmoid
from clickloom.llm.voters import Voters
from clickloom.llm.words import Words, text_udf

BUCKET_BITS = 20
WEIGHT_PENALTY = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """The voters, the fitted label model and the classifier: one weight per hash bucket in ``buckets``, plus a bias."""

    voters: Voters
    label_model: LabelModel
    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Predict the probability that a text is toxic, using only word features."""
        voters = self.voters
        buckets = self.buckets
        weights = self.weights
        bias = self.bias

        def score_batch(texts: pa.Array) -> pa.Array:
            dense_weights = np.zeros(2**BUCKET_BITS, np.float32)
            dense_weights[buckets] = weights
            doc_idx, bucket_idx, values = _extract_features(
                Words.with_stems(texts), voters
            )
            return pa.array(
                sigmoid(
                    bias
                    + np.bincount(
                        doc_idx, dense_weights[bucket_idx] * values, len(texts)
                    )
                )
            )

        return text_udf(score_batch, "double")(text)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_labelled: int = 50_000,
    sample_bytes: int = 32 * 2**20,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit the voters, label model and classifier. If ``labels`` is empty, only the built-in voters are used.

    Up to ``max_labelled`` labels (see ``sample_labels``) are used to mine additional lexicons and to anchor the label
    model, which is fitted on the votes of all documents. The classifier is fitted on a hash-based sample of about
    ``sample_bytes`` of text.
    """
    texts_df = docs.select(
        column(id_col).alias("key"), clean_text(text_col).alias("text")
    )
    sampled_labels_df = sample_labels(labels, id_col, label_col, max_labelled, seed)
    voters = Voters.fit(texts_df.join(sampled_labels_df, "key"))

    def apply_voters(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(bytes, voters.vote(texts, Words.with_stems(texts))), pa.binary()
        )

    votes_df = texts_df.join(sampled_labels_df, "key", "left").select(
        text_udf(apply_voters, "binary")("text").alias("votes"), "label"
    )
    # The number of distinct vote patterns collected is bounded by the number of voters, regardless of corpus size.
    patterns = (
        votes_df.groupBy("votes", col("label").cast("double").alias("label"))
        .count()
        .toArrow()
    )
    patterns = patterns.sort_by([("votes", "ascending"), ("label", "ascending")])
    label_model = LabelModel.fit(
        _vote_matrix(patterns, voters),
        patterns["count"].to_numpy(),
        patterns["label"].to_numpy(),
    )

    sample = _training_sample(texts_df, voters, sample_bytes, seed)
    return ToxicityModel(
        voters,
        label_model,
        *_fit_logistic_regression(
            sample, label_model.posterior(_vote_matrix(sample, voters))
        ),
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.7,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``score`` column in [0, 1] and an ``is_toxic`` flag that is true when ``score >= threshold``.

    Null and empty texts get the bias-only score, and long texts are not truncated. Identical texts get identical
    scores, empty input gives empty output, and existing columns with these names are overwritten.
    """
    scored_df = with_struct_fields(
        docs, struct(model.score(clean_text(text_col)).alias("score"))
    )
    return with_struct_fields(
        scored_df, struct((col("score") >= threshold).alias("is_toxic"))
    )


def _extract_features(
    words: Words, voters: Voters
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features as arrays of document index, hash bucket and value.

    Each value is the square root of the bucket's relative frequency in the document. Bucket 0 pools lexicon matches.
    """
    doc_idx = words.owners << BUCKET_BITS
    keys = np.concatenate(
        [
            doc_idx | words.hashes.view(np.int64) & (2**BUCKET_BITS - 1),
            doc_idx[voters.listed(words)],
        ]
    )
    keys, counts = np.unique(keys, return_counts=True)
    doc_idx = keys >> BUCKET_BITS
    return (
        doc_idx,
        keys & (2**BUCKET_BITS - 1),
        np.sqrt(counts / words.counts[doc_idx]).astype(np.float32),
    )


def _vote_matrix(table: pa.Table, voters: Voters) -> np.ndarray:
    return np.frombuffer(b"".join(table["votes"].to_pylist()), np.int8).reshape(
        -1, voters.count
    )


def _training_sample(
    texts_df: DataFrame, voters: Voters, sample_bytes: int, seed: int
) -> pa.Table:
    """Collect votes and features for a sample of the distinct texts, in deterministic order."""

    def featurize_batch(texts: pa.Array) -> pa.Array:
        words = Words.with_stems(texts)
        doc_idx, buckets, values = _extract_features(words, voters)
        offsets = np.searchsorted(doc_idx, np.arange(len(texts) + 1))
        feature_arrays = [
            pa.ListArray.from_arrays(offsets, array)
            for array in (buckets.astype(np.int32), values)
        ]
        votes = pa.array(map(bytes, voters.vote(texts, words)), pa.binary())
        return pa.StructArray.from_arrays(
            [votes, *feature_arrays], ["votes", "buckets", "values"]
        )

    total_bytes = texts_df.selectExpr(
        "coalesce(sum(octet_length(text) + 64), 1)"
    ).first()[0]
    hashed_df = texts_df.select("text", xxhash64("text", lit(seed)).alias("draw"))
    sample_df = hashed_df.filter(
        F.abs(col("draw") / 2.0**63) <= sample_bytes / total_bytes
    ).distinct()
    features = text_udf(
        featurize_batch, "votes binary, buckets array<int>, values array<float>"
    )("text")
    return (
        with_struct_fields(sample_df, features).drop("text").toArrow().sort_by("draw")
    )


def _fit_logistic_regression(
    sample: pa.Table, posteriors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit a logistic regression on soft labels, using the buckets associated with toxic texts.

    Features are scaled by their log-count ratio (Wang and Manning, 2012), so discriminative ones are regularized less.
    """
    bucket_lists = sample["buckets"].combine_chunks()
    doc_idx, buckets = (
        bucket_lists.value_parent_indices().to_numpy(),
        bucket_lists.flatten().to_numpy(),
    )
    toxic_freq, doc_freq = (
        np.bincount(buckets, bin_weights, 2**BUCKET_BITS)
        for bin_weights in (posteriors[doc_idx], None)
    )
    base_rate = (posteriors.sum() + 0.5) / (len(posteriors) + 2)
    log_ratios = np.log((toxic_freq + 4 * base_rate) / (doc_freq + 4) / base_rate)
    selected_idx = np.flatnonzero(
        (
            (log_ratios > np.log(2)) & (toxic_freq > 1.5)
            | (np.arange(len(doc_freq)) == 0)
        )[buckets]
    )
    selected_buckets, feature_idx = np.unique(
        buckets[selected_idx], return_inverse=True
    )
    doc_idx, values = (
        doc_idx[selected_idx],
        sample["values"].combine_chunks().flatten().to_numpy()[selected_idx]
        * log_ratios[buckets[selected_idx]],
    )

    prior_logit = np.log(base_rate / (1 - base_rate))

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = (
            prior_logit
            + weights[-1]
            + np.bincount(doc_idx, weights[feature_idx] * values, len(posteriors))
        )
        loss, errors = logistic_loss(logits, posteriors)
        gradient = np.append(
            np.bincount(feature_idx, errors[doc_idx] * values, len(selected_buckets)),
            errors.sum(),
        )
        return (
            loss + WEIGHT_PENALTY * (weights @ weights) / 2,
            gradient + WEIGHT_PENALTY * weights,
        )

    params = minimize(objective, len(selected_buckets) + 1)
    return (
        selected_buckets,
        params[:-1] * log_ratios[selected_buckets],
        float(prior_logit + params[-1]),
    )
