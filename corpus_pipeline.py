"""Build an ordered training corpus from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage consumes the previous stage's output. See each operator for how it handles null or empty text, duplicate
rows and empty tables. Input columns outside the ``documents`` schema are dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from clickloom.llm.decontamination import find_contamination
from clickloom.llm.mixing import order_mix, plan_mix, word_count
from clickloom.llm.queries import read_corpus_table, assign_round_robin_schedules
from clickloom.llm.resampling import classify_quality
from clickloom.llm.secret_examples import generate_synthetic_findings
from clickloom.llm.secret_scan import SecretModel, redact_secrets
from clickloom.llm.simhash import drop_near_duplicates
from clickloom.runtime import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling, using those labeled high quality as the target distribution."""
    return (
        classify_quality(docs, read_corpus_table(spark, sf_dir, "labels"))
        .filter("keep")
        .select(*DOCUMENT_COLUMNS)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (SimHash of three-word shingles, Hamming distance <= 2)."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=2
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by a benchmark item."""
    annotated_docs = find_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return annotated_docs.filter("size(leaks) = 0").select(*DOCUMENT_COLUMNS)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each detected secret with a placeholder and recompute ``n_chars``."""
    redacted = redact_secrets(
        docs.select(*DOCUMENT_COLUMNS),
        SecretModel.fit(generate_synthetic_findings(docs)),
    )
    return redacted.withColumn("n_chars", length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence under the 5:2:1 curriculum, in training order."""
    plan = plan_mix(
        docs.select(*DOCUMENT_COLUMNS), assign_round_robin_schedules(docs), word_count()
    )
    return order_mix(plan).select(*DOCUMENT_COLUMNS, "size", "epoch", "position")


STAGES = [
    ("quality_classifier", select_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
