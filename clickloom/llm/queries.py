"""Predefined corpus queries. Each takes a SparkSession and a data directory and applies one operator to a table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from clickloom.llm.chat import ChatTemplate, assemble_conversations, format_turns
from clickloom.llm.decontamination import find_contamination
from clickloom.llm.license_templates import LICENSE_NAMES
from clickloom.llm.licenses import scan_licenses
from clickloom.llm.mixing import plan_mix, schedule, word_count
from clickloom.llm.repeats import remove_repeats
from clickloom.llm.resampling import classify_quality
from clickloom.llm.secret_candidates import RULES
from clickloom.llm.secret_examples import generate_synthetic_findings
from clickloom.llm.secret_scan import SecretModel, scan_secrets
from clickloom.llm.simhash import near_duplicate_groups
from clickloom.llm.top_k import quantize, top_k_search
from clickloom.llm.toxicity import fit_toxicity, score_toxicity
from clickloom.operators.ordering import with_row_numbers
from clickloom.runtime import materialize
from clickloom.sources.tables import table_path

# (progress, weight) knots for a decaying, a constant and a ramp-up schedule, with mean weights 5, 2 and 1.
CURRICULUM = (
    ((0.0, 6.0), (1.0, 4.0)),
    ((0.0, 2.0), (1.0, 2.0)),
    ((0.0, 0.5), (0.5, 0.5), (1.0, 2.5)),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``conversations``."""
    return spark.read.parquet(table_path(data_dir, name))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by quantized inner product for each embedding whose id is divisible by 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantize(col("embedding"))
    )
    return top_k_search(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, leaked benchmark items and maximum coverage of any one item."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "coalesce(array_max(leaks.coverage), 0D) AS coverage",
        "array_join(CAST(leaks.item_id AS array<string>), ',') AS items",
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's baseline matches (MIT, Apache or General Public License by name) and license labels."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    with_baseline = scanned.withColumn(
        "base", F.filter("licenses", lambda match: match.template < len(LICENSE_NAMES))
    )
    return with_baseline.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        _format_labels(col("base.label")).alias("base_labels"),
        _format_labels(col("licenses.label")).alias("labels"),
        coalesce(array_max("licenses.score"), lit(0.0)).alias("score"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's baseline match counts and digest, plus all spans, including the model's detections.

    Baseline matches come from the high-confidence (``is_firm``) rules. Their spans cover the full regex match, so an
    assignment's span runs from the variable name to the end of its value.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    scanned = scan_secrets(docs, SecretModel.fit(generate_synthetic_findings(docs)))
    counts = [
        expr(
            f"bigint(size(filter(secrets, secret -> secret.kind = '{kind}'))) AS n_{kind}"
        )
        for kind in ("assign", "access", "hex")
    ]
    digest = sha2(
        _format_spans(F.filter("secrets", lambda secret: secret.is_firm)), 256
    )
    return scanned.select(
        "doc_id",
        *counts,
        digest.alias("base_sha256"),
        _format_spans(col("secrets")).alias("spans"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and the minimum id in its connected component.

    Documents are connected when their fingerprints are within Hamming distance 2.
    """
    groups = near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format and re-parse each conversation, then compute digests of its turns and of the text used for the loss."""
    template = ChatTemplate()
    parsed = assemble_conversations(format_turns(turns, template)).withColumns(
        {
            "turns": template.parse(col("text")),
            "learnt": template.unescape(
                expr("array_join(filter(segments, segment -> segment.loss).text, '')")
            ),
        }
    )
    return parsed.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        r"sha2(array_join(transform(turns, turn -> turn.role || '\n' || turn.text || '\n'), ''), 256) AS turns_sha256",
        "bigint(length(learnt)) AS loss_chars",
        "sha2(learnt, 256) AS loss_sha256",
        "bigint(length(text)) AS formatted_chars",
        "error",
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to those labelled high quality and flag the ones importance resampling keeps."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return classify_quality(docs, labels).select("doc_id", "log_weight", "keep")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability. A third of the ids (``held_out``) are excluded from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = expr("crc32(binary(string(doc_id))) % 3 <=> 1")
    scored = score_toxicity(
        docs, fit_toxicity(docs, labels.filter(~held_out)), threshold=0.7
    )
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        expr("int(is_toxic) AS predicted"),
    )


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of bytes in duplicated 400-byte substrings and a digest of the remainder, per document."""
    return _removal_digest(
        remove_repeats(read_corpus_table(spark, data_dir, "documents"), min_bytes=400)
    )


def duplicate_flag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend ``repeat_report`` with ``has_duplicates``, which flags documents that had a duplicate span removed."""
    return repeat_report(spark, data_dir).selectExpr(
        "*", "n_removed > 0 AS has_duplicates"
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend ``duplicate_flag_report`` with the number of words in duplicated 50-word passages of any byte length."""
    return _removal_digest(
        remove_repeats(
            read_corpus_table(spark, data_dir, "documents"), min_bytes=400, min_words=50
        ),
        "size(spans) > 0 AS has_duplicates",
        "aggregate(word_spans, 0L, (total, span) -> total + span.end - span.start) AS n_repeated_words",
        "size(word_spans) > 0 AS has_repeated_passage",
    )


def _removal_digest(deduplicated: DataFrame, *extra_exprs: str) -> DataFrame:
    return deduplicated.selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        *extra_exprs,
    )


def assign_round_robin_schedules(docs: DataFrame) -> DataFrame:
    """Assign ``CURRICULUM`` schedules round-robin to the sources, sorted by code point with nulls last."""
    sources = with_row_numbers(
        docs.select("source").distinct(), [asc_nulls_last("source")], "place"
    )
    schedules = array(*map(schedule, CURRICULUM))
    return sources.select(
        "source",
        schedules[(col("place") % len(CURRICULUM)).cast("int")].alias("schedule"),
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words a 5:2:1 curriculum samples from each document, ordered by first training position."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sizes = materialize(
        docs.select("doc_id", "source", word_count().alias("size")), "document-sizes"
    )
    plan = plan_mix(
        sizes,
        assign_round_robin_schedules(sizes),
        col("size"),
        budget_share=1.0,
        max_epochs=3,
    )
    allocations = plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * size(positions) AS taken",
        "get(positions, 0) AS position",
    )
    return allocations.orderBy(asc_nulls_last("position"), "doc_id")


def _format_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


def _format_spans(secrets: Column) -> Column:
    def to_span(secret: Column) -> Column:
        start = when(secret.is_firm, secret.match_start).otherwise(secret.start)
        rule_pos = array_position(lit([rule.kind for rule in RULES]), secret.kind)
        return struct(
            start.alias("start"),
            rule_pos.alias("rule"),
            secret.end.alias("end"),
            secret.kind.alias("kind"),
        )

    spans = sort_array(transform(secrets, to_span))
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )
