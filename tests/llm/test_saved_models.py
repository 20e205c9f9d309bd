"""Tests for saving fitted models and reloading them for streaming inference. Insults and tokens are synthetic."""

import pytest
from pyspark.sql.functions import col

from clickloom.llm.resampling import ImportanceModel
from clickloom.llm.saved_models import load_corpus_model, save_corpus_model
from clickloom.llm.secret_examples import generate_synthetic_findings
from clickloom.llm.secret_scan import SecretModel, scan_secrets
from clickloom.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpora import create_documents_df, create_partitioned_df, generate_text

TEXT_SUFFIXES = (
    " you stupid idiot, shut up",
    " ghp_Zq8Lm3Xv9Rt2Wk7Yb4Nc6Hd1Jf5Gs0PaUe",
    *[""] * 6,
)


def apply_models(docs_df, quality_model, toxicity_model, secret_model):
    weighted_df = docs_df.withColumn(
        "log_weight", quality_model.log_weight(col("text"))
    )
    return scan_secrets(score_toxicity(weighted_df, toxicity_model), secret_model)


def test_streaming_scores_from_reloaded_models_match_original_batch_scores(
    spark, tmp_path
):
    docs_df = create_documents_df(
        spark,
        [
            (doc_id, generate_text(doc_id, 60) + TEXT_SUFFIXES[doc_id % 8])
            for doc_id in range(160)
        ],
    )
    fitted_models = [
        ImportanceModel.fit(docs_df.filter("doc_id % 8 > 1"), docs_df),
        fit_toxicity(
            docs_df, create_partitioned_df(spark, [], "doc_id bigint, toxic int")
        ),
        SecretModel.fit(generate_synthetic_findings(docs_df, count=600)),
    ]
    reloaded_models = []
    for model in fitted_models:
        save_corpus_model(spark, model, f"{tmp_path}/model")
        reloaded_models.append(load_corpus_model(spark, f"{tmp_path}/model"))

    docs_df.write.parquet(f"{tmp_path}/landing")
    stream_writer = apply_models(
        spark.readStream.schema(docs_df.schema).parquet(f"{tmp_path}/landing"),
        *reloaded_models,
    ).writeStream
    query = stream_writer.trigger(availableNow=True).start(
        f"{tmp_path}/judged", checkpointLocation=f"{tmp_path}/state"
    )
    query.awaitTermination()
    expected = sorted(apply_models(docs_df, *fitted_models).collect())
    assert sorted(spark.read.parquet(f"{tmp_path}/judged").collect()) == expected
    assert any(row.is_toxic for row in expected) and any(
        row.secrets for row in expected
    )


def test_load_raises_when_directory_has_no_model(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Fit one first"):
        load_corpus_model(spark, str(tmp_path))
