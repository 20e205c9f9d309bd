"""Save and load fitted quality, toxicity and secret models so that later batches and streams are scored consistently.

Models are stored as plain JSON, so loading one never executes code from the model directory.
"""

import uuid
from dataclasses import fields, is_dataclass
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from clickloom.llm.resampling import ImportanceModel
from clickloom.llm.secret_scan import SecretModel
from clickloom.llm.toxicity import ToxicityModel
from clickloom.sources.journal import Journal

CorpusModel = ImportanceModel | SecretModel | ToxicityModel
MODEL_CLASSES = {
    cls.__name__: cls for cls in (ImportanceModel, SecretModel, ToxicityModel)
}


def save_corpus_model(spark: SparkSession, model: CorpusModel, model_dir: str) -> None:
    """Atomically save ``model`` as the latest version in ``model_dir``. Earlier versions are retained."""
    Journal(spark, model_dir).record(
        uuid.uuid4().hex, {"kind": type(model).__name__, "model": _serialize(model)}
    )


def load_corpus_model(spark: SparkSession, model_dir: str) -> CorpusModel:
    """Load the latest model from ``model_dir``. It produces the same scores as the model that was saved."""
    entry = Journal(spark, model_dir).latest()
    if entry is None:
        raise FileNotFoundError(
            f"No corpus model has been saved to {model_dir}. Fit one first."
        )
    return _deserialize(MODEL_CLASSES[entry["kind"]], entry["model"])


def _serialize(value: Any) -> Any:
    if is_dataclass(value):
        return {
            field.name: _serialize(getattr(value, field.name))
            for field in fields(value)
        }
    if isinstance(value, np.ndarray):
        return {
            "type": value.dtype.name,
            "shape": value.shape,
            "values": value.ravel().tolist(),
        }
    return value


def _deserialize(cls: type, data: Any) -> Any:
    if is_dataclass(cls):
        return cls(
            **{
                field.name: _deserialize(field.type, data[field.name])
                for field in fields(cls)
            }
        )
    if cls is np.ndarray:
        return np.array(data["values"], data["type"]).reshape(data["shape"])
    return cls(data)
