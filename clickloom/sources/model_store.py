"""Model persistence as plain Parquet tables that any engine can read.

Each save of a click model creates a new version folder containing ``model_inputs`` (encoding), ``model.json`` (name
and input lists) and the parameters: ``saved_trees``, ``saved_network`` or, in MLlib's native format, ``pipeline``. A
journal entry then commits that version as current. Earlier versions are retained. An unversioned folder may hold the
tables of several models, which are loaded by name. A segment model is stored in the ``saved_centers`` table.
"""

import uuid
from operator import call

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from clickloom.models.encoding import MAX_MODEL_BYTES, Encoding, Slot
from clickloom.models.inference import ClickModel, EstimatorModel
from clickloom.models.network import NETWORK_NAME, NetworkModel
from clickloom.models.segments import SegmentModel
from clickloom.models.trees import TreeModel
from clickloom.runtime import run_concurrently
from clickloom.schemas import NUMERIC_INPUTS, TABLE_SCHEMAS, CATEGORICAL_INPUTS
from clickloom.sources import folders
from clickloom.sources.journal import Journal
from clickloom.sources.tables import read_table, table_path

PARAMETER_TABLES = {
    TreeModel: "saved_trees",
    NetworkModel: "saved_network",
    EstimatorModel: "pipeline",
}


class ModelNotFoundError(FileNotFoundError):
    """Raised when no usable model exists at the expected location."""


def save_model(spark: SparkSession, model: ClickModel, folder: str) -> str:
    """Save a click model as the current version in ``folder`` and return the version's path.

    The commit is atomic: readers load the previous model while the save is in progress, or if it fails partway.
    """
    version = f"version-{uuid.uuid4().hex}"
    parameter_table = PARAMETER_TABLES[type(model)]
    path = f"{folder}/{version}"

    def write_parameters() -> None:
        if isinstance(model, EstimatorModel):
            model.pipeline.save(f"{path}/{parameter_table}")
            _check_size(spark, f"{path}/{parameter_table}")
        else:
            save_parameters(spark, model.to_table(), path, parameter_table)

    run_concurrently(
        spark,
        call,
        [write_parameters, lambda: save_encoding(spark, model.encoding, path)],
    )
    manifest = {
        "model_name": model.name,
        "parameters": parameter_table,
        "text_inputs": CATEGORICAL_INPUTS,
        "number_inputs": NUMERIC_INPUTS,
        "input_width": model.encoding.width,
    }
    folders.write_json_document(spark, f"{path}/model.json", manifest)
    Journal(spark, f"{folder}/_versions").record(version, manifest)
    return path


def load_model(spark: SparkSession, folder: str, name: str | None = None) -> ClickModel:
    """Load the current click model from ``folder``, or select one by ``name`` if the folder holds several."""
    parameter_table = PARAMETER_TABLES[
        NetworkModel if name == NETWORK_NAME else TreeModel
    ]
    if entry := Journal(spark, f"{folder}/_versions").latest():
        if name not in (None, entry["model_name"]):
            raise ModelNotFoundError(
                f"The model in {folder} is {entry['model_name']}, not {name}."
            )
        name = entry["model_name"]
        parameter_table = entry["parameters"]
        folder = f"{folder}/{entry['step']}"
    if name is None:
        raise ModelNotFoundError(
            f"No model has been saved to {folder}. Train one first."
        )
    if parameter_table == PARAMETER_TABLES[EstimatorModel]:
        return EstimatorModel(
            name,
            load_encoding(spark, folder),
            PipelineModel.load(f"{folder}/{parameter_table}"),
        )
    if parameter_table == PARAMETER_TABLES[NetworkModel]:
        return NetworkModel.from_table(
            name,
            load_encoding(spark, folder),
            _load_table(spark, folder, parameter_table),
        )
    models = load_tree_models(spark, folder)
    if name not in models:
        raise ModelNotFoundError(
            f"There is no model called {name} in {folder}, only {sorted(models)}."
        )
    return models[name]


def load_tree_models(spark: SparkSession, folder: str) -> dict[str, TreeModel]:
    """Load all tree models in a folder, keyed by name."""
    encoding = load_encoding(spark, folder)
    trees = _load_table(spark, folder, "saved_trees")
    return {
        name: TreeModel.from_table(
            name, encoding, trees.filter(pc.equal(trees["model_name"], name))
        )
        for name in sorted(trees["model_name"].unique().to_pylist())
    }


def save_encoding(spark: SparkSession, encoding: Encoding, folder: str) -> None:
    """Write the ``model_inputs`` table."""
    slots = [
        {"slot": position, **slot._asdict()}
        for position, slot in enumerate(encoding.slots)
    ]
    save_parameters(spark, pa.Table.from_pylist(slots), folder, "model_inputs")


def load_encoding(spark: SparkSession, folder: str) -> Encoding:
    """Read the ``model_inputs`` table."""
    slots = (
        _load_table(spark, folder, "model_inputs").sort_by("slot").drop_columns("slot")
    )
    return Encoding(tuple(Slot(**slot) for slot in slots.to_pylist()))


def save_segment_model(spark: SparkSession, model: SegmentModel, folder: str) -> None:
    """Save the scaling factors and cluster centers in one table, overwriting any existing model."""
    model.to_frame(spark).write.parquet(
        table_path(folder, "saved_centers"), mode="overwrite"
    )


def load_segment_model(spark: SparkSession, folder: str) -> SegmentModel:
    """Read the ``saved_centers`` table."""
    segments = (
        _load_table(spark, folder, "saved_centers").sort_by("segment").to_pylist()
    )
    return SegmentModel(
        tuple(segments[0]["divisors"]),
        {row["segment"]: tuple(row["center"]) for row in segments},
    )


def save_parameters(
    spark: SparkSession, parameters: pa.Table, folder: str, name: str
) -> None:
    """Write a model table, then raise ``ValueError`` if it is too large to load back."""
    df = spark.createDataFrame(parameters, StructType.fromDDL(TABLE_SCHEMAS[name]))
    df.coalesce(1).write.parquet(table_path(folder, name), mode="overwrite")
    _check_size(spark, table_path(folder, name))


def _check_size(spark: SparkSession, path: str) -> None:
    if folders.size(spark, path) > MAX_MODEL_BYTES:
        raise ValueError(
            f"{path} holds more than the {MAX_MODEL_BYTES:,} bytes that a model may have."
        )


def _load_table(spark: SparkSession, folder: str, name: str) -> pa.Table:
    path = table_path(folder, name)
    if not folders.exists(spark, path):
        raise ModelNotFoundError(
            f"No model has been saved to {folder}: {path} is missing. Train one first."
        )
    _check_size(spark, path)
    table = read_table(spark, folder, name).toArrow()
    if table.num_rows == 0:
        raise ModelNotFoundError(f"{path} is empty.")
    return table
