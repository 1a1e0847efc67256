"""Saving and loading fitted models on any file system Spark can access.

Model metadata is stored as JSON; nested arrays, DataFrames and MLlib models are stored alongside it in their own
formats. Nothing is pickled.
"""

import dataclasses
import io
import json
import uuid
from typing import Any

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tabulark.frames import create_local_df
from tabulark.learning.adaboost import AdaBoost, Stump
from tabulark.learning.base import OnlyClass
from tabulark.learning.boosting import BoostedTrees, Ensemble
from tabulark.learning.experiment import LabelModel
from tabulark.learning.forest import RandomForest, Tree
from tabulark.learning.kernel import KernelClassifier
from tabulark.learning.mllib import MLlibClassifier
from tabulark.learning.neighbours import CellTree, NearestNeighbours
from tabulark.learning.network import Network
from tabulark.learning.preparation import FeatureSpec, Preparation
from tabulark.sources.sinks import publish, read_published

_SERIALIZABLE_CLASSES = {
    cls.__name__: cls
    for cls in (
        AdaBoost,
        BoostedTrees,
        CellTree,
        Ensemble,
        FeatureSpec,
        KernelClassifier,
        LabelModel,
        MLlibClassifier,
        NearestNeighbours,
        Network,
        OnlyClass,
        Preparation,
        RandomForest,
        Stump,
        Tree,
    )
}


def save_model(spark: SparkSession, model: Any, path: str) -> None:
    """Save a ``Preparation``, a classifier or a full model. The metadata is written last and commits the new version."""
    arrays = []
    arrays_dir = f"arrays-{uuid.uuid4().hex}"

    def encode(value: Any) -> Any:
        if isinstance(value, list):
            return [encode(item) for item in value]
        if isinstance(value, dict):
            return {"dict": {key: encode(item) for key, item in value.items()}}
        if isinstance(value, np.ndarray):
            np.save(buffer := io.BytesIO(), value, allow_pickle=False)
            arrays.append((len(arrays), buffer.getvalue()))
            return {"array": len(arrays) - 1}
        if isinstance(value, DataFrame):
            subdir = f"table-{uuid.uuid4().hex}"
            value.write.parquet(f"{path}/{subdir}")
            return {"table": subdir}
        if isinstance(value, PipelineModel):
            subdir = f"mllib-{uuid.uuid4().hex}"
            value.save(f"{path}/{subdir}")
            return {"mllib": subdir}
        if dataclasses.is_dataclass(value):
            return {
                type(value).__name__: {
                    name: encode(item) for name, item in vars(value).items()
                }
            }
        return value

    metadata_json = json.dumps(
        {"model": encode(model), "arrays": arrays_dir if arrays else None}
    )
    if arrays:
        create_local_df(spark, arrays, "number INT, content BINARY").write.parquet(
            f"{path}/{arrays_dir}"
        )
    publish(
        create_local_df(spark, [[metadata_json]], "json STRING"), f"{path}/description"
    )


def load_model(spark: SparkSession, path: str) -> Any:
    """Load the latest model saved at ``path`` by :func:`save_model`."""
    metadata_df = read_published(spark, f"{path}/description")
    if metadata_df is None:
        raise FileNotFoundError(
            f"There is no saved model at {path}. Train and save one first."
        )
    metadata = json.loads(metadata_df.first().json)
    arrays = (
        dict(spark.read.parquet(f"{path}/{metadata['arrays']}").collect())
        if metadata["arrays"]
        else {}
    )

    def decode(value: Any) -> Any:
        match value:
            case list():
                return [decode(item) for item in value]
            case {"dict": items}:
                return {key: decode(item) for key, item in items.items()}
            case {"array": index}:
                return np.load(io.BytesIO(arrays[index]), allow_pickle=False)
            case {"table": subdir}:
                return spark.read.parquet(f"{path}/{subdir}")
            case {"mllib": subdir}:
                return PipelineModel.load(f"{path}/{subdir}")
            case dict():
                [(class_name, fields)] = value.items()
                return _SERIALIZABLE_CLASSES[class_name](
                    **{name: decode(item) for name, item in fields.items()}
                )
        return value

    return decode(metadata["model"])
