"""Save and load fitted models so they can be reused across corpora and runs.

Models are serialised as JSON containing the class name and fields, with arrays stored as lists.
Loading never executes code from the file, and all numeric values round-trip exactly.
"""

import dataclasses
import json
import posixpath
from typing import Any, TypeVar

import numpy as np
from pyspark.sql import SparkSession

from ridetally.sources.small_files import SmallFiles

Model = TypeVar("Model")


def save_model(spark: SparkSession, model: Any, path: str) -> None:
    """Write a `ByteNetwork`, `Forest`, `RandomnessModel` or `KMeansTree` to a new file."""
    fields = model._asdict() if isinstance(model, tuple) else dataclasses.asdict(model)
    content = json.dumps(
        {"kind": type(model).__name__, "fields": fields}, default=_spelt_out
    )
    directory, filename = posixpath.split(path)
    SmallFiles(spark, directory or ".").create(filename, content)


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load a saved model. Raises ValueError if the stored type is not `model_class`."""
    directory, filename = posixpath.split(path)
    payload = json.loads(
        SmallFiles(spark, directory or ".").read(filename), object_hook=_restored
    )
    if payload["kind"] != model_class.__name__:
        raise ValueError(
            f"{path} holds a {payload['kind']}, not a {model_class.__name__}"
        )
    return model_class(**payload["fields"])


def _spelt_out(value: np.ndarray | np.generic) -> Any:
    if isinstance(value, np.generic):
        return value.item()
    return {
        "dtype": value.dtype.name,
        "shape": value.shape,
        "values": value.ravel().tolist(),
    }


def _restored(obj: dict) -> Any:
    if "dtype" not in obj:
        return obj
    return np.array(obj["values"], obj["dtype"]).reshape(obj["shape"])
