"""Saving and loading the scoring bundle.

A bundle is a Spark ML ``PipelineModel`` (fill gaps with stored medians and
derive the no-history flag, assemble the 13 inputs, classify) plus a small
JSON record of the feature names, medians and high-value cutoff.  Every
stage is built in, so the bundle loads anywhere Spark runs, and both parts
are written through Spark to the same (shared) folder.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession

from returnrisk.constants import FEATURES, MODEL_INPUTS
from returnrisk.sources.forest import StoredForest, fraud_probability, store_forest
from returnrisk.sources.tables import MissingSourceError

_INPUT_PREFIX = "_in_"


class Bundle:
    """A model with what it needs for scoring; a saved one is read from ``folder`` when it is asked for."""

    def __init__(
        self, model: PipelineModel | None, features: list[str], medians: dict[str, float], cutoff: float | None,
        folder: str | None = None, importances: list[float] | None = None,
    ):
        self.features, self.medians, self.cutoff, self.folder = features, medians, cutoff, folder
        if model is not None:
            self.model = model
        if importances is not None:
            self.importances = importances

    @cached_property
    def model(self) -> PipelineModel:
        return PipelineModel.load(self.folder)

    @property
    def classifier(self):
        return self.model.stages[-1]

    @cached_property
    def importances(self) -> list[float]:
        """Importance of each feature in the order of the model."""
        if isinstance(self.model, StoredForest):
            return self.model.importances
        return self.classifier.featureImportances.toArray().tolist() if self.model.stages else []

    @cached_property
    def probability(self) -> Callable[[Column], Column]:
        """From a column of feature arrays to the fraud probability."""
        spark = SparkSession.active()
        return fraud_probability(spark, self.folder or store_forest(spark, self.model))

    def scored(self, df: DataFrame) -> DataFrame:
        """``df`` with the fraud probability of each row, gaps filled for the model only."""
        ready = filled_assembler("_features").transform(filling_stage(self.medians).transform(df))
        return ready.select(*df.columns, self.probability(vector_to_array("_features")).alias("fraud_probability"))


def filling_stage(medians: dict[str, float]) -> SQLTransformer:
    """Adds ``_in_<feature>`` columns: features with NULLs filled, and the flag.

    The flag is taken from the unfilled ``days_since_last_return``; the
    original columns are left untouched.
    """
    parts = [
        f"coalesce(CAST(`{c}` AS DOUBLE), CAST({float(medians[c])!r} AS DOUBLE)) AS `{_INPUT_PREFIX}{c}`"
        for c in FEATURES
    ]
    flag = "CAST(CAST(`days_since_last_return` IS NULL AS INT) AS DOUBLE)"
    parts.append(f"coalesce({flag}, CAST({float(medians['is_first_return'])!r} AS DOUBLE)) AS `{_INPUT_PREFIX}is_first_return`")
    return SQLTransformer(statement="SELECT *, " + ", ".join(parts) + " FROM __THIS__")


def filled_assembler(output: str) -> VectorAssembler:
    return VectorAssembler(inputCols=[f"{_INPUT_PREFIX}{c}" for c in MODEL_INPUTS], outputCol=output)


def scoring_model(fitted: PipelineModel, medians: dict[str, float]) -> PipelineModel:
    """Wrap a classifier fitted on filled inputs into a model for raw rows."""
    if isinstance(fitted, StoredForest):
        return fitted.after([filling_stage(medians), filled_assembler(fitted.inputs[0].getOutputCol())])
    return PipelineModel(stages=[filling_stage(medians), filled_assembler(fitted.stages[0].getOutputCol()), fitted.stages[-1]])


def save_bundle(spark: SparkSession, path: str, bundle: Bundle) -> None:
    """Write the bundle to ``path``, replacing an earlier one.

    The model goes to a folder of its own and the metadata, written last, names it.
    If the job stops in between, the earlier bundle stays whole.
    """
    folder = f"model-{uuid.uuid4().hex}"
    bundle.model.save(f"{path}/{folder}")
    meta = {"features": bundle.features, "medians": bundle.medians, "cutoff": bundle.cutoff, "model": folder, "importances": bundle.importances}
    spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{path}/meta"
    )


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    """Read a bundle; :class:`MissingSourceError` when none was saved there, and other faults as they are."""
    try:
        meta = json.loads(spark.read.text(f"{path}/meta").first()["value"])
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        raise MissingSourceError(f"no bundle at {path}") from err
    folder = f"{path}/{meta.get('model', 'model')}"
    return Bundle(None, meta["features"], meta["medians"], meta["cutoff"], folder, meta.get("importances"))
