"""Wrap and load JVM tree ensemble models without eagerly fetching their trees."""

from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.ml import Model, PipelineModel, Transformer
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.regression import GBTRegressionModel
from pyspark.ml.util import DefaultParamsReader, JavaMLReader
from pyspark.ml.wrapper import JavaParams
from pyspark.sql import SparkSession

_ENSEMBLE_CLASSES = {
    cls.__name__: cls
    for cls in (
        GBTClassificationModel,
        GBTRegressionModel,
        RandomForestClassificationModel,
    )
}


def from_jvm(java_stage: JavaObject) -> Transformer:
    """Wrap a fitted JVM stage in the corresponding PySpark model.

    PySpark discovers a new model's params by reading all its attributes. For an ensemble this wraps
    and stringifies every tree, at 40 ms each, so cached properties are deferred until first use.
    """
    cls = _ENSEMBLE_CLASSES.get(java_stage.getClass().getSimpleName())
    if cls is None:
        return JavaParams._from_java(java_stage)
    model = cls()
    deferred = [
        name
        for name in dir(cls)
        if isinstance(getattr(cls, name, None), cached_property)
    ]
    vars(model).update(dict.fromkeys(deferred))
    model._java_obj = java_stage
    model._create_params_from_java()
    model._resetUid(java_stage.uid())
    model._transfer_params_from_java()
    for name in deferred:
        delattr(model, name)
    return model


def load_ensemble(model_class: type[Model], folder: str) -> Model:
    """Load an ensemble like ``model_class.load``, without eagerly fetching its trees."""
    return from_jvm(JavaMLReader(model_class)._jread.load(folder))


def load_pipeline(spark: SparkSession, folder: str) -> PipelineModel:
    """Load a pipeline like ``PipelineModel.load``, fetching trees lazily for JVM pipelines."""
    if (
        DefaultParamsReader.loadMetadata(folder, spark)["paramMap"].get("language")
        == "Python"
    ):
        return PipelineModel.load(folder)
    java_obj = JavaMLReader(PipelineModel)._jread.load(folder)
    return PipelineModel([from_jvm(stage) for stage in java_obj.stages()])._resetUid(
        java_obj.uid()
    )
