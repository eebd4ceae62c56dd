"""Outlier trimming and feature scaling as Spark ML stages, for use in a `Pipeline` with any MLlib model."""

import json
from collections.abc import Callable
from dataclasses import asdict
from typing import TypeVar

import numpy as np
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cohorts import Fitted
from tillroll.operators.outliers import IQR_MULTIPLIER, Fences, Trimming
from tillroll.operators.scaling import Scaler, Scaling

T = TypeVar("T")


class _PersistableStage(HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Base stage that accepts params as keyword arguments and stores all state in them so it can be persisted."""

    def __init__(self, **params):
        super().__init__()
        self._set(**params)


class _HasFittedState(Params):
    fitted = Param(
        Params._dummy(),
        "fitted",
        "fitted values per column and cohort, as JSON",
        TypeConverters.toString,
    )

    def _fitted_values(self, deserialize: Callable[[dict], T]) -> Fitted[T]:
        state = json.loads(self.getOrDefault(self.fitted))
        return {
            name: {
                int(cohort): deserialize(fields) for cohort, fields in by_cohort.items()
            }
            for name, by_cohort in state.items()
        }


class _HasTransforms(HasOutputCols):
    transforms = Param(
        Params._dummy(),
        "transforms",
        "the transform of each input column",
        TypeConverters.toListString,
    )

    def _transform_by_column(self) -> dict[str, str]:
        return dict(
            zip(self.getInputCols(), self.getOrDefault(self.transforms), strict=True)
        )


class OutlierTrimmer(Estimator, _PersistableStage):
    """Fits Tukey fences to `inputCols` sequentially, each on the rows within the previous columns' fences."""

    multiplier = Param(
        Params._dummy(),
        "multiplier",
        "interquartile ranges to a fence",
        TypeConverters.toFloat,
    )

    def __init__(self, **params):
        super().__init__(**params)
        self._setDefault(multiplier=IQR_MULTIPLIER)

    def _fit(self, dataset: DataFrame) -> "OutlierTrimmerModel":
        trimming = Trimming.fit(
            dataset, self.getInputCols(), self.getOrDefault(self.multiplier)
        )
        return self._copyValues(
            OutlierTrimmerModel(fitted=json.dumps(trimming.fences, default=asdict))
        )


class OutlierTrimmerModel(Model, _PersistableStage, _HasFittedState):
    """Keeps the rows within the fitted Tukey fences."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return Trimming(self._fitted_values(lambda fields: Fences(**fields))).apply(
            dataset
        )


class FeatureScaler(Estimator, _PersistableStage, _HasTransforms):
    """Fits the corresponding entry of `transforms` to each of `inputCols`, then standardises into `outputCols`."""

    def _fit(self, dataset: DataFrame) -> "FeatureScalerModel":
        scaling = Scaling.fit(dataset, self._transform_by_column())
        return self._copyValues(
            FeatureScalerModel(fitted=json.dumps(scaling.scalers, default=asdict))
        )


class FeatureScalerModel(Model, _PersistableStage, _HasTransforms, _HasFittedState):
    """Adds the transformed and standardised columns. All other columns pass through."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scaling = Scaling(
            self._transform_by_column(), self._fitted_values(Scaler.from_fields)
        )
        return scaling.apply(dataset, self.getOutputCols())


def fit_ranked_kmeans(
    kmeans: KMeans, points: DataFrame, feature_cols: list[str]
) -> list[Transformer]:
    """Fit k-means and return stages that add a `cluster_id`, in ascending order of the centroids' last feature.

    MLlib's cluster ids depend on partitioning, and it rejects inputs with fewer than two rows. Two zero-weight
    padding rows are therefore always added; they do not affect the centroids.
    """
    assembler = VectorAssembler(
        inputCols=feature_cols, outputCol=kmeans.getFeaturesCol()
    )
    padding_rows = points.sparkSession.range(2, numPartitions=1).select(
        [F.lit(0.0)] * (len(feature_cols) + 1)
    )
    weighted = points.select(*feature_cols, F.lit(1.0).alias("weight")).union(
        padding_rows
    )
    model = kmeans.fit(assembler.transform(weighted), {kmeans.weightCol: "weight"})
    ranks = np.argsort(
        np.argsort(np.array(model.clusterCenters())[:, -1], kind="stable")
    )
    cluster_id_expr = f"array({', '.join(map(str, ranks))})[{kmeans.getPredictionCol()}] AS cluster_id"
    statement = f"SELECT * EXCEPT ({kmeans.getPredictionCol()}), {cluster_id_expr} FROM __THIS__"
    return [assembler, model, SQLTransformer(statement=statement)]
