"""Model preparation as ``pyspark.ml`` stages: median filling, centring and scaling, and
assembly into a feature vector, all learned from the rows the stage is fitted on.

Fitting launches aggregate jobs only (``exact_medians`` and one pass for means and
deviations); the fitted statistics are one number per feature, so they travel to the
executors as literals inside the plan.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregame.operators.quantiles import exact_medians


def fill_columns(df: DataFrame, medians: dict[str, float]) -> DataFrame:
    """Replace NULLs in each column by its median; other columns unchanged."""
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(float(m))) for c, m in medians.items()})


def scaling_stats(filled: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float]]:
    """(mean, scale) per column without nulls: population standard deviation, or 1 when it is 0.

    Every batch gives its count, means and squared deviations, which merge exactly.
    """

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                values = np.array([c.to_numpy(zero_copy_only=False) for c in batch.columns])
                own = np.array([np.full(len(columns), len(batch)), values.mean(axis=1), values.var(axis=1) * len(batch)])
                total = own if total is None else merged_moments(total, own)
        if total is not None:
            yield pa.RecordBatch.from_pydict({"moments": [total.tobytes()]})

    cells = filled.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)])
    parts = [np.frombuffer(r["moments"]).reshape(3, -1) for r in cells.mapInArrow(moments, "moments binary").collect()] if columns else []
    if not parts:
        return {}
    n, mean, squares = reduce(merged_moments, parts)
    return {c: (float(m), float(sd) if sd > 0 else 1.0) for c, m, sd in zip(columns, mean, np.sqrt(squares / n), strict=True)}


def merged_moments(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Counts, means and sums of squared deviations of two sets of rows taken together."""
    n, apart = a[0] + b[0], b[1] - a[1]
    return np.array([n, a[1] + apart * b[0] / n, a[2] + b[2] + apart**2 * a[0] * b[0] / n])


def scaling_frame(filled: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(feature, mean, scale) of :func:`scaling_stats`, one row per column."""
    rows = [(c, *stats) for c, stats in scaling_stats(filled, columns).items()]
    return filled.sparkSession.createDataFrame(rows, "feature string, mean double, scale double")


class FeaturePrepModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Fills, optionally standardises and assembles the kept features into ``output_col``.

    The statistics are parameters of the stage, so a stored pipeline holds them.
    """

    median_of = Param(Params._dummy(), "median_of", "median of each kept feature, in order")
    scaling_of = Param(Params._dummy(), "scaling_of", "mean and scale of each feature, or nothing")
    output_col = Param(Params._dummy(), "output_col", "name of the vector column")

    def __init__(
        self,
        medians: dict[str, float] | None = None,
        scaling: dict[str, tuple[float, float]] | None = None,
        output_col: str = "features",
    ):
        super().__init__()
        self._set(median_of=dict(medians or {}), scaling_of={c: list(s) for c, s in (scaling or {}).items()}, output_col=output_col)

    @property
    def medians(self) -> dict[str, float]:
        return self.getOrDefault(self.median_of)

    @property
    def scaling(self) -> dict[str, list[float]]:
        return self.getOrDefault(self.scaling_of)

    @property
    def features(self) -> list[str]:
        return list(self.medians)

    def of(self, features: Sequence[str]) -> FeaturePrepModel:
        """The same preparation for some of the features; those it does not know are left out."""
        kept = [c for c in features if c in self.medians]
        scaling = {c: self.scaling[c] for c in kept if c in self.scaling}
        return FeaturePrepModel({c: self.medians[c] for c in kept}, scaling, self.getOrDefault(self.output_col))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        df = fill_columns(dataset, self.medians)
        df = df.withColumns({c: (F.col(c) - F.lit(m)) / F.lit(s) for c, (m, s) in self.scaling.items()})
        return VectorAssembler(inputCols=self.features, outputCol=self.getOrDefault(self.output_col)).transform(df)


class MeanProbability(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Average the positive-class probabilities of several forests, weighted by their trees.

    Forest ``i`` writes the column ``prob_<i>``; the mean is added as ``p_home``.
    """

    trees = Param(Params._dummy(), "trees", "number of trees of each forest")

    def __init__(self, trees: Sequence[int] = ()):
        super().__init__()
        self._set(trees=list(trees))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = self.getOrDefault(self.trees)
        total = sum((vector_to_array(f"prob_{i}")[1] * float(n) for i, n in enumerate(trees)), F.lit(0.0))
        return dataset.withColumn("p_home", total / float(sum(trees)))


class FeaturePrep(Estimator):
    """Learn train-split medians (and, with ``scale``, means and population deviations).

    Features with no non-null value in the fitting rows are dropped.
    """

    def __init__(self, features: Sequence[str], scale: bool = True, output_col: str = "features"):
        super().__init__()
        self.feature_list = list(features)
        self.scale = scale
        self.output_col = output_col

    def _fit(self, dataset: DataFrame) -> FeaturePrepModel:
        med_rows = exact_medians(dataset, self.feature_list).collect()
        found = {r["feature"]: r["median"] for r in med_rows}
        medians = {c: found[c] for c in self.feature_list if c in found}
        scaling = None
        if self.scale:
            scaling = scaling_stats(fill_columns(dataset, medians), list(medians))
        return FeaturePrepModel(medians, scaling, self.output_col)
