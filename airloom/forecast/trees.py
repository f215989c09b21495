"""Spark ML gradient-boosted trees. They learn feature interactions, but need many data passes."""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from airloom.forecast.examples import TRAIN, VALIDATION, Examples
from airloom.forecast.model import MAX_STEPS, PREDICTED, FitResult, Model
from airloom.forecast.scaling import RangeScaler
from airloom.operators.sizing import estimate_task_count
from airloom.plans.features import TARGET
from airloom.sources.files import Directory

_VECTOR = "_scaled_features"


@dataclass(frozen=True)
class TreeModel(Model):
    """An ensemble of regression trees on the scaled features."""

    kind = "trees"
    scaler: RangeScaler
    trees: GBTRegressionModel

    def score(self, df: DataFrame) -> DataFrame:
        return self.trees.transform(_with_vector(df, self.scaler)).drop(_VECTOR)

    def save(self, folder: Directory) -> None:
        self.scaler.save(folder)
        self.trees.save(f"{folder.path}/trees")

    @classmethod
    def load(cls, folder: Directory) -> "TreeModel":
        return cls(
            RangeScaler.load(folder), GBTRegressionModel.load(f"{folder.path}/trees")
        )


def fit_trees(
    examples: Examples, max_depth: int = 4, step_size: float = 0.3
) -> FitResult:
    """Fit boosted trees, stopping early when the validation error improves by less than 0.1%."""
    scaler = RangeScaler.fit(examples.split(TRAIN), examples.features)
    regressor = GBTRegressor(
        featuresCol=_VECTOR,
        labelCol=TARGET,
        predictionCol=PREDICTED,
        maxIter=MAX_STEPS,
        maxDepth=max_depth,
        stepSize=step_size,
        minWeightFractionPerNode=0.002,
        validationTol=0.001,
        seed=0,
    )
    if examples.counts[VALIDATION]:
        regressor.setValidationIndicatorCol("_validates")
    df = examples.split(TRAIN, VALIDATION)
    # Each boosting pass reads a cached copy of every partition, far larger than its size on disk.
    if num_partitions := estimate_task_count(
        df, examples.counts[TRAIN] + examples.counts[VALIDATION]
    ):
        df = examples.shuffled(TRAIN, VALIDATION, seed=0, partitions=num_partitions)
    df = df.withColumn("_validates", col("split") == VALIDATION)
    gbt_model = regressor.fit(_with_vector(df, scaler))
    parameters = {
        "max_depth": max_depth,
        "step_size": step_size,
        "trees": gbt_model.getNumTrees,
    }
    return FitResult(TreeModel(scaler, gbt_model), parameters)


def _with_vector(df: DataFrame, scaler: RangeScaler) -> DataFrame:
    return df.withColumn(_VECTOR, array_to_vector(array(*scaler.columns())))
