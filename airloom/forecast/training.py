"""Training job: fit one model for all stations, then evaluate, save and promote it."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airloom.forecast.additive import AdditiveOptimizer, fit_additive
from airloom.forecast.examples import TEST, TRAIN, VALIDATION, Examples
from airloom.forecast.linear import fit_linear
from airloom.forecast.model import PREDICTED, ArrayModel, FitResult, Model
from airloom.forecast.recurrent import fit_recurrent
from airloom.forecast.store import ModelStore, ModelVersion
from airloom.forecast.trees import fit_trees
from airloom.functions.errors import error_metrics
from airloom.operators.frames import create_small_df
from airloom.plans.features import ROW_KEY, TARGET
from airloom.plans.network import Network
from airloom.sources.scratch import scratch_scope
from airloom.sources.warehouse import FORECAST, Warehouse

Fitter = Callable[[Examples], FitResult]

FITTERS: dict[str, Fitter] = {
    "additive": fit_additive,
    "linear": fit_linear,
    "recurrent": fit_recurrent,
    "trees": fit_trees,
}

_HISTORY_SCHEMA = """
    round_no int, train_mse double, validation_mse double,
    train_mae double, validation_mae double, is_best boolean
"""
_TERMS_SCHEMA = "term string, coefficient double, train_count bigint"
_VERSIONS_SCHEMA = """
    version int, stage string, feature_count int,
    train_count bigint, validation_count bigint, test_count bigint,
    test_mae double, reloaded_mae double
"""


def train(
    examples: Examples, store: ModelStore, fitter: Fitter = fit_additive
) -> Model | None:
    """Fit, evaluate, save and promote a model, and return it reloaded from the store.

    If the training split is empty, return None and leave the store unchanged.
    """
    if not examples.counts[TRAIN]:
        return None
    return store.load(release_model(fitter(examples), examples, store))


def release_model(
    fit_result: FitResult, examples: Examples, store: ModelStore
) -> ModelVersion:
    """Evaluate a fitted model, save it with its metrics as a new version, and promote it."""
    version = store.save(
        fit_result, examples.counts, compute_test_metrics(fit_result.model, examples)
    )
    store.promote(version)
    return version


def compute_test_metrics(model: Model, examples: Examples) -> dict[str, float | None]:
    """Compute a model's MAE, RMSE, R² and MAPE on the test split."""
    scored_df = model.score(examples.split(TEST))
    return scored_df.agg(*error_metrics(col(TARGET), col(PREDICTED))).first().asDict()


def add_predictions(model: Model | None, df: DataFrame) -> DataFrame:
    """Add the `actual` and `predicted` columns. Return no rows if `model` is None."""
    scored_df = (
        model.score(df) if model else df.withColumn(PREDICTED, col(TARGET)).limit(0)
    )
    return scored_df.withColumn("actual", col(TARGET))


def residuals(model: Model | None, examples: Examples) -> DataFrame:
    """Return the actual value, prediction and residual for each test example."""
    residual = (col("actual") - col(PREDICTED)).alias("residual")
    return add_predictions(model, examples.split(TEST)).select(
        *ROW_KEY, "actual", PREDICTED, residual
    )


def learning_curve(examples: Examples, store: ModelStore) -> DataFrame:
    """Train the additive model, release it at its best step, and return the per-step errors."""
    history = []
    if examples.counts[TRAIN] and examples.counts[VALIDATION]:
        optimizer = AdditiveOptimizer(examples)
        release_model(optimizer.fit(), examples, store)
        errors = [
            *optimizer.mean_squared_errors().tolist(),
            *optimizer.mean_absolute_errors().tolist(),
        ]
        for step, step_errors in enumerate(zip(*errors, strict=True), start=1):
            history.append((step, *step_errors, step == optimizer.stopping.best_step))
    return create_small_df(examples.rows.sparkSession, history, _HISTORY_SCHEMA)


def audit_versions(store: ModelStore, examples: Examples) -> DataFrame:
    """List each stored version with its stage, metadata and test MAE after reloading."""
    audit_rows = [
        (
            version.number,
            store.stage(version),
            len(version.features),
            *(version.counts[split] for split in (TRAIN, VALIDATION, TEST)),
            version.metrics["mae"],
            compute_test_metrics(store.load(version), examples)["mae"],
        )
        for version in store.versions()
    ]
    return create_small_df(examples.rows.sparkSession, audit_rows, _VERSIONS_SCHEMA)


def linear_terms(model: ArrayModel | None, examples: Examples) -> DataFrame:
    """Return a linear model's intercept and the coefficient of each scaled feature."""
    terms = []
    if model:
        named_weights = zip(
            ("intercept", *examples.features),
            model.weights["coefficients"],
            strict=True,
        )
        terms = [
            (term, float(weight), examples.counts[TRAIN])
            for term, weight in named_weights
        ]
    return create_small_df(examples.rows.sparkSession, terms, _TERMS_SCHEMA)


def run_experiment(
    spark: SparkSession,
    data_dir: str,
    experiment: Callable[[Examples, ModelStore], DataFrame],
    make_examples: Callable[[Network], Examples] = Examples.of_ozone,
) -> DataFrame:
    """Run an experiment on examples built from `data_dir`, using a new, empty model store.

    Examples are many times larger than readings, so they are deleted once the result is written.
    """
    warehouse = Warehouse.scratch(spark)
    result_table = warehouse.table(FORECAST, "study")
    with scratch_scope(spark):
        examples = make_examples(Network.from_folder(spark, data_dir))
        result_table.overwrite(experiment(examples, ModelStore(warehouse)))
    return result_table.read()


def make_training_experiment(
    build_report: Callable[[Model | None, Examples], DataFrame],
    fitter: Fitter = fit_additive,
) -> Callable[[Examples, ModelStore], DataFrame]:
    """Return an experiment that trains a model and passes it to `build_report`."""
    return lambda examples, store: build_report(
        train(examples, store, fitter), examples
    )


def train_ozone_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model of peak ozone over the next 24 readings; return test residuals."""
    return run_experiment(spark, data_dir, make_training_experiment(residuals))


def boosted_tree_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `train_ozone_forecast`, with gradient-boosted trees."""
    return run_experiment(
        spark, data_dir, make_training_experiment(residuals, fit_trees)
    )


def recurrent_forecast_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `train_ozone_forecast`, with the two-layer recurrent network."""
    return run_experiment(
        spark, data_dir, make_training_experiment(residuals, fit_recurrent)
    )


def linear_forecast_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the linear ozone model, and return its intercept and coefficients."""
    return run_experiment(
        spark, data_dir, make_training_experiment(linear_terms, fit_linear)
    )


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ozone model's learning curve up to early stopping."""
    return run_experiment(spark, data_dir, learning_curve)


def promote_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release two model versions in sequence and show that both can be reloaded."""

    def release_two_versions(examples: Examples, store: ModelStore) -> DataFrame:
        train(examples, store)
        train(examples, store, partial(fit_additive, penalty=0.1))
        return audit_versions(store, examples)

    return run_experiment(spark, data_dir, release_two_versions)
