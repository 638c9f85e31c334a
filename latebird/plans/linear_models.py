"""Linear models of arrival delay in minutes.

Categorical features are ordinal-encoded. Lasso and elastic net use robust scaling; least squares
and ridge use unscaled features.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, get, greatest, lit

from latebird.features.model_rows import DELAY_MINUTES, FEATURES
from latebird.models.linear import (
    LinearModel,
    fit_elastic_net,
    fit_lasso,
    fit_linear,
    fit_ridge,
)
from latebird.models.linear_bundle import LinearBundle
from latebird.models.moments import Moments, moments_by, moments_of
from latebird.operators.encoding import (
    CategoryCodes,
    RobustScale,
    code_column,
    label_encode,
    count_unseen_values,
)
from latebird.operators.joins import LookupTable
from latebird.operators.metrics import regression_errors
from latebird.operators.reshape import explode_records, create_small_df
from latebird.operators.splits import SPLIT, TRAIN, random_split, filter_splits
from latebird.plans.datasets import files_to_model_table
from latebird.plans.inputs import FLIGHT_ID, stage_model_rows
from latebird.runtime import run_concurrently
from latebird.sources.store import Store

LINEAR_MODELS = "linear_models"
# Model input columns: encoded categorical features followed by numeric features.
INPUTS = (*map(code_column, FEATURES.categorical), *FEATURES.numeric)


def least_squares_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ordinary least squares on the full feature table and return its weights."""
    return _build_weights_table(
        spark, fit_linear(compute_delay_moments(_load_encoded_rows(spark, data_dir)))
    )


def ridge_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ridge regression with penalty 5 on the full feature table and return its weights."""
    return _build_weights_table(
        spark, fit_ridge(compute_delay_moments(_load_encoded_rows(spark, data_dir)))
    )


def lasso_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a lasso with penalty 0.0005 and return its weights for the scaled features."""
    return _build_weights_table(
        spark,
        fit_lasso(*_compute_moments_and_scale(_load_encoded_rows(spark, data_dir))),
    )


def elastic_net_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an elastic net with L1 ratio 0.5 and penalty 0.0005 and return its scaled weights."""
    return _build_weights_table(
        spark,
        fit_elastic_net(
            *_compute_moments_and_scale(_load_encoded_rows(spark, data_dir))
        ),
    )


def linear_regressors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the four linear models on the same random split and score the full feature table."""
    rows = random_split(stage_model_rows(spark, data_dir), FLIGHT_ID)
    return train_linear_models(Store(spark, output_dir), rows, FLIGHT_ID)


def train_linear_models(store: Store, rows: DataFrame, key: str) -> DataFrame:
    """Fit all four models on the train split; save them with predictions, errors and unseen values.

    Rows with a category unseen in training get no prediction and are excluded from error metrics.
    """
    bundle, is_trained = fit_linear_models(filter_splits(rows, TRAIN))
    predicted = bundle.predict(rows, "_minutes")
    columns = (
        key,
        SPLIT,
        DELAY_MINUTES,
        *(f"{name}_minutes" for name in bundle.models),
    )
    predictions, *_ = run_concurrently(
        store.spark,
        lambda: store.write("linear_predictions", predicted.select(*columns)),
        lambda: store.write(
            "unseen_values", count_unseen_values(predicted, FEATURES.categorical)
        ),
        lambda: is_trained and bundle.save(store, LINEAR_MODELS),
    )
    store.write("linear_errors", errors_by_model(predictions, list(bundle.models)))
    return predictions


def fit_linear_models(train: DataFrame) -> tuple[LinearBundle, bool]:
    """Fit the encoder and all four models; return the bundle and whether training rows existed."""
    encoder = CategoryCodes.learn(train, FEATURES.categorical)
    moments, scaler = _compute_moments_and_scale(encoder.apply(train))
    models = {
        "least_squares": fit_linear(moments),
        "ridge": fit_ridge(moments),
        "lasso": fit_lasso(moments, scaler),
        "elastic_net": fit_elastic_net(moments, scaler),
    }
    return LinearBundle(encoder, models), moments.rows > 0


def saved_linear_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and reload the four linear models, then use them to score the next batch of flights.

    Rows with an unseen category get no prediction and are counted in the ``unseen_values`` table;
    ``delivery_errors`` holds error metrics for the rest. Raises ``ValueError`` if a reloaded model
    predicts differently from the original.
    """
    store = Store(spark, output_dir)
    (original_bundle, is_trained), new_batch = run_concurrently(
        spark,
        lambda: fit_linear_models(stage_model_rows(spark, data_dir)),
        lambda: files_to_model_table(spark, data_dir, store.folder),
    )
    if is_saved := is_trained or not store.has(LINEAR_MODELS):
        original_bundle.save(store, LINEAR_MODELS)
    model_names = list(original_bundle.models)

    def validate_reloaded_predictions(written_df: DataFrame) -> None:
        mismatch_flags = (
            ~col(f"{n}_minutes").eqNullSafe(col(f"{n}_original")) for n in model_names
        )
        # A filter would repeat each category lookup per model, generating a method too large to compile.
        count_df = original_bundle.predict(written_df, "_original").agg(
            count_if(greatest(*mismatch_flags))
        )
        if mismatch_count := count_df.first()[0]:
            raise ValueError(
                f"The saved linear models predict {mismatch_count} rows differently"
            )

    predicted = LinearBundle.load(store, LINEAR_MODELS).predict(new_batch, "_minutes")
    rows = predicted.select(
        *FEATURES.names, DELAY_MINUTES, *(f"{n}_minutes" for n in model_names)
    )
    check = validate_reloaded_predictions if is_saved else None
    predictions, _ = run_concurrently(
        spark,
        lambda: store.write("delivery_predictions", rows, check=check),
        lambda: store.write(
            "unseen_values", count_unseen_values(predicted, FEATURES.categorical)
        ),
    )
    valid_predictions = predictions.dropna().withColumn(SPLIT, lit("delivery"))
    store.write(
        "delivery_errors", errors_by_model(valid_predictions, model_names).drop(SPLIT)
    )
    return predictions


def cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the ridge model by holding out one month at a time.

    Each fold's training moments are the sum of the other months' moments, so all folds together
    take one pass to fit and one to score.
    """
    encoded = _load_encoded_rows(spark, data_dir)
    moments_by_month = moments_by(encoded, [*INPUTS, DELAY_MINUTES], "flight_month")
    folds = []
    for holdout_month in moments_by_month:
        other_moments = [
            moments
            for month, moments in moments_by_month.items()
            if month != holdout_month
        ]
        if other_moments:
            train_moments = reduce(operator.add, other_moments)
            model = fit_ridge(train_moments)
            folds.append(
                (
                    holdout_month,
                    train_moments.rows,
                    model.intercept,
                    [*model.weights.values()],
                )
            )
    fold_models = create_small_df(
        spark,
        folds,
        "flight_month int, train_rows long, intercept double, weights array<double>",
    )
    terms = (col(name) * get("weights", index) for index, name in enumerate(INPUTS))
    predicted = (
        LookupTable.of_table(fold_models, ["flight_month"])
        .attach(encoded)
        .fillna({"train_rows": 0})
        .withColumn("minutes", sum(terms, col("intercept")))
    )
    errors = regression_errors(
        predicted, DELAY_MINUTES, "minutes", ["flight_month", "train_rows"]
    )
    return errors.withColumnRenamed("row_count", "test_rows")


def compute_delay_moments(encoded: DataFrame) -> Moments:
    """Compute the moments of the 18 numeric inputs and the delay."""
    return moments_of(encoded, [*INPUTS, DELAY_MINUTES])


def errors_by_model(predictions: DataFrame, models: Sequence[str]) -> DataFrame:
    """Compute error metrics per model and split from the ``<model>_minutes`` columns."""
    model_predictions = explode_records(
        {"model": name, "predicted": col(f"{name}_minutes")} for name in models
    )
    unpivoted = predictions.select(SPLIT, DELAY_MINUTES, model_predictions)
    return regression_errors(unpivoted, DELAY_MINUTES, "predicted", ["model", SPLIT])


def _load_encoded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = stage_model_rows(spark, data_dir)
    return label_encode(rows, rows, FEATURES.categorical)


def _compute_moments_and_scale(encoded: DataFrame) -> tuple[Moments, RobustScale]:
    moments, scaler = run_concurrently(
        encoded.sparkSession,
        lambda: compute_delay_moments(encoded),
        lambda: RobustScale.learn(encoded, INPUTS),
    )
    return moments, scaler


def _build_weights_table(spark: SparkSession, model: LinearModel) -> DataFrame:
    terms = [
        *zip(FEATURES.names, model.weights.values()),
        ("intercept", model.intercept),
    ]
    return create_small_df(spark, terms, "term string, weight double")
