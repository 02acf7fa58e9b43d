"""Linear model reports: coefficients, hyperparameter tuning and model variants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, floor, lit, pmod

from gatecast.dictionary import KEY_COLUMN, LABEL_COLUMN
from gatecast.functions.metrics import metrics
from gatecast.jobs.experiment import fit_mllib_pipeline
from gatecast.models import grouped, tuning
from gatecast.models.backtest import backtest_with_categoricals
from gatecast.models.features import (
    AIRPORT_FEATURES,
    ALL_NUMERIC_FEATURES,
    NUMERIC_FEATURES,
)
from gatecast.models.inference import compute_coefficient_table
from gatecast.models.linear import LinearLearner, LinearFitter, predict
from gatecast.models.robust import fit_huber
from gatecast.models.tuning import PARAM_GRID
from gatecast.models.wide import fit_wide
from gatecast.operators.evaluation import score
from gatecast.operators.frames import create_local_df
from gatecast.operators.revisions import STATUSES_BY_STAGE, build_revision_diff
from gatecast.operators.split import is_train_row
from gatecast.plans import inputs
from gatecast.sources.tables import read_table
from gatecast.storage.models import ModelStore
from gatecast.storage.shared import resolve_output_dir

LASSO_STRENGTHS = (10.0, 3.0, 1.0, 0.1, 0.01)
LEARNING_CURVE_PERCENTS = (7, 14, 35, 70)
NUM_SELECTED_FEATURES = 5

_TERMS_DDL = "term string, coefficient double"
_PARAMS_DDL = "candidate int, strength double, fit_intercept boolean, penalty string"
_COEFFICIENTS_DDL = "intercept double, dep_delay_slope double, taxi_out_slope double"


def ridge_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default ridge model's intercept (minutes) and slopes (minutes per minute)."""
    return create_local_df(
        spark, inputs.fit_ridge_model(spark, data_dir).terms(), _TERMS_DDL
    )


def mllib_ridge_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the default ridge model with built-in MLlib stages and return its coefficients."""
    train_df = inputs.load_train_set(spark, data_dir).filter(
        NUMERIC_FEATURES.complete()
    )
    coefficients = [None] * 3
    if not train_df.isEmpty():
        model = fit_mllib_pipeline(train_df, NUMERIC_FEATURES, LinearLearner()).stages[
            -1
        ]
        coefficients = [model.intercept, *model.coefficients.toArray().tolist()]
    return create_local_df(
        spark,
        zip(["intercept", *NUMERIC_FEATURES.numeric], coefficients, strict=True),
        _TERMS_DDL,
    )


def airport_effects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the airport model with its category index; return each airport's effect in minutes."""
    model = LinearLearner().fit(
        inputs.load_train_set(spark, data_dir), AIRPORT_FEATURES
    )
    ModelStore(spark, resolve_output_dir(spark, out_dir, "airport-model")).save(model)
    return create_local_df(spark, model.terms(), _TERMS_DDL)


def coefficient_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each numeric feature's significance, with ordinary and day-clustered standard errors."""
    cluster_cols = ("flight_year", "flight_month", "day_of_month")
    coefficients_df = compute_coefficient_table(
        inputs.load_train_set(spark, data_dir), ALL_NUMERIC_FEATURES, cluster_cols
    )
    return coefficients_df.withColumnRenamed("cluster_std_error", "day_std_error")


def linear_grid_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the validation error of the eight grid candidates, and refit and save the best."""
    result = tuning.grid_search(
        inputs.load_train_set(spark, data_dir), NUMERIC_FEATURES
    )
    ModelStore(spark, resolve_output_dir(spark, out_dir, "tuned-model")).save(
        result.model
    )
    ddl = f"{_PARAMS_DDL}, n bigint, rmse double, is_best boolean"
    return create_local_df(
        spark, _build_grid_result_rows(result.errors, result.best), ddl
    )


def linear_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the eight candidates on five folds, so near ties don't depend on one split."""
    errors = tuning.cross_validate(
        inputs.load_train_set(spark, data_dir), NUMERIC_FEATURES
    )
    best_index = tuning.argmin_error(mean for mean, _ in errors)
    ddl = f"{_PARAMS_DDL}, mean_rmse double, sd_rmse double, is_best boolean"
    return create_local_df(spark, _build_grid_result_rows(errors, best_index), ddl)


def lasso_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric feature's coefficient (minutes per stddev) as the L1 penalty falls."""
    path = tuning.lasso_path(
        inputs.load_train_set(spark, data_dir), ALL_NUMERIC_FEATURES, LASSO_STRENGTHS
    )
    rows = (
        (step, feature, LASSO_STRENGTHS[step - 1], effect)
        for step, effects in enumerate(path, 1)
        for feature, effect in effects.items()
    )
    return create_local_df(
        spark, rows, "step int, feature string, strength double, effect double"
    )


def forward_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select five numeric features by validation error, listed in selection order."""
    train_df = inputs.load_train_set(spark, data_dir)
    steps = tuning.forward_selection(
        train_df, ALL_NUMERIC_FEATURES, NUM_SELECTED_FEATURES
    )
    rows = ((round_no, *step) for round_no, step in enumerate(steps, 1))
    return create_local_df(spark, rows, "round_no int, feature string, rmse double")


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airport model's training and test error for increasing training set sizes."""
    curve = tuning.learning_curve(
        inputs.labelled(spark, data_dir), AIRPORT_FEATURES, LEARNING_CURVE_PERCENTS
    )
    rows = (
        (percent, *train_error, *test_error)
        for percent, (train_error, test_error) in zip(
            LEARNING_CURVE_PERCENTS, curve, strict=True
        )
    )
    ddl = "share int, n_train bigint, train_rmse double, n bigint, rmse double"
    return create_local_df(spark, rows, ddl)


def wide_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fit summary and test error with one-hot carrier and aircraft features added."""
    return _evaluate_wide_model(inputs.labelled(spark, data_dir), "unique_carrier")


def route_aircraft_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the wide model with routes added, to check whether they improve on airports."""
    labelled_df = inputs.labelled(spark, data_dir).withColumn("route", inputs.route())
    return _evaluate_wide_model(labelled_df, "unique_carrier", "route")


def robust_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the two-feature model with Huber loss (15-minute threshold) and report its test error."""
    result = fit_huber(inputs.load_train_set(spark, data_dir), NUMERIC_FEATURES)
    test_df = inputs.held_out(spark, data_dir).filter(NUMERIC_FEATURES.complete())
    scored_df = predict(test_df, {"prediction": result.model})
    errors = scored_df.agg(count("*"), *metrics(["rmse", "mae"], LABEL_COLUMN)).first()
    row = (
        result.n,
        *(value for _, value in result.model.terms()),
        result.mean_loss,
        *errors,
    )
    ddl = f"n_train bigint, {_COEFFICIENTS_DDL}, mean_loss double"
    return create_local_df(spark, [row], f"{ddl}, n bigint, rmse double, mae double")


def per_origin_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model per origin and compare it with the global model on that origin's flights."""
    return grouped.fit_models_per_group(
        inputs.labelled(spark, data_dir), NUMERIC_FEATURES, "origin"
    )


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's error for a model trained on all earlier years."""
    return grouped.backtest(
        inputs.flights(spark, data_dir), NUMERIC_FEATURES, "flight_year"
    )


def monthly_backtest_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the airport model monthly on an expanding window, and count unscored flights."""
    valid_month_df = inputs.flights(spark, data_dir).filter(
        col("flight_month").between(1, 12)
    )
    flights_df = valid_month_df.withColumn(
        "month", expr("12L * flight_year + flight_month - 1")
    )
    backtest_df = backtest_with_categoricals(flights_df, AIRPORT_FEATURES, "month")
    return backtest_df.select(
        floor(col("month") / 12).cast("int").alias("flight_year"),
        (pmod("month", lit(12)) + 1).cast("int").alias("flight_month"),
        *backtest_df.columns[1:],
    ).withColumnsRenamed({"no_code": "no_airport", "new_code": "new_airport"})


def refit_after_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default ridge model's coefficients on all flights, before and after revisions."""
    flights_df = inputs.flights(spark, data_dir).select(
        KEY_COLUMN, LABEL_COLUMN, *NUMERIC_FEATURES.numeric
    )
    diff_df = build_revision_diff(
        flights_df, read_table(spark, data_dir, "flight_revisions")
    )
    fitter = LinearFitter(diff_df, NUMERIC_FEATURES, col("fate"))
    rows = []
    for stage, statuses in STATUSES_BY_STAGE.items():
        model = fitter.fit(LinearLearner(), statuses)
        rows.append(
            (
                stage,
                fitter.error(model, statuses).n,
                *(value for _, value in model.terms()),
            )
        )
    return create_local_df(spark, rows, f"stage string, n bigint, {_COEFFICIENTS_DDL}")


def _evaluate_wide_model(bucketed_df: DataFrame, *categorical_cols: str) -> DataFrame:
    model = fit_wide(
        bucketed_df.filter(is_train_row()),
        AIRPORT_FEATURES.plus(categorical=categorical_cols),
        "tail_num",
    )
    return score(model, bucketed_df.filter(~is_train_row()), LABEL_COLUMN).agg(
        lit(model.n_features).cast("int").alias("n_features"),
        lit(model.n_train).cast("bigint").alias("n_train"),
        lit(model.objective).cast("double").alias("objective"),
        *metrics(["n", "rmse"]),
    )


def _build_grid_result_rows(errors: list[tuple], best_index: int | None) -> list[tuple]:
    return [
        (
            i + 1,
            params.strength,
            params.fit_intercept,
            params.penalty,
            *error,
            i == best_index,
        )
        for i, (params, error) in enumerate(zip(PARAM_GRID, errors, strict=True))
    ]
