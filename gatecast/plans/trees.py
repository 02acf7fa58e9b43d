"""Random forest and gradient-boosted tree plans: predictions, tuning and feature importance."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from gatecast.dictionary import KEY_COLUMN, LABEL_COLUMN
from gatecast.functions.metrics import metrics
from gatecast.models import trees
from gatecast.models.features import (
    AIRPORT_FEATURES,
    ALL_NUMERIC_FEATURES,
    NUMERIC_FEATURES,
    Features,
)
from gatecast.models.trees import (
    GradientBoostingLearner,
    RandomForestLearner,
    TreeLearner,
)
from gatecast.models.tuning import argmin_error
from gatecast.operators.evaluation import score
from gatecast.operators.frames import create_local_df
from gatecast.plans import inputs
from gatecast.storage.models import ModelStore
from gatecast.storage.shared import resolve_output_dir

BOOSTED_GRID = tuple(
    GradientBoostingLearner(max_depth=d, max_bins=b)
    for d, b in product((3, 5, 7), (32, 256))
)
LEARNING_CURVE_BOOSTER = GradientBoostingLearner(trees=30)


def forest_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save the forest with airports, and score the test rows with the saved model."""
    model_dir = resolve_output_dir(spark, out_dir, "forest")
    return _predict_with_saved_model(
        spark, data_dir, RandomForestLearner(), AIRPORT_FEATURES, model_dir
    )


def boosted_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train boosted trees on the numeric features, then save, reload and score the test set."""
    model_dir = resolve_output_dir(spark, out_dir, "boosted")
    return _predict_with_saved_model(
        spark, data_dir, GradientBoostingLearner(), NUMERIC_FEATURES, model_dir
    )


def boosting_round_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and validation RMSE for each of 30 boosting rounds, flagging the best."""
    curve = trees.compute_boosting_curve(
        inputs.load_train_set(spark, data_dir), NUMERIC_FEATURES, LEARNING_CURVE_BOOSTER
    )
    best_index = argmin_error(valid_error.rmse for _, valid_error in curve)
    rows = (
        (
            i + 1,
            train_error.n,
            valid_error.n,
            train_error.rmse,
            valid_error.rmse,
            i == best_index,
        )
        for i, (train_error, valid_error) in enumerate(curve)
    )
    schema = (
        "round_no int, n_fit bigint, n_valid bigint, fit_rmse double, valid_rmse double"
    )
    return create_local_df(spark, rows, f"{schema}, is_best boolean")


def boosted_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation RMSE by depth and bin count, and the refitted best model's test MAE."""
    search = trees.grid_search_boosting(
        inputs.load_train_set(spark, data_dir), NUMERIC_FEATURES, BOOSTED_GRID
    )
    scored_df = score(search.model, inputs.held_out(spark, data_dir), LABEL_COLUMN)
    (mae,) = scored_df.agg(*metrics(["mae"])).first()
    rows = []
    for i, (learner, error) in enumerate(zip(BOOSTED_GRID, search.errors, strict=True)):
        best_model_fields = (True, mae) if i == search.best else (False, None)
        rows.append((learner.max_depth, learner.max_bins, *error, *best_model_fields))
    schema = "max_depth int, max_bins int, n_valid bigint, valid_rmse double, is_best boolean"
    return create_local_df(spark, rows, f"{schema}, test_mae double")


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all non-leakage numeric features by impurity-based random forest importance."""
    n_train, importances = trees.compute_feature_importances(
        inputs.load_train_set(spark, data_dir), ALL_NUMERIC_FEATURES
    )
    ranked_features = sorted(
        importances, key=lambda feature: (-importances[feature], feature)
    )
    rows = (
        (feature, n_train, importances[feature], rank)
        for rank, feature in enumerate(ranked_features, 1)
    )
    schema = "feature string, n_train bigint, importance double, importance_rank int"
    return create_local_df(spark, rows, schema)


def _predict_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    learner: TreeLearner,
    features: Features,
    folder: str,
) -> DataFrame:
    store = ModelStore(spark, folder)
    version = store.save(learner.fit(inputs.load_train_set(spark, data_dir), features))
    scored_df = score(
        store.load(version), inputs.held_out(spark, data_dir), LABEL_COLUMN
    )
    return scored_df.select(KEY_COLUMN, "label", "prediction")
