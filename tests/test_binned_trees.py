"""Tests comparing the binned trees used on large tables with MLlib's, on data small enough for both."""

from itertools import product
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, lit, rint, spark_partition_id

from gatecast.jobs.experiment import fit_mllib_pipeline
from gatecast.models import encoding, trees
from gatecast.models.features import AIRPORT_FEATURES, NUMERIC_FEATURES
from gatecast.models.trees import (
    GradientBoostingLearner,
    RandomForestLearner,
    get_tree_ensemble,
    compute_feature_importances,
)
from gatecast.operators.split import assign_buckets, is_train_row
from gatecast.storage import shared
from gatecast.storage.models import ModelStore


@pytest.fixture
def binned():
    with patch.object(trees, "_MAX_DENSE_ROWS", 0):
        yield


@pytest.fixture(scope="module")
def flights(spark):
    """Generate flights whose arrival delay depends on both numeric features and both airports."""
    rng, num_rows = np.random.default_rng(1), 4000
    origin, dest = rng.integers(0, 12, (2, num_rows))
    dep_delay = rng.integers(-20, 150, num_rows)
    taxi_out = rng.integers(5, 25, num_rows)
    label = (
        dep_delay
        + 2 * taxi_out
        + 60 * (origin == 3)
        - 40 * (dest == 5)
        + rng.normal(0, 3, num_rows)
    )
    columns = {
        "flight_id": range(num_rows),
        "arr_delay": label,
        "dep_delay": dep_delay,
        "taxi_out": taxi_out,
    }
    columns |= {"origin": origin.astype(str), "dest": dest.astype(str)}
    return assign_buckets(spark.createDataFrame(pd.DataFrame(columns)))


def collect_predictions(model, df) -> dict[int, float]:
    return dict(model.transform(df).select("flight_id", "prediction").collect())


def mae(model, df) -> float:
    return model.transform(df).agg(expr("avg(abs(prediction - arr_delay))")).first()[0]


def test_large_table_skips_dense_mllib_training(spark):
    numeric_exprs = "id AS flight_id", "id % 20 AS dep_delay", "id % 7 AS taxi_out"
    categorical_exprs = "string(id % 301) AS origin", "string(id % 307) AS dest"
    df = spark.range(300_000).selectExpr(*numeric_exprs, *categorical_exprs)
    df = df.withColumn(
        "arr_delay", expr("if(dep_delay > 9, 30, 0) + if(origin = '4', 9, 0)")
    )
    learners = [
        RandomForestLearner(trees=3, max_depth=2),
        GradientBoostingLearner(trees=2, max_depth=2),
    ]
    with (
        patch.object(RandomForestRegressor, "fit", side_effect=AssertionError),
        patch.object(GBTRegressor, "fit", side_effect=AssertionError),
    ):
        forest_model, gbt_model = trees.fit_tree_learners(
            assign_buckets(df), AIRPORT_FEATURES, learners
        )
    assert (
        get_tree_ensemble(forest_model).getNumTrees == 3
        and get_tree_ensemble(forest_model).numFeatures == 610
    )
    assert mae(gbt_model, df) == pytest.approx(0, abs=1e-9)


def test_binned_fit_skips_vector_assembly(binned, flights):
    with patch.object(VectorAssembler, "transform", side_effect=AssertionError):
        model = GradientBoostingLearner(trees=1, max_depth=1).fit(
            flights, AIRPORT_FEATURES
        )
    assert len(collect_predictions(model, flights)) == 4000


def test_merge_limit_bounds_rows_per_task_without_changing_forest(
    binned, spark, flights
):
    learner = RandomForestLearner(trees=3, max_depth=3)
    original_store = shared._store
    partition_sizes = []

    def store_spy(df, created, **options):
        if df.inputFiles():
            input_df = spark.read.parquet(*df.inputFiles())
            partition_sizes.extend(
                n for _, n in input_df.groupBy(spark_partition_id()).count().collect()
            )
        return original_store(df, created, **options)

    with patch.object(trees, "_MAX_ROWS_TO_MERGE", 100), patch.object(
        shared, "_store", store_spy
    ):
        model = learner.fit(flights.coalesce(2), AIRPORT_FEATURES)
    assert sum(partition_sizes) == 4000 and max(partition_sizes) <= 100
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None
    assert collect_predictions(model, flights) == collect_predictions(
        learner.fit(flights, AIRPORT_FEATURES), flights
    )


def test_binned_fit_scans_full_input_only_for_categories_and_training_rows(
    binned, spark, flights
):
    scan_count = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        yield from batches
        scan_count.add(1)

    df = flights.coalesce(1).mapInArrow(count_scans, flights.schema)
    RandomForestLearner(trees=2, max_depth=1).fit(df, AIRPORT_FEATURES)
    assert scan_count.value == 2


def test_binned_forest_centers_labels_on_global_mean(binned, flights):
    model = RandomForestLearner(trees=2, max_depth=1).fit(
        flights.orderBy("arr_delay"), AIRPORT_FEATURES
    )
    (label_mean,) = flights.agg(rint(avg("arr_delay"))).first()
    assert f"_gap + {label_mean}D" in model.stages[-1].getStatement()


def test_join_based_category_indexes_match_index_stages(spark):
    origins = ["", "a", "A", "a ", "new", None]
    categories = {"origin": ["a", "", "a ", "A"], "dest": ["7", "1"]}
    df = spark.createDataFrame(
        product(origins, [1, 7, 9, None]), "origin string, dest int"
    )
    joined_df = encoding.add_category_indexes(df, categories)
    indexed_df = (
        PipelineModel(encoding.build_index_stages(categories))
        .transform(df)
        .select(*joined_df.columns)
    )
    assert joined_df.count() == 24 and indexed_df.count() == 8
    assert sorted(joined_df.dropna().collect()) == sorted(indexed_df.collect())


@pytest.mark.parametrize("depth", [0, 4])
def test_boosted_trees_match_mllib(binned, flights, depth):
    learner = GradientBoostingLearner(trees=3, max_depth=depth)
    binned_model = learner.fit(flights, AIRPORT_FEATURES)
    mllib_model = fit_mllib_pipeline(flights, AIRPORT_FEATURES, learner)
    assert collect_predictions(binned_model, flights) == pytest.approx(
        collect_predictions(mllib_model, flights), abs=1e-8
    )
    importances = (
        get_tree_ensemble(model).featureImportances.toArray()
        for model in (binned_model, mllib_model)
    )
    assert next(importances) == pytest.approx(next(importances), abs=1e-8)


def test_forest_accuracy_is_close_to_mllib(binned, flights):
    train_df = flights.where(is_train_row())
    test_df = flights.where(~is_train_row())
    learner = RandomForestLearner(trees=100)
    binned_model = learner.fit(train_df, AIRPORT_FEATURES)
    mllib_model = fit_mllib_pipeline(train_df, AIRPORT_FEATURES, learner)
    assert mae(binned_model, test_df) == pytest.approx(
        mae(mllib_model, test_df), rel=0.15
    )


def test_forest_is_unchanged_by_repartitioning_and_save_load(
    binned, spark, flights, tmp_path
):
    learner = RandomForestLearner(trees=3, max_depth=4)
    store = ModelStore(spark, str(tmp_path))
    model = learner.fit(flights, AIRPORT_FEATURES)
    assert [tree.depth for tree in get_tree_ensemble(model).trees] == [4] * 3
    store.save(learner.fit(flights.repartition(5), AIRPORT_FEATURES))
    predictions = collect_predictions(model, flights)
    assert collect_predictions(store.load(), flights) == pytest.approx(
        predictions, abs=1e-9
    )
    min_label, max_label = flights.agg(F.min("arr_delay"), F.max("arr_delay")).first()
    assert (
        min_label <= min(predictions.values()) <= max(predictions.values()) <= max_label
    )


def test_single_tree_forest_trains_on_random_sample(binned, flights):
    model_a, model_b = (
        RandomForestLearner(trees=1, max_depth=1, seed=s).fit(flights, NUMERIC_FEATURES)
        for s in (1, 2)
    )
    assert collect_predictions(model_a, flights) != collect_predictions(
        model_b, flights
    )


def test_constant_feature_has_zero_importance(binned, flights):
    constant_feature_df = flights.withColumn("taxi_out", lit(9))
    _, importances = compute_feature_importances(
        constant_feature_df, NUMERIC_FEATURES, RandomForestLearner(trees=8, max_depth=2)
    )
    assert importances == {"dep_delay": 1.0, "taxi_out": 0.0}


@pytest.mark.parametrize(
    "learner",
    [RandomForestLearner(trees=9), GradientBoostingLearner(trees=2)],
    ids=["forest", "boosted"],
)
def test_single_training_row_produces_constant_model(binned, spark, learner):
    schema = "flight_id long, arr_delay int, dep_delay int, taxi_out int, origin string, dest string"
    df = assign_buckets(spark.createDataFrame([(1, 8, 2, 3, "", "A")], schema))
    assert collect_predictions(learner.fit(df, AIRPORT_FEATURES), df) == {1: 8.0}
