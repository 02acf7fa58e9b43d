"""End-to-end job that trains a delay model on raw CSV files and reports its holdout metrics."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, when

from gatecast.dictionary import KEY_COLUMN
from gatecast.functions.metrics import REGRESSION_METRICS_DDL, metrics
from gatecast.functions.numbers import finite_or_null
from gatecast.jobs.experiment import run_experiment, get_standard_config
from gatecast.models.features import AIRPORT_FEATURES, Features
from gatecast.models.linear import LinearLearner, predict
from gatecast.models.tuning import PARAM_GRID, TunedLinearLearner
from gatecast.operators.frames import create_local_df
from gatecast.operators.prepare import cast_numeric, drop_leakage_columns
from gatecast.operators.split import (
    SPLIT_BUCKET,
    TUNING_BUCKET,
    assign_buckets,
    is_train_row,
)
from gatecast.session import cached
from gatecast.sources.csv import CsvLines
from gatecast.storage.models import ModelStore
from gatecast.storage.shared import checkpoint, workspace

# A feature may be constant in a small export. `free_constants` lets every candidate still converge
# to its minimum.
_TUNED_LINEAR = TunedLinearLearner(
    tuple(replace(params, free_constants=True) for params in PARAM_GRID)
)


def run_delay_job(
    spark: SparkSession,
    path: str,
    technique: int,
    use_airports: bool = False,
    model_dir: str | None = None,
    missing: Sequence[str] = (),
) -> DataFrame:
    """Train on 70% of the flights in the CSV files at ``path`` and evaluate on the rest.

    ``technique`` is 1 for a tuned linear model, 2 for a random forest and 3 for boosted trees.
    Returns one row of metrics. If ``model_dir`` is set, the model is saved there as a new version.
    Unparseable numbers are treated as null, as are codes that are empty or listed in ``missing``.
    """
    config = get_standard_config(technique, use_airports)
    if isinstance(config.learner, TunedLinearLearner):
        config = replace(config, learner=_TUNED_LINEAR)
    csv = CsvLines.open(spark, path)
    with workspace(spark), cached(
        parse_labelled_records(csv, config.features, missing)
    ) as labelled_df:
        model, holdout_metrics = run_experiment(labelled_df, config)
    if model_dir:
        ModelStore(spark, model_dir).save(model)
    return create_local_df(spark, [holdout_metrics], REGRESSION_METRICS_DDL)


def evaluate_by_group(
    csv: CsvLines,
    group_key: Column,
    learner: LinearLearner = LinearLearner(),
    features: Features = AIRPORT_FEATURES,
) -> DataFrame:
    """Fit one model on all files and return the record count and test metrics for each group.

    ``group_key`` is an expression over the records' raw string fields, such as the year.
    """
    columns = [features.label, *features.columns, SPLIT_BUCKET]
    records_df = _parse_bucketed_records(csv, features).select(
        group_key.alias("group"), *columns
    )
    with cached(records_df) as cached_df:
        model = learner.fit(cached_df.filter(is_train_row()), features)
        scored_df = predict(cached_df, {"prediction": model})
        eval_df = scored_df.withColumn(
            "prediction", when(~is_train_row(), col("prediction"))
        )
        metric_cols = metrics(["n", "rmse", "mae"], features.label)
        return checkpoint(
            eval_df.groupBy("group").agg(count("*").alias("n_records"), *metric_cols)
        )


def parse_labelled_records(
    csv: CsvLines, features: Features, missing: Sequence[str] = ()
) -> DataFrame:
    """Return the label, features and split buckets of each labelled CSV record."""
    records_df = _parse_bucketed_records(csv, features, missing).filter(
        features.labelled()
    )
    return records_df.select(
        features.label, *features.columns, SPLIT_BUCKET, TUNING_BUCKET
    )


def _parse_bucketed_records(
    csv: CsvLines, features: Features, missing: Sequence[str] = ()
) -> DataFrame:
    """Parse the label and numeric features of every record and assign its split buckets.

    The split key is ``flight_id``, falling back to the raw line text, so duplicate lines cannot
    leak from the training set into the test set.
    """
    numeric_cols = (features.label, *features.numeric)
    raw_df = drop_leakage_columns(
        csv.require([*numeric_cols, *features.categorical]).text(missing)
    )
    records_df = cast_numeric(raw_df, {name: name for name in numeric_cols})
    records_df = records_df.withColumns(
        {name: finite_or_null(col(name)) for name in numeric_cols}
    )
    split_key = (
        coalesce(KEY_COLUMN, "line")
        if KEY_COLUMN in records_df.columns
        else col("line")
    )
    return assign_buckets(records_df.withColumn("identity", split_key), "identity")
