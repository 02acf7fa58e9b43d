"""Compare model configurations and feature sets on a shared train/test split."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    row_number,
    xxhash64,
)

from gatecast.functions.metrics import REGRESSION_METRICS, REGRESSION_METRICS_DDL
from gatecast.jobs.experiment import ExperimentConfig, compute_holdout_metrics
from gatecast.models.extras import WideLinearLearner, encode_null_safe
from gatecast.models.features import AIRPORT_FEATURES, NUMERIC_FEATURES, Features
from gatecast.models.linear import LinearLearner, LinearFitter, LinearModel, predict
from gatecast.models.screening import FeatureSelectionLearner
from gatecast.models.trees import (
    GradientBoostingLearner,
    RandomForestLearner,
    TreeLearner,
    fit_tree_learners,
)
from gatecast.models.tuning import TunedLinearLearner
from gatecast.models.wide import fit_wide_from_moments
from gatecast.operators.evaluation import compare_predictions
from gatecast.operators.frames import create_local_df
from gatecast.operators.split import SPLIT_BUCKET, TUNING_BUCKET, is_train_row
from gatecast.session import cached, concurrently
from gatecast.storage.models import ModelStore
from gatecast.storage.shared import workspace
from gatecast.storage.tables import Table

# The standard configurations, plus a smaller and a larger random forest.
MODEL_STUDY_CONFIGS = (
    ExperimentConfig("linear_numeric", TunedLinearLearner(), NUMERIC_FEATURES),
    ExperimentConfig("linear_airports", TunedLinearLearner(), AIRPORT_FEATURES),
    ExperimentConfig(
        "forest_3_4_numeric",
        RandomForestLearner(trees=3, max_depth=4),
        NUMERIC_FEATURES,
    ),
    ExperimentConfig(
        "forest_10_10_numeric",
        RandomForestLearner(trees=10, max_depth=10),
        NUMERIC_FEATURES,
    ),
    ExperimentConfig(
        "forest_50_15_numeric",
        RandomForestLearner(trees=50, max_depth=15),
        NUMERIC_FEATURES,
    ),
    ExperimentConfig(
        "forest_10_10_airports",
        RandomForestLearner(trees=10, max_depth=10),
        AIRPORT_FEATURES,
    ),
    ExperimentConfig(
        "boosted_10_numeric", GradientBoostingLearner(trees=10), NUMERIC_FEATURES
    ),
    ExperimentConfig(
        "boosted_10_airports", GradientBoostingLearner(trees=10), AIRPORT_FEATURES
    ),
)

# Nested feature sets. `uncorrelated` contains no redundant columns.
_CALENDAR_FIELDS = ("flight_year", "flight_month", "day_of_month", "day_of_week")
_UNCORRELATED_FEATURES = AIRPORT_FEATURES.plus(
    (*_CALENDAR_FIELDS, "crs_dep_time", "flight_num", "distance")
)
STUDY_FEATURE_SETS = {
    "numeric": NUMERIC_FEATURES,
    "airports": AIRPORT_FEATURES,
    "uncorrelated": _UNCORRELATED_FEATURES,
    "all_allowed": _UNCORRELATED_FEATURES.plus(
        ("dep_time", "crs_arr_time", "crs_elapsed_time"), ("unique_carrier",)
    ),
}
# Allowed fields with frequent null or unseen values, which must not cause rows to be dropped.
# The first has the highest cardinality.
EXTRA_FEATURES = ("tail_num", "cancelled", "cancellation_code")

# Ordered from all allowed fields down to the standard linear models. Feature selection produces
# the intermediate feature sets.
_WIDE = WideLinearLearner(EXTRA_FEATURES)
_ALL_ALLOWED = STUDY_FEATURE_SETS["all_allowed"]
SCREENED_CONFIG = ExperimentConfig(
    "linear_screened", FeatureSelectionLearner(_WIDE), _ALL_ALLOWED
)
SCREENING_STUDY_CONFIGS = (
    ExperimentConfig("linear_all_allowed", _WIDE, _ALL_ALLOWED),
    ExperimentConfig(
        "linear_not_redundant", FeatureSelectionLearner(_WIDE, weak=0), _ALL_ALLOWED
    ),
    SCREENED_CONFIG,
    *MODEL_STUDY_CONFIGS[:2],
)


class Study:
    """Resumable comparison of configurations on one dataset, with results stored at ``path``.

    Each result is saved as soon as it is available, along with a fingerprint of the data. A rerun,
    whether after an interruption or with more configurations, trains only those with no result for
    the same settings and data. Tree learners with the same features share one training set.
    """

    def __init__(self, spark: SparkSession, path: str, keep_models: bool = False):
        self.spark = spark
        self.path = path
        self.keep_models = keep_models
        self.results = Table(spark, f"{path}/results")

    def run(
        self, bucketed_df: DataFrame, configs: Sequence[ExperimentConfig]
    ) -> DataFrame:
        """Train the pending configurations concurrently and rank all ``configs`` by RMSE."""
        required_columns = dict.fromkeys(
            c for config in configs for c in _get_required_columns(config)
        )
        with cached(bucketed_df.select(*required_columns)) as rows:
            fingerprints = _fingerprint_configs(rows, configs)
            completed = {
                row.config
                for row in self._stored(fingerprints).select("config").collect()
            }
            groups = defaultdict(list)
            for config in configs:
                if config.name not in completed:
                    is_tree_learner = isinstance(config.learner, TreeLearner)
                    groups[config.features if is_tree_learner else config].append(
                        config
                    )
            concurrently(
                self.spark,
                lambda group: self._finish(rows, group, fingerprints),
                groups.values(),
            )
        rank = row_number().over(Window.orderBy(asc_nulls_last("rmse"), "config"))
        return self._stored(fingerprints).select(
            "config", *REGRESSION_METRICS, rank.alias("rmse_rank")
        )

    def models(self, name: str) -> ModelStore:
        """Return a configuration's model store, which is only written if ``keep_models`` is set."""
        return ModelStore(self.spark, f"{self.path}/models/{name}")

    def _finish(
        self,
        rows: DataFrame,
        configs: list[ExperimentConfig],
        fingerprints: Mapping[str, str],
    ) -> None:
        def evaluate_and_save(config: ExperimentConfig, model: Transformer) -> None:
            metrics = compute_holdout_metrics(model, rows, config.features)
            if self.keep_models:
                self.models(config.name).save(model)
            self.results.append(
                self._as_table([(config.name, fingerprints[config.name], *metrics)])
            )

        with workspace(self.spark):
            models = train(rows.filter(is_train_row()), configs)
            concurrently(
                self.spark,
                lambda pair: evaluate_and_save(*pair),
                zip(configs, models, strict=True),
            )

    def _stored(self, fingerprints: Mapping[str, str]) -> DataFrame:
        results_df = (
            self.results.read() if self.results.exists() else self._as_table([])
        )
        result_keys = [
            f"{name}: {fingerprint}" for name, fingerprint in fingerprints.items()
        ]
        return results_df.filter(
            concat_ws(": ", "config", "settings").isin(result_keys)
        )

    def _as_table(self, rows: Sequence[Sequence]) -> DataFrame:
        return create_local_df(
            self.spark,
            rows,
            f"config string, settings string, {REGRESSION_METRICS_DDL}",
        )


def train(rows: DataFrame, configs: Sequence[ExperimentConfig]) -> list[Transformer]:
    """Fit either a single configuration or a group of tree learners with the same features."""
    first_config = configs[0]
    if isinstance(first_config.learner, TreeLearner):
        return fit_tree_learners(
            rows, first_config.features, [config.learner for config in configs]
        )
    return [first_config.learner.fit(rows, first_config.features)]


def compare_feature_sets(
    bucketed_df: DataFrame,
    feature_sets: Mapping[str, Features],
    extra_features: Sequence[str] = (),
    learner: LinearLearner = LinearLearner(),
) -> DataFrame:
    """Return ridge regression test metrics per ``feature_set``, sharing passes over the data.

    All sets are fitted and scored on the same rows: those usable by every set. The last set also
    includes one-hot encoded ``extra_features``, where null is its own category and unseen
    categories contribute zero. The first extra feature may have unbounded cardinality.
    """
    all_features = Features(
        tuple(
            dict.fromkeys(
                c for features in feature_sets.values() for c in features.numeric
            )
        ),
        tuple(
            dict.fromkeys(
                c for features in feature_sets.values() for c in features.categorical
            )
        ),
        next(iter(feature_sets.values())).label,
    )
    rows = bucketed_df.filter(all_features.complete()).withColumns(
        {c: encode_null_safe(c) for c in extra_features}
    )
    train_df = rows.filter(is_train_row())
    narrow_extras = tuple(extra_features[1:])
    last_set_name = list(feature_sets)[-1]
    fitter = LinearFitter(
        train_df,
        all_features.plus(categorical=narrow_extras),
        max_sums=learner.max_sums,
    )
    models = {
        name: fitter.fit(learner, features=features)
        for name, features in feature_sets.items()
    }
    if extra_features:
        moments = fitter.moments.total().only(
            feature_sets[last_set_name].plus(categorical=narrow_extras)
        )
        wide_model = fit_wide_from_moments(
            moments, train_df, extra_features[0], learner
        )
        coefficients = (
            wide_model.narrow.intercept,
            wide_model.narrow.slopes,
            wide_model.narrow.effects,
        )
        models["_with_extras"] = LinearModel.of(*coefficients, optional_codes=True)
    scored_df = predict(rows.filter(~is_train_row()), models).dropna(
        subset=list(feature_sets)
    )
    if extra_features:
        wide_prediction = col("_with_extras") + coalesce("effect", lit(0.0))
        scored_df = wide_model.with_effect(scored_df).withColumn(
            last_set_name, wide_prediction
        )
    labelled_df = scored_df.withColumn("label", col(all_features.label))
    return compare_predictions(labelled_df, list(feature_sets), "feature_set")


def _get_required_columns(config: ExperimentConfig) -> tuple[str, ...]:
    return (*config.columns, SPLIT_BUCKET, TUNING_BUCKET)


def _fingerprint_configs(
    rows: DataFrame, configs: Sequence[ExperimentConfig]
) -> dict[str, str]:
    """Map each configuration name to its settings and an order-independent checksum of its data."""
    column_sets = list(dict.fromkeys(map(_get_required_columns, configs)))

    def build_checksum(columns: Sequence[str]) -> Column:
        row_hash = xxhash64(*columns, *map(isnull, columns))
        return F.sum(row_hash.cast("decimal(20,0)"))

    checksums = dict(
        zip(
            column_sets,
            rows.agg(*map(build_checksum, column_sets)).first(),
            strict=True,
        )
    )
    return {
        c.name: f"{c.settings} of rows {checksums[_get_required_columns(c)]}"
        for c in configs
    }
