"""A retraining cycle must not recompute the store's merge and train/test split for every model."""

from pathlib import Path
from unittest.mock import patch

from gatecast.jobs import retrain
from gatecast.jobs.experiment import ExperimentConfig
from gatecast.jobs.revisions import FlightStore
from gatecast.models.features import NUMERIC_FEATURES
from gatecast.models.linear import LinearLearner
from gatecast.plans import inputs
from gatecast.storage.shared import CHECKPOINT_DIR_KEY


def test_all_models_are_evaluated_on_one_materialized_test_set(
    spark, awkward_dir, tmp_path
):
    store = FlightStore(spark, f"{tmp_path}/store")
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    store.load(inputs.flights(spark, awkward_dir))
    configs = [
        ExperimentConfig("good", LinearLearner(), NUMERIC_FEATURES),
        ExperimentConfig("weak", LinearLearner(strength=100.0), NUMERIC_FEATURES),
    ]
    registry = retrain.ModelRegistry(spark, f"{tmp_path}/models")
    paths_before = set(checkpoint_dir.glob("*/*"))
    with patch.object(retrain, "score", wraps=retrain.score) as spy:
        assert registry.retrain(store, configs)
    plans = [
        call.args[1]._jdf.queryExecution().analyzed().toString()
        for call in spy.mock_calls
    ]
    assert len(plans) == 2 and not any("md5" in plan for plan in plans)
    assert registry.history().filter("serving").first().config == "good"
    assert set(checkpoint_dir.glob("*/*")) == paths_before
