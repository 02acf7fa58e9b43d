import random
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from gatecast.models.linear import LinearModel
from gatecast.storage.models import ModelStore
from gatecast.storage.shared import (
    CHECKPOINT_DIR_KEY,
    checkpoint,
    materialize,
    resolve_output_dir,
    get_shared_root,
    workspace,
)
from gatecast.storage.tables import KeyedTable, Table, overwrite_table
from tests.stops import stop_before_commit


def pairs(spark, *rows):
    return spark.createDataFrame(rows, "key string, value int")


def test_overwrite_replaces_table_without_affecting_existing_readers(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not the table's")
    original_df = overwrite_table(pairs(spark, ("a", 1)), str(tmp_path))
    overwrite_table(pairs(spark, ("b", 2)), str(tmp_path))
    table = Table(spark, str(tmp_path))
    assert table.read().collect() == [("b", 2)]
    assert original_df.collect() == [("a", 1)]
    assert (tmp_path / "notes.txt").exists()
    commit_marker, part_dir = map(Path, table.log.obsolete_paths())
    commit_marker.unlink()
    shutil.rmtree(part_dir)
    assert table.read().collect() == [("b", 2)]
    assert table.log.obsolete_paths() == []


def test_uncommitted_writes_are_not_visible(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    with stop_before_commit():
        table.append(pairs(spark, ("lost", 0)))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(pairs(spark, ("a", 1)))
    with stop_before_commit():
        table.replace(pairs(spark, ("lost", 0)))
    table.append(pairs(spark, ("a", 2)))
    assert sorted(table.read().collect()) == [("a", 1), ("a", 2)]
    assert len(table.log.obsolete_paths()) == 2


def test_partitioned_table_preserves_nulls_types_and_column_order(spark, tmp_path):
    df = spark.createDataFrame([(None, "a"), (7, "b")], "year bigint, name string")
    assert overwrite_table(df.limit(0), str(tmp_path), ["year"]).dtypes == df.dtypes
    assert set(overwrite_table(df, str(tmp_path), ["year"]).collect()) == set(
        df.collect()
    )


def test_upserts_keep_latest_value_per_key_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "MAX_PARTS", 3)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    rng = random.Random(0)
    expected = {f"key {i}": i for i in range(20_000)}
    large_part = table.upsert(pairs(spark, *expected.items()))
    for step in range(7):
        keys = rng.sample([None, "", "key 1", "key 2", "new"], 3)
        changes = {key: rng.choice([None, step]) for key in keys}
        table.upsert(pairs(spark, *changes.items()).coalesce(1))
        expected |= changes
        assert len(table.log.current()) <= 3
        assert sorted(table.read().collect(), key=repr) == sorted(
            pairs(spark, *expected.items()).collect(), key=repr
        )
    assert table.log.current()[0] == large_part
    table.compact()
    assert len(table.log.current()) == 1
    assert dict(table.read().collect()) == expected


def test_model_store_loads_committed_versions(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.load()
    first_version = store.save(LinearModel.of(1.0, {}))
    store.save(LinearModel.of(2.0, {}))
    with stop_before_commit():
        store.save(LinearModel.of(3.0, {}))
    assert (store.load(first_version).intercept, store.load().intercept) == (1.0, 2.0)
    assert store.load_or_fit(lambda: pytest.fail("fitted again")).intercept == 2.0


def test_intermediate_files_are_written_to_shared_directory(spark):
    root = spark.conf.get(CHECKPOINT_DIR_KEY)
    assert resolve_output_dir(spark, None, "job").startswith(f"{root}/")
    assert resolve_output_dir(spark, None, "job") != resolve_output_dir(
        spark, None, "job"
    )
    paths_before = set(Path(root).glob("*/rdd-*"))
    assert checkpoint(spark.range(5)).agg(F.sum("id")).first()[0] == 10
    assert set(Path(root).glob("*/rdd-*")) > paths_before


def test_cluster_requires_configured_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_workspace_removes_only_its_own_files_on_error(spark):
    root = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    existing_df = materialize(spark.range(3))
    paths_before = set(root.glob("*/*"))
    with pytest.raises(ZeroDivisionError), workspace(spark):
        assert materialize(checkpoint(existing_df)).count() == 3
        assert len(set(root.glob("*/*")) - paths_before) == 2
        raise ZeroDivisionError
    assert set(root.glob("*/*")) == paths_before and existing_df.count() == 3
