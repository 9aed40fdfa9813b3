"""Test the storage location and cleanup of intermediate data."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from airledger import runtime
from airledger.jobs.measurements import load_pending
from airledger.operators.components import connected_components
from airledger.runtime import SHARED_FOLDER, materialize, scratch, shared_folder
from airledger.sources.archive import TableArchive
from airledger.storage.warehouse import Warehouse
from tests.made_up import make_landing_df, make_reading, collect_tuples


def make_stub_session(master: str):
    """Return a stub SparkSession with no shared folder configured."""
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda folder: setattr(context, "folder", folder)
    return SimpleNamespace(sparkContext=context, conf={})


def test_materialize_writes_to_configured_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get(SHARED_FOLDER) in path for path in files)


@pytest.fixture
def shared(tmp_path, monkeypatch):
    """Provide an empty shared folder isolated to the current test."""
    monkeypatch.setattr(
        runtime, "shared_folder", lambda spark: str(tmp_path / "shared")
    )
    return tmp_path / "shared"


def test_scratch_scope_cleans_up_only_its_own_tables(spark, shared):
    existing_df = materialize(spark.range(2))
    with pytest.raises(InterruptedError), scratch(spark):
        with scratch(spark) as retain:
            retained_df = retain(materialize(existing_df))
        assert retained_df.count() == 2 and len(list(shared.iterdir())) == 2
        raise InterruptedError
    assert existing_df.count() == 2 and len(list(shared.iterdir())) == 1


def test_finished_jobs_leave_no_intermediate_tables(spark, shared, tmp_path):
    archive = TableArchive(make_landing_df(spark, "raw_readings", [make_reading()]))
    monitors_df = spark.range(2).toDF("location_id")
    assert load_pending(
        Warehouse(spark, str(tmp_path / "warehouse")), archive, monitors_df
    ) == {(2023, 3): 1}
    assert not list(shared.iterdir())
    components_df = connected_components(
        spark.range(8).selectExpr("id", "id + 1 AS next")
    )
    assert (
        collect_tuples(components_df) == [(node, 0) for node in range(1, 9)]
        and len(list(shared.iterdir())) == 1
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://cluster.invalid:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_shared_folder(master):
    with pytest.raises(RuntimeError, match=SHARED_FOLDER):
        shared_folder(make_stub_session(master))


def test_local_session_reuses_one_temporary_folder():
    session = make_stub_session("local[2]")
    assert Path(shared_folder(session)).is_dir() and shared_folder(
        session
    ) == shared_folder(session)
