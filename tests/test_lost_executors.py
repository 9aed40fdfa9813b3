"""Tests that results stay correct when shuffle output is lost mid-job, as happens on executor loss."""

import threading
from contextlib import contextmanager

import pytest

from airledger.plans import (
    curation,
    curation_sql,
    station_levels,
    station_levels_sql,
    steps,
    steps_sql,
)
from tests.compare import assert_same_rows, run_sql
from tests.sessions import NO_COALESCE_CONF, LOW_LIMITS_CONF, create_session

# One fewer than Spark's maximum number of attempts per stage.
NUM_EXECUTOR_LOSSES = 3


@contextmanager
def losing_shuffle_output(spark):
    """Unregister all shuffle output during stages that have more tasks than can run concurrently.

    Yields the set of affected stage IDs, which is populated as the job runs.
    """
    env = spark._jvm.org.apache.spark.SparkEnv.get()
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    affected_stage_ids = set()

    def simulate_executor_loss():
        while len(affected_stage_ids) < NUM_EXECUTOR_LOSSES and not stop_event.wait(
            0.005
        ):
            for stage in filter(
                None,
                map(
                    status_tracker.getStageInfo,
                    set(status_tracker.getActiveStageIds()) - affected_stage_ids,
                ),
            ):
                if (
                    stage.numTasks > spark.sparkContext.defaultParallelism
                    and len(affected_stage_ids) < NUM_EXECUTOR_LOSSES
                ):
                    env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
                    affected_stage_ids.add(stage.stageId)

    thread = threading.Thread(target=simulate_executor_loss)
    thread.start()
    try:
        yield affected_stage_ids
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        (steps.enrich_readings, steps_sql.ENRICH_READINGS),
        (station_levels.daily_station_stats, station_levels_sql.DAILY_STATION_STATS),
        (curation.dedupe_readings, curation_sql.DEDUPE_READINGS),
    ],
    ids=["salted join", "spread median", "stored table"],
)
def test_executor_loss_does_not_drop_or_duplicate_rows(spark, awkward_dir, plan, sql):
    multi_wave_conf = {
        "spark.sql.shuffle.partitions": str(3 * spark.sparkContext.defaultParallelism)
    }
    session = create_session(
        spark, LOW_LIMITS_CONF | NO_COALESCE_CONF | multi_wave_conf
    )
    with losing_shuffle_output(session) as affected_stage_ids:
        result = plan(session, awkward_dir).toArrow()
    assert affected_stage_ids
    assert_same_rows(result, run_sql(sql, awkward_dir))
