"""Test that every plan with a reference SQL query returns the same rows as that query."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from airledger.plans.index import PLANS
from tests.compare import assert_same_rows, run_sql
from tests.made_up import landing


def get_reference_sql(name: str) -> str | None:
    module_name = f"{PLANS[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), name.upper())
        if importlib.util.find_spec(module_name)
        else None
    )


PLANS_WITH_SQL = [name for name in PLANS if get_reference_sql(name)]

# These plans use different code paths when groups are oversized or dimensions are too large to broadcast.
SIZE_DEPENDENT_PLANS = [
    "enrich_readings",
    "station_fetch_audit",
    "delivery_lag_by_provider",
    "reading_reference_audit",
    "daily_station_stats",
    "robust_spikes",
    "sigma_clipped_baselines",
    "attach_temperature",
    "nearest_monitor",
    "low_cost_vs_monitor",
    "neighbour_check",
    "colocated_sites",
    "regional_smog_events",
    "stream_enrich_readings",
    "sync_store_with_monitors",
    "undo_station_refresh",
    "provider_value_drift",
    "pollution_hot_spots",
]

CASES = [
    *[("awkward", name) for name in PLANS_WITH_SQL],
    *[("awkward_and_tight", name) for name in SIZE_DEPENDENT_PLANS],
    *[
        ("sample", name)
        for name in PLANS_WITH_SQL
        if not PLANS[name].__module__.endswith("steps")
    ],
    *[
        ("empty", name)
        for name in PLANS
        if not PLANS[name].__module__.endswith("steps")
    ],
]


@pytest.fixture(scope="module")
def outcomes(request, spark, tight_spark, awkward_dir, data_root, tmp_path_factory):
    """Yield a future per selected case. Cases run concurrently because Spark scheduling dominates on small inputs."""
    inputs = {
        "awkward": (spark, awkward_dir),
        "awkward_and_tight": (tight_spark, awkward_dir),
        "sample": (spark, str(data_root / "sf0.001")),
        "empty": (spark, landing(tmp_path_factory.mktemp("empty"))),
    }

    def check_plan(dataset: str, plan_name: str) -> None:
        session, data_dir = inputs[dataset]
        result = PLANS[plan_name](session, data_dir).toArrow()
        if sql := get_reference_sql(plan_name):
            assert_same_rows(result, run_sql(sql, data_dir))
        else:
            assert result.num_rows == 0
        if dataset == "awkward":
            assert result.num_rows > 0, "the made-up tables do not exercise this plan"

    selected_cases = [
        tuple(item.callspec.params.values())
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(check_plan, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_plan_matches_reference_sql(outcomes, tables, name):
    outcomes[tables, name].result()
