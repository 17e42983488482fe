"""Plan checks: the table-folder jobs stay in the JVM and never compare every row with every row."""

import inspect

import pytest

from strata.plans import history, landing, reports

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "MapInPandas", "FlatMapGroupsInPandas")


def _jobs():
    for module in (reports, history, landing):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] == ["spark", "root"] and all(
                    p.default is not inspect.Parameter.empty for p in params[2:]):
                yield f"{module.__name__.rsplit('.', 1)[1]}.{name}", fn


JOBS = sorted(_jobs())


@pytest.mark.parametrize("name,job", JOBS, ids=[j[0] for j in JOBS])
def test_plan_has_no_python_or_cartesian_steps(spark, sf001, name, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    found = [node for node in FORBIDDEN if node in plan]
    assert not found, f"{name} plans {found}"


def test_landing_scan_prunes_columns_and_pushes_filters(spark, sf001):
    plan = landing.read_raw_window(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(status,SUCCESS)" in plan and "In(resource_" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "error_message" not in scan and "save_timestamp" not in scan


def test_history_scan_skips_json_when_unused(spark, sf001):
    plan = history.current_versions(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "resource_json" not in scan
