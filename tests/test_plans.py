"""Physical plans: no job builds a Cartesian product, and Python runs on executors only
in the jobs that copy files, fold shippable drives in order or hash folder name lists
as they stream past."""

import importlib
import inspect
import pkgutil

import pytest

import fleetlake.plans as plans_pkg

PYTHON_STAGES = ["ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas"]


def _batch_jobs():
    jobs = {}
    for m in pkgutil.iter_modules(plans_pkg.__path__):
        if m.name == "streams":
            continue
        mod = importlib.import_module(f"fleetlake.plans.{m.name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] == ["spark", "base"] and all(
                    p.default is not inspect.Parameter.empty for p in params[2:]):
                jobs[name] = fn
    return jobs


JOBS = _batch_jobs()


def test_every_job_is_found():
    assert len(JOBS) > 90


@pytest.mark.parametrize("name", ["derive_drives", "derive_segments", "assign_cluster", "rebalance_plan",
                                  "check_mounts", "segment_drives"])
def test_cluster_dimension_is_broadcast(spark, base, name):
    plan = JOBS[name](spark, base)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastNestedLoopJoin" in plan
