"""Check that each predefined run with reference SQL returns the same rows and types as that SQL.

Each is checked on the sample tables with default settings, and on the edge-case ("awkward")
tables with large-input settings.
"""

from __future__ import annotations

import importlib
import os
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse import plans
from tests.compare import assert_matches_sql
from tests.conftest import LARGE_INPUT_SETTINGS


def find_runs_with_sql() -> dict:
    """Map each run that has a matching constant, such as `RETENTION_CURVE_SQL`, to (function, SQL)."""
    namespaces = (
        vars(importlib.import_module(module_info.name))
        for module_info in pkgutil.iter_modules(plans.__path__, "tallyhouse.plans.")
    )
    return {
        name: (run, namespace[f"{name.upper()}_SQL"])
        for namespace in namespaces
        for name, run in namespace.items()
        if callable(run) and f"{name.upper()}_SQL" in namespace
    }


RUNS_WITH_SQL = find_runs_with_sql()


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir):
    """Run the selected comparisons in a thread pool, since a single one leaves most cores idle."""
    large_input_session = spark.newSession()
    for setting, value in LARGE_INPUT_SETTINGS.items():
        large_input_session.conf.set(setting, value)
    datasets = {"awkward": (large_input_session, awkward_dir)}
    if "TEST_DATA_DIR" in os.environ:
        datasets["sample"] = (
            spark,
            str(request.getfixturevalue("data_root") / "sf0.01"),
        )

    def compare_with_sql(dataset, name):
        (session, data_dir), (run, sql) = datasets[dataset], RUNS_WITH_SQL[name]
        return assert_matches_sql(run(session, data_dir), sql, data_dir)

    selected_tests = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(compare_with_sql, *case)
        for case in cases
        if case[0] in datasets
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", RUNS_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_run_matches_reference_sql(request, comparisons, tables, name):
    if tables == "sample":
        request.getfixturevalue("data_root")
    assert comparisons[tables, name].result() > 0
