"""Every job expressible in SQL returns exactly the same rows as its reference query."""

import importlib
import importlib.util
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.compare import assert_same_rows, run_sql, to_arrow
from windrow.plans.catalog import all_jobs

JOBS = all_jobs()


def get_reference_sql(job_name: str) -> str | None:
    module_name = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job_name.upper(), None)


@pytest.fixture(scope="module")
def outcomes(
    request, spark, spark_as_if_large, fleet_dir, awkward_dir
) -> Iterator[dict[str, Future]]:
    """Run the selected cases concurrently, since one job on small tables leaves most cores idle."""
    setups = {"fleet": (spark, fleet_dir), "awkward": (spark_as_if_large, awkward_dir)}

    def run_case(name: str, tables: str) -> tuple:
        session, input_dir = setups[tables]
        return to_arrow(JOBS[name](session, input_dir)), run_sql(
            input_dir, get_reference_sql(name)
        )

    cases = [case for case in request.session.items if case.module is request.module]
    pool = ThreadPoolExecutor(4)
    yield {case.name: pool.submit(run_case, **case.callspec.params) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["fleet", "awkward"])
@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(request, outcomes, name, tables):
    result, expected = outcomes.pop(request.node.name).result()
    assert expected.num_rows > 0
    assert_same_rows(result, expected)
