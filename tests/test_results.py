"""Tests for job results. A job with a reference SQL query must return the same rows as that query.

Query planning dominates the runtime on small tables, so the selected cases run concurrently in a small thread pool.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tallyrail.cross_check import has_sql
from tallyrail.jobs import discover_jobs
from tallyrail.sources.catalog import WATERMARKS
from tests.building import Bank, marks
from tests.crowded import populate_edge_case_data

JOBS_WITH_SQL = [job for job in discover_jobs().values() if has_sql(job)]
JOBS_WITHOUT_SQL = [job for job in discover_jobs().values() if not has_sql(job)]


@pytest.fixture(scope="module")
def data_dirs(spark, samples, tmp_path_factory) -> dict[str, str]:
    empty_bank, edge_case_bank = (
        Bank(spark, tmp_path_factory.mktemp("tables")) for _ in range(2)
    )
    empty_bank.add(WATERMARKS, marks())
    populate_edge_case_data(edge_case_bank)
    return {
        "sample": str(samples / "sf0.01"),
        "empty": empty_bank.data_dir,
        "crowded": edge_case_bank.data_dir,
    }


@pytest.fixture(scope="module")
def results(request, spark, data_dirs) -> Iterator[dict[tuple, Future]]:
    def run_job(job, tables: str):
        return job(spark, data_dirs[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["job"], case["tables"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS_WITHOUT_SQL)
@pytest.mark.parametrize("tables", ["empty"])
def test_jobs_without_sql_return_no_rows_or_zero_forecast_on_empty_input(
    results, job, tables
):
    rows = results[job, tables].result().to_pylist()
    assert [row["forecast"] for row in rows] == [0] * (
        1008 if job.__name__ == "forecast_record_volume" else 0
    )
