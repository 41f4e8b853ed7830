"""Check every job that can be expressed in plain SQL against its reference query."""

from __future__ import annotations

from concurrent.futures import Future

import pytest

from courtline import jobs
from courtline.expected import find_sql_files
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    run_in_parallel,
    override_settings,
)

JOBS_WITH_SQL = [name for name in jobs.__all__ if name in find_sql_files()]
DATASET_CONFIGS = {"sample_dir": {}, "messy_dir": LARGE_DATA_SETTINGS}


@pytest.fixture(scope="module", params=DATASET_CONFIGS)
def comparisons(spark, request) -> dict[str, Future]:
    data_dir = request.getfixturevalue(request.param)

    def check_job(name: str) -> None:
        assert_matches_sql(getattr(jobs, name)(spark, data_dir), data_dir, name)

    with override_settings(spark, DATASET_CONFIGS[request.param]):
        return run_in_parallel(check_job, JOBS_WITH_SQL)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
