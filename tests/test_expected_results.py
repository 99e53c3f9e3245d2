"""Check that every job expressible in SQL returns the same rows as its reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from bestiary.expected import load_expected_sql
from bestiary.jobs import JOBS
from tests.comparison import assert_same_rows, run_sql

STATEMENTS = load_expected_sql()
CASES = ("given", "odd", "odd_at_scale", "empty")


@pytest.fixture(scope="module", params=STATEMENTS)
def outcomes(request, spark, spark_at_scale, data_dir, odd_source, empty_source):
    """Return one job's result future and expected rows for each case. Cases run concurrently to save time."""
    job = JOBS[request.param]
    statement = STATEMENTS[request.param]
    sessions = [
        spark.newSession(),
        spark.newSession(),
        spark_at_scale,
        spark.newSession(),
    ]
    sources = [str(data_dir / "sf0.01"), odd_source, odd_source, empty_source]
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(lambda *args: job(*args).toArrow(), *args)
            for args in zip(sessions, sources)
        ]
        return {
            case: (future, run_sql(statement, source))
            for case, future, source in zip(CASES, futures, sources)
        }


@pytest.mark.parametrize("case", CASES)
def test_job_matches_reference_sql(outcomes, case):
    future, expected = outcomes[case]
    assert_same_rows(future.result(), expected)
    assert (
        case == "empty" or expected.num_rows
    ), "the input gives the job nothing to find"
