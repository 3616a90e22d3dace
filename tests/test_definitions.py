"""Check that each job with a SQL definition returns the same rows as that definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tablepulse.cli import JOBS
from tablepulse.definitions import get_definition, has_definition
from tests.support import (
    FORCE_SHUFFLE_CONF,
    assert_matches_sql,
    assert_same_rows,
    configured,
)

JOBS_WITH_SQL_DEFINITIONS = [name for name in JOBS if has_definition(name)]
INPUTS = {"medium_dir": {}, "messy_dir": FORCE_SHUFFLE_CONF}


@pytest.fixture(scope="module", params=INPUTS)
def comparisons(spark, request):
    """Run the selected comparisons for one dataset concurrently, since each mostly waits."""
    data_dir = request.getfixturevalue(request.param)
    cases = (
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    )
    job_names = [
        case["name"] for case in cases if case.get("comparisons") == request.param
    ]

    def compare_with_sql(name):
        assert_matches_sql(JOBS[name](spark, data_dir), data_dir, get_definition(name))

    with configured(spark, INPUTS[request.param]), ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(compare_with_sql, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITIONS)
def test_job_matches_sql_definition(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "other",
    [[], [(1, 0.5)] * 2, [(2, 0.5)], [(1, 0.500001)], [(1, None)], [(1, 0.5, None)]],
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows([(1, 0.5)], other)
