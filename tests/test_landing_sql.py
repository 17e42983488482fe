import os

import pytest

from strata.plans import landing
from tests.oracle import assert_matches

CASES = [
    ("failed_calls", landing.failed_calls, landing.FAILED_CALLS_SQL),
    ("latest_successful_call", landing.latest_successful_call, landing.LATEST_SUCCESSFUL_CALL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_landing_job_matches_sql(spark, folder, name, job, sql):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches(job(spark, root), sql, root)
