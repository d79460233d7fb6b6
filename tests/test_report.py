from pathlib import Path

import pytest

from revledger import jobs
from tests.oracle import assert_same

SQL_DIR = Path(__file__).resolve().parents[1] / "revledger" / "plans"


@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd"])
def test_revenue_report_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    sql = (SQL_DIR / "revenue_report.sql").read_text()
    n = assert_same(jobs.revenue_report(spark, path), path, sql)
    assert n > 0
