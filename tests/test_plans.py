"""Plan checks: the batch jobs stay inside the JVM (no Python evaluation nodes) and read only
the columns they use."""

import pytest

from tests.conftest import data_dir
from tvlens.plans import searching, viewing

JOBS = [viewing.viewing_profile, viewing.daily_type_totals, viewing.late_view_rows,
        searching.search_frequency, searching.normalized_top_keyword, searching.keyword_trend,
        searching.top_keywords_per_month]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plan(spark, job):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_profile_scan_prunes_columns(spark):
    plan = viewing.viewing_profile(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    scan = [ln for ln in plan.split("\n") if "FileScan" in ln][0]
    assert "log_id" not in scan and "received_at" not in scan
    assert "Mac" not in scan.split("ReadSchema:")[1]
