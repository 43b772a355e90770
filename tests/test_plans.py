"""Plan checks: no Python evaluation, no cartesian product, scans prune columns."""

import contextlib
import io

import pytest

from asset_insights import jobs

PLANNED = ["covered_value", "asset_attributes", "opportunity_report", "upgrade_price", "scan_support_cases",
           "support_case_counts", "report_tier", "assign_analysts", "attach_request", "sheet_to_table",
           "intake_requests", "latest_case_extract", "current_requests", "id_lists"]


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", PLANNED)
def test_plan_stays_in_the_jvm(spark, sf001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


def test_asset_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_text(jobs.covered_value(spark, sf001))
    schemas = [line for line in plan.splitlines() if line.strip().startswith("ReadSchema") and "coverage" in line]
    assert schemas, plan
    assert all("default_service_list_price_usd" not in line and "description" not in line for line in schemas)


def test_qa_figures_read_the_assets_twice(spark, sf001):
    """Once for the sums per account and once for those per quarter, however many verdicts there are."""
    plan = plan_text(jobs.qa_severity(spark, sf001))
    assert sum(line.startswith("Location") and "assets.parquet" in line for line in plan.splitlines()) == 2
