"""Whole runs agree with the single queries they are built from."""

from pyspark.sql import functions as F

from asset_insights import jobs


def _by_id(df, cols):
    return {r["request_id"]: tuple(r[c] for c in cols) for r in df.select("request_id", *cols).collect()}


def test_opportunity_report_matches_single_queries(spark, sf001):
    report = jobs.opportunity_report(spark, sf001)
    for name, col in [("base_opportunity", "base_opportunity"), ("upgrade_opportunity", "upgrade_opportunity"),
                      ("premium_opportunity", "premium_opportunity"),
                      ("default_service_total", "default_service_total")]:
        assert _by_id(report, [col]) == _by_id(getattr(jobs, name)(spark, sf001), [col]), name
    current = _by_id(jobs.premium_current_value(spark, sf001), ["premium_current_value"])
    got = {k: v for k, v in _by_id(report, ["premium_current_value"]).items() if v[0] is not None}
    assert got == current


def test_qa_report_verdicts_and_pass_flag(spark, sf001):
    qa = jobs.qa_report(spark, sf001)
    pending = jobs.pending_requests(spark, sf001)
    assert qa.count() == pending.count()
    severity = _by_id(jobs.qa_severity(spark, sf001), ["passed"])
    assert _by_id(qa, ["passed"]) == severity
    attrs = _by_id(jobs.validate_attributes(spark, sf001), ["value_check", "percentage_check", "quarter_check"])
    for rid, verdicts in _by_id(qa, ["value_check", "percentage_check", "quarter_check"]).items():
        assert attrs[rid] == verdicts


def test_run_reports_summary_matches_parts(spark, sf001):
    summary = jobs.run_reports(spark, sf001)
    pending = {r[0] for r in jobs.pending_requests(spark, sf001).select("request_id").collect()}
    rows = summary.collect()
    assert {r["request_id"] for r in rows} == pending
    tiers = _by_id(jobs.report_tier(spark, sf001), ["report_tier"])
    attrs = _by_id(jobs.asset_attributes(spark, sf001), ["covered_value", "coverage_pct", "peak_quarter"])
    settled = _by_id(jobs.settle_requests(spark, sf001), ["status"])
    for r in rows:
        assert (r["report_tier"],) == tiers[r["request_id"]]
        assert (r["covered_value"], r["coverage_pct"], r["peak_quarter"]) == attrs[r["request_id"]]
        assert (r["status"],) == settled[r["request_id"]]


def test_publish_reports_counts_pairs(spark, sf001):
    out = {r["dataset"]: (r["rows_written"], r["written"]) for r in jobs.publish_reports(spark, sf001).collect()}
    assert out["assets"] == (jobs.attach_request(spark, sf001).count(), True)
    assert out["coverage"][0] == out["assets"][0]
    assert set(out) == {"assets", "coverage", "support_cases", "telemetry", "adoption", "agreement_details",
                        "agreement_eligibility"}


def test_insert_new_requests_is_idempotent(spark, sf001, scratch):
    from asset_insights.sources.tables import Tables
    t = Tables(spark, sf001)
    first = jobs.insert_into_sheet(spark, t, f"{scratch}/additions")
    second = jobs.insert_into_sheet(spark, t, f"{scratch}/additions")
    assert first.count() > 0
    assert second.count() == 0
    assert first.filter(F.col("fields")["Request ID"] != F.col("request_id").cast("string")).count() == 0
