"""Bucketed facts: same rows, and no shuffle of the facts when they meet accounts."""

import datetime as dt
import re

from asset_insights.operators import accounts, metrics
from asset_insights.plans import reports
from asset_insights.sources.bucketed import write_bucketed
from asset_insights.sources.tables import Tables


def exchanges_above_scan(df, column):
    """Shuffles of the plan that carry ``column``."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if re.search(r"\bExchange hashpartitioning", line) and column in line]


def test_facts_are_not_shuffled(spark, sf001, scratch):
    plain = Tables(spark, sf001)
    bucketed = write_bucketed(plain, "facts_by_account", 4)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        bridge = reports.request_set(plain).pending_bridge
        for t, shuffled in ((plain, 2), (bucketed, 1)):
            joined = accounts.attach_request(t.assets, bridge)
            keyed = [line for line in exchanges_above_scan(joined, "account_id") if re.search(r"\(id_type#\d+, account_id#\d+, \d+\)", line)]
            assert len(keyed) == shuffled, joined._jdf.queryExecution().executedPlan().toString()
        assert exchanges_above_scan(metrics.account_amounts(plain.assets), "account_id")
        assert not exchanges_above_scan(metrics.account_amounts(bucketed.assets), "account_id")
        joined = accounts.attach_request(bucketed.assets, bridge)
        assert joined.exceptAll(accounts.attach_request(plain.assets, bridge)).isEmpty()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    summary = reports.run_reports(spark, sf001, scratch, dt.date(2025, 7, 1), tables=bucketed)
    assert summary.count() == reports.request_set(plain).pending.count()
