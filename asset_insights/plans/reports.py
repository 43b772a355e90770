"""Report runs: tag the datasets, size the figures, check, publish and close.

The request bridge is small next to the facts; fact tables are tagged with
one equi join each, and every figure is aggregated per account before it
meets the bridge.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asset_insights import schemas, sinks
from asset_insights.functions import dates
from asset_insights.functions.text import is_not_covered, report_key
from asset_insights.operators import accounts, cleaning, metrics, pricing, quality, requests, tracker
from asset_insights.runs import Run, publish_runs, published_counts
from asset_insights.sources.tables import Tables, validate_sources

DATASETS = ["assets", "coverage", "support_cases", "telemetry", "adoption", "agreement_details",
            "agreement_eligibility"]

#: Columns that count the rows of the coverage report's extracts.
COVERAGE_COUNTS = ["coverage_lines", "uncovered_lines", "contract_rows", "case_rows"]

DEFAULT_URL_TEMPLATE = "https://reports.example.org/report/{key}"
DEFAULT_ANALYST = "asset-insights"


@dataclass
class RequestSet:
    """The tracker's current rows, the pending queue and both account bridges."""

    all_requests: DataFrame
    current: DataFrame
    pending: DataFrame
    bridge: DataFrame
    pending_bridge: DataFrame

    def cached(self) -> "RequestSet":
        """The same set held in executor memory for jobs that reuse it many times.

        Requests are small next to the facts; caching them avoids re-deriving
        the current versions and bridges for every dataset a run writes.
        """
        return RequestSet(self.all_requests, self.current.cache(), self.pending.cache(),
                          self.bridge.cache(), self.pending_bridge.cache())

    def release(self) -> None:
        for df in (self.current, self.pending, self.bridge, self.pending_bridge):
            df.unpersist()


def request_set(t: Tables) -> RequestSet:
    current = requests.current_requests(t.requests)
    pending = requests.pending_requests(current)
    return RequestSet(t.requests, current, pending, requests.request_accounts(current),
                      requests.request_accounts(pending))


def tag_datasets(t: Tables, pending_bridge: DataFrame) -> dict[str, DataFrame]:
    """Each dataset's rows paired with every pending request naming their account,
    projected to the published columns."""
    assets = accounts.attach_request(t.assets, pending_bridge)
    coverage = accounts.attach_request(cleaning.coverage_projection(t.assets), pending_bridge)
    cases = accounts.attach_request_cases(
        cleaning.repair_support_cases(cleaning.fill_by_type(t.support_cases, fill_strings=False)),
        pending_bridge)
    telemetry = accounts.attach_request(cleaning.clean_telemetry(t.telemetry), pending_bridge)
    adoption = accounts.attach_request(t.adoption, pending_bridge)
    details = accounts.attach_request(t.agreement_details, pending_bridge)
    eligibility = accounts.attach_request(t.agreement_eligibility, pending_bridge)
    return {
        "assets": cleaning.publish_assets(assets),
        "coverage": cleaning.publish_coverage(coverage),
        "support_cases": cleaning.publish_support_cases(cases),
        "telemetry": cleaning.publish_telemetry(telemetry),
        "adoption": cleaning.publish_adoption(adoption),
        "agreement_details": cleaning.publish_agreements(details, schemas.PUBLISHED_AGREEMENT_DETAILS),
        "agreement_eligibility": cleaning.publish_agreements(eligibility,
                                                             schemas.PUBLISHED_AGREEMENT_ELIGIBILITY),
    }


def publish_reports(spark: SparkSession, t: Tables, out_root: str,
                    run_id: str | None = None) -> DataFrame:
    """Append each non-empty tagged dataset to its report table under ``out_root``.

    With ``run_id`` the rows land in that run's partition, replacing an earlier
    attempt of the same run instead of doubling it.
    """
    rs = request_set(t).cached()
    results = []
    try:
        for name, df in tag_datasets(t, rs.pending_bridge).items():
            path = f"{out_root.rstrip('/')}/{name}"
            if run_id is None:
                results.append(sinks.append_nonempty(df, path, name))
            else:
                results.append(sinks.append_nonempty(df.withColumn("run_id", F.lit(run_id)), path, name,
                                                     partition_by=["run_id"], mode="overwrite"))
    finally:
        rs.release()
    return sinks.append_result(spark, results, ("dataset", "rows_written", "skipped")) \
        .select("dataset", "rows_written", (~F.col("skipped")).alias("written"))


def backfill_reports(spark: SparkSession, t: Tables, out_root: str) -> DataFrame:
    """Fill the report tables under ``out_root`` with one run per year of pending requests.

    The facts are paired with requests once for all years, and each row goes to the run of its
    request. Doing a run again replaces its rows and leaves other runs alone; the last one is
    repeated to show it. Read the tables with :func:`asset_insights.runs.read_published`.

    Returns, per run and dataset, its requests, its rows and the table's rows up to it, counted
    in the tables at the end.
    """
    year = F.year("date_created")
    pending = request_set(t).pending.withColumns({"run_year": year, "run_id": year.cast("string")}).cache()
    try:
        # One row per calendar year.
        years = pending.groupBy("run_year", "run_id").agg(F.count(F.lit(1)).alias("requests")) \
                       .orderBy("run_year").collect()
        for due in (years, years[-1:]):
            _publish_years(spark, t, pending, out_root, [y.run_id for y in due])
    finally:
        pending.unpersist()
    rows = []
    for name in DATASETS:
        counts = published_counts(spark, out_root, name)
        table_rows = sum(counts.values()) - sum(counts.get(y.run_id, 0) for y in years)
        for y in years:
            written = counts.get(y.run_id, 0)
            table_rows += written
            rows.append((y.run_year, name, y.requests, written, table_rows))
    return spark.createDataFrame(rows, "run_year int, dataset string, requests bigint, rows_written bigint, table_rows bigint")


def _publish_years(spark: SparkSession, t: Tables, pending: DataFrame, out_root: str, run_ids: list[str]) -> None:
    """Publish the datasets of the requests in ``run_ids``, each row under its request's run."""
    due = pending.filter(F.col("run_id").isin(run_ids))
    bridge = requests.request_accounts(due).cache()
    try:
        run_of = due.select("request_id", "run_id")
        tagged = {name: df.join(run_of, "request_id").select(*df.columns, "run_id")
                  for name, df in tag_datasets(t, bridge).items()}
        publish_runs(spark, out_root, tagged, run_ids)
    finally:
        bridge.unpersist()


def coverage_report(t: Tables, out_root: str) -> DataFrame:
    """Write each pending request's coverage, uncovered lines, contracts and support cases; count them.

    The four extracts under ``out_root`` replace those of an earlier run. Counts and the
    totals of the uncovered lines' prices come from the extracts, so they always agree.
    A request without rows has zero counts and null totals.
    """
    rs = request_set(t)
    uncovered = t.assets.filter(F.coalesce(is_not_covered(F.col("coverage")), F.lit(False)))
    extracts = {
        "coverage": (accounts.attach_request(t.assets, rs.pending_bridge), schemas.ASSETS),
        "uncovered": (accounts.attach_request(uncovered, rs.pending_bridge), schemas.ASSETS),
        "contracts": (accounts.attach_request(t.contracts, rs.pending_bridge), schemas.CONTRACTS),
        "support_cases": (accounts.attach_request_cases(t.support_cases, rs.pending_bridge), schemas.SUPPORT_CASES),
    }
    report = rs.pending.select("request_id")
    for (name, (df, columns)), count in zip(extracts.items(), COVERAGE_COUNTS, strict=True):
        written = sinks.write_extract(df, f"{out_root.rstrip('/')}/{name}",
                                      f"request_id bigint, report_key bigint, {columns}")
        figures = [F.count(F.lit(1)).alias(count)]
        if name == "uncovered":
            figures += pricing.line_totals()
        report = report.join(written.groupBy("request_id").agg(*figures), "request_id", "left")
    return report.select("request_id", report_key(F.col("request_id")).alias("report_key"),
                         *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in COVERAGE_COUNTS],
                         "sntc_total", "sspt_total")


def opportunity_report(t: Tables, as_of: dt.datetime | str = dates.DEFAULT_AS_OF) -> DataFrame:
    """Base, upgrade and premium opportunity with the QA totals, one row per request."""
    rs = request_set(t)
    figures = pricing.opportunity_figures(rs.all_requests, rs.bridge, t.assets, t.price_list, as_of)
    return figures.select(
        "request_id", "report_key", "base_opportunity", "upgrade_opportunity", "premium_opportunity",
        "default_service_total", "premium_current_value", "premium_list_value")


def figures_for(rs: RequestSet, assets: DataFrame, partials: DataFrame | None = None) -> DataFrame:
    """Installed-base figures of every request."""
    return metrics.request_figures(rs.all_requests, rs.bridge, assets, partials)


def tracker_updates(t: Tables, rs: RequestSet, run_date: dt.date, analyst: str,
                    url_template: str, partials: DataFrame | None = None) -> DataFrame:
    tiers = metrics.report_tier(rs.all_requests, rs.bridge, t.assets, t.telemetry, partials)
    return tracker.update_tracker(rs.pending, tiers, run_date, analyst, url_template)


def close_requests(t: Tables, run: Run, run_date: dt.date, analyst: str = DEFAULT_ANALYST,
                   url_template: str = DEFAULT_URL_TEMPLATE, rs: RequestSet | None = None,
                   partials: DataFrame | None = None) -> DataFrame:
    """Set report fields, write outbox payloads and a new tracker snapshot, settle by replies.

    The three tables belong to ``run``, which the caller publishes.
    """
    rs = rs or request_set(t)
    updates = tracker_updates(t, rs, run_date, analyst, url_template, partials)
    settled = tracker.settle_requests(rs.pending, t.acknowledgements)
    written = run.write(tracker.close_requests(updates, settled), "closed_requests")
    run.write(tracker.tracker_outbox(written), "tracker_outbox")
    run_time = dt.datetime.combine(run_date, dt.time())
    run.write(tracker.patch_rows(rs.current, written.select("request_id", *tracker.PATCHED_FIELDS), run_time), "tracker")
    return written


def run_reports(spark: SparkSession, root: str, out_root: str, run_date: dt.date,
                analyst: str = DEFAULT_ANALYST, url_template: str = DEFAULT_URL_TEMPLATE,
                run_id: str = "run", tables: Tables | None = None) -> DataFrame:
    """Turn pending requests into report tables, QA, a tracker snapshot and an outbox.

    All tables of the run become visible together once the last is written (see
    :mod:`asset_insights.runs`); a re-run of the same run replaces them. ``tables`` can name bucketed
    copies of the facts (see :mod:`asset_insights.sources.bucketed`). Returns one row per
    pending request with its tier, headline figures, QA result and settlement status.
    """
    validate_sources(spark, root, [name for name in schemas.TABLES if name != "contracts"])
    t, run = tables or Tables(spark, root), Run(spark, out_root, run_id)
    rs = request_set(t).cached()
    # Summed once: tiers start from the sums per account, QA and the summary from the figures per request.
    partials = metrics.account_amounts(t.assets).persist()
    figures = figures_for(rs, t.assets, partials).persist()
    try:
        for name, df in tag_datasets(t, rs.pending_bridge).items():
            run.write(df, name)
        qa = run.write(quality.qa_report(rs.pending, figures), "qa")
        closed = close_requests(t, run, run_date, analyst, url_template, rs, partials)
        tiers = metrics.report_tier(rs.all_requests, rs.bridge, t.assets, t.telemetry, partials)
        summary = run.write(_summary(rs, tiers, figures, qa, closed), "summary")
        run.publish()
    finally:
        figures.unpersist()
        partials.unpersist()
        rs.release()
    return summary


def _summary(rs: RequestSet, tiers: DataFrame, figures: DataFrame, qa: DataFrame, closed: DataFrame) -> DataFrame:
    return (rs.pending.select("request_id")
            .join(tiers.select("request_id", "report_tier"), "request_id", "left")
            .join(figures.select("request_id", "covered_value", "coverage_pct", "peak_quarter"), "request_id", "left")
            .join(qa.select("request_id", F.col("passed").alias("qa_passed")), "request_id", "left")
            .join(closed.select("request_id", "status"), "request_id", "left")
            .select("request_id", (F.col("request_id") * 4).cast("bigint").alias("report_key"),
                    "report_tier", "covered_value", "coverage_pct", "peak_quarter", "qa_passed", "status"))
