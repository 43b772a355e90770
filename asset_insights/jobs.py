"""Runnable jobs: each takes a session and the folder of source tables.

A job reads the Parquet tables it needs from ``root`` (``<root>/<table>.parquet``)
and returns a DataFrame. Jobs that write put their tables in a fresh run
folder under ``spark.checkpoint.dir``. Parameters that are not given are
taken from the data (latest modification date, busiest analyst) so a job
always works on the whole tables it reads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asset_insights import schemas, sinks
from asset_insights.functions import dates, pricing as pricing_fn, quality as quality_fn, text
from asset_insights.operators import (accounts, cleaning, contracts, enrichment, intake, metrics, overlaps, pricing, profiles, quality,
                                      requests, tracker)
from asset_insights.plans import datasources, recovery, reports
from asset_insights.runs import Run
from asset_insights.session import run_folder
from asset_insights.sources import csv_extracts
from asset_insights.sources.sheet import sheet_to_table as decode_sheet
from asset_insights.sources.tables import Tables
from asset_insights.streaming import intake as stream_intake

AS_OF = dates.DEFAULT_AS_OF


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def _scalar(df: DataFrame):
    row = df.first()
    return None if row is None else row[0]


def latest_day(df: DataFrame, column: str = "modified") -> dt.date:
    """The calendar date of the latest ``column`` value (one scalar)."""
    value = _scalar(df.agg(F.max(column)))
    return (value or dt.datetime(2025, 7, 1)).date()


def busiest_analyst(sheet: DataFrame) -> str:
    """The Assigned DA with the most validated, in-process sheet rows (ties by name)."""
    f = F.col("fields")
    top = (sheet.filter((f["Status"] == "Validated") & (f["OP Status"] == "In Process"))
           .groupBy(f["Assigned DA"].alias("da")).count()
           .orderBy(F.col("count").desc(), F.col("da")).limit(1))
    return _scalar(top.select("da")) or ""


def _sheet(t: Tables) -> DataFrame:
    return decode_sheet(t.intake_rows, t.intake_columns)


# --- requests and accounts -------------------------------------------------

def current_requests(spark, root):
    return requests.current_requests(_t(spark, root).requests)


def pending_requests(spark, root):
    return reports.request_set(_t(spark, root)).pending


def normalize_requests(spark, root):
    return requests.normalize_requests(reports.request_set(_t(spark, root)).pending)


def request_accounts(spark, root):
    return reports.request_set(_t(spark, root)).bridge


def lookup_request(spark, root):
    """Tracker rows of the requests that the intake sheet names."""
    t = _t(spark, root)
    return requests.lookup_request(requests.current_requests(t.requests),
                                   intake.sheet_request_ids(_sheet(t)))


def latest_requests(spark, root, k: int | None = 1000):
    return requests.latest_requests(requests.current_requests(_t(spark, root).requests), k=k)


def id_lists(spark, root, chunk_ids: int | None = None):
    return requests.id_lists(reports.request_set(_t(spark, root)).pending, chunk_ids=chunk_ids)


def split_ids(spark, root):
    cur = requests.current_requests(_t(spark, root).requests)
    return cur.select("request_id", text.split_ids(F.col("sav_id")).alias("items"))


def truncate_text(spark, root):
    cur = requests.current_requests(_t(spark, root).requests)
    return cur.select("request_id", text.truncate_text(F.col("comments")).alias("comments"))


def report_url(spark, root, template: str = reports.DEFAULT_URL_TEMPLATE):
    cur = requests.current_requests(_t(spark, root).requests)
    key = text.report_key(F.col("request_id"))
    return cur.select("request_id", key.alias("report_key"), text.report_url(template, key).alias("url"))


def clean_region(spark, root):
    r = _t(spark, root).requests.select("lvl1").filter(F.col("lvl1").isNotNull()).distinct()
    return r.select("lvl1", text.clean_region(F.col("lvl1")).alias("region"))


# --- scans -------------------------------------------------------------------

def _requested(t: Tables) -> DataFrame:
    return requests.requested_accounts(reports.request_set(t).pending_bridge)


def scan_assets(spark, root):
    t = _t(spark, root)
    return accounts.scan_accounts(t.assets, _requested(t))


def scan_uncovered(spark, root):
    t = _t(spark, root)
    a = t.assets.filter(F.coalesce(text.is_not_covered(F.col("coverage")), F.lit(False)))
    return accounts.scan_accounts(a, _requested(t))


def scan_coverage(spark, root):
    t = _t(spark, root)
    return cleaning.coverage_projection(accounts.scan_accounts(t.assets, _requested(t)))


def scan_adoption(spark, root):
    t = _t(spark, root)
    return accounts.scan_accounts(t.adoption, _requested(t))


def scan_agreement_details(spark, root):
    t = _t(spark, root)
    return accounts.scan_accounts(t.agreement_details, _requested(t))


def scan_agreement_eligibility(spark, root):
    t = _t(spark, root)
    return accounts.scan_accounts(t.agreement_eligibility, _requested(t))


def scan_support_cases(spark, root):
    t = _t(spark, root)
    matched = accounts.scan_support_case_accounts(t.support_cases, _requested(t))
    return cleaning.scan_support_cases_fill(matched)


def scan_telemetry(spark, root):
    t = _t(spark, root)
    return cleaning.clean_telemetry(accounts.scan_accounts(t.telemetry, _requested(t)))


def scan_contracts(spark, root):
    """Contracts of the requested accounts: architecture, type, flags and the covered period of each."""
    t = _t(spark, root)
    return contracts.scan_contracts(t.contracts, _requested(t))


def contract_periods(spark, root):
    """Covered periods of each account and the gaps between them."""
    return contracts.contract_periods(_t(spark, root).contracts)


def overlapping_requests(spark, root):
    """Pairs of pending requests that report on the same accounts."""
    t = _t(spark, root)
    return overlaps.overlapping_requests(reports.request_set(t).pending_bridge, t.assets)


def support_end_plan(spark, root):
    """Devices per request, product family and year in which their support ends."""
    t = _t(spark, root)
    return profiles.support_end_plan(t.telemetry, reports.request_set(t).bridge)


def build_datasources(spark, root, target: str | None = None):
    """The report data sources with their mappings under ``target``, or a fresh folder, and what these miss."""
    return datasources.build_datasources(spark, _t(spark, root), target or run_folder(spark, "build_datasources"))


def account_names(spark, root):
    """Most frequent customer name of each requested CAV account ('' when none)."""
    t = _t(spark, root)
    cav = _requested(t).filter(F.col("id_type") == "CAV").select("account_id")
    names = (t.assets.filter((F.col("id_type") == "CAV") & F.col("customer_name").isNotNull())
             .groupBy("account_id", "customer_name").count()
             .groupBy("account_id")
             .agg(F.min_by("customer_name", F.struct((-F.col("count")).alias("c"), F.col("customer_name")))
                  .alias("account_name")))
    return (cav.join(names, "account_id", "left")
            .select("account_id", F.coalesce(F.col("account_name"), F.lit("")).alias("account_name")))


def read_csv_extracts(spark, root):
    """Installed-base and coverage extracts for the requested SAV and GU accounts.

    The extracts are written from the assets table as CSV into a run folder
    and read back with declared schemas, keeping IDs as text. Damaged rows go to a table beside them.
    """
    t = _t(spark, root)
    folder = run_folder(spark, "csv_extracts")
    csv_extracts.write_extracts(t.assets, folder)
    return csv_extracts.read_csv_extracts(spark, folder, _requested(t))


def account_row_counts(spark, root):
    t = _t(spark, root)
    return accounts.account_row_counts(t.assets, t.telemetry, _requested(t))


def support_case_counts(spark, root):
    t = _t(spark, root)
    return accounts.support_case_counts(t.support_cases, _requested(t))


def active_parties(spark, root):
    t = _t(spark, root)
    tel = accounts.scan_accounts(t.telemetry, _requested(t))
    return tel.select(F.coalesce(F.col("party_id"), F.lit(0)).cast("bigint").alias("party_id")).distinct()


# --- cleaning and publishing ---------------------------------------------------

def attach_request(spark, root):
    t = _t(spark, root)
    return accounts.attach_request(t.assets, reports.request_set(t).pending_bridge)


def fill_by_type(spark, root):
    return cleaning.fill_asset_numbers(_t(spark, root).assets)


def conform_schema(spark, root):
    return cleaning.conform_schema(_t(spark, root).support_cases)


def clean_datasets(spark, root):
    return cleaning.clean_assets(_t(spark, root).assets)


def repair_support_cases(spark, root):
    return cleaning.repair_support_cases(_t(spark, root).support_cases)


def latest_case_extract(spark, root):
    return cleaning.latest_case_extract(_t(spark, root).support_cases)


def publish_projection(spark, root):
    return cleaning.publish_assets(attach_request(spark, root))


def order_by_request(spark, root):
    return cleaning.order_by_request(attach_request(spark, root))


# --- per-request figures --------------------------------------------------------

def _figures(spark, root):
    t = _t(spark, root)
    rs = reports.request_set(t)
    return metrics.coverage_figures(rs.all_requests, rs.bridge, t.assets)


def covered_value(spark, root):
    return _figures(spark, root).select("request_id", "report_key", "covered_value")


def coverage_percentage(spark, root):
    return _figures(spark, root).select("request_id", "report_key", "coverage_pct")


def default_service_total(spark, root):
    return _figures(spark, root).select("request_id", "report_key", "default_service_total")


def peak_renewal_quarter(spark, root):
    t = _t(spark, root)
    rs = reports.request_set(t)
    return metrics.peak_renewal_quarter(rs.all_requests, rs.bridge, t.assets)


def asset_attributes(spark, root):
    t = _t(spark, root)
    rs = reports.request_set(t)
    return metrics.asset_attributes(rs.all_requests, rs.bridge, t.assets)


def renewal_quarter_profile(spark, root):
    t = _t(spark, root)
    return metrics.renewal_quarter_profile(reports.request_set(t).bridge, t.assets)


def opportunity_by_quarter(spark, root):
    """Base and upgrade opportunity per request and contract-end quarter."""
    t = _t(spark, root)
    pricing.assert_unique_prices(t.price_list)
    return pricing.opportunity_by_quarter(reports.request_set(t).bridge, t.assets, t.price_list)


def support_case_trend(spark, root):
    """Support cases per request, creation quarter and severity."""
    t = _t(spark, root)
    return profiles.support_case_trend(cleaning.latest_case_extract(t.support_cases), reports.request_set(t).bridge)


def agreement_profile(spark, root):
    """Agreement position per request and architecture."""
    t = _t(spark, root)
    return profiles.agreement_profile(t.agreement_details, t.agreement_eligibility, reports.request_set(t).bridge)


def enrich_assets(spark, root):
    """The enriched installed-base data source, written to a run folder and read back."""
    t = _t(spark, root)
    lines = enrichment.enrich_assets(t.assets, t.contract_types, t.sspt_eligibility, t.product_banding, t.price_list)
    return sinks.write_snapshot(lines, run_folder(spark, "enrich_assets"), "data_source")


def _premium(spark, root):
    t = _t(spark, root)
    rs = reports.request_set(t)
    return metrics.premium_values(rs.all_requests, rs.bridge, t.assets)


def premium_current_value(spark, root):
    return _premium(spark, root).select("request_id", "report_key", "premium_current_value",
                                        F.col("current_digits").alias("digits"))


def premium_list_value(spark, root):
    return _premium(spark, root).select("request_id", "report_key", "premium_list_value",
                                        F.col("list_digits").alias("digits"))


def report_tier(spark, root):
    t = _t(spark, root)
    rs = reports.request_set(t)
    return metrics.report_tier(rs.all_requests, rs.bridge, t.assets, t.telemetry)


# --- pricing --------------------------------------------------------------------

def price_key_check(spark, root):
    return pricing.price_key_check(_t(spark, root).price_list)


def _checked_prices(t: Tables) -> DataFrame:
    pricing.assert_unique_prices(t.price_list)
    return t.price_list


def attach_base_price(spark, root):
    t = _t(spark, root)
    return pricing.attach_base_price(t.assets, _checked_prices(t))


def service_level_price(spark, root):
    t = _t(spark, root)
    return pricing.service_level_prices(t.assets, _checked_prices(t))


def upgrade_price(spark, root):
    t = _t(spark, root)
    return pricing.upgrade_prices(t.assets, _checked_prices(t))


def premium_price(spark, root):
    return pricing.premium_prices(_t(spark, root).price_list)


def upgrade_candidates(spark, root):
    return pricing.upgrade_candidates(_t(spark, root).assets)


def _opportunity(spark, root):
    t = _t(spark, root)
    rs = reports.request_set(t)
    return pricing.opportunity_figures(rs.all_requests, rs.bridge, t.assets, _checked_prices(t), AS_OF)


def base_opportunity(spark, root):
    return _opportunity(spark, root).select("request_id", "report_key", "base_opportunity")


def upgrade_opportunity(spark, root):
    return _opportunity(spark, root).select("request_id", "report_key", "upgrade_opportunity")


def premium_opportunity(spark, root):
    return _opportunity(spark, root).select("request_id", "report_key", "premium_opportunity")


def opportunity_report(spark, root):
    t = _t(spark, root)
    pricing.assert_unique_prices(t.price_list)
    return reports.opportunity_report(t, AS_OF)


def uncovered_estimate(spark, root):
    t = _t(spark, root)
    rs = reports.request_set(t)
    return pricing.uncovered_estimate(rs.all_requests, rs.bridge, t.assets, _checked_prices(t), as_of=AS_OF)


def opportunity_class(spark, root):
    keys = ["ldos", "covered_line_status", "eligible", "coverage"]
    a = _t(spark, root).assets.select(*keys).distinct()
    return a.select(*keys, pricing_fn.opportunity_class(*[F.col(k) for k in keys], as_of=AS_OF)
                    .alias("opportunity_class"))


def premium_eligible(spark, root):
    keys = ["product_id", "contract_type", "annualized_extended_contract_line_list_usd_amount"]
    a = _t(spark, root).assets.select(*keys).distinct()
    return a.select(*keys,
                    pricing_fn.premium_eligible(F.col("product_id"), F.col("contract_type")).alias("eligible"),
                    pricing_fn.premium_eligible_amount(F.col("product_id"), F.col("contract_type"),
                                                       F.col(keys[2])).alias("eligible_amount"))


def appliance_flag(spark, root):
    keys = ["product_id", "coverage", "default_service_list_price_usd"]
    a = _t(spark, root).assets.select(*keys).distinct()
    return a.select(*keys, pricing_fn.appliance_flag(F.col("product_id")).alias("appliance"),
                    pricing_fn.uncovered_appliance_price(F.col("product_id"), F.col("coverage"),
                                                         F.col("default_service_list_price_usd"))
                    .alias("uncovered_price"))


# --- dates and scalars ------------------------------------------------------------

def parse_support_end(spark, root):
    a = _t(spark, root).assets.select("ldos").distinct()
    return a.select("ldos", dates.parse_support_end(F.col("ldos")).alias("support_end"))


def past_support_flag(spark, root):
    a = _t(spark, root).assets.select("ldos").distinct()
    return a.select("ldos", dates.past_support_flag(dates.parse_support_end(F.col("ldos")), AS_OF).alias("past"))


def sentinel_date(spark, root):
    d = _t(spark, root).telemetry.select("last_date_of_support").distinct()
    return d.select("last_date_of_support", dates.sentinel_date(F.col("last_date_of_support")).alias("published"))


def lookback_cutoff(spark, root):
    d = _t(spark, root).intake_rows.select(F.to_date("modified").alias("day")).distinct()
    return d.filter(F.col("day").isNotNull()).select("day", dates.lookback_cutoff(F.col("day")).alias("cutoff"))


def digit_count(spark, root):
    a = _t(spark, root).assets.select("asset_list_amount").filter(F.col("asset_list_amount").isNotNull()).distinct()
    return a.select("asset_list_amount", quality_fn.digit_count(F.col("asset_list_amount")).alias("digits"))


def normalize_id(spark, root):
    return intake.normalize_id_values(_sheet(_t(spark, root)))


# --- QA ---------------------------------------------------------------------------

def _qa(spark, root):
    t = _t(spark, root)
    rs = reports.request_set(t)
    return quality.qa_report(rs.pending, reports.figures_for(rs, t.assets))


def qa_report(spark, root):
    """QA verdicts per pending request, written to a QA table in a run folder."""
    return sinks.write_snapshot(_qa(spark, root), run_folder(spark, "qa_report"), "qa")


def qa_severity(spark, root):
    return quality.qa_severity(_qa(spark, root))


def validate_attributes(spark, root):
    return quality.validate_attributes(asset_attributes(spark, root))


def validate_nonnegative(spark, root):
    return quality.validate_nonnegative(_figures(spark, root)).drop("report_key")


def validate_width(spark, root):
    return quality.validate_width(premium_current_value(spark, root))


def validate_presence(spark, root):
    t = _t(spark, root)
    rs = reports.request_set(t)
    figures = metrics.coverage_figures(rs.all_requests, rs.bridge, t.assets)
    return quality.validate_presence(rs.pending.select("request_id").join(figures, "request_id", "left"))


def validate_list_sizes(spark, root):
    return intake.list_sizes_check(_sheet(_t(spark, root)))


# --- intake sheet -------------------------------------------------------------------

def sheet_to_table(spark, root):
    return _sheet(_t(spark, root))


def last_n_rows(spark, root, n: int = 100):
    return intake.last_n_rows(_t(spark, root).intake_rows, n)


def modified_since(spark, root):
    """Sheet rows changed since the look-back cut-off of the latest modification day."""
    rows = _t(spark, root).intake_rows
    return intake.modified_since(rows, intake.intake_cutoff(latest_day(rows)))


def request_row_index(spark, root, n: int = 100):
    return intake.request_row_index(_sheet(_t(spark, root)), n)


def analyst_queue(spark, root):
    sheet = _sheet(_t(spark, root))
    return intake.analyst_queue(sheet, busiest_analyst(sheet))


def intake_requests(spark, root, window: int | None = intake.INTAKE_WINDOW):
    """The daily intake of the latest modification day, for the analyst busiest since its cut-off.

    ``window`` bounds the newest rows looked at; ``None`` lifts the bound.
    """
    t = _t(spark, root)
    sheet = _sheet(t)
    day = latest_day(t.intake_rows)
    recent = sheet.filter(F.col("modified") >= F.lit(intake.intake_cutoff(day)).cast("timestamp_ntz"))
    analyst = busiest_analyst(recent) or busiest_analyst(sheet)
    return intake.intake_requests(sheet, analyst, day, window)


def reconcile_requests(spark, root):
    t = _t(spark, root)
    return intake.reconcile_requests(_sheet(t), requests.current_requests(t.requests))


def insert_new_requests(spark, root, target: str | None = None):
    """Pending requests missing from the sheet, appended to a sheet-additions table.

    Requests already appended under the same ``target`` count as present, so a
    re-run appends nothing. Without a target the run starts a table of its own.
    """
    t = _t(spark, root)
    folder = target or run_folder(spark, "insert_new_requests")
    return insert_into_sheet(spark, t, f"{folder}/sheet_additions")


def insert_into_sheet(spark, t: Tables, additions: str) -> DataFrame:
    pending = reports.request_set(t).pending
    added = sinks.read_or_empty(spark, additions, "request_id bigint, fields map<string,string>")
    present = intake.sheet_request_ids(_sheet(t)).unionByName(added.select("request_id"))
    new = intake.insert_new_requests(pending, present)
    run = f"run={dt.datetime.now().strftime('%Y%m%d%H%M%S%f')}"
    new.write.mode("append").parquet(f"{additions}/{run}")
    return spark.read.schema("request_id bigint, fields map<string,string>").parquet(f"{additions}/{run}")


def assign_analysts(spark, root, capacity: int = 20):
    t = _t(spark, root)
    pending = reports.request_set(t).pending.filter(F.col("assigned_da").isNull())
    return intake.assign_analysts(pending, t.analysts, capacity)


def incremental_intake(spark, root):
    """Stream the sheet rows of ``root`` into a fresh intake table and return it."""
    t = _t(spark, root)
    sheet = _sheet(t)
    folder = run_folder(spark, "incremental_intake")
    return stream_intake.incremental_intake(
        spark, f"{root.rstrip('/')}/intake_rows*.parquet", t.intake_columns, busiest_analyst(sheet),
        f"{folder}/intake", f"{folder}/checkpoint")


# --- sinks and tracker ------------------------------------------------------------------

def append_nonempty(spark, root, target: str | None = None):
    """Tagged asset lines appended to the report table under ``target``, or a fresh folder."""
    tagged = attach_request(spark, root)
    folder = target or run_folder(spark, "append_nonempty")
    result = sinks.append_nonempty(tagged, f"{folder}/assets_report", "assets_report")
    return sinks.append_result(spark, [result])


#: Tables that reports are built from.
REPORT_SOURCES = ("assets", "support_cases", "telemetry", "adoption", "agreement_details", "agreement_eligibility", "requests")


def backup_tables(spark, root, target: str | None = None, run_id: str | None = None):
    """Source tables appended to their backups under ``target``, or a fresh folder.

    Repeating a run with its ``run_id`` replaces what it has written before.
    """
    t = _t(spark, root)
    counts = sinks.backup_tables({n: t[n] for n in REPORT_SOURCES}, target or run_folder(spark, "backup_tables"), run_id)
    return spark.createDataFrame(counts, "table_name string, rows_appended bigint")


def restore_backup(spark, root, target: str | None = None, run_id: str = "drill"):
    """Recovery drill: back up the source tables, repeat the run, restore them and compare."""
    t = _t(spark, root)
    return recovery.restore_drill(spark, {n: t[n] for n in REPORT_SOURCES}, target or run_folder(spark, "restore_backup"), run_id)


def write_extract(spark, root):
    """The published installed-base report written as an extract and read back."""
    published = publish_projection(spark, root)
    folder = run_folder(spark, "write_extract")
    return sinks.write_extract(published, f"{folder}/assets_extract", published.schema)


def _updates(spark, root):
    t = _t(spark, root)
    rs = reports.request_set(t)
    return reports.tracker_updates(t, rs, latest_day(t.requests), reports.DEFAULT_ANALYST,
                                   reports.DEFAULT_URL_TEMPLATE)


def update_tracker(spark, root):
    return _updates(spark, root)


def tracker_outbox(spark, root, target: str | None = None):
    """Payloads for the tracker, appended to the outbox under ``target``, or to a fresh one.

    A payload that equals the last one of its request is not appended again.
    """
    folder = target or run_folder(spark, "tracker_outbox")
    return sinks.append_changed(tracker.tracker_outbox(_updates(spark, root)), f"{folder}/outbox", "request_id", "payload")


def settle_requests(spark, root):
    t = _t(spark, root)
    return tracker.settle_requests(reports.request_set(t).pending, t.acknowledgements)


def patch_rows(spark, root):
    t = _t(spark, root)
    day = latest_day(t.requests)
    patched = tracker.patch_rows(requests.current_requests(t.requests), _updates(spark, root),
                                 dt.datetime.combine(day, dt.time()))
    return sinks.write_snapshot(patched, run_folder(spark, "patch_rows"), "tracker")


def close_requests(spark, root, target: str | None = None, run_id: str = "run"):
    t = _t(spark, root)
    run = Run(spark, target or run_folder(spark, "close_requests"), run_id)
    closed = reports.close_requests(t, run, latest_day(t.requests))
    run.publish()
    return closed


def publish_reports(spark, root):
    return reports.publish_reports(spark, _t(spark, root), run_folder(spark, "publish_reports"))


def backfill_reports(spark, root, target: str | None = None):
    """Pending requests published year by year to the report tables under ``target``, or a fresh folder."""
    return reports.backfill_reports(spark, _t(spark, root), target or run_folder(spark, "backfill_reports"))


def coverage_report(spark, root, target: str | None = None):
    """Coverage extracts of the pending requests under ``target``, or a fresh folder, with their row counts."""
    return reports.coverage_report(_t(spark, root), target or run_folder(spark, "coverage_report"))


def run_reports(spark, root, target: str | None = None, run_id: str = "run"):
    """The whole report run; one with the same ``target`` and ``run_id`` replaces its own output."""
    t = _t(spark, root)
    return reports.run_reports(spark, root, target or run_folder(spark, "run_reports"), latest_day(t.requests), run_id=run_id)
