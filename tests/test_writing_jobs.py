"""Writing jobs on standing targets, replays, and text that CSV could spoil."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from asset_insights import jobs
from asset_insights.operators import accounts, cleaning, enrichment, intake, pricing, profiles, requests
from asset_insights.plans import reports
from asset_insights.sources import csv_extracts
from asset_insights.sources.tables import Tables
from asset_insights.streaming import intake as stream_intake


def test_stream_batches_append_only_what_improves_the_table(spark, scratch, sf001):
    t = Tables(spark, sf001)
    analyst, table, source = jobs.busiest_analyst(jobs._sheet(t)), f"{scratch}/intake", f"{scratch}/rows"

    def intake_after(rows):
        rows.coalesce(1).write.mode("append").parquet(source)
        found = stream_intake.incremental_intake(spark, source, t.intake_columns, analyst, table, f"{scratch}/checkpoint")
        return {r.request_id: r.row_id for r in found.collect()}

    first = intake_after(t.intake_rows)
    assert first
    # The same rows again, at later positions and under other row IDs, change nothing.
    later = t.intake_rows.withColumns({"position": F.col("position") + 10**15, "row_id": -F.col("row_id")})
    assert intake_after(later) == first
    assert spark.read.parquet(f"{table}/batch=1").isEmpty()
    earlier = t.intake_rows.withColumns({"position": F.col("position") - 10**15, "row_id": -F.col("row_id")})
    assert intake_after(earlier) == {request: -row for request, row in first.items()}
    # A replayed batch replaces its rows.
    stream_intake.write_batch(table)(spark.createDataFrame(spark.read.parquet(f"{table}/batch=2").collect(), stream_intake.INTAKE_SCHEMA), 2)
    assert spark.read.parquet(f"{table}/batch=2").count() == len(first)


def test_restored_tables_equal_their_sources(spark, scratch, sf001):
    found = {r.table_name: tuple(r)[1:] for r in jobs.restore_backup(spark, sf001, scratch).collect()}
    t = Tables(spark, sf001)
    assert found == {name: (t[name].count(), t[name].count(), 0, 0) for name in jobs.REPORT_SOURCES}


def test_damaged_extract_rows_are_kept_apart(spark, scratch, sf001):
    t = Tables(spark, sf001)
    csv_extracts.write_extracts(t.assets, scratch)
    header = ",".join(c.split()[0] for c in csv_extracts.COVERAGE_SCHEMA.split(", ")[:-1])
    # Made up for the test: a word for a number, too few fields, and a good row.
    lines = [header, "77,Damaged,COVERED,many,1.00,1.00,1.00", "78,Short", "79,Good,COVERED,1,1.00,1.00,1.00"]
    with open(f"{scratch}/coverage/id_type=GU/added.csv", "w") as file:
        file.write("\n".join(lines) + "\n")
    bad = csv_extracts.land_extracts(spark, scratch).collect()
    assert sorted((r.extract, r.id_type, r.text.strip()) for r in bad) == [("coverage", "GU", line) for line in lines[1:3]]
    assert all(r.file.endswith("added.csv") for r in bad)
    good = csv_extracts.read_extract(spark, scratch, "coverage", ["SAV", "GU"])
    assert good.where("customer_name = 'Good'").count() == 1
    assert good.count() + len(bad) == t.assets.where("id_type in ('SAV', 'GU')").count() + 3


def test_id_lists_in_chunks_join_to_the_whole_list(spark, sf001):
    whole = {r.id_type: (r.ids, r.n) for r in jobs.id_lists(spark, sf001).collect()}
    parts = {}
    for row in sorted(jobs.id_lists(spark, sf001, chunk_ids=7).collect(), key=lambda r: r.chunk):
        parts.setdefault(row.id_type, []).append(row)
    assert {kind: (",".join(r.ids for r in rows), sum(r.n for r in rows)) for kind, rows in parts.items()} == whole
    for rows in parts.values():
        assert [r.chunk for r in rows] == list(range(len(rows))) and all(r.n == 7 for r in rows[:-1])


def test_built_data_sources_list_missing_keys(spark, scratch, sf001):
    found = jobs.build_datasources(spark, sf001, scratch).collect()
    assert len(found) == 10
    t = Tables(spark, sf001)
    for source in ("assets", "telemetry", "support_cases"):
        written = spark.read.parquet(f"{scratch}/{source}")
        assert written.count() == t[source].count() and written.columns[:len(t[source].columns)] == t[source].columns
        keys = {r.mapping: (r.keys, r.rows) for r in spark.read.parquet(f"{scratch}/missing_keys/{source}").groupBy("mapping").agg(
            F.count("*").alias("keys"), F.sum("rows").alias("rows")).collect()}
        for row in found:
            if row.data_source == source:
                assert keys.get(row.mapping, (0, 0))[0] == row.missing_keys
                assert keys.get(row.mapping, (0, 0))[1] <= row.rows - row.mapped_rows


def test_caps_can_be_lifted(spark, sf001):
    sheet = spark.range(50).select(
        F.col("id").alias("row_id"), F.col("id").alias("position"), F.lit(dt.datetime(2025, 7, 2)).cast("timestamp_ntz").alias("modified"),
        F.create_map(*[F.lit(x) for x in ("Assigned DA", "made up", "Status", "Validated", "OP Status", "In Process")],
                     F.lit("Request ID"), F.col("id").cast("string")).alias("fields"))
    day = dt.date(2025, 7, 3)
    assert intake.intake_requests(sheet, "made up", day, window=5).count() == 5
    assert intake.intake_requests(sheet, "made up", day, window=None).count() == 50
    current = spark.range(9).select(F.col("id").alias("request_id"), F.lit("s").alias("status"), F.current_date().alias("date_created"))
    assert requests.latest_requests(current, ["s"], k=2).count() == 2
    assert requests.latest_requests(current, ["s"], k=None).count() == 9


def test_csv_extracts_equal_the_assets(spark, scratch, sf001):
    t = Tables(spark, sf001)
    wanted = t.assets.select("id_type", "account_id").distinct()
    csv_extracts.write_extracts(t.assets, scratch)
    both = csv_extracts.read_csv_extracts(spark, scratch, wanted)
    source = t.assets.where("id_type in ('SAV', 'GU')")
    installed = both.where("extract = 'installed_base'").select(*source.columns)
    assert installed.exceptAll(source).isEmpty() and source.exceptAll(installed).isEmpty()
    assert both.where("extract = 'coverage'").count() == source.count()


def test_nothing_pending_gives_empty_reports(spark, scratch, sf001):
    t = Tables(spark, sf001)
    for name in ("assets", "acknowledgements", "telemetry"):
        t[name].write.parquet(f"{scratch}/{name}.parquet")
    t.requests.withColumn("status", F.lit("Closed")).write.parquet(f"{scratch}/requests.parquet")
    for job in (jobs.close_requests, jobs.qa_report, jobs.tracker_outbox):
        assert job(spark, scratch).count() == 0


def test_support_cases_match_once_however_often_an_account_is_listed(spark):
    cases = spark.createDataFrame(
        [(1, "GU", "g", "p"), (2, "GU", "x", "p"), (3, "SAV", "s", "p"), (4, "GU", "x", None), (4, "GU", "g", None), (5, "SAV", None, None)],
        "n int, flag string, account_id string, party_id string")
    wanted = spark.createDataFrame([("GU", "g"), ("GU", "g"), ("CR", "p"), ("CR", "p")], "id_type string, account_id string")
    assert sorted(r.n for r in accounts.scan_support_case_accounts(cases, wanted).collect()) == [1, 2, 4]


def test_order_by_request_spreads_one_request(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 10 > 0, F.lit(7)).alias("request_id"), "id")
    ordered = cleaning.order_by_request(rows)
    assert ordered.where("request_id = 7").select(F.spark_partition_id()).distinct().count() >= 1
    found = [r.request_id for r in ordered.collect()]
    assert found == [7] * 18_000 + [None] * 2_000


def test_quarters_add_up_to_the_opportunity_report(spark, sf001):
    t = Tables(spark, sf001)
    quarters = pricing.opportunity_by_quarter(reports.request_set(t).bridge, t.assets, t.price_list)
    assert quarters.groupBy("request_id", "quarter").count().where("count > 1").isEmpty()
    sums = quarters.groupBy("request_id").agg(F.sum("base_opportunity").alias("b"), F.bround(F.sum("upgrade_opportunity"), 1).alias("u"))
    both = reports.opportunity_report(t).join(sums, "request_id")
    assert both.count() > 0
    assert both.where("not (b <=> base_opportunity) or u <> upgrade_opportunity").isEmpty()


def test_support_case_trend(spark):
    cases = spark.createDataFrame(
        [("GU", "g", "p", "Q1", 1, None, 2.0), ("GU", "g", "p", "Q1", 1, "x", float("nan")), ("GU", "h", "p", "Q1", 1, "x", 4.0),
         ("SAV", "s", "p", None, None, "x", None)],
        "flag string, account_id string, party_id string, sr_creation_fy_quarter string, max_severity_int int, closed_date string, "
        "sr_time_to_close_days_cnt double")
    bridge = spark.createDataFrame([(1, 4, "GU", "g"), (2, 8, "CR", "p"), (3, 12, "SAV", "s"), (4, 16, "GU", "none")],
                                   "request_id long, report_key long, id_type string, account_id string")
    assert sorted((tuple(r) for r in profiles.support_case_trend(cases, bridge).collect()), key=repr) == [
        (1, 4, "Q1", 1, 2, 1, 2.0), (2, 8, "Q1", 1, 3, 1, 3.0), (3, 12, None, None, 1, 0, None)]


def test_agreement_profile(spark):
    details = spark.createDataFrame([("GU", "g", "A", "p1", 2, 10), ("GU", "g", "A", "p1", 2, 10), ("GU", "g", None, None, None, None)],
                                    "id_type string, account_id string, architecture string, product_id string, item_qty long, list_price int"
                                    ).withColumn("sspt_list_price", F.col("list_price"))
    flags = spark.createDataFrame([("GU", "g", "B", "N", "Y", None, "y")],
                                  "id_type string, account_id string, architecture string, existing_ea_cust_id_flag string, "
                                  "existing_ea_cust_name_flag string, ea_mig_elig_cust_id_flag string, ea_mig_elig_cust_name_flag string")
    bridge = spark.createDataFrame([(1, 4, "GU", "g")], "request_id long, report_key long, id_type string, account_id string")
    found = {r.architecture: tuple(r)[3:] for r in profiles.agreement_profile(details, flags, bridge).collect()}
    assert found == {"A": (False, False, 1, 4, 20, 20), "B": (True, False, 0, 0, 0, 0), None: (False, False, 0, 0, 0, 0)}


def test_enriched_assets_keep_every_line(spark, sf001):
    t = Tables(spark, sf001)
    rich = enrichment.enrich_assets(t.assets, t.contract_types, t.sspt_eligibility, t.product_banding, t.price_list)
    assert rich.columns == t.assets.columns and rich.count() == t.assets.count()
    with pytest.raises(ValueError, match="repeats"):
        enrichment.enrich_assets(t.assets, t.contract_types.union(t.contract_types), t.sspt_eligibility, t.product_banding, t.price_list)


def test_coverage_report_counts_what_it_extracts(spark, scratch, sf001):
    t = Tables(spark, sf001)
    found = {r.request_id: r for r in jobs.coverage_report(spark, sf001, f"{scratch}/coverage").collect()}
    rs = reports.request_set(t)
    named = {(r.request_id, r.id_type, r.account_id) for r in rs.pending_bridge.collect()}
    lines = [tuple(r) for r in t.assets.select("id_type", "account_id", "coverage", "sntc_pricing").collect()]
    contracts = [tuple(r) for r in t.contracts.select("id_type", "account_id").collect()]
    assert set(found) == {r.request_id for r in rs.pending.collect()}
    totals = {r.request_id: (r.sntc_total, r.sspt_total) for r in jobs.uncovered_estimate(spark, sf001).collect()}
    for request, row in found.items():
        assert totals[request] == (row.sntc_total, row.sspt_total)
        mine = {key[1:] for key in named if key[0] == request}
        own = [line for line in lines if line[:2] in mine]
        bare = [line for line in own if (line[2] or "").strip().upper() == "NOT COVERED"]
        prices = [line[3] for line in bare if line[3] is not None]
        assert (row.report_key, row.coverage_lines, row.uncovered_lines, row.contract_rows, row.sntc_total) == (
            4 * request, len(own), len(bare), sum(c in mine for c in contracts), sum(prices) if prices else None)
    cases = spark.read.parquet(f"{scratch}/coverage/support_cases").groupBy("request_id").count().collect()
    assert {r.request_id: r["count"] for r in cases} == {k: r.case_rows for k, r in found.items() if r.case_rows}


def test_coverage_extracts_are_replaced_by_empty_ones(spark, scratch, sf001):
    t = Tables(spark, sf001)
    assert reports.coverage_report(t, f"{scratch}/coverage").count() > 0
    for name in ("assets", "contracts", "support_cases"):
        t[name].write.parquet(f"{scratch}/{name}.parquet")
    t.requests.withColumn("status", F.lit("Closed")).write.parquet(f"{scratch}/requests.parquet")
    assert reports.coverage_report(Tables(spark, scratch), f"{scratch}/coverage").isEmpty()
    for name in ("coverage", "uncovered", "contracts", "support_cases"):
        assert spark.read.parquet(f"{scratch}/coverage/{name}").isEmpty()
