"""Cleaning, lookup, tracker and QA operators on small rows made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from asset_insights import jobs, schemas
from asset_insights.functions import text
from asset_insights.operators import cleaning, intake, pricing, requests

DAY = dt.datetime(2024, 1, 1)


def table(spark, name, *rows):
    """Rows of a source table from the named values; all others are null."""
    names = schemas.columns(name)
    return spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], schemas.TABLES[name])


def test_missing_numbers_become_zero_and_texts_stay(spark):
    assets = table(spark, "assets", {"id_type": "GU"}, {"id_type": "GU"}, {"item_quantity": 2.5, "contract_line_end_quarter": 20241})
    filled = cleaning.fill_asset_numbers(assets)
    assert filled.dtypes == assets.dtypes
    first, again, last = sorted(filled.collect(), key=lambda r: r.item_quantity)
    assert first == again
    assert (first.item_quantity, first.contract_line_end_quarter, first.multiplier, first.asset_list_amount) == (0, 0, 0, 0)
    assert first.coverage is None and first.contract_number is None
    assert (last.item_quantity, last.contract_line_end_quarter) == (2.5, 20241)


@pytest.mark.parametrize(("typed", "number"), [(" 12 ", 12), ("12.0", 0), ("", 0), (None, 0), ("x1", 0), ("99999999999", 99999999999)])
def test_clean_assets_reads_contract_numbers(spark, typed, number):
    row = cleaning.clean_assets(table(spark, "assets", {"contract_number": typed})).first()
    assert row.contract_number == number
    assert row.contract_line_end_quarter is None and row.contract_line_end_fiscal_year == 0
    assert row.asset_list_amount == 0 and row.customer_name is None


def test_case_numbers_keep_nulls(spark):
    cases = table(spark, "support_cases", {"bug_cnt": " 3 ", "party_id": "None", "case_number": "", "incident_number": "1.5", "contract_number": "7"},
                  {"bug_cnt": "99999999999"})
    row, large = cleaning.conform_schema(cases).collect()
    assert (row.bug_cnt, row.party_id, row.case_number, row.incident_number, row.contract_number) == (3, None, None, None, 7)
    assert large.bug_cnt is None


def test_repaired_cases_take_the_family_of_the_business_unit(spark):
    cases = table(spark, "support_cases", {"bug_cnt": "2", "hybrid_product_family": "old", "ru_bk_product_family_id": "new"},
                  {"bug_cnt": "many", "hybrid_product_family": "old"})
    repaired = cleaning.repair_support_cases(cases)
    assert "ru_bk_product_family_id" not in repaired.columns
    assert [(r.bug_cnt, r.hybrid_product_family) for r in repaired.collect()] == [(2, "new"), (0, None)]


def test_latest_extract_of_each_case(spark):
    old, new = {"incident_id": "a", "data_extracted_date": DAY}, {"incident_id": "a", "data_extracted_date": DAY + dt.timedelta(1), "flag": "GU"}
    latest = cleaning.latest_case_extract(table(spark, "support_cases", new, old, new, {"incident_id": "b", "data_extracted_date": DAY}))
    assert latest.columns == schemas.columns("support_cases")
    assert {r.incident_id: r.flag for r in latest.collect()} == {"a": "GU", "b": None} and latest.count() == 2


def test_published_assets_have_a_date_for_missing_support_ends(spark):
    assets = table(spark, "assets", {"ldos": None}, {"ldos": ""}).withColumns({"request_id": F.lit(1), "report_key": F.lit(4)})
    published = cleaning.publish_assets(assets)
    assert published.columns[:3] == ["report_key", "request_id", "coverage"] and len(published.columns) == 43
    assert [r.ldos for r in published.collect()] == ["3500-01-01", ""]


def test_lookup_counts_repeated_ids_once(spark):
    current = table(spark, "requests", *[{"request_id": i, "date_created": DAY, "modified": DAY} for i in (1, 2, 3)])
    wanted = spark.createDataFrame([(2,), (2,), (9,), (None,)], "request_id long")
    assert [r.request_id for r in requests.lookup_request(current, wanted).collect()] == [2]
    assert sorted(r.request_id for r in requests.lookup_request(current, [3, 1, 3, 9]).collect()) == [1, 3]


def test_report_url_fills_every_key(spark):
    row = spark.range(5, 6).select(text.report_url("u/{key}?k={key}", text.report_key(F.col("id")))).first()
    assert row[0] == "u/20?k=20"


def sheet(spark, *fields):
    return spark.createDataFrame(list(enumerate(fields)), "row_id long, fields map<string,string>")


def test_sheet_rows_meet_the_tracker(spark):
    rows = sheet(spark, {"Request ID": " 1.0"}, {"Request ID": "1"}, {"Request ID": "8"}, {"Request ID": ""}, {"Request ID": "x"}, {"Request ID": None})
    current = table(spark, "requests", {"request_id": 1, "date_created": DAY, "modified": DAY, "status": "Closed"})
    found = sorted(tuple(r) for r in intake.reconcile_requests(rows, current).collect())
    assert found == [(0, 1, True, "Closed", None), (1, 1, True, "Closed", None), (2, 8, False, None, None)]


def test_lists_over_eleven_items_need_a_look(spark):
    titles = ("SAV ID", "GU ID", "CAV ID", "Contract ID", "Who should be notified on completion of Analysis", "Appliance ID", "Inventory Name")
    blank = dict.fromkeys(titles, "")
    rows = sheet(spark, blank, {**blank, "GU ID": "1," * 10}, *[{**blank, title: "," * 11} for title in titles])
    found = {r.row_id: (r.list_check, r.longest) for r in intake.list_sizes_check(rows).collect()}
    assert found == {0: ("Correct", 1), 1: ("Correct", 11), **{i: ("QA Package Info", 12) for i in range(2, 9)}}


def test_uncovered_estimate_prices_supported_lines(spark):
    line = {"id_type": "GU", "account_id": "g", "coverage": " not covered", "product_id": "p", "ldos": "2030-01-01", "sntc_pricing": Decimal(6)}
    assets = table(spark, "assets", line, line, {**line, "product_id": "unlisted"}, {**line, "coverage": "COVERED"},
                   {**line, "product_type": "POWER"}, {**line, "ldos": "2020-01-01"}, {**line, "id_type": "SAV"})
    prices = table(spark, "price_list", {"product_sku": "p", "snt": Decimal(10)})
    bridge = spark.createDataFrame([(1, "GU", "g")], "request_id long, id_type string, account_id string")
    ids = spark.createDataFrame([(1,), (2,)], "request_id long")
    found = sorted(tuple(r) for r in pricing.uncovered_estimate(ids, bridge, assets, prices).collect())
    assert found == [(1, 4, 3, Decimal(20), Decimal(30), None), (2, 8, 0, Decimal(0), None, None)]


def test_contracts_with_covered_periods(spark, scratch):
    def contract(key, start, end, account="g", **more):
        day = {name: value and dt.date.fromisoformat(value) for name, value in (("start_date", start), ("end_date", end))}
        return {"contract_key": key, "id_type": "GU", "account_id": account, "architecture": "A", "contract_status": "ACTIVE", **day, **more}

    rows = [
        contract(1, "2020-01-01", "2020-06-30"), contract(2, "2020-03-01", "2020-04-30"),  # overlapping
        contract(3, "2020-07-01", "2020-07-01"),  # goes on without a free day
        contract(4, "2020-07-03", "2020-08-01"), contract(5, "2022-01-01", None), contract(6, "2023-01-01", "2023-02-01"),  # open-ended
        contract(7, "2021-01-01", "2021-12-31", contract_status="TERMINATED"), contract(8, None, None), contract(9, "2021-02-01", "2021-01-01"),
        contract(10, "2020-01-01", "2020-01-01", account="other"), contract(1, "2020-01-01", "2020-06-30"),
    ]
    table(spark, "contracts", *rows).write.parquet(f"{scratch}/contracts.parquet")
    created = dt.datetime(2024, 1, 1)
    table(spark, "requests", {"request_id": 1, "date_created": created, "modified": created, "status": "Validated", "id_type": "GU ID",
                              "gu_id": "g"}).write.parquet(f"{scratch}/requests.parquet")
    day = dt.date
    periods = {(day(2020, 1, 1), day(2020, 7, 1), 3, 1), (day(2020, 7, 3), day(2020, 8, 1), 1, 517), (day(2022, 1, 1), None, 2, None)}
    found = jobs.contract_periods(spark, scratch)
    assert {tuple(r)[2:] for r in found.where("account_id = 'g'").collect()} == periods
    assert found.where("account_id = 'other'").count() == 1
    scanned = {r.contract_key: (r.period_start, r.gap_days) for r in jobs.scan_contracts(spark, scratch).collect()}
    first, second, last, none = (day(2020, 1, 1), 1), (day(2020, 7, 3), 517), (day(2022, 1, 1), None), (None, None)
    assert scanned == {1: first, 2: first, 3: first, 4: second, 5: last, 6: last, 7: none, 8: none, 9: none}
