"""Operators on small hand-built tables, checked against hand-computed or brute-force results."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from asset_insights import schemas
from asset_insights.operators import accounts, intake, metrics, requests
from asset_insights.sources.sheet import sheet_to_table


def assets_rows(spark, rows):
    """Asset rows from (id_type, account_id, coverage, list amount, end quarter, annual list)."""
    full = []
    names = schemas.columns("assets")
    for id_type, acct, cov, amount, quarter, annual in rows:
        r = dict.fromkeys(names)
        r.update(id_type=id_type, account_id=acct, coverage=cov, asset_list_amount=amount,
                 contract_line_end_quarter=quarter, annual_extended_contract_line_list_usd_amount=annual)
        full.append(tuple(r[n] for n in names))
    return spark.createDataFrame(full, schemas.ASSETS)


def bridge_rows(spark, rows):
    return spark.createDataFrame([(r, r * 4, t, a) for r, t, a in rows],
                                 "request_id bigint, report_key bigint, id_type string, account_id string")


def test_asset_attributes_hand_cases(spark):
    d = Decimal
    assets = assets_rows(spark, [
        ("SAV", "1", "COVERED", d(300), 20241, d(100)),
        ("SAV", "1", " Not Covered", d(100), 20242, d(100)),
        ("GU", "1", "NOT COVERED", d(50), 20243, d(100)),
        ("CAV", "1", "covered ", d(0), None, d(10)),
        ("CR", "1", "COVERED", d(999), 20244, d(5)),
    ])
    bridge = bridge_rows(spark, [(1, "SAV", "1"), (2, "GU", "1"), (3, "CAV", "1")])
    reqs = spark.createDataFrame([(i,) for i in (1, 2, 3, 4)], "request_id bigint")
    got = {r["request_id"]: r for r in metrics.asset_attributes(reqs, bridge, assets).collect()}
    assert (got[1]["covered_value"], got[1]["coverage_pct"], got[1]["peak_quarter"]) == (d(300), 75.0, 20241)
    assert (got[2]["covered_value"], got[2]["coverage_pct"], got[2]["peak_quarter"]) == (d(0), 0.0, 20243)
    assert (got[3]["covered_value"], got[3]["coverage_pct"], got[3]["peak_quarter"]) == (d(0), 0.0, None)
    assert (got[4]["covered_value"], got[4]["coverage_pct"], got[4]["peak_quarter"]) == (d(0), 0.0, None)
    assert got[1]["report_key"] == 4


def test_shared_account_counts_in_both_requests(spark):
    assets = assets_rows(spark, [("SAV", "7", "COVERED", Decimal(10), 20251, Decimal(1))] * 3)
    bridge = bridge_rows(spark, [(1, "SAV", "7"), (2, "SAV", "7"), (3, "GU", "7")])
    reqs = spark.createDataFrame([(1,), (2,), (3,)], "request_id bigint")
    got = {r["request_id"]: r["covered_value"] for r in metrics.coverage_figures(reqs, bridge, assets).collect()}
    assert got == {1: Decimal(30), 2: Decimal(30), 3: Decimal(0)}


def request_rows(spark, rows):
    names = schemas.columns("requests")
    out = []
    for row in rows:
        r = dict.fromkeys(names)
        r.update(row)
        out.append(tuple(r[n] for n in names))
    return spark.createDataFrame(out, schemas.REQUESTS)


def test_request_accounts_split_normalize_dedupe(spark):
    t0 = dt.datetime(2024, 1, 1)
    reqs = request_rows(spark, [
        dict(request_id=1, date_created=t0, modified=t0, id_type="SAV ID", sav_id="12.0, 13,,12", gu_id="99"),
        dict(request_id=2, date_created=t0, modified=t0, id_type="sav id", sav_id="5"),
        dict(request_id=3, date_created=t0, modified=t0, id_type="CR Party ID", cr_party_id=" 0 "),
        dict(request_id=4, date_created=t0, modified=t0, id_type="GU ID", gu_id=None),
    ])
    got = sorted(tuple(r) for r in requests.request_accounts(reqs).collect())
    assert got == [(1, 4, "SAV", "12"), (1, 4, "SAV", "13"), (3, 12, "CR", "0")]


def test_current_requests_takes_latest_version(spark):
    t0 = dt.datetime(2024, 1, 1)
    reqs = request_rows(spark, [
        dict(request_id=1, date_created=t0, modified=t0, status="Submitted"),
        dict(request_id=1, date_created=t0, modified=t0 + dt.timedelta(days=1), status="Validated"),
        dict(request_id=1, date_created=t0, modified=t0 + dt.timedelta(days=1), status="Validated"),
        dict(request_id=2, date_created=t0, modified=t0, status="Closed"),
    ])
    got = {r["request_id"]: r["status"] for r in requests.current_requests(reqs).collect()}
    assert got == {1: "Validated", 2: "Closed"}


def test_support_cases_reach_cr_parties_through_gu_flag(spark):
    names = schemas.columns("support_cases")

    def case(flag, acct, party):
        r = dict.fromkeys(names)
        r.update(incident_id="i", flag=flag, account_id=acct, party_id=party,
                 data_extracted_date=dt.datetime(2024, 1, 1))
        return tuple(r[n] for n in names)

    cases = spark.createDataFrame([case("GU", "5", "77"), case("GU", "5", "77"), case("SAV", "5", "77"),
                                   case("CAV", "9", "77")], schemas.SUPPORT_CASES)
    acc = spark.createDataFrame([("GU", "5"), ("CR", "77"), ("SAV", "9")], "id_type string, account_id string")
    counts = sorted(tuple(r) for r in accounts.support_case_counts(cases, acc).collect())
    assert counts == [("CR", "GU", "77", 2), ("GU", "GU", "5", 2)]
    assert accounts.scan_support_case_accounts(cases, acc).count() == 2


def greedy_assign(reqs, analysts, capacity):
    """Brute force: hand out requests one at a time to the least-loaded eligible analyst."""
    load = {a: l for a, l, seg in analysts}
    segments = {seg for _, _, seg in analysts if seg is not None}
    out = {}
    for rid, created, lvl2 in sorted(reqs, key=lambda r: (r[1], r[0])):
        pool = lvl2 if lvl2 in segments else None
        eligible = [a for a, _, seg in analysts if seg == pool and load[a] < capacity]
        if not eligible:
            out[rid] = ""
            continue
        best = min(eligible, key=lambda a: (load[a], a))
        load[best] += 1
        out[rid] = best
    return out


def test_assign_analysts_matches_greedy(spark):
    rng = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    analysts = [("a1", 17, None), ("a2", 19, None), ("a3", 3, "SEG"), ("a4", 25, None), ("a5", 0, None)]
    reqs = [(i, base + dt.timedelta(hours=rng.randint(0, 30)), rng.choice(["SEG", "X", None, "Y"]))
            for i in range(1, 80)]
    req_df = spark.createDataFrame(reqs, "request_id bigint, date_created timestamp_ntz, lvl2 string")
    an_df = spark.createDataFrame([(a, l, s, True) for a, l, s in analysts] + [("z0", 0, None, False)],
                                  schemas.ANALYSTS)
    got = {r["request_id"]: r["assigned_da"] for r in intake.assign_analysts(req_df, an_df, 20, buckets=4).collect()}
    assert got == greedy_assign(reqs, analysts, 20)


def test_assign_single_analyst_capacity(spark):
    base = dt.datetime(2024, 1, 1)
    req_df = spark.createDataFrame([(i, base + dt.timedelta(minutes=i), None) for i in (1, 2, 3)],
                                   "request_id bigint, date_created timestamp_ntz, lvl2 string")
    an_df = spark.createDataFrame([("solo", 19, None, True)], schemas.ANALYSTS)
    got = {r["request_id"]: r["assigned_da"] for r in intake.assign_analysts(req_df, an_df, 20).collect()}
    assert got == {1: "solo", 2: "", 3: ""}


def test_sheet_to_table_last_repeated_title_and_missing_cells(spark):
    cols = spark.createDataFrame([(10, 0, "Request ID", "T"), (11, 1, "Comments", "T"), (12, 2, "Comments", "T")],
                                 schemas.INTAKE_COLUMNS)
    rows = spark.createDataFrame([
        (1, 0, dt.datetime(2024, 1, 1), "u", [(10, " 12.0"), (11, "first"), (12, "second")]),
        (2, 1, dt.datetime(2024, 1, 1), "u", [(10, None), (99, "ignored")]),
    ], schemas.INTAKE_ROWS)
    got = {r["row_id"]: r["fields"] for r in sheet_to_table(rows, cols).collect()}
    assert got[1] == {"Request ID": " 12.0", "Comments": "second"}
    assert got[2] == {"Request ID": "", "Comments": ""}


def test_intake_requests_cutoff_window_and_numeric_ids(spark):
    cols = spark.createDataFrame(
        [(1, 0, "Request ID", "T"), (2, 1, "Assigned DA", "T"), (3, 2, "Status", "T"), (4, 3, "OP Status", "T"),
         (5, 4, "SAV ID", "T"), (6, 5, "Lvl1", "T"), (7, 6, "Date Created", "T")], schemas.INTAKE_COLUMNS)

    def row(rid, pos, modified, req, da="me", status="Validated", op="In Process"):
        return (rid, pos, modified, "u", [(1, req), (2, da), (3, status), (4, op), (5, "12.0, 13"),
                                          (6, "NORTH_EAST-2"), (7, "2024-01-01 10:00:00")])

    wed = dt.date(2024, 1, 3)
    rows = spark.createDataFrame([
        row(1, 1, dt.datetime(2024, 1, 2, 0, 0), "100.0"),
        row(2, 2, dt.datetime(2024, 1, 1, 23, 59), "101"),
        row(3, 3, dt.datetime(2024, 1, 3, 9, 0), " 1 02"),
        row(4, 4, dt.datetime(2024, 1, 3, 9, 0), "abc"),
        row(5, 5, dt.datetime(2024, 1, 3, 9, 0), ""),
        row(6, 6, dt.datetime(2024, 1, 3, 9, 0), "103", da="other"),
        row(7, 7, dt.datetime(2024, 1, 3, 9, 0), "104", op="Done"),
    ], schemas.INTAKE_ROWS)
    sheet = sheet_to_table(rows, cols)
    got = {r["row_id"]: r for r in intake.intake_requests(sheet, "me", wed).collect()}
    assert sorted(got) == [1, 3]
    assert got[1]["request_id"] == 100 and got[3]["request_id"] == 102
    assert got[1]["sav_list"] == ["12"] and got[1]["lvl1"] == "NORTHEAST"
    assert got[1]["date_created"] == dt.datetime(2024, 1, 1, 10, 0)
    # The window counts every changed row (positions 3 to 7 here), before any ID or analyst filter.
    assert {r["row_id"] for r in intake.intake_requests(sheet, "me", wed, window=5).collect()} == {3}
    assert intake.intake_requests(sheet, "me", wed, window=4).count() == 0


def test_request_row_index_last_duplicate_wins(spark):
    cols = spark.createDataFrame([(1, 0, "Request ID", "T")], schemas.INTAKE_COLUMNS)
    t = dt.datetime(2024, 1, 1)
    rows = spark.createDataFrame([(10, 1, t, "u", [(1, "7.0")]), (11, 2, t, "u", [(1, " 7")]),
                                  (12, 3, t, "u", [(1, "x")]), (13, 4, t, "u", [(1, "8")]),
                                  (14, 0, t, "u", [(1, "9")])], schemas.INTAKE_ROWS)
    sheet = sheet_to_table(rows, cols)
    got = {r["request_id"]: r["row_id"] for r in intake.request_row_index(sheet, 4).collect()}
    assert got == {7: 11, 8: 13}
    assert intake.request_row_index(sheet, 0).count() == 0
    assert [r["row_id"] for r in intake.last_n_rows(rows, 2).collect()] == [12, 13]
