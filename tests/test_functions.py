"""Hand-computed cases for the column expressions."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from asset_insights.functions import dates, pricing, quality, text


def one(spark, expr, value, ddl="x string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("x")).alias("y")).first()["y"]


def test_clean_region(spark):
    assert one(spark, text.clean_region, "NORTH_EAST-2") == "NORTHEAST"
    assert one(spark, text.clean_region, "AMERICAS") == "AMERICAS"


def test_normalize_id(spark):
    assert one(spark, text.normalize_id, " 12.0") == "12"
    assert one(spark, text.normalize_id, "12 34") == "1234"
    assert one(spark, text.normalize_id, "") == ""
    assert one(spark, text.normalize_id, None) is None


def test_split_ids_keeps_blanks(spark):
    assert one(spark, text.split_ids, "") == [""]
    assert one(spark, text.split_ids, "1, 2,,2,") == ["1", " 2", "", "2", ""]


def test_truncate_counts_characters(spark):
    s = "é" * 600
    assert one(spark, text.truncate_text, s) == "é" * 499
    assert one(spark, text.truncate_text, None) is None


def test_parse_support_end(spark):
    expected = {
        "3/7/2025 0:00": dt.datetime(2025, 3, 7),
        "12/31/2025 13:45": dt.datetime(2025, 12, 31, 13, 45),
        "05/15/2033 00:00": dt.datetime(2033, 5, 15),
        " 2025-03-07 ": dt.datetime(2025, 3, 7),
        "": dates.MISSING_SUPPORT_END, "nan": dates.MISSING_SUPPORT_END,
        "NaT": dates.MISSING_SUPPORT_END, "None": dates.MISSING_SUPPORT_END,
        None: dates.MISSING_SUPPORT_END,
        "junk": None, "31/31/2099": None, "2/30/2025 0:00": None, "TBD": None,
    }
    for raw, want in expected.items():
        assert one(spark, dates.parse_support_end, raw) == want, raw


def test_past_support_flag_boundary(spark):
    as_of = dt.datetime(2025, 7, 1)
    f = lambda c: dates.past_support_flag(c, as_of)
    ddl = "x timestamp_ntz"
    assert one(spark, f, as_of, ddl) == "N"
    assert one(spark, f, as_of - dt.timedelta(seconds=1), ddl) == "Y"
    assert one(spark, f, None, ddl) is None


def test_lookback_cutoff(spark):
    assert one(spark, dates.lookback_cutoff, dt.date(2024, 1, 2), "x date") == dt.date(2023, 12, 29)
    assert one(spark, dates.lookback_cutoff, dt.date(2024, 1, 3), "x date") == dt.date(2024, 1, 2)
    assert one(spark, dates.lookback_cutoff, dt.date(2024, 1, 1), "x date") == dt.date(2023, 12, 28)


def test_sentinel_date(spark):
    assert one(spark, dates.sentinel_date, None, "x date") == "3500-01-01"
    assert one(spark, dates.sentinel_date, dt.date(2024, 2, 9), "x date") == "2024-02-09"


def test_digit_count_and_width(spark):
    ddl = "x decimal(18,2)"
    cases = {Decimal("9999999.4"): 7, Decimal("9999999.5"): 8, Decimal("-1000000"): 8,
             Decimal("0.4"): 1, Decimal("2.5"): 1, Decimal("-0.4"): 1}
    for v, n in cases.items():
        assert one(spark, quality.digit_count, v, ddl) == n, v
    width = lambda c: quality.width_check(quality.digit_count(c))
    assert one(spark, width, Decimal("9999999.4"), ddl) == "Correct"
    assert one(spark, width, Decimal("9999999.5"), ddl) == "Big value"
    assert one(spark, width, None, ddl) == "No Data"


def test_failing_verdicts_ignore_case(spark):
    for v, failing in [("Incorrect", True), ("no data", True), ("No Data", True), ("big VALUE", True),
                       ("Correct", False), (None, False), ("Incorect", False)]:
        assert one(spark, quality.is_failing, v) is failing, v


def test_appliance_and_premium_flags(spark):
    assert one(spark, pricing.appliance_flag, "X-DN1-HW-APL-9") is True
    assert one(spark, pricing.appliance_flag, "dn1-hw-apl") is False
    assert one(spark, pricing.appliance_flag, None) is False
    df = spark.createDataFrame([("P1", None), ("P1", "L2NBD"), (None, "SNT"), ("P2", "SNT")],
                               "p string, c string")
    got = [r[0] for r in df.select(pricing.premium_eligible(F.col("p"), F.col("c"))).collect()]
    assert got == [True, False, False, True]


PRICE_DDL = ("sssnt decimal(18,2), ssc2p decimal(18,2), sssnc decimal(18,2), sssw decimal(18,2), "
             "sssnp decimal(18,2), flag string, contract string, uplift string, level string, "
             "mult decimal(9,4)")
PRICE_COLS = ["sssnt", "ssc2p", "sssnc", "sssw", "sssnp"]


def test_upgrade_price_rules(spark):
    # (offer flag, contract, uplift, expected price); SSSNT 100, SSC2P 150, SSSNC 80, SSSW 60,
    # SSSNP null, service level NBD, multiplier 2.
    cases = [
        ("Partner Support", "C2P", "set", Decimal("150")),
        ("Partner Support", "SNTP", "set", Decimal("100")),
        ("Partner Support", "3SNTP", "set", Decimal("0")),
        ("Partner Support", "SW", "set", Decimal("100")),
        ("Partner Support", "SPAR3", "set", Decimal("0")),
        ("SP Base", "SPAR3", "set", Decimal("100")),
        ("Combined Services", "C2P", "set", Decimal("200")),
        ("Combined Services", "C2P", None, Decimal("0")),
        ("Combined Services", "SNC", "set", Decimal("80")),
        (None, None, None, Decimal("0")),
    ]
    rows = [(Decimal(100), Decimal(150), Decimal(80), Decimal(60), None, f, c, u, "NBD", Decimal(2))
            for f, c, u, _ in cases]
    df = spark.createDataFrame(rows, PRICE_DDL)
    for c in PRICE_COLS:
        df = df.withColumnRenamed(c, "p_" + c)
    for c in set(pricing.SERVICE_LEVEL_COLUMNS.values()) | {"ecmus", "ssnco", "ssc4p", "ssc4s", "sscs",
                                                             "ssdr5", "ssdr7", "sss2p", "sssne"}:
        if "p_" + c not in df.columns:
            df = df.withColumn("p_" + c, F.lit(None).cast("decimal(18,2)"))
    price = pricing.upgrade_price(F.col("flag"), F.col("contract"), F.col("level"), F.col("mult"),
                                  F.col("uplift"), prefix="p_")
    got = [r[0] for r in df.select(price).collect()]
    assert got == [want for *_, want in cases]


def test_service_level_price_rounds_half_even(spark):
    df = spark.createDataFrame([(Decimal("10.05"), Decimal("0.5"), "u", "NBD"),
                                (Decimal("10.15"), Decimal("0.5"), "u", "NBD"),
                                (Decimal("10.00"), Decimal("1.5"), None, "NBD"),
                                (Decimal("10.00"), Decimal("1.5"), "u", "Other")],
                               "p_sssnt decimal(18,2), m decimal(9,4), u string, lvl string")
    for code in set(pricing.SERVICE_LEVEL_COLUMNS.values()) - {"sssnt"}:
        df = df.withColumn("p_" + code, F.lit(None).cast("decimal(18,2)"))
    got = [r[0] for r in df.select(pricing.service_level_price(F.col("lvl"), F.col("m"), F.col("u"), "p_")).collect()]
    assert got == [Decimal("5.02"), Decimal("5.08"), Decimal("0"), Decimal("0")]


def test_opportunity_class(spark):
    as_of = dt.datetime(2025, 7, 1)
    rows = [("1/1/2020 0:00", "ACTIVE", "Y", " not covered"),
            ("1/1/2020 0:00", "TERMINATED", "Y", "NOT COVERED"),
            ("2030-01-01", "ACTIVE", "Y", "NOT COVERED"),
            (None, None, "Y", "covered"),
            ("1/1/2020 0:00", None, "Y", "NOT COVERED"),
            ("junk", "ACTIVE", "Y", "NOT COVERED")]
    df = spark.createDataFrame(rows, "l string, s string, e string, c string")
    got = [r[0] for r in df.select(pricing.opportunity_class(F.col("l"), F.col("s"), F.col("e"), F.col("c"),
                                                             as_of)).collect()]
    assert got == ["Uncovered Opportunity", "Uncovered IB to be Excluded", "Uncovered IB to be Excluded",
                   "Covered Opportunity", "Uncovered Opportunity", "Uncovered IB to be Excluded"]
