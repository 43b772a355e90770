"""Profiles of a request's accounts: support-case trend and agreement position.

Rows are summed per account before they meet the requests, so a hot account is small by then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from asset_insights.functions.text import report_key
from asset_insights.operators.accounts import ACCOUNT_KEY, attach_request_cases

MONEY = "decimal(38,2)"


def support_case_trend(latest_cases: DataFrame, bridge: DataFrame) -> DataFrame:
    """Cases, open cases and mean days to close per request, creation quarter and severity.

    Null is a quarter and a severity of its own. Null and NaN days are left out of
    the mean, which is null without any others.
    """
    days = F.when(~F.isnan("sr_time_to_close_days_cnt"), F.col("sr_time_to_close_days_cnt"))
    party = F.when(F.col("flag") == "GU", F.col("party_id")).alias("party_id")
    counted = latest_cases.groupBy(
        "flag", "account_id", party, F.col("sr_creation_fy_quarter").alias("quarter"),
        F.col("max_severity_int").alias("severity"),
    ).agg(F.count(F.lit(1)).alias("cases"), F.count_if(F.col("closed_date").isNull()).alias("open_cases"),
          F.sum(days).alias("days"), F.count(days).alias("timed"))
    return attach_request_cases(counted, bridge).groupBy("request_id", "quarter", "severity").agg(
        F.sum("cases").alias("cases"), F.sum("open_cases").alias("open_cases"),
        F.try_divide(F.sum("days"), F.sum("timed")).alias("mean_days_to_close"),
    ).select("request_id", report_key(F.col("request_id")).alias("report_key"), "quarter", "severity",
             "cases", "open_cases", "mean_days_to_close")


def _latest_devices(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Each device's latest row per ``keys``; where rows of one date differ, the greatest value of each column counts."""
    details = ["product_family", "last_date_of_support", "contract_number"]
    by_date = rows.groupBy(*keys, "serial_number", "collection_date").agg(*[F.max(c).alias(c) for c in details])
    return by_date.groupBy(*keys, "serial_number").agg(F.max(F.struct("collection_date", *details)).alias("r")).select(
        *keys, "serial_number", "r.*")


def support_end_plan(telemetry: DataFrame, bridge: DataFrame) -> DataFrame:
    """Devices per request, product family and year in which their support ends; null is a value of its own.

    A device counts once per request, with what its latest rows say. Repeated collections shrink to one
    row per account and device before they meet the requests.
    """
    devices = _latest_devices(telemetry, ACCOUNT_KEY)
    per_request = _latest_devices(bridge.select("request_id", *ACCOUNT_KEY).join(devices, ACCOUNT_KEY), ["request_id"])
    return per_request.groupBy("request_id", "product_family", F.year("last_date_of_support").alias("support_end_year")).agg(
        F.count(F.lit(1)).alias("devices"), F.count_if(F.col("contract_number").isNull()).alias("without_contract"),
    ).select("request_id", report_key(F.col("request_id")).alias("report_key"), "product_family", "support_end_year",
             "devices", "without_contract")


def _any_yes(*flags: str) -> Column:
    yes = [F.coalesce(F.col(flag) == "Y", F.lit(False)) for flag in flags]
    return F.max(F.greatest(*yes))


def agreement_profile(details: DataFrame, eligibility: DataFrame, bridge: DataFrame) -> DataFrame:
    """Agreement position per request and architecture found in either table; null is one of its own.

    Quantity and prices are plain sums over detail rows, repeats included.
    """
    sums = ("item_qty", "list_price", "sspt_list_price")
    products = details.groupBy(*ACCOUNT_KEY, "architecture", "product_id").agg(
        *[F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in sums])
    flags = eligibility.groupBy(*ACCOUNT_KEY, "architecture").agg(
        _any_yes("existing_ea_cust_id_flag", "existing_ea_cust_name_flag").alias("existing_agreement"),
        _any_yes("ea_mig_elig_cust_id_flag", "ea_mig_elig_cust_name_flag").alias("migration_eligible"))
    both = products.unionByName(flags, allowMissingColumns=True)
    rolled = bridge.select("request_id", *ACCOUNT_KEY).join(both, ACCOUNT_KEY).groupBy("request_id", "architecture").agg(
        *[F.coalesce(F.max(c), F.lit(False)).alias(c) for c in ("existing_agreement", "migration_eligible")],
        F.count_distinct("product_id").alias("products"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums])
    return rolled.select(
        "request_id", report_key(F.col("request_id")).alias("report_key"), "architecture", "existing_agreement",
        "migration_eligible", "products", F.col("item_qty").cast("bigint"),
        F.col("list_price").cast(MONEY), F.col("sspt_list_price").cast(MONEY))
