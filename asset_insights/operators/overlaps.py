"""Pending requests that report on the same accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asset_insights.operators.accounts import ACCOUNT_KEY


def overlapping_requests(bridge: DataFrame, assets: DataFrame) -> DataFrame:
    """Pairs of requests naming a common account, with the installed base that both would count.

    Only accounts with asset rows link requests. Assets are summed per account first, so the
    pairs are formed on slim rows. ``contained`` tells that one request names no other account.
    """
    lines = assets.groupBy(*ACCOUNT_KEY).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.coalesce("asset_list_amount", F.lit(0))).alias("amount"))
    named = bridge.select("request_id", *ACCOUNT_KEY).join(lines, ACCOUNT_KEY)
    sizes = named.groupBy("request_id").agg(F.count(F.lit(1)).alias("accounts"))
    other = named.select(F.col("request_id").alias("other_request_id"), *ACCOUNT_KEY)
    pairs = (named.join(other, ACCOUNT_KEY).filter(F.col("request_id") < F.col("other_request_id"))
             .groupBy("request_id", "other_request_id")
             .agg(F.count(F.lit(1)).alias("shared_accounts"), F.sum("lines").alias("shared_lines"),
                  F.sum("amount").cast("decimal(38,2)").alias("shared_list_amount")))
    other_sizes = sizes.select(F.col("request_id").alias("other_request_id"), F.col("accounts").alias("other_accounts"))
    return pairs.join(sizes, "request_id").join(other_sizes, "other_request_id").select(
        "request_id", "other_request_id", "shared_accounts", "shared_lines", "shared_list_amount",
        (F.col("shared_accounts") == F.least("accounts", "other_accounts")).alias("contained"))
