"""Price lookups and opportunity sizing over installed-base lines.

Lines are priced by one left join to the price list on product ID; the list
holds one row per SKU (checked by :func:`price_key_check`), so no line is
multiplied. The planner broadcasts the list when its measured size is under
the broadcast threshold and shuffles both sides otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from asset_insights import schemas
from asset_insights.functions import dates, pricing
from asset_insights.operators.accounts import ACCOUNT_KEY
from asset_insights.operators.metrics import per_request, premium_candidate, premium_columns, request_ids, with_key

PRICE_PREFIX = "price_"


def price_key_check(prices: DataFrame) -> DataFrame:
    """SKUs that occur more than once in the price list, with their row counts."""
    return (prices.groupBy("product_sku").agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col("rows") > 1))


def assert_unique_prices(prices: DataFrame) -> None:
    """Stop a pricing job when the price list repeats a SKU."""
    dupes = price_key_check(prices).limit(5).collect()
    if dupes:
        listed = ", ".join(f"{r['product_sku']} x{r['rows']}" for r in dupes)
        raise ValueError(f"price list repeats SKUs: {listed}")


def with_prices(lines: DataFrame, prices: DataFrame, codes: list[str] | None = None) -> DataFrame:
    """``lines`` with the listed price columns (prefixed ``price_``) looked up by product ID.

    No match, or a null product ID, gives null prices.
    """
    codes = codes or schemas.PRICE_CODES
    p = prices.select(F.col("product_sku").alias("_sku"),
                      *[F.col(c).alias(PRICE_PREFIX + c) for c in codes])
    return lines.join(p, lines["product_id"] == p["_sku"], "left").drop("_sku")


def attach_base_price(assets: DataFrame, prices: DataFrame) -> DataFrame:
    """Every asset row with its base service (snt) price."""
    return (with_prices(assets, prices, ["snt"])
            .withColumnRenamed(PRICE_PREFIX + "snt", "snt"))


def recommended_price(prefix: str = PRICE_PREFIX) -> Column:
    """The upgrade price of lines that carry looked-up prices."""
    return pricing.upgrade_price(F.col("sntc_sspt_offer_flag"), F.col("contract_type"),
                                 F.col("service_level"), F.col("multiplier"), F.col("uplift"), prefix)


def _service_level_price(prefix: str = PRICE_PREFIX):
    return pricing.service_level_price(F.col("service_level"), F.col("multiplier"), F.col("uplift"), prefix)


def distinct_priced(assets: DataFrame, prices: DataFrame, keys: list[str], codes: list[str]) -> DataFrame:
    """Distinct ``keys`` of the assets (nulls as values) with prices looked up."""
    return with_prices(assets.select(*keys).distinct(), prices, codes)


def service_level_prices(assets: DataFrame, prices: DataFrame) -> DataFrame:
    keys = ["product_id", "service_level", "uplift", "multiplier"]
    codes = sorted(set(pricing.SERVICE_LEVEL_COLUMNS.values()))
    return distinct_priced(assets, prices, keys, codes).select(
        *keys, _service_level_price().alias("price"))


def upgrade_prices(assets: DataFrame, prices: DataFrame) -> DataFrame:
    keys = ["product_id", "sntc_sspt_offer_flag", "contract_type", "service_level", "uplift", "multiplier"]
    return distinct_priced(assets, prices, keys, schemas.PRICE_CODES).select(
        *keys, recommended_price().alias("upgrade_price"))


def premium_prices(prices: DataFrame) -> DataFrame:
    return prices.select("product_sku", pricing.premium_price(F.col("l2nbd"), F.col("l2swt")).alias("premium"))


def upgrade_candidates(assets: DataFrame) -> DataFrame:
    """Installed-base rows that qualify for a service upgrade offer."""
    return assets.filter(pricing.upgrade_candidate(
        F.col("eligible"), F.col("coverage"), F.col("adjusted_category"), F.col("convertsto"),
        F.col("sntc_sspt_offer_flag")))


def account_opportunity(assets: DataFrame, prices: DataFrame,
                        as_of: dt.datetime | str = dates.DEFAULT_AS_OF, keys: list[Column] | None = None) -> DataFrame:
    """Per-account partial sums of the three opportunities, from one priced pass.

    ``keys`` are further columns to group by.

    Columns: rows, base_rows, base_sum, upgrade_gap, premium_opp_price,
    premium_opp_current, default_total, and the premium QA partials of
    :func:`asset_insights.operators.metrics.account_amounts`.
    """
    priced = with_prices(assets, prices)
    snt = F.col(PRICE_PREFIX + "snt")
    base = pricing.base_candidate(F.col("coverage"), F.col("product_type"),
                                  dates.parse_support_end(F.col("ldos")), as_of)
    annualized = F.col("annualized_extended_contract_line_list_usd_amount")
    gap = recommended_price() - annualized
    upgrade = pricing.upgrade_candidate(F.col("eligible"), F.col("coverage"), F.col("adjusted_category"),
                                        F.col("convertsto"), F.col("sntc_sspt_offer_flag"))
    premium = pricing.premium_price(F.col(PRICE_PREFIX + "l2nbd"), F.col(PRICE_PREFIX + "l2swt"))
    prem_cand = (F.coalesce(pricing.is_covered(F.col("coverage")), F.lit(False))
                 & pricing.premium_eligible(F.col("product_id"), F.col("contract_type"))
                 & F.coalesce(F.col("adjusted_category").isin(pricing.OFFER_BANDS), F.lit(False))
                 & F.coalesce(premium - annualized >= 0, F.lit(False)))
    value_cand = premium_candidate()
    return priced.groupBy(*ACCOUNT_KEY, *(keys or [])).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(base).alias("base_rows"),
        F.sum(F.when(base, F.coalesce(snt, F.lit(0)))).alias("base_sum"),
        F.sum(F.when(upgrade & (gap >= 0), gap)).alias("upgrade_gap"),
        F.sum(F.when(prem_cand, premium)).alias("premium_opp_price"),
        F.sum(F.when(prem_cand, annualized)).alias("premium_opp_current"),
        F.sum("default_service_list_price_usd").alias("default_total"),
        F.count_if(value_cand).alias("premium_rows"),
        F.sum(F.when(value_cand, annualized)).alias("premium_current"),
        F.sum(F.when(value_cand, F.col("success_tracks_pricing_l2"))).alias("premium_l2"))


def opportunity_figures(requests: DataFrame, bridge: DataFrame, assets: DataFrame, prices: DataFrame,
                        as_of: dt.datetime | str = dates.DEFAULT_AS_OF,
                        partials: DataFrame | None = None) -> DataFrame:
    """Base, upgrade and premium opportunity per request of the tracker.

    base: sum of snt over uncovered, still-supported, priced product types,
    in thousands, null when no line qualifies. upgrade: sum of non-negative
    gaps between upgrade price and annualized list, one decimal, 0 without a
    candidate, null without asset rows. premium: sum of premium price minus
    sum of annualized list over premium candidates, one decimal, 0 without a
    candidate, null without asset rows.
    """
    partials = account_opportunity(assets, prices, as_of) if partials is None else partials
    rolled = (bridge.select("request_id", *ACCOUNT_KEY).join(partials, ACCOUNT_KEY, "inner")
              .groupBy("request_id")
              .agg(F.sum("rows").alias("rows"), F.sum("base_rows").alias("base_rows"),
                   F.sum("base_sum").alias("base_sum"), F.sum("upgrade_gap").alias("upgrade_gap"),
                   F.sum("premium_opp_price").alias("premium_opp_price"),
                   F.sum("premium_opp_current").alias("premium_opp_current"),
                   F.sum("default_total").alias("default_total"),
                   F.sum("premium_rows").alias("premium_rows"),
                   F.sum("premium_current").alias("premium_current"),
                   F.sum("premium_l2").alias("premium_l2")))
    out = with_key(request_ids(requests).join(rolled, "request_id", "left"))
    has_rows = F.coalesce(F.col("rows"), F.lit(0)) > 0
    base = F.when(F.coalesce(F.col("base_rows"), F.lit(0)) > 0,
                  (F.coalesce(F.col("base_sum"), F.lit(0)) / F.lit(1000)).cast("decimal(38,6)"))
    upgrade = F.when(has_rows, F.bround(F.coalesce(F.col("upgrade_gap"), F.lit(0)), 1).cast("decimal(38,1)"))
    premium = F.when(has_rows, F.bround(F.coalesce(F.col("premium_opp_price"), F.lit(0))
                                        - F.coalesce(F.col("premium_opp_current"), F.lit(0)), 1)
                     .cast("decimal(38,1)"))
    return out.select("request_id", "report_key", base.alias("base_opportunity"),
                      upgrade.alias("upgrade_opportunity"), premium.alias("premium_opportunity"),
                      F.coalesce(F.col("default_total"), F.lit(0)).cast("decimal(38,2)")
                      .alias("default_service_total"), *premium_columns())


def opportunity_by_quarter(bridge: DataFrame, assets: DataFrame, prices: DataFrame,
                           as_of: dt.datetime | str = dates.DEFAULT_AS_OF) -> DataFrame:
    """Base and upgrade opportunity per request and contract-end quarter; null is a quarter too.

    Base is in thousands and null in quarters without a candidate; upgrade is
    unrounded, so that the quarters of a request add up to its total.
    """
    partials = account_opportunity(assets, prices, as_of, [F.col("contract_line_end_quarter").alias("quarter")])
    rolled = per_request(None, bridge, partials, {
        "base_rows": F.sum("base_rows"), "base_sum": F.sum("base_sum"), "upgrade_gap": F.sum("upgrade_gap"),
    }, keys=["quarter"])
    base = F.when(F.col("base_rows") > 0, (F.coalesce("base_sum", F.lit(0)) / F.lit(1000)).cast("decimal(38,6)"))
    return with_key(rolled).select(
        "request_id", "report_key", F.col("quarter").cast("int"), base.alias("base_opportunity"),
        F.coalesce("upgrade_gap", F.lit(0)).cast("decimal(38,2)").alias("upgrade_opportunity"))


#: Totals over uncovered lines and the lines' own prices that they add up.
LINE_TOTALS = {"sntc_total": "sntc_pricing", "sspt_total": "sspt_pricing"}


def line_totals(columns: dict[str, str] = LINE_TOTALS) -> list[Column]:
    """Sums of uncovered lines' service prices; null without any price."""
    return [F.sum(price).cast("decimal(38,2)").alias(total) for total, price in columns.items()]


def uncovered_estimate(requests: DataFrame, bridge: DataFrame, assets: DataFrame, prices: DataFrame,
                       price_code: str = "snt", product_types_out: list[str] | None = None,
                       as_of: dt.datetime | str = dates.DEFAULT_AS_OF) -> DataFrame:
    """Total opportunity over the uncovered lines per request.

    ``sntc_total`` and ``sspt_total`` add up the service prices that all uncovered lines of the
    request's accounts carry. ``uncovered_lines`` and ``uncovered_estimate`` leave out excluded
    product types and lines whose support has ended, and price the others from ``price_code`` of
    the price list (a missing price adds 0).
    """
    excluded = pricing.BASE_EXCLUDED_PRODUCT_TYPES if product_types_out is None else product_types_out
    uncovered = assets.filter(F.coalesce(pricing.is_not_covered(F.col("coverage")), F.lit(False)))
    keep = (pricing.not_in(F.col("product_type"), excluded)
            & ~dates.support_ended(dates.parse_support_end(F.col("ldos")), as_of))
    partials = (with_prices(uncovered, prices, [price_code]).groupBy(*ACCOUNT_KEY)
                .agg(F.count_if(keep).alias("lines"),
                     F.sum(F.when(keep, F.coalesce(F.col(PRICE_PREFIX + price_code), F.lit(0)))).alias("estimate"),
                     *line_totals()))
    rolled = (bridge.select("request_id", *ACCOUNT_KEY).join(partials, ACCOUNT_KEY, "inner")
              .groupBy("request_id").agg(F.sum("lines").alias("lines"), F.sum("estimate").alias("estimate"),
                                         *line_totals({total: total for total in LINE_TOTALS})))
    out = with_key(request_ids(requests).join(rolled, "request_id", "left"))
    return out.select("request_id", "report_key",
                      F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("uncovered_lines"),
                      F.coalesce(F.col("estimate"), F.lit(0)).cast("decimal(38,2)").alias("uncovered_estimate"),
                      *LINE_TOTALS)
