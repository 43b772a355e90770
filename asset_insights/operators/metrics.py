"""Per-request installed-base figures.

Every figure is a sum over the asset rows of the accounts a request names.
Sums are taken per account first (map-side partial aggregation collapses a
hot account before the shuffle), the small per-account result is joined to
the request bridge, and the per-request sum is exact because amounts are
decimals. An account named by two requests counts in both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from asset_insights.functions import quality
from asset_insights.functions.pricing import premium_value_candidate
from asset_insights.functions.text import is_covered, report_key
from asset_insights.operators.accounts import ACCOUNT_KEY

SUM = "decimal(38,2)"


def request_ids(requests: DataFrame) -> DataFrame:
    """Every distinct request ID of the tracker."""
    return requests.select("request_id").distinct()


def per_request(ids: DataFrame, bridge: DataFrame, partials: DataFrame,
                aggs: dict[str, Column], keys: list[str] | None = None) -> DataFrame:
    """Roll per-account ``partials`` up to one row per request of ``ids``.

    ``aggs`` are aggregate expressions over the partial columns; requests
    without accounts or rows keep their row with null aggregates.
    """
    keys = keys or []
    rolled = (bridge.select("request_id", *ACCOUNT_KEY)
              .join(partials, ACCOUNT_KEY, "inner")
              .groupBy("request_id", *keys)
              .agg(*[expr.alias(name) for name, expr in aggs.items()]))
    if keys:
        return rolled
    return ids.join(rolled, "request_id", "left")


def with_key(df: DataFrame) -> DataFrame:
    return df.withColumn("report_key", report_key(F.col("request_id")))


def premium_candidate() -> Column:
    return premium_value_candidate(
        F.col("success_tracks_pricing_l2"), F.col("annualized_extended_contract_line_list_usd_amount"),
        F.col("adjusted_category"), F.col("coverage"), F.col("product_id"), F.col("contract_type"),
        F.col("success_track_yorn"))


def account_amounts(assets: DataFrame) -> DataFrame:
    """Per account, in one pass: rows, covered and total list amount, default service
    total, and the premium-candidate count and sums."""
    amount = F.col("asset_list_amount")
    cand = premium_candidate()
    return assets.groupBy(*ACCOUNT_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.coalesce(is_covered(F.col("coverage")), F.lit(False)), amount)).alias("covered"),
        F.sum(amount).alias("total"),
        F.sum("default_service_list_price_usd").alias("default_total"),
        F.count_if(cand).alias("premium_rows"),
        F.sum(F.when(cand, F.col("annualized_extended_contract_line_list_usd_amount"))).alias("premium_current"),
        F.sum(F.when(cand, F.col("success_tracks_pricing_l2"))).alias("premium_l2"))


def coverage_pct(covered: Column, total: Column) -> Column:
    """100 x covered / total; 0 for 0 / 0 and null when only the total is 0."""
    return (F.when((total == 0) & (covered == 0), F.lit(0.0))
            .when(total == 0, F.lit(None).cast("double"))
            .otherwise(F.lit(100.0) * covered.cast("double") / total.cast("double")))


def coverage_figures(requests: DataFrame, bridge: DataFrame, assets: DataFrame,
                     partials: DataFrame | None = None) -> DataFrame:
    """Per request: covered value, total value, coverage share and default service total.

    ``partials`` (from :func:`account_amounts`) lets several figures share one
    aggregate of the assets.
    """
    partials = account_amounts(assets) if partials is None else partials
    rolled = per_request(request_ids(requests), bridge, partials, {
        "rows": F.sum("rows"),
        "covered": F.sum("covered"),
        "total": F.sum("total"),
        "default_total": F.sum("default_total"),
        "premium_rows": F.sum("premium_rows"),
        "premium_current": F.sum("premium_current"),
        "premium_l2": F.sum("premium_l2"),
    })
    covered = F.coalesce(F.col("covered"), F.lit(0)).cast(SUM)
    total = F.coalesce(F.col("total"), F.lit(0)).cast(SUM)
    return with_key(rolled).select(
        "request_id", "report_key",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("asset_rows"),
        covered.alias("covered_value"), total.alias("total_value"),
        coverage_pct(covered, total).alias("coverage_pct"),
        F.coalesce(F.col("default_total"), F.lit(0)).cast(SUM).alias("default_service_total"),
        *premium_columns())


def premium_columns() -> list[Column]:
    """Premium QA values from rolled-up candidate sums; null without a candidate."""
    has = F.coalesce(F.col("premium_rows"), F.lit(0)) > 0
    current = F.when(has, F.bround(F.col("premium_current"), 0).cast("decimal(38,0)"))
    l2 = F.when(has, F.bround(F.col("premium_l2"), 0).cast("decimal(38,0)"))
    return [current.alias("premium_current_value"), quality.digit_count(current).alias("current_digits"),
            l2.alias("premium_list_value"), quality.digit_count(l2).alias("list_digits")]


def account_quarters(assets: DataFrame) -> DataFrame:
    """Per account and contract-end quarter: lines, annual list and covered annual list."""
    annual = F.coalesce(F.col("annual_extended_contract_line_list_usd_amount"), F.lit(0))
    return (assets.filter(F.col("contract_line_end_quarter").isNotNull())
            .groupBy(*ACCOUNT_KEY, F.col("contract_line_end_quarter").alias("quarter"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum(annual).alias("annual_list"),
                 F.sum(F.when(F.coalesce(is_covered(F.col("coverage")), F.lit(False)), annual)
                       .otherwise(F.lit(0))).alias("covered_list")))


def renewal_quarter_profile(bridge: DataFrame, assets: DataFrame) -> DataFrame:
    """Lines, annual list and covered annual list per request and end quarter."""
    rolled = per_request(None, bridge, account_quarters(assets), {
        "lines": F.sum("lines"),
        "annual_list": F.sum("annual_list"),
        "covered_list": F.sum("covered_list"),
    }, keys=["quarter"])
    return with_key(rolled).select(
        "request_id", "report_key", F.col("quarter").cast("int"),
        F.col("lines").cast("bigint"), F.col("annual_list").cast(SUM), F.col("covered_list").cast(SUM))


def peak_renewal_quarter(requests: DataFrame, bridge: DataFrame, assets: DataFrame) -> DataFrame:
    """Quarter with the largest annual list value per request; the earliest wins a tie."""
    profile = renewal_quarter_profile(bridge, assets)
    best = (profile.groupBy("request_id")
            .agg(F.max(F.struct(F.col("annual_list"), (-F.col("quarter")).alias("neg_q"),
                                F.col("quarter"))).alias("best")))
    out = with_key(request_ids(requests).join(best, "request_id", "left"))
    return out.select("request_id", "report_key",
                      F.col("best.quarter").cast("int").alias("peak_quarter"),
                      F.col("best.annual_list").cast(SUM).alias("peak_value"))


def request_figures(requests: DataFrame, bridge: DataFrame, assets: DataFrame,
                    partials: DataFrame | None = None) -> DataFrame:
    """All flat figures of :func:`coverage_figures` and the peak renewal quarter, in one row per request."""
    peak = peak_renewal_quarter(requests, bridge, assets).select("request_id", "peak_quarter")
    return coverage_figures(requests, bridge, assets, partials).join(peak, "request_id", "left")


def asset_attributes(requests: DataFrame, bridge: DataFrame, assets: DataFrame) -> DataFrame:
    """Covered value, coverage share and peak renewal quarter per request."""
    return request_figures(requests, bridge, assets).select(
        "request_id", "report_key", "covered_value", "coverage_pct", "peak_quarter")


def premium_values(requests: DataFrame, bridge: DataFrame, assets: DataFrame) -> DataFrame:
    """Premium-upgrade candidates per request: current annualized value and level-2 value.

    Both values are rounded half to even to whole numbers and carry their digit
    counts; requests without a candidate are absent.
    """
    return coverage_figures(requests, bridge, assets).filter(F.col("premium_current_value").isNotNull()).select(
        "request_id", "report_key", "premium_current_value", "current_digits", "premium_list_value",
        "list_digits")


def account_counts(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy(*ACCOUNT_KEY).agg(F.count(F.lit(1)).alias(name))


def report_tier(requests: DataFrame, bridge: DataFrame, assets: DataFrame,
                telemetry: DataFrame, partials: DataFrame | None = None) -> DataFrame:
    """Prime with assets and telemetry, Lite with assets only, otherwise No Report."""
    asset_counts = account_counts(assets, "n") if partials is None else \
        partials.select(*ACCOUNT_KEY, F.col("rows").alias("n"))
    a = per_request(request_ids(requests), bridge, asset_counts, {"a": F.sum("n")})
    t = per_request(request_ids(requests), bridge, account_counts(telemetry, "n"), {"t": F.sum("n")})
    out = with_key(a.join(t, "request_id", "left"))
    asset_rows = F.coalesce(F.col("a"), F.lit(0)).cast("bigint")
    tele_rows = F.coalesce(F.col("t"), F.lit(0)).cast("bigint")
    return out.select(
        "request_id", "report_key", asset_rows.alias("asset_rows"), tele_rows.alias("telemetry_rows"),
        F.when((asset_rows > 0) & (tele_rows > 0), F.lit("Prime"))
         .when(asset_rows > 0, F.lit("Lite")).otherwise(F.lit("No Report")).alias("report_tier"))
