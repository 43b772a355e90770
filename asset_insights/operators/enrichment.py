"""Installed-base lines with their mappings applied anew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asset_insights import schemas
from asset_insights.functions.pricing import premium_price
from asset_insights.operators.pricing import PRICE_PREFIX, recommended_price, with_prices

CONTRACT_COLUMNS = ["description", "convertsto", "sntc_sspt_offer_flag", "current_sspt_flag", "service_level", "multiplier", "uplift"]


def assert_unique_keys(mapping: DataFrame, key: str) -> None:
    """Stop when a mapping lists a key more than once, as a lookup would multiply rows."""
    repeated = mapping.filter(F.col(key).isNotNull()).groupBy(key).count().filter("count > 1").limit(5).collect()
    if repeated:
        raise ValueError(f"a mapping repeats {key}: {', '.join(str(r[0]) for r in repeated)}")


def _mapped(lines: DataFrame, mapping: DataFrame, key: str, mapping_key: str, columns: list[str]) -> DataFrame:
    """``lines`` with ``columns`` taken from ``mapping``; unlisted keys give nulls."""
    assert_unique_keys(mapping, mapping_key)
    found = mapping.select(F.col(mapping_key).alias("_key"), *columns)
    return lines.drop(*columns).join(found, lines[key] == found["_key"], "left").drop("_key")


def enrich_assets(assets: DataFrame, contract_types: DataFrame, eligibility: DataFrame, banding: DataFrame,
                  prices: DataFrame) -> DataFrame:
    """Every asset line, once, with contract-type, eligibility, banding and price mappings applied.

    The line's own values in the mapped columns are ignored. Stops if a mapping repeats a key.
    """
    lines = _mapped(assets, contract_types, "contract_type", "contract_type", CONTRACT_COLUMNS)
    lines = _mapped(lines, eligibility, "product_id", "product_sku", ["eligible"])
    lines = _mapped(lines, banding, "product_family", "product_family", ["adjusted_category"])
    priced = with_prices(lines, prices)
    return priced.withColumns({
        "sntc_pricing": F.col(PRICE_PREFIX + "snt"),
        "success_tracks_pricing_l2": premium_price(F.col(PRICE_PREFIX + "l2nbd"), F.col(PRICE_PREFIX + "l2swt")),
        "sspt_pricing": recommended_price(),
    }).select(*schemas.columns("assets"))
