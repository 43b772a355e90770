"""Pricing rules and opportunity predicates over installed-base lines.

Rules are data (lists below) turned into one flat ``CASE`` expression, so a
line is priced in a single projection inside generated code.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from asset_insights.functions import dates
from asset_insights.functions.text import is_covered, is_not_covered, not_in

# Contract types that already are premium-level service.
PREMIUM_CONTRACTS = [
    "L1NB3", "L1NB5", "L1NBD", "L1SWT", "L24H3", "L24H5", "L24HR", "L2NB3", "L2NB5", "L2NBD",
    "L2SWT",
]

# Product-ID markers of appliances.
APPLIANCE_MARKERS = ["DN1-HW-APL", "DN2-HW-APL"]

# Product types left out of the base-service opportunity.
BASE_EXCLUDED_PRODUCT_TYPES = ["APPLIANCE", "CABLE", "APPSWIND", "POWER", "DOC"]

# Offer flags that can take a service upgrade.
UPGRADE_OFFER_FLAGS = [
    "Combined Services", "Partner Support", "Smartnet Total Care", "SP Base",
    "TELEPRESENCE CUSTOMERS",
]

# Value bands that are offered upgrades.
OFFER_BANDS = ["High", "Mid"]

# Service level to the price-list column that prices it (the spelling NDBOS is
# the one used in the source data).
SERVICE_LEVEL_COLUMNS = {
    "24x7x2": "sss2p",
    "24x7x2OS": "ssc2p",
    "24x7x4": "sssnp",
    "24x7x4OS": "ssc4p",
    "8x5x4": "sssne",
    "8x5x4OS": "ssc4s",
    "NBD": "sssnt",
    "8x5xNDBOS": "sscs",
    "DR 24x7x4OS": "ssdr7",
    "DR 8x5xNDBOS": "ssdr5",
    "SNTC NO RMA": "sssw",
}

# Upgrade pricing rules in priority order; the first match decides.
# (offer flag or None for any, contract types or None for any, price columns
# tried in order, or the marker SERVICE_LEVEL for the service-level price).
SERVICE_LEVEL = "service_level_price"
UPGRADE_RULES = [
    (None, ["PSRT", "PSUT", "LSNT"], ["sssnt"]),
    (None, ["PSUP"], ["sssnp", "sssnt"]),
    (None, ["SNCO"], ["ssnco", "sssnt"]),
    (None, ["SNC"], ["sssnc"]),
    ("TELEPRESENCE CUSTOMERS", ["ECDO"], ["sscs"]),
    ("TELEPRESENCE CUSTOMERS", ["ECDN"], ["sssnt"]),
    ("SP Base", ["SPCS"], ["sscs", "sssnt"]),
    ("SP Base", ["SBAR1"], ["sssnt"]),
    ("SP Base", ["SPC4P"], ["ssc4p"]),
    ("SP Base", ["SPC2P"], ["ssc2p", "sssnt"]),
    ("SP Base", ["SPAR4"], ["sss2p", "sssnt"]),
    ("SP Base", ["SPAR3"], ["sssnp", "sssnt"]),
    ("SP Base", ["SPAR2"], ["sssne", "sssnt"]),
    ("SP Base", ["SPAR1"], ["sssnt"]),
    ("Combined Services", None, SERVICE_LEVEL),
    (None, ["ECMU"], ["ecmus"]),
    (None, ["SW"], ["sssnt", "sssw"]),
    (None, ["3SNT", "5SNT", "SNT"], ["sssnt"]),
    (None, ["SNTP"], ["sssnp", "sssnt"]),
    (None, ["3SNTP", "5SNTP"], ["sssnp"]),
    (None, ["SNTE"], ["sssne", "sssnt"]),
    (None, ["S2P"], ["sss2p", "sssnt"]),
    (None, ["UCSD7"], ["ssdr7", "sssnt"]),
    (None, ["UCSD5"], ["ssdr5", "sssnt"]),
    (None, ["CS"], ["sscs", "sssnt"]),
    (None, ["3C4P", "C4P", "C4S"], ["ssc4p", "sssnt"]),
    (None, ["C2P"], ["ssc2p", "sssnt"]),
]

PRICE = "decimal(38,2)"


def service_level_price(service_level: Column, multiplier: Column, uplift: Column,
                        prefix: str = "") -> Column:
    """Combined-services price: the level's column times the multiplier.

    Rounded half to even to cents; 0 when uplift is null, the level is not
    listed, or the column or multiplier is null. ``prefix`` qualifies the
    price-list columns (e.g. ``"p."``).
    """
    base = None
    for level, code in SERVICE_LEVEL_COLUMNS.items():
        cond = service_level == F.lit(level)
        base = F.when(cond, F.col(prefix + code)) if base is None else base.when(cond, F.col(prefix + code))
    priced = F.bround(base * multiplier, 2)
    return F.when(uplift.isNotNull(), F.coalesce(priced, F.lit(0))).otherwise(F.lit(0)).cast(PRICE)


def upgrade_price(offer_flag: Column, contract_type: Column, service_level: Column,
                  multiplier: Column, uplift: Column, prefix: str = "") -> Column:
    """Recommended upgrade price by the ordered rules; 0 when no rule matches."""
    # A null test counts as false in CASE, and every branch shares the one default and cast
    # at the end: generated code stays small enough to be compiled.
    expr = None
    for flag, contracts, columns in UPGRADE_RULES:
        tests = []
        if flag is not None:
            tests.append(offer_flag == F.lit(flag))
        if contracts is not None:
            tests.append(contract_type.isin(contracts))
        cond = tests[0] if len(tests) == 1 else tests[0] & tests[1]
        if columns == SERVICE_LEVEL:
            value = service_level_price(service_level, multiplier, uplift, prefix)
        else:
            value = F.coalesce(*[F.col(prefix + c) for c in columns])
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return F.coalesce(expr, F.lit(0)).cast(PRICE)


def premium_price(l2nbd: Column, l2swt: Column) -> Column:
    """Level-2 premium price: next-business-day plus software support; null if either is."""
    return (l2nbd + l2swt).cast("decimal(19,2)")


def premium_eligible(product_id: Column, contract_type: Column) -> Column:
    """A line can take a premium contract: it has a product and is not premium yet."""
    return product_id.isNotNull() & not_in(contract_type, PREMIUM_CONTRACTS)


def premium_eligible_amount(product_id: Column, contract_type: Column, amount: Column) -> Column:
    """The annualized amount of an eligible line, else 0."""
    return (F.when(premium_eligible(product_id, contract_type), F.coalesce(amount, F.lit(0)))
            .otherwise(F.lit(0)).cast("decimal(18,2)"))


def appliance_flag(product_id: Column) -> Column:
    """True when the product ID carries an appliance marker (case matters)."""
    hit = None
    for marker in APPLIANCE_MARKERS:
        test = product_id.contains(marker)
        hit = test if hit is None else hit | test
    return F.coalesce(hit, F.lit(False))


def uncovered_appliance_price(product_id: Column, coverage: Column, default_price: Column) -> Column:
    """Default price of an uncovered appliance, else 0."""
    return (F.when(appliance_flag(product_id) & F.coalesce(is_not_covered(coverage), F.lit(False)),
                   F.coalesce(default_price, F.lit(0)))
            .otherwise(F.lit(0)).cast("decimal(18,2)"))


def opportunity_class(ldos: Column, covered_line_status: Column, eligible: Column,
                      coverage: Column, as_of: dt.datetime | str = dates.DEFAULT_AS_OF) -> Column:
    """Covered opportunity, uncovered opportunity or excluded installed base."""
    past = dates.support_ended(dates.parse_support_end(ldos), as_of)
    elig = F.coalesce(eligible == F.lit("Y"), F.lit(False))
    uncovered = (past & not_in(covered_line_status, ["TERMINATED"]) & elig
                 & F.coalesce(is_not_covered(coverage), F.lit(False)))
    covered = elig & F.coalesce(is_covered(coverage), F.lit(False))
    return (F.when(uncovered, F.lit("Uncovered Opportunity"))
            .when(covered, F.lit("Covered Opportunity"))
            .otherwise(F.lit("Uncovered IB to be Excluded")))


def upgrade_candidate(eligible: Column, coverage: Column, band: Column, convertsto: Column,
                      offer_flag: Column) -> Column:
    """A covered, eligible, High or Mid band line with a conversion and an upgrade offer flag."""
    return (F.coalesce(eligible == F.lit("Y"), F.lit(False))
            & F.coalesce(is_covered(coverage), F.lit(False))
            & F.coalesce(band.isin(OFFER_BANDS), F.lit(False))
            & convertsto.isNotNull()
            & F.coalesce(offer_flag.isin(UPGRADE_OFFER_FLAGS), F.lit(False)))


def premium_value_candidate(l2_price: Column, annualized: Column, band: Column, coverage: Column,
                            product_id: Column, contract_type: Column, premium_flag: Column) -> Column:
    """Lines counted in the premium QA values: positive level-2 gap, offer band, covered,
    eligible for premium and not opted out."""
    return (F.coalesce(l2_price - annualized > F.lit(0), F.lit(False))
            & F.coalesce(band.isin(OFFER_BANDS), F.lit(False))
            & F.coalesce(is_covered(coverage), F.lit(False))
            & premium_eligible(product_id, contract_type)
            & not_in(premium_flag, ["N"]))


def base_candidate(coverage: Column, product_type: Column, support_end: Column,
                   as_of: dt.datetime | str = dates.DEFAULT_AS_OF) -> Column:
    """Uncovered line of a priced product type whose support has not ended."""
    return (F.coalesce(is_not_covered(coverage), F.lit(False))
            & not_in(product_type, BASE_EXCLUDED_PRODUCT_TYPES)
            & F.coalesce(support_end >= dates.as_of_literal(as_of), F.lit(False)))
