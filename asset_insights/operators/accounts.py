"""Account scans and request tagging.

An account is the pair (id_type, account_id); every join here keys on both,
so equal numbers in different namespaces never match. Support cases carry
the type in ``flag`` and are also reachable through their CR party.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACCOUNT_KEY = ["id_type", "account_id"]


def scan_accounts(fact: DataFrame, accounts: DataFrame) -> DataFrame:
    """Rows of ``fact`` whose (id_type, account_id) is in ``accounts``.

    A left semi join: each fact row appears once however many requests name
    its account, repeats stay repeated. The planner broadcasts the account
    list when its measured size is under the broadcast threshold; otherwise
    it shuffles both sides and adaptive execution splits a hot account's
    partition.
    """
    return fact.join(accounts.select(*ACCOUNT_KEY), ACCOUNT_KEY, "left_semi").select(*fact.columns)


def attach_request(fact: DataFrame, bridge: DataFrame) -> DataFrame:
    """Pair every fact row with each request of ``bridge`` naming its account.

    Returns ``request_id``, ``report_key`` and then the fact columns.
    """
    tagged = fact.join(bridge.select("request_id", "report_key", *ACCOUNT_KEY), ACCOUNT_KEY, "inner")
    return tagged.select("request_id", "report_key", *fact.columns)


def scan_support_case_accounts(cases: DataFrame, accounts: DataFrame) -> DataFrame:
    """Support cases of the requested accounts, each matching row once.

    A case matches a requested SAV, GU or CAV account through (flag,
    account_id) and a requested CR ID through the party of a GU-flagged case.
    Only semi and anti joins, so no row is multiplied, however often an account
    is listed; only GU cases with a party meet the CR IDs.
    """
    acc = accounts.select(*ACCOUNT_KEY)
    own = acc.filter(F.col("id_type") != F.lit("CR")).select(F.col("id_type").alias("flag"), "account_id")
    parties = acc.filter(F.col("id_type") == F.lit("CR")).select(F.col("account_id").alias("party_id"))
    with_party = cases.filter((F.col("flag") == F.lit("GU")) & F.col("party_id").isNotNull())
    via_party = with_party.join(parties, "party_id", "left_semi").join(own, ["flag", "account_id"], "left_anti")
    return (cases.join(own, ["flag", "account_id"], "left_semi").select(*cases.columns)
            .unionByName(via_party.select(*cases.columns)))


def attach_request_cases(cases: DataFrame, bridge: DataFrame) -> DataFrame:
    """Pair support cases with the requests that reach them (own type or CR party).

    A request has one ID type, so the two equi joins yield disjoint pairs and
    their union has each pair once.
    """
    b = bridge.select("request_id", "report_key", *ACCOUNT_KEY)
    own = cases.join(b.filter(F.col("id_type") != F.lit("CR"))
                     .withColumnRenamed("id_type", "flag"), ["flag", "account_id"], "inner")
    cr_bridge = b.filter(F.col("id_type") == F.lit("CR")).select(
        "request_id", "report_key", F.col("account_id").alias("_party"))
    gu = cases.filter(F.col("flag") == F.lit("GU"))
    via_cr = gu.join(cr_bridge, gu["party_id"] == cr_bridge["_party"], "inner").drop("_party")
    cols = ["request_id", "report_key", *cases.columns]
    return own.select(*cols).unionByName(via_cr.select(*cols))


def support_case_counts(cases: DataFrame, accounts: DataFrame) -> DataFrame:
    """Case counts per requested account; CR IDs count GU-flagged cases by party.

    Cases are counted per key before the join, so a hot account reduces to
    one row per partition ahead of any shuffle.
    """
    acc = accounts.select(*ACCOUNT_KEY).distinct()
    by_account = (cases.groupBy(F.col("flag").alias("id_type"), "account_id")
                  .agg(F.count(F.lit(1)).alias("cases")))
    own = (acc.filter(F.col("id_type") != F.lit("CR"))
           .join(by_account, ACCOUNT_KEY, "inner")
           .select(F.col("id_type").alias("requested_type"), "id_type", "account_id", "cases"))
    by_party = (cases.filter((F.col("flag") == F.lit("GU")) & F.col("party_id").isNotNull())
                .groupBy(F.col("party_id").alias("account_id"))
                .agg(F.count(F.lit(1)).alias("cases")))
    via_cr = (acc.filter(F.col("id_type") == F.lit("CR"))
              .join(by_party, "account_id", "inner")
              .select(F.lit("CR").alias("requested_type"), F.lit("GU").alias("id_type"),
                      "account_id", "cases"))
    return own.unionByName(via_cr)


def account_row_counts(assets: DataFrame, telemetry: DataFrame, accounts: DataFrame) -> DataFrame:
    """Rows per requested account in four datasets; accounts without rows are absent.

    ``uncovered`` counts asset rows NOT COVERED, ``appliances`` telemetry rows,
    ``coverage`` all asset rows and ``contracts`` distinct contract numbers.
    Each count is aggregated per account before it meets the account list, so a
    hot account is one row per partition by then.
    """
    from asset_insights.functions.text import is_not_covered

    acc = accounts.select(*ACCOUNT_KEY).distinct()
    asset_counts = scan_accounts(assets.groupBy(*ACCOUNT_KEY).agg(
        F.count_if(F.coalesce(is_not_covered(F.col("coverage")), F.lit(False))).alias("uncovered"),
        F.count(F.lit(1)).alias("coverage")), acc)
    contracts = scan_accounts(
        assets.filter(F.col("contract_number").isNotNull())
        .select(*ACCOUNT_KEY, "contract_number").distinct()
        .groupBy(*ACCOUNT_KEY).agg(F.count(F.lit(1)).alias("rows")), acc)
    appliances = scan_accounts(telemetry.groupBy(*ACCOUNT_KEY).agg(F.count(F.lit(1)).alias("rows")), acc)
    unpivot = asset_counts.select(
        *ACCOUNT_KEY, F.explode(F.array(
            F.struct(F.lit("uncovered").alias("dataset"), F.col("uncovered").alias("rows")),
            F.struct(F.lit("coverage").alias("dataset"), F.col("coverage").alias("rows")))).alias("d"))
    parts = [
        unpivot.select(F.col("d.dataset").alias("dataset"), *ACCOUNT_KEY, F.col("d.rows").alias("rows")),
        appliances.select(F.lit("appliances").alias("dataset"), *ACCOUNT_KEY, "rows"),
        contracts.select(F.lit("contracts").alias("dataset"), *ACCOUNT_KEY, "rows"),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.filter(F.col("rows") > 0).select("dataset", "id_type", "account_id", F.col("rows").cast("bigint"))
