"""Fact tables stored by account, for installations whose request lists outgrow a broadcast.

Rows of one (id_type, account_id) share a bucket, so sums per account and joins on accounts read the
facts where they lie; only the request side is shuffled. The tables are written once for many report
runs. An account's rows are read by one task then, so for data with one account far above all
others the plain tables, whose joins adaptive execution can split, are the better choice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from asset_insights.operators.accounts import ACCOUNT_KEY
from asset_insights.sources.tables import Tables

#: Facts with an account key; support cases keep their ID type in ``flag``.
BUCKET_KEYS = {
    "assets": ACCOUNT_KEY, "telemetry": ACCOUNT_KEY, "adoption": ACCOUNT_KEY, "agreement_details": ACCOUNT_KEY,
    "agreement_eligibility": ACCOUNT_KEY, "contracts": ACCOUNT_KEY, "support_cases": ["flag", "account_id"],
}


class BucketedTables(Tables):
    """The source tables with the facts of ``BUCKET_KEYS`` taken from their bucketed copies in ``database``."""

    def __init__(self, source: Tables, database: str):
        super().__init__(source.spark, source.root)
        self.database = database

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}") if name in BUCKET_KEYS else super().__getitem__(name)

    def __getattr__(self, name: str) -> DataFrame:
        return self[name] if name in BUCKET_KEYS else super().__getattr__(name)


def write_bucketed(source: Tables, database: str, buckets: int) -> BucketedTables:
    """Create or replace the bucketed copies of all facts in ``database``, one file per bucket."""
    source.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, keys in BUCKET_KEYS.items():
        # Dealt like the buckets, so that a task writes one file and not one for each bucket.
        rows = source[name].repartition(buckets, *keys)
        rows.write.bucketBy(buckets, *keys).sortBy(*keys).mode("overwrite").saveAsTable(f"{database}.{name}")
    return BucketedTables(source, database)
