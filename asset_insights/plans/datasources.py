"""Report data sources: fact tables with their mappings looked up, and what the mappings miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asset_insights.operators.enrichment import assert_unique_keys
from asset_insights.sources.tables import Tables

#: The key column of each mapping table.
MAPPING_KEYS = {"contract_types": "contract_type", "price_list": "product_sku", "sspt_eligibility": "product_sku",
                "product_banding": "product_family"}
#: For each data source its mappings and the column that each is looked up by.
DATA_SOURCES = {
    "assets": {"contract_types": "contract_type", "price_list": "product_id", "sspt_eligibility": "product_id",
               "product_banding": "product_family"},
    "telemetry": {"price_list": "product_id", "sspt_eligibility": "product_id", "product_banding": "product_family"},
    "support_cases": {"contract_types": "contract_type", "price_list": "sr_product_id", "product_banding": "ru_bk_product_family_id"},
}


def with_mappings(lines: DataFrame, mappings: dict[str, DataFrame], looked_up: dict[str, str]) -> DataFrame:
    """Every row of ``lines``, once, with a struct column for each mapping; null where the key isn't listed."""
    for name, column in looked_up.items():
        found = mappings[name].select(F.col(MAPPING_KEYS[name]).alias("_key"), F.struct("*").alias(name))
        lines = lines.join(found, lines[column] == found["_key"], "left").drop("_key")
    return lines


def build_datasources(spark: SparkSession, t: Tables, out_root: str) -> DataFrame:
    """Write each data source with its mappings and the keys that these miss, with row counts.

    One row per data source and mapping: rows, rows whose key is listed, and distinct keys that are
    not. Counts come from the written tables. Stops before writing if a mapping repeats a key.
    """
    mappings = {name: t[name] for name in MAPPING_KEYS}
    for name, key in MAPPING_KEYS.items():
        assert_unique_keys(mappings[name], key)
    report = None
    for source, looked_up in DATA_SOURCES.items():
        lines = with_mappings(t[source], mappings, looked_up)
        folder = f"{out_root.rstrip('/')}/{source}"
        lines.write.mode("overwrite").parquet(folder)
        written = spark.read.schema(lines.schema).parquet(folder)
        counts = written.agg(F.count(F.lit(1)).alias("rows"), *[F.count(name).alias(name) for name in looked_up])
        unlisted = F.explode(F.array(*[
            F.struct(F.lit(name).alias("mapping"), F.when(F.col(name).isNull(), F.col(column)).alias("key"))
            for name, column in looked_up.items()]))
        missing = written.select(unlisted.alias("u")).select("u.*").filter("key is not null").groupBy("mapping", "key").agg(
            F.count(F.lit(1)).alias("rows"))
        missing_folder = f"{out_root.rstrip('/')}/missing_keys/{source}"
        missing.write.mode("overwrite").parquet(missing_folder)
        keys = spark.read.schema(missing.schema).parquet(missing_folder).groupBy("mapping").agg(F.count(F.lit(1)).alias("missing_keys"))
        each = F.inline(F.array(*[F.struct(F.lit(name).alias("mapping"), F.col(name).alias("mapped_rows")) for name in looked_up]))
        rows = counts.select("rows", each).join(keys, "mapping", "left").select(
            F.lit(source).alias("data_source"), "mapping", "rows", "mapped_rows", F.coalesce("missing_keys", F.lit(0)).cast("bigint").alias("missing_keys"))
        report = rows if report is None else report.unionByName(rows)
    return report
