"""CSV extracts of the installed base and its coverage, one folder per ID type.

Extracts keep account IDs as text (a declared schema, never inference). They are parsed once
into typed tables; rows that don't fit the schema go to a quarantine table. The ID type is
a partition folder, so reading only the requested types prunes the other folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asset_insights import schemas
from asset_insights.operators.accounts import scan_accounts
from asset_insights.operators.cleaning import coverage_projection
from asset_insights.sinks import CSV_OPTIONS

EXTRACT_TYPES = ["SAV", "GU"]
INSTALLED_BASE = "installed_base"
COVERAGE = "coverage"
COVERAGE_SCHEMA = (
    "account_id string, customer_name string, coverage string, item_quantity bigint, "
    "asset_list_amount decimal(18,2), annual_contract_line_net_usd_amount decimal(18,2), "
    "contract_line_net_price_usd decimal(18,2), id_type string"
)


def write_extracts(assets: DataFrame, folder: str) -> None:
    """Write the installed-base and coverage extracts of the SAV and GU accounts as CSV."""
    base = assets.filter(F.col("id_type").isin(EXTRACT_TYPES))
    (base.write.mode("overwrite").options(**CSV_OPTIONS).partitionBy("id_type")
     .csv(f"{folder}/{INSTALLED_BASE}"))
    (coverage_projection(base).write.mode("overwrite").options(**CSV_OPTIONS).partitionBy("id_type")
     .csv(f"{folder}/{COVERAGE}"))


def _installed_base_schema() -> str:
    cols = [c for c in schemas.ASSETS.split(", ") if not c.startswith("id_type ")]
    return ", ".join(cols) + ", id_type string"


def land_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Parse both extracts once, into typed tables under ``folder/landed``; return the damaged rows.

    A row is damaged if it has too few or too many fields, or a value that is not of its column's type. Such
    rows are kept apart in ``folder/quarantine``, with their extract, ID type, file and text.
    """
    for name, schema in ((INSTALLED_BASE, _installed_base_schema()), (COVERAGE, COVERAGE_SCHEMA)):
        rows = (spark.read.schema(f"{schema}, damaged string").options(**CSV_OPTIONS)
                .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "damaged").csv(f"{folder}/{name}"))
        landed = rows.withColumn("file", F.col("_metadata.file_path"))
        landed.write.mode("overwrite").partitionBy("id_type").parquet(f"{folder}/landed/{name}")
        bad = _landed(spark, folder, name).filter(F.col("damaged").isNotNull())
        bad.select("id_type", "file", F.col("damaged").alias("text")).write.mode("overwrite").parquet(f"{folder}/quarantine/extract={name}")
    return spark.read.schema("id_type string, file string, text string, extract string").parquet(f"{folder}/quarantine")


def _landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    schema = _installed_base_schema() if name == INSTALLED_BASE else COVERAGE_SCHEMA
    return spark.read.schema(f"{schema}, damaged string, file string").parquet(f"{folder}/landed/{name}")


def read_extract(spark: SparkSession, folder: str, name: str, types: list[str]) -> DataFrame:
    """The undamaged rows of a landed extract with the given ID types."""
    rows = _landed(spark, folder, name).filter(F.col("id_type").isin(types) & F.col("damaged").isNull())
    return rows.drop("damaged", "file")


def read_csv_extracts(spark: SparkSession, folder: str, accounts: DataFrame) -> DataFrame:
    """Rows of both extracts for the requested SAV and GU accounts, told apart by ``extract``.

    Coverage rows have nulls in the columns that only the installed base has. Damaged rows are left
    out and kept in the quarantine table (see :func:`land_extracts`). Only folders of the types
    requested are read (partition pruning).
    """
    land_extracts(spark, folder)
    wanted = accounts.filter(F.col("id_type").isin(EXTRACT_TYPES))
    base = read_extract(spark, folder, INSTALLED_BASE, EXTRACT_TYPES)
    installed = scan_accounts(base, wanted).select(F.lit(INSTALLED_BASE).alias("extract"), *schemas.columns("assets"))
    coverage = read_coverage_extract(spark, folder, accounts).withColumns({
        "extract": F.lit(COVERAGE), "item_quantity": F.col("item_quantity").cast("double")})
    return installed.unionByName(coverage, allowMissingColumns=True)


def read_coverage_extract(spark: SparkSession, folder: str, accounts: DataFrame) -> DataFrame:
    wanted = accounts.filter(F.col("id_type").isin(EXTRACT_TYPES))
    return scan_accounts(read_extract(spark, folder, COVERAGE, EXTRACT_TYPES), wanted)
