"""Cleaning, casting and publishing projections of the report datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType, IntegerType, LongType, NumericType, StringType

from asset_insights import schemas
from asset_insights.functions.dates import SENTINEL_DATE, sentinel_date

ASSET_COLUMNS = schemas.columns("assets")
CASE_COLUMNS = schemas.columns("support_cases")


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def fill_by_type(df: DataFrame, fill_strings: bool = False) -> DataFrame:
    """Null numbers become 0 (NaN too); strings become ``''`` only with ``fill_strings``.

    The numeric columns are chosen from the schema, so one projection covers
    any dataset.
    """
    exprs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (DoubleType, FloatType)):
            c = F.when(F.isnan(c) | c.isNull(), F.lit(0.0)).otherwise(c)
        elif isinstance(f.dataType, NumericType):
            c = F.coalesce(c, F.lit(0))
        elif fill_strings and isinstance(f.dataType, StringType):
            c = F.coalesce(c, F.lit(""))
        exprs.append(c.cast(f.dataType).alias(f.name))
    return df.select(*exprs)


def whole_number_text(c, to: str = "bigint"):
    """Trimmed text read as a whole decimal number; anything else gives null."""
    t = F.trim(c)
    return F.when(F.regexp_like(t, F.lit(r"^[+-]?[0-9]+$")), t.try_cast(to))


def conform_schema(cases: DataFrame) -> DataFrame:
    """Support-case identifiers and counts cast to numbers, nulls kept."""
    casts = {"bug_cnt": "int", "party_id": "bigint", "contract_number": "bigint",
             "case_number": "bigint", "incident_number": "bigint"}
    return cases.select(*[whole_number_text(F.col(c), casts[c]).alias(c) if c in casts else F.col(c)
                          for c in cases.columns])


def clean_assets(assets: DataFrame) -> DataFrame:
    """Installed base for reporting: numeric nulls to 0, fiscal years as integers and
    contract number as a bigint (0 when null or not a whole number)."""
    out = []
    for f in assets.schema.fields:
        c = F.col(f.name)
        if f.name == "contract_number":
            c = F.coalesce(whole_number_text(c), F.lit(0)).cast("bigint")
        elif f.name == "contract_line_end_quarter":
            pass
        elif isinstance(f.dataType, (DoubleType, FloatType)):
            c = F.when(F.isnan(c) | c.isNull(), F.lit(0.0)).otherwise(c).cast(f.dataType)
        elif isinstance(f.dataType, (DecimalType, IntegerType, LongType)):
            c = F.coalesce(c, F.lit(0)).cast(f.dataType)
        out.append(c.alias(f.name))
    return assets.select(*out)


def fill_asset_numbers(assets: DataFrame) -> DataFrame:
    """Null numbers of the installed base become 0; every other column keeps its nulls."""
    return fill_by_type(assets)


def repair_support_cases(cases: DataFrame) -> DataFrame:
    """Bug count as an int (0 when blank or not a number); product family taken from
    the business-unit column, which is dropped."""
    out = []
    for c in cases.columns:
        if c == "ru_bk_product_family_id":
            continue
        if c == "bug_cnt":
            out.append(F.coalesce(whole_number_text(F.col(c), "int"), F.lit(0)).cast("int").alias(c))
        elif c == "hybrid_product_family":
            out.append(F.col("ru_bk_product_family_id").alias(c))
        else:
            out.append(F.col(c))
    return cases.select(*out)


def latest_case_extract(cases: DataFrame) -> DataFrame:
    """The latest extracted version of each support case.

    A grouped max over a struct led by ``data_extracted_date`` keeps the whole
    row; partial aggregation runs before the shuffle.
    """
    others = [c for c in cases.columns if c not in ("incident_id", "data_extracted_date")]
    latest = cases.groupBy("incident_id").agg(F.max(F.struct("data_extracted_date", *others)).alias("r"))
    return latest.select("incident_id", *[F.col(f"r.{c}").alias(c) for c in ["data_extracted_date", *others]]) \
                 .select(*cases.columns)


def scan_support_cases_fill(cases: DataFrame) -> DataFrame:
    """Matched cases without ``incident_id``; numbers' nulls and NaN to 0, strings' to ''."""
    return fill_by_type(cases.drop("incident_id"), fill_strings=True)


def truncate_quantity(c):
    """A quantity truncated toward zero to a whole number; NaN and null give null."""
    return F.when(~F.isnan(c), F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c))).try_cast("bigint")


def coverage_projection(assets: DataFrame) -> DataFrame:
    """Coverage view of asset rows; quantity truncated toward zero."""
    return assets.select("id_type", "account_id", "customer_name", "coverage",
                         truncate_quantity(F.col("item_quantity")).alias("item_quantity"),
                         "asset_list_amount", "annual_contract_line_net_usd_amount",
                         "contract_line_net_price_usd")


def equipment_type_number(c):
    """Equipment type text cut at its first '.', read as a number; null gives 0.0."""
    head = F.substring_index(F.trim(c), ".", 1)
    return F.when(c.isNull(), F.lit(0.0)).otherwise(head.try_cast("double"))


def clean_telemetry(telemetry: DataFrame) -> DataFrame:
    """Null party IDs become 0 and equipment type becomes a number."""
    return telemetry.withColumns({
        "party_id": F.coalesce(F.col("party_id"), F.lit(0)).cast("bigint"),
        "equipment_type": equipment_type_number(F.col("equipment_type")),
    })


def publish_assets(tagged: DataFrame) -> DataFrame:
    """Tagged installed base in the report table's column order; missing ldos as the sentinel."""
    return tagged.select(*[F.coalesce(F.col("ldos"), F.lit(SENTINEL_DATE)).alias("ldos")
                           if c == "ldos" else F.col(c) for c in schemas.PUBLISHED_ASSETS])


def order_by_request(tagged: DataFrame) -> DataFrame:
    """Tagged rows ordered by request, nulls last (a range-partitioned sort).

    Within a request rows stand by a hash, so that a large request spans several tasks.
    """
    return tagged.orderBy(F.col("request_id").asc_nulls_last(), F.xxhash64(*tagged.columns))


def publish_coverage(tagged: DataFrame) -> DataFrame:
    return tagged.select(*schemas.PUBLISHED_COVERAGE)


def publish_support_cases(tagged: DataFrame) -> DataFrame:
    """Tagged cases in the report's column order; ``id`` is the account."""
    cols = []
    for c in schemas.PUBLISHED_SUPPORT_CASES:
        if c == "id":
            cols.append(F.col("account_id").alias("id"))
        elif c in ("creation_date", "data_extracted_date"):
            cols.append(sentinel_date(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return tagged.select(*cols)


def publish_telemetry(tagged: DataFrame) -> DataFrame:
    """Tagged telemetry in the report's column order; every device marked active."""
    cols = []
    for c in schemas.PUBLISHED_TELEMETRY:
        if c == "active_yorn":
            cols.append(F.lit("Y").alias(c))
        elif c in ("collection_date", "last_date_of_support", "updated_date"):
            cols.append(sentinel_date(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return tagged.select(*cols)


def publish_adoption(tagged: DataFrame) -> DataFrame:
    return tagged.select(*schemas.PUBLISHED_ADOPTION)


def publish_agreements(tagged: DataFrame, columns: list[str]) -> DataFrame:
    """Tagged agreement rows; ``account_identifier`` is the ID type."""
    return tagged.select(*[F.col("id_type").alias(c) if c == "account_identifier" else F.col(c)
                           for c in columns])
