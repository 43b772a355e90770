"""Parquet source tables read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from asset_insights import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root/name.parquet`` with its declared schema.

    The schema is bound by name, so only the columns a plan uses are read
    (column pruning) and filters reach the scan (predicate pushdown).
    """
    return spark.read.schema(schemas.struct(name)).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the source tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)


def validate_sources(spark: SparkSession, root: str, names: list[str]) -> None:
    """Fail fast when a source table's file schema contradicts its declaration.

    Reads only the Parquet footers (schema inference), never the data.
    """
    for name in names:
        declared = schemas.struct(name)
        found = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet").schema
        found_types = {f.name: f.dataType for f in found.fields}
        for field in declared.fields:
            if field.name not in found_types:
                raise ValueError(f"{name}: column {field.name} is missing")
            if found_types[field.name] != field.dataType:
                raise ValueError(
                    f"{name}: column {field.name} is {found_types[field.name].simpleString()}, "
                    f"declared {field.dataType.simpleString()}")
