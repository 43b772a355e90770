"""Intake sheet decoding: rows of cells keyed by column ID -> title-to-value maps.

The sheet's column list is schema metadata (one row per sheet column, not
per data row), so it is read once on the driver to build a single
projection; every data row is then decoded in place without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sheet_titles(columns: DataFrame) -> list[tuple[str, int]]:
    """(title, column_id) per distinct title; a repeated title takes its last column."""
    rows = (columns.groupBy("title").agg(F.max_by("column_id", "position").alias("column_id"))
            .orderBy("title").collect())
    return [(r["title"], r["column_id"]) for r in rows]


def cell_value(cells: Column, column_id: int) -> Column:
    """The value of the cell of ``column_id``; ``''`` when the cell is missing or null."""
    hit = F.get(F.filter(cells, lambda x: x["column_id"] == F.lit(column_id)), 0)
    return F.coalesce(hit["value"], F.lit(""))


def fields_map(cells: Column, titles: list[tuple[str, int]]) -> Column:
    """A map from every sheet title to the row's value under it."""
    pairs = []
    for title, column_id in titles:
        pairs += [F.lit(title), cell_value(cells, column_id)]
    return F.create_map(*pairs) if pairs else F.create_map().cast("map<string,string>")


def sheet_to_table(rows: DataFrame, columns: DataFrame) -> DataFrame:
    """One row per sheet row: row_id, position, modified and the title-to-value map."""
    titles = sheet_titles(columns)
    return rows.select("row_id", "position", "modified",
                       fields_map(F.col("cells"), titles).alias("fields"))
