"""Round trips for sinks and the streaming intake, in fresh scratch folders."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from asset_insights import schemas
from asset_insights.operators import intake
from asset_insights.sources.sheet import sheet_to_table
from asset_insights.sources.tables import Tables
from asset_insights.streaming import intake as stream_intake


def _split_rows(sf_dir, out, parts):
    """Write the sheet rows as several files, most recent positions first, to shuffle batch order."""
    table = pq.read_table(f"{sf_dir}/intake_rows.parquet")
    order = sorted(range(table.num_rows), key=lambda i: -table.column("position")[i].as_py())
    step = max(1, len(order) // parts)
    for k in range(0, len(order), step):
        pq.write_table(table.take(order[k:k + step]), f"{out}/part-{k:05d}.parquet")


def test_streaming_intake_equals_batch_and_survives_restart(spark, scratch, sf001):
    t = Tables(spark, sf001)
    sheet = sheet_to_table(t.intake_rows, t.intake_columns)
    analyst = (sheet.groupBy(F.col("fields")["Assigned DA"].alias("da")).count()
               .orderBy(F.col("count").desc(), "da").first()["da"])
    src = f"{scratch}/rows"
    os.makedirs(src)
    _split_rows(sf001, src, 4)
    table, ckpt = f"{scratch}/intake", f"{scratch}/ckpt"

    q = stream_intake.start_intake(spark, src, t.intake_columns, analyst, table, ckpt, files_per_batch=2)
    q.awaitTermination()
    first = stream_intake.read_intake(spark, table)
    again = stream_intake.incremental_intake(spark, src, t.intake_columns, analyst, table, ckpt)

    batch = (intake.analyst_queue(sheet, analyst)
             .join(sheet.select("row_id", "position"), "row_id")
             .withColumn("request_id", intake.sheet_request_id(F.col("request_id")))
             .filter(F.col("request_id").isNotNull()))
    expected = (batch.groupBy("request_id").agg(F.min_by("row_id", "position").alias("row_id"))
                .collect())
    got = {r["request_id"]: r["row_id"] for r in again.collect()}
    assert got == {r["request_id"]: r["row_id"] for r in expected}
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    assert again.columns == stream_intake.OUTPUT
    assert schemas.columns("intake_rows")[0] == "row_id"
