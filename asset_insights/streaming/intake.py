"""Incremental intake: sheet rows arrive as a file stream and feed a keyed intake table.

The stream decodes sheet rows and keeps an analyst's validated, in-process rows with a numeric
Request ID. Its state holds the row with the smallest sheet position for every request seen so far, so
a micro-batch costs what its own rows cost, however large the table is. Only rows that improve
on the state are appended: a request not seen yet, or one seen only at a later position. Reading
the table keeps the row with the smallest position, so the result is the same however the
rows are split into batches. Each batch writes its own folder in overwrite mode, so a batch
replayed after a failure replaces its earlier attempt; progress and state live in the query
checkpoint, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asset_insights import schemas
from asset_insights.operators.intake import queue_columns, sheet_request_id, validated_in_process
from asset_insights.sources.sheet import fields_map, sheet_titles

INTAKE_SCHEMA = (
    "request_id bigint, row_id bigint, position bigint, sav_list array<string>, "
    "gu_list array<string>, cav_list array<string>, cr_list array<string>, "
    "contract_list array<string>, lvl1 string, date_created timestamp_ntz"
)
OUTPUT = ["request_id", "row_id", "sav_list", "gu_list", "cav_list", "cr_list", "contract_list",
          "lvl1", "date_created"]


def queue_rows(rows: DataFrame, titles: list[tuple[str, int]], analyst: str) -> DataFrame:
    """Decode sheet rows and keep the analyst's queue of requests with numeric IDs."""
    sheet = rows.select("row_id", "position", "modified", fields_map(F.col("cells"), titles).alias("fields"))
    kept = validated_in_process(sheet.withColumn("_rid", sheet_request_id()), analyst) \
        .filter(F.col("_rid").isNotNull())
    return kept.select(F.col("_rid").alias("request_id"), "row_id", "position", *queue_columns())


def first_rows(queue: DataFrame) -> DataFrame:
    """Per request, the row with the smallest position, where this batch brought it.

    ``current_timestamp`` is the same for all rows of a micro-batch and for its replays. A request is
    looked at when the batch has rows for it; its best row is new if it came with the latest of them.
    """
    rest = [c for c in schemas_fields() if c not in ("request_id", "position")]
    arrived = queue.withColumn("arrived", F.current_timestamp())
    best = arrived.groupBy("request_id").agg(F.min(F.struct("position", "arrived", *rest)).alias("r"), F.max("arrived").alias("latest"))
    return best.filter(F.col("r.arrived") == F.col("latest")).select("request_id", "r.*").select(*schemas_fields())


def schemas_fields() -> list[str]:
    return [f.split()[0] for f in INTAKE_SCHEMA.split(", ")]


def read_intake(spark: SparkSession, table: str) -> DataFrame:
    """The intake table: per request, its row with the smallest sheet position."""
    stored = spark.read.schema(INTAKE_SCHEMA).parquet(table)
    first = stored.groupBy("request_id").agg(
        F.min(F.struct("position", *[c for c in schemas_fields() if c not in ("request_id", "position")])).alias("r"))
    return first.select("request_id", "r.*").select(*OUTPUT)


def write_batch(table: str):
    """Writes the rows of a batch to its own folder of the intake table."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")
    return handle


def start_intake(spark: SparkSession, rows_path: str, columns: DataFrame, analyst: str, table: str,
                 checkpoint: str, files_per_batch: int = 64, available_now: bool = True):
    """Start the intake stream from the sheet-row files at ``rows_path`` into ``table``.

    With very many requests the state fits a RocksDB store better than executor memory; the session
    chooses it by ``spark.sql.streaming.stateStore.providerClass``.
    """
    titles = sheet_titles(columns)
    # An empty, schema-only folder makes the table readable before the first batch lands.
    spark.createDataFrame([], INTAKE_SCHEMA).write.mode("ignore").parquet(f"{table}/batch=-1")
    stream = (spark.readStream.schema(schemas.struct("intake_rows"))
              .option("maxFilesPerTrigger", files_per_batch).parquet(rows_path))
    writer = (first_rows(queue_rows(stream, titles, analyst)).writeStream.outputMode("update")
              .foreachBatch(write_batch(table))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def incremental_intake(spark: SparkSession, rows_path: str, columns: DataFrame, analyst: str,
                       table: str, checkpoint: str) -> DataFrame:
    """Run the intake stream until the available files are processed; return the table."""
    query = start_intake(spark, rows_path, columns, analyst, table, checkpoint)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return read_intake(spark, table)
