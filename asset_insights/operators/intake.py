"""Intake sheet operators: queues, look-backs, row indexes and reconciliation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from asset_insights.functions.dates import lookback_cutoff
from asset_insights.functions.text import clean_region, normalize_id, split_ids, whole_number

# Sheet titles the intake reads.
REQUEST_ID = "Request ID"
ASSIGNED_DA = "Assigned DA"
STATUS = "Status"
OP_STATUS = "OP Status"
DATE_CREATED = "Date Created"
LIST_TITLES = {
    "sav_list": "SAV ID",
    "gu_list": "GU ID",
    "cav_list": "CAV ID",
    "cr_list": "CR Party ID",
    "contract_list": "Contract ID",
}

# Sheet title -> tracker request column written into new sheet rows.
SHEET_FIELDS = {
    "Request ID": "request_id",
    "Assigned DA": "assigned_da",
    "Status": "status",
    "OP Status": "op_status",
    "ID TYPE": "id_type",
    "SAV ID": "sav_id",
    "GU ID": "gu_id",
    "CAV ID": "cav_id",
    "CR Party ID": "cr_party_id",
    "Contract ID": "contract_id",
    "Lvl1": "lvl1",
    "Lvl2 (Region)": "lvl2",
    "Date Created": "date_created",
    "Appliance ID": "appliance_id",
    "Inventory Name": "inventory_name",
    "Who should be notified on completion of Analysis": "poc_after_completion_of_analysis",
}

# Rows the daily intake considers, newest by sheet position.
INTAKE_WINDOW = 4000

_STAMP = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"


def field(name: str) -> Column:
    return F.col("fields").getItem(name)


def parse_sheet_stamp(c: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a timestamp without zone; null when blank or bad."""
    parts = [F.regexp_extract(c, _STAMP, i).try_cast("int") for i in range(1, 7)]
    return F.when(F.regexp_like(c, F.lit(_STAMP)), F.try_make_timestamp_ntz(*parts))


def sheet_request_id(c: Column | None = None) -> Column:
    """The sheet's Request ID normalized and read as a long; null when not a whole number."""
    return whole_number(normalize_id(field(REQUEST_ID) if c is None else c))


def validated_in_process(sheet: DataFrame, analyst: str | Column) -> DataFrame:
    analyst_col = analyst if isinstance(analyst, Column) else F.lit(analyst)
    return sheet.filter((field(ASSIGNED_DA) == analyst_col)
                        & (field(STATUS) == F.lit("Validated"))
                        & (field(OP_STATUS) == F.lit("In Process")))


def queue_columns() -> list[Column]:
    """The parsed ID lists, cleaned region and creation time of a sheet row."""
    lists = [split_ids(normalize_id(field(title))).alias(name) for name, title in LIST_TITLES.items()]
    return [*lists, clean_region(field("Lvl1")).alias("lvl1"),
            parse_sheet_stamp(field(DATE_CREATED)).alias("date_created")]


def analyst_queue(sheet: DataFrame, analyst: str) -> DataFrame:
    """One analyst's validated, in-process sheet requests with parsed ID lists."""
    return validated_in_process(sheet, analyst).select(
        "row_id", field(REQUEST_ID).alias("request_id"), *queue_columns())


def modified_since(rows: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Sheet rows modified at or after ``cutoff``; a null time fails."""
    return rows.filter(F.col("modified") >= F.lit(cutoff).cast("timestamp_ntz"))


def intake_cutoff(run_date: dt.date) -> dt.datetime:
    """Midnight of the look-back cut-off for ``run_date`` (Mon/Tue: 4 days, else 1)."""
    days = 4 if run_date.weekday() in (0, 1) else 1
    day = run_date - dt.timedelta(days=days)
    return dt.datetime(day.year, day.month, day.day)


def last_n_rows(rows: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` rows with the greatest position (a bounded top-k), in sheet order."""
    if n <= 0:
        return rows.limit(0)
    return rows.orderBy(F.col("position").desc()).limit(n).orderBy("position")


def intake_requests(sheet: DataFrame, analyst: str, run_date: dt.date,
                    window: int | None = INTAKE_WINDOW) -> DataFrame:
    """Daily intake: one analyst's validated, in-process requests changed since the look-back.

    Only the ``window`` newest changed rows are looked at; ``None`` takes them all.
    """
    recent = modified_since(sheet, intake_cutoff(run_date))
    newest = recent if window is None else recent.orderBy(F.col("position").desc()).limit(window)
    numbered = newest.withColumn("_rid", sheet_request_id()).filter(F.col("_rid").isNotNull())
    return validated_in_process(numbered, analyst).select(
        "row_id", F.col("_rid").alias("request_id"), *queue_columns())


def request_row_index(sheet: DataFrame, n: int = 100) -> DataFrame:
    """Request ID -> row ID over the last ``n`` sheet rows; the last duplicate wins."""
    last = last_n_rows(sheet, n).withColumn("_rid", sheet_request_id()).filter(F.col("_rid").isNotNull())
    return (last.groupBy(F.col("_rid").alias("request_id"))
            .agg(F.max_by("row_id", "position").alias("row_id")))


def normalize_id_values(sheet: DataFrame) -> DataFrame:
    """Each distinct Request ID as typed with its normalized form."""
    raw = sheet.select(field(REQUEST_ID).alias("raw")).distinct()
    return raw.select("raw", normalize_id(F.col("raw")).alias("normalized"))


def reconcile_requests(sheet: DataFrame, current: DataFrame) -> DataFrame:
    """Sheet rows with a numeric Request ID, flagged when the tracker has it."""
    rows = (sheet.select("row_id", sheet_request_id().alias("request_id"))
            .filter(F.col("request_id").isNotNull()))
    tracker = current.select("request_id", "status", "customer_name", F.lit(True).alias("_hit"))
    return (rows.join(tracker, "request_id", "left")
            .select("row_id", "request_id", F.coalesce(F.col("_hit"), F.lit(False)).alias("matched"),
                    "status", "customer_name"))


def sheet_fields(requests: DataFrame) -> Column:
    """Tracker request columns as a sheet title-to-text map, null and empty values left out."""
    pairs = []
    for title, column in SHEET_FIELDS.items():
        value = F.col(column)
        if column == "date_created":
            value = F.date_format(value, "yyyy-MM-dd HH:mm:ss")
        pairs += [F.lit(title), value.cast("string")]
    return F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull() & (v != F.lit("")))


def insert_new_requests(pending: DataFrame, sheet_ids: DataFrame) -> DataFrame:
    """Pending requests the sheet lacks, each as a map of sheet cells.

    ``sheet_ids`` holds the ``request_id`` of every sheet row (see
    :func:`sheet_request_ids`); the anti join makes re-runs add nothing.
    """
    new = pending.join(sheet_ids.select("request_id").distinct(), "request_id", "left_anti")
    return new.select("request_id", sheet_fields(new).alias("fields"))


def sheet_request_ids(sheet: DataFrame) -> DataFrame:
    return (sheet.select(sheet_request_id().alias("request_id"))
            .filter(F.col("request_id").isNotNull()))


def list_sizes_check(sheet: DataFrame, limit: int = 11) -> DataFrame:
    """``QA Package Info`` for sheet rows whose ID, contact, appliance or inventory lists
    exceed ``limit`` items, else ``Correct``."""
    lists = [split_ids(normalize_id(field(t))) for t in ("SAV ID", "GU ID", "CAV ID", "Contract ID")]
    lists += [split_ids(field(t)) for t in ("Who should be notified on completion of Analysis",
                                            "Appliance ID", "Inventory Name")]
    biggest = F.greatest(*[F.size(x) for x in lists])
    return sheet.select("row_id",
                        F.when(biggest > limit, F.lit("QA Package Info")).otherwise(F.lit("Correct"))
                        .alias("list_check"),
                        biggest.cast("int").alias("longest"))


def assign_analysts(requests: DataFrame, analysts: DataFrame, capacity: int = 20,
                    buckets: int = 64) -> DataFrame:
    """Assign requests to analysts with spare capacity; overflow gets ``''``.

    Requests go in order of (date_created, request_id) to the least-loaded
    eligible analyst (ties by name) whose load is below ``capacity``. Picking
    the least-loaded analyst request by request is the same as laying out
    each analyst's free slots (load levels current_load .. capacity-1) and
    handing the k-th request of a pool the k-th slot in (level, name) order.
    A request whose lvl2 is an analyst's reserved segment has that segment as
    its pool; all others share the pool of analysts without a segment.

    Only as many requests as a pool has slots can be assigned, so ranking is
    bounded: a salted window first keeps each bucket's first ``slots``
    requests, and the exact rank runs over those survivors only.
    """
    active = analysts.filter(F.col("active"))
    segments = (active.filter(F.col("reserved_segment").isNotNull())
                .select(F.col("reserved_segment").alias("_seg")).distinct())
    slots = (active.filter(F.col("current_load") < F.lit(capacity))
             .select(F.coalesce(F.col("reserved_segment"), F.lit("")).alias("pool"), "analyst",
                     F.explode(F.sequence(F.col("current_load"), F.lit(capacity - 1))).alias("level")))
    slots = slots.withColumn(
        "rank", F.row_number().over(Window.partitionBy("pool").orderBy("level", "analyst")))
    room = slots.groupBy("pool").agg(F.count(F.lit(1)).alias("slots"))

    req = (requests.select("request_id", "date_created", "lvl2")
           .join(segments, F.col("lvl2") == F.col("_seg"), "left")
           .select("request_id", "date_created", F.coalesce(F.col("_seg"), F.lit("")).alias("pool")))
    order = ["date_created", "request_id"]
    bucket = F.pmod(F.xxhash64("request_id"), F.lit(buckets))
    survivors = (req.join(room, "pool", "inner")
                 .withColumn("_b", bucket)
                 .withColumn("_r", F.row_number().over(Window.partitionBy("pool", "_b").orderBy(*order)))
                 .filter(F.col("_r") <= F.col("slots"))
                 .withColumn("rank", F.row_number().over(Window.partitionBy("pool").orderBy(*order)))
                 .filter(F.col("rank") <= F.col("slots")))
    assigned = survivors.join(slots.select("pool", "rank", "analyst"), ["pool", "rank"], "inner") \
                        .select("request_id", "analyst")
    return (req.join(assigned, "request_id", "left")
            .select("request_id", F.coalesce(F.col("analyst"), F.lit("")).alias("assigned_da")))
