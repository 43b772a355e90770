"""Tracker requests: current versions, the pending queue and the account bridge."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from asset_insights import schemas
from asset_insights.functions.text import normalize_id, report_key, truncate_text

# Statuses of requests that still await a report.
PENDING_STATUSES = ["Validated", "QA Approved", "Review required"]

# Requests created on or before this time predate the current process.
PENDING_SINCE = "2021-08-01 00:00:00"

# Campaign whose requests are served elsewhere.
EXCLUDED_CAMPAIGN = "SAVM"

# Request label of an ID type -> (type, column holding the ID list).
ID_TYPE_LABELS = {
    "SAV ID": ("SAV", "sav_id"),
    "GU ID": ("GU", "gu_id"),
    "CAV ID": ("CAV", "cav_id"),
    "CR Party ID": ("CR", "cr_party_id"),
}

REQUEST_COLUMNS = schemas.columns("requests")


def current_requests(requests: DataFrame) -> DataFrame:
    """The latest version (greatest ``modified``) of every request.

    A grouped max over a struct that leads with ``modified`` picks the whole
    latest row; exact repeats collapse, and the aggregate combines map-side
    before the shuffle, so a request with many versions costs one row per
    partition. Ties on ``modified`` resolve deterministically by the other
    columns.
    """
    others = [c for c in REQUEST_COLUMNS if c not in ("request_id", "modified")]
    latest = (requests.groupBy("request_id")
              .agg(F.max(F.struct("modified", *others)).alias("r")))
    return latest.select("request_id", *[F.col(f"r.{c}").alias(c) for c in ["modified", *others]]) \
                 .select(*REQUEST_COLUMNS)


def pending_requests(current: DataFrame) -> DataFrame:
    """Current requests that still await a report."""
    return current.filter(
        (F.col("date_created") > F.lit(PENDING_SINCE).cast("timestamp_ntz"))
        & F.col("oa_url").isNull()
        & F.col("status").isin(PENDING_STATUSES)
        & (F.col("campaign_name").isNull() | (F.col("campaign_name") != F.lit(EXCLUDED_CAMPAIGN))))


def normalize_requests(pending: DataFrame, max_chars: int = 499) -> DataFrame:
    """Pending requests with report key, creation date and bounded text fields."""
    bounded = ["inventory_name", "contract_id", "appliance_id", "cr_party_name", "cr_party_id"]
    out = pending.withColumns({
        "report_key": report_key(F.col("request_id")),
        "date_created": F.to_date("date_created"),
        "sav_id": F.coalesce(F.col("sav_id"), F.lit("0")),
        **{c: truncate_text(F.col(c), max_chars) for c in bounded},
    })
    return out.select("report_key", *REQUEST_COLUMNS)


def _labelled(col_for: int) -> F.Column:
    expr = None
    for label, pair in ID_TYPE_LABELS.items():
        value = F.lit(pair[0]) if col_for == 0 else F.col(pair[1])
        cond = F.col("id_type") == F.lit(label)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def request_accounts(current: DataFrame) -> DataFrame:
    """Bridge from each request to the accounts it names.

    The ID-type label picks the type and the list column; items are split on
    commas, stripped of spaces and of any decimal part, and blanks are
    dropped. One row per distinct (request_id, id_type, account_id).
    """
    items = (current
             .select("request_id", _labelled(0).alias("id_type"), _labelled(1).alias("ids"))
             .filter(F.col("id_type").isNotNull() & F.col("ids").isNotNull())
             .select("request_id", "id_type",
                     F.explode(F.split(F.col("ids"), ",", -1)).alias("item"))
             .select("request_id", "id_type", normalize_id(F.col("item")).alias("account_id"))
             .filter(F.col("account_id") != F.lit("")))
    return (items.distinct()
            .select("request_id", report_key(F.col("request_id")).alias("report_key"),
                    "id_type", "account_id"))


def request_account_positions(current: DataFrame) -> DataFrame:
    """As :func:`request_accounts`, keeping each item's position in its list."""
    return (current
            .select("request_id", _labelled(0).alias("id_type"), _labelled(1).alias("ids"))
            .filter(F.col("id_type").isNotNull() & F.col("ids").isNotNull())
            .select("request_id", "id_type",
                    F.posexplode(F.split(F.col("ids"), ",", -1)).alias("pos", "item"))
            .select("request_id", "id_type", "pos", normalize_id(F.col("item")).alias("account_id"))
            .filter(F.col("account_id") != F.lit("")))


def requested_accounts(bridge: DataFrame) -> DataFrame:
    """Distinct (id_type, account_id) pairs named by any request of ``bridge``."""
    return bridge.select("id_type", "account_id").distinct()


def lookup_request(current: DataFrame, request_ids: DataFrame | Iterable[int]) -> DataFrame:
    """Current rows of the listed requests; unknown IDs give no row.

    ``request_ids`` is a DataFrame with a ``request_id`` column (joined as a
    semi join, so repeats count once) or a short literal list.
    """
    if isinstance(request_ids, DataFrame):
        return current.join(request_ids.select("request_id"), "request_id", "left_semi")
    ids = sorted({int(i) for i in request_ids})
    return current.filter(F.col("request_id").isin(ids))


def latest_requests(current: DataFrame, statuses: Iterable[str] = PENDING_STATUSES,
                    k: int | None = 1000) -> DataFrame:
    """The newest ``k`` current requests with a status in ``statuses``; all of them for ``None``.

    Ordered by creation time (newest first, nulls last) then request ID; the
    sort and limit run as one bounded top-k per partition.
    """
    newest = (current.filter(F.col("status").isin(list(statuses)))
              .orderBy(F.col("date_created").desc_nulls_last(), F.col("request_id").asc()))
    return newest if k is None else newest.limit(k)


def id_lists(pending: DataFrame, separator: str = ",", chunk_ids: int | None = None) -> DataFrame:
    """One delimited list of distinct requested account IDs per ID type.

    IDs are ordered by first appearance: request ID, then position in the request's list. With
    ``chunk_ids`` a type has a row for every so many IDs, numbered from 0 in ``chunk``; joined in
    order they are the whole list. So no string outgrows what a lookup can take.
    """
    items = request_account_positions(pending)
    first = (items.groupBy("id_type", "account_id")
             .agg(F.min(F.struct("request_id", "pos")).alias("first")))
    keys = ["id_type"]
    if chunk_ids is not None:
        first, keys = _in_chunks(first, chunk_ids), ["id_type", "chunk"]
    sep = separator.replace("\\", "\\\\").replace("'", "\\'")
    ordered = F.expr(f"listagg(account_id, '{sep}') WITHIN GROUP (ORDER BY first)")
    return first.groupBy(*keys).agg(ordered.alias("ids"), F.count(F.lit(1)).alias("n"))


def _in_chunks(first: DataFrame, chunk_ids: int) -> DataFrame:
    """``first`` (id_type, account_id, first) with the number of the chunk that each ID falls into.

    IDs are counted per type and request; only these counts are added up in order.
    """
    # A request names an ID of its type once here, so its IDs are numbered within the request.
    inside = F.row_number().over(Window.partitionBy("id_type", "first.request_id").orderBy("first.pos"))
    counts = first.groupBy("id_type", F.col("first.request_id").alias("request_id")).agg(F.count(F.lit(1)).alias("n"))
    so_far = Window.partitionBy("id_type").orderBy("request_id").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("id_type", "request_id", F.coalesce(F.sum("n").over(so_far), F.lit(0)).alias("before"))
    numbered = first.withColumn("inside", inside).withColumn("request_id", F.col("first.request_id"))
    return numbered.join(before, ["id_type", "request_id"]).withColumn(
        "chunk", F.floor((F.col("before") + F.col("inside") - 1) / chunk_ids))
