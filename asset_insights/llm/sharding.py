"""Shards under a byte limit by extendible hashing.

Documents fall into shards by the first bits of a hash. A shard over the limit is split on
one more bit, others are left as they are, so a directory of prefixes of different lengths
covers all hashes. Sizes come from a slim table of hashes and lengths; texts are read once,
to attach their shard.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from asset_insights.llm.storage import stored

#: Bits that one pass over the sizes can add to a prefix.
STEP_BITS = 12


def _prefix(bits: str) -> Column:
    """The first bits of ``key``; a column or number says how many."""
    return F.expr(f"if({bits} = 0, 0L, shiftrightunsigned(key, 64 - {bits}))")


def directory(sizes: DataFrame, limit: int) -> DataFrame:
    """(depth, prefix, bytes, rows, parts) of every shard of rows (``key``, ``bytes``).

    ``parts`` is over 1 only where rows with one and the same hash exceed the limit; more bits
    can't part them. A single row over the limit has a shard of its own.
    """
    found, open_, depth = [], sizes, 0
    while True:
        last = min(64, depth + STEP_BITS)
        cells = open_.groupBy(_prefix(str(last)).alias("cell")).agg(
            F.sum("bytes").alias("bytes"), F.count("*").alias("rows"), F.min("key").alias("low"), F.max("key").alias("high"))
        depths = F.explode(F.sequence(F.lit(depth), F.lit(last))).alias("depth")
        up = F.expr(f"if(depth = 0, 0L, shiftrightunsigned(cell, {last} - depth))")
        nodes = cells.select("*", depths).groupBy("depth", up.alias("prefix")).agg(
            F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"), F.min("low").alias("low"), F.max("high").alias("high"))
        fits = (F.col("bytes") <= limit) | (F.col("low") == F.col("high"))
        nodes = stored(nodes.withColumn("fits", fits), "sharding")
        # A shard is a node that fits below one that doesn't.
        parents = nodes.where("not fits").select((F.col("depth") + 1).alias("depth"), F.explode(F.array(
            F.col("prefix") * 2, F.col("prefix") * 2 + 1)).alias("prefix"))
        top = nodes.where(F.col("fits") & (F.col("depth") == 0))
        below = nodes.where("fits").join(parents, ["depth", "prefix"], "left_semi")
        if depth:  # nodes at the first depth are known not to fit
            top = top.where("false")
        found.append(top.unionByName(below))
        full = nodes.where(~F.col("fits") & (F.col("depth") == last)).select(F.col("prefix").alias("cell"))
        if full.isEmpty():
            break
        open_ = open_.join(full, _prefix(str(last)) == full["cell"], "left_semi")
        depth = last
    per_part = F.greatest(F.lit(1), F.floor(F.lit(limit) / F.greatest(F.lit(1), F.col("bytes") / F.col("rows"))))
    parts = F.when(F.col("bytes") > limit, F.ceil(F.col("rows") / per_part)).otherwise(1).cast("int")
    return reduce(DataFrame.unionByName, found).select("depth", "prefix", "bytes", "rows", parts.alias("parts"))


def sharded(docs: DataFrame, limit: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with ``shard`` (bits of its prefix; "all" if there is one shard) and ``shard_bytes``.

    Sizes are the UTF-8 bytes of texts; a null text has none. Rows with the same ID and text
    share a hash; where they alone exceed the limit they are dealt over numbered shards.
    Columns of the new names that are already there are replaced.
    """
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("shard", "shard_bytes")]
    key = F.xxhash64(F.col(id_column), F.col(text_column))
    size = F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long")
    shards = stored(directory(stored(docs.select(key.alias("key"), size.alias("bytes")), "sharding"), limit), "sharding")
    shortest, most = shards.agg(F.coalesce(F.min("depth"), F.lit(0)), F.coalesce(F.max("parts"), F.lit(1))).first()
    name = F.when(F.col("depth") == 0, "all").otherwise(F.lpad(F.conv(F.col("prefix").cast("string"), 10, 2), F.col("depth"), F.lit("0")))
    above = F.expr(f"if(depth = 0, 0L, shiftrightunsigned(prefix, depth - {shortest}))")
    entries = shards.select("depth", "prefix", "parts", name.alias("name"), F.col("bytes").alias("all_bytes"), above.alias("above"))
    rows = docs.select(F.struct("*").alias("doc"), key.alias("key"), size.alias("size"))
    placed = rows.join(entries, (_prefix(str(shortest)) == entries["above"]) & (_prefix("depth") == entries["prefix"]))
    single = placed.where("parts = 1").select(*kept, F.col("name").alias("shard"), F.col("all_bytes").alias("shard_bytes"))
    if most == 1:
        return single
    per_part = F.greatest(F.lit(1), F.floor(F.lit(limit) / F.greatest(F.lit(1), F.col("size")))).cast("long")
    number = F.row_number().over(Window.partitionBy("key").orderBy("key")) - 1
    dealt = placed.where("parts > 1").withColumn("part", F.floor(number / per_part).cast("long"))
    rows_in_part = F.count("*").over(Window.partitionBy("key", "part"))
    return single.unionByName(dealt.select(*kept, F.concat_ws("-", "name", "part").alias("shard"), (F.col("size") * rows_in_part).alias("shard_bytes")))
