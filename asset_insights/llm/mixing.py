"""Mixing sources to target weights by hierarchical budgeting.

Sources form a tree, such as domain, language, source. A node's token budget is shared among
its children by their weights. A child can't take more than its texts hold, read at most
``max_epochs`` times; what it leaves goes to its siblings by their weights, and only what
none of them can take is left to the branches above. Each leaf then reads its documents in a
seeded order, epoch by epoch, up to its budget.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from asset_insights.llm.storage import stored

#: A leaf's documents are first counted in so many ranges of their order, then in one of these.
RANGE_BITS = 12
_WORDS = "[^\\x20\\x09-\\x0D]+"


def word_count(text: str = "text") -> Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(_WORDS)), F.lit(0)).cast("long")


def _weight(name: Column, weights: Mapping[str, float]) -> Column:
    """The weight of a node by its name; 1 for names without one."""
    if not weights:
        return F.lit(1.0)
    known = F.create_map(*[F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))])
    return F.coalesce(F.try_element_at(known, F.coalesce(name.cast("string"), F.lit(""))), F.lit(1.0))


def budgets(supply: DataFrame, levels: list[str], weights: list[Mapping[str, float]], budget: float | None,
            max_epochs: int) -> DataFrame:
    """``supply`` (a row for each leaf, its ``tokens``) with the leaf's ``budget`` of tokens."""
    nodes = supply.withColumn("capacity", F.col("tokens") * float(max_epochs))
    everything = F.sum("capacity").over(Window.partitionBy(F.lit(0)))
    wanted = F.sum("tokens").over(Window.partitionBy(F.lit(0))).cast("double") if budget is None else F.lit(float(budget))
    nodes = nodes.withColumn("budget", F.least(everything, wanted))
    for depth, level in enumerate(levels):
        above, path = levels[:depth], levels[: depth + 1]
        children = nodes.groupBy(*path).agg(F.sum("capacity").alias("room"), F.first("budget").alias("given"))
        children = children.withColumn("weight", _weight(F.col(level), weights[depth])).withColumn("fill", F.try_divide("room", "weight"))
        # Children are filled up in the order in which they run short. `line` is what a weight of
        # 1 gets if all before are full; it rises until the first child that has enough.
        order = Window.partitionBy(*above, F.lit(0)).orderBy(F.col("fill").asc_nulls_last(), level)
        before = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        children = children.withColumn("line", F.try_divide(F.col("given") - before, rest))
        line = F.max("line").over(Window.partitionBy(*above, F.lit(0)))
        children = children.withColumn("share", F.greatest(F.lit(0.0), F.least(F.col("room"), F.coalesce(F.col("weight") * line, F.lit(0.0)))))
        shares = children.select(F.struct(*path).alias("path"), "share")
        nodes = nodes.join(shares, F.struct(*path).eqNullSafe(shares["path"])).withColumn("budget", F.col("share")).drop("path", "share")
    return nodes.drop("capacity")


def mixed(docs: DataFrame, levels: Mapping[str, Column], weights: list[Mapping[str, float]], id_column: str = "doc_id",
          text_column: str = "text", budget: float | None = None, max_epochs: int = 2, seed: int = 0) -> DataFrame:
    """``docs`` with a column ``copies``: how often the mix reads the document. Unread ones are left out.

    ``levels`` names the tree's levels from the top, ``weights`` has the weights of the names on
    each; a name without one has 1. ``budget`` is in words and defaults to all words there are. A leaf never gets more than
    its budget; it stops before the document that would exceed it. Documents with the same ID and text stand and
    fall together. Null names form a leaf of their own. Documents without words cost nothing.
    A column ``copies`` that is already there is replaced.
    """
    names = list(levels)
    row = F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column))
    slim = stored(docs.select(*[c.alias(n) for n, c in levels.items()], row.alias("row"), word_count(text_column).alias("tokens")), "mixing")
    supply = slim.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    # Rounding must not take the last document from a leaf that may read everything.
    whole = F.floor(F.try_divide(F.col("budget") + 1e-6 * F.col("tokens"), F.col("tokens")))
    leaves = budgets(supply, names, weights, budget, max_epochs).withColumn("epochs", F.coalesce(whole, F.lit(max_epochs)).cast("int"))
    leaves = stored(leaves.select(F.struct(*names).alias("leaf"), "epochs",
                                  (F.col("budget") - F.col("epochs") * F.col("tokens")).alias("rest")), "mixing")
    place = F.shiftrightunsigned(F.xxhash64("row", "epochs"), 1)
    slim = slim.select(F.struct(*names).alias("own"), "row", "tokens")
    placed = slim.join(leaves, slim["own"].eqNullSafe(leaves["leaf"])).select("leaf", "rest", place.alias("place"), "tokens")
    part = F.shiftright("place", 63 - RANGE_BITS)
    so_far = Window.partitionBy("leaf").orderBy("part")
    ranges = placed.groupBy("leaf", part.alias("part")).agg(F.sum("tokens").alias("tokens"), F.first("rest").alias("rest"))
    ranges = ranges.withColumn("after", F.sum("tokens").over(so_far)).withColumn("before", F.col("after") - F.col("tokens"))
    split = ranges.where("before <= rest and after > rest").select(F.col("leaf").alias("split_leaf"), F.col("part").alias("split_part"), "before")
    inside = placed.join(split, placed["leaf"].eqNullSafe(split["split_leaf"]) & (part == split["split_part"]))
    inside = inside.groupBy("leaf", "place").agg(F.sum("tokens").alias("tokens"), F.first("before").alias("before"), F.first("rest").alias("rest"))
    reached = F.col("before") + F.sum("tokens").over(Window.partitionBy("leaf").orderBy("place"))
    ends = inside.withColumn("reached", reached).groupBy("leaf").agg(F.min(F.when(F.col("reached") > F.col("rest"), F.col("place"))).alias("end"))
    ends = ends.select(F.col("leaf").alias("end_leaf"), "end")
    # Without a range to split, a leaf's remaining budget holds all its documents.
    plan = stored(leaves.join(ends, leaves["leaf"].eqNullSafe(ends["end_leaf"]), "left").select(
        "leaf", "epochs", F.coalesce("end", F.lit((1 << 63) - 1)).alias("end")), "mixing")
    rows = docs.select(F.struct("*").alias("doc"), F.struct(*[c.alias(n) for n, c in levels.items()]).alias("own"), row.alias("row"))
    copies = F.col("epochs") + ((place < F.col("end")) & (F.col("epochs") < max_epochs)).cast("int")
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c != "copies"]
    return rows.join(plan, rows["own"].eqNullSafe(plan["leaf"])).select(*kept, copies.alias("copies")).where("copies > 0")


def repeated(mix: DataFrame) -> DataFrame:
    """The mix as it is read: each document as often as its ``copies`` say, without that column."""
    columns = [c for c in mix.columns if c != "copies"]
    return mix.select(*columns, F.explode(F.sequence(F.lit(1), "copies")).alias("copies")).select(*columns)
