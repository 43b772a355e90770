"""Recovery drills: what a backup holds is restored apart from its source and compared with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asset_insights import sinks

DRILL = "table_name string, source_rows bigint, backup_rows bigint, missing_rows bigint, extra_rows bigint"


def row_differences(source: DataFrame, other: DataFrame) -> tuple[int, int]:
    """Rows of ``source`` that ``other`` lacks, and rows it has beyond them, repeats counted.

    Both are counted in one aggregate over all columns, so equal rows meet before the shuffle.
    Null equals null and NaN equals NaN.
    """
    columns = source.columns
    both = source.withColumn("_n", F.lit(1)).unionByName(other.select(columns).withColumn("_n", F.lit(-1)))
    balance = both.groupBy(columns).agg(F.sum("_n").alias("_n"))
    missing, extra = balance.agg(F.sum(F.greatest("_n", F.lit(0))), F.sum(F.greatest(-F.col("_n"), F.lit(0)))).first()
    return missing or 0, extra or 0


def restore_drill(spark: SparkSession, sources: dict[str, DataFrame], root: str, run_id: str) -> DataFrame:
    """Back up ``sources`` as one run, repeat it as after a failure, restore every table and compare.

    Restored tables are written under ``root/restored``. Raises if one differs from its source. Backups
    of other runs under ``root`` stay as they are.
    """
    counts = dict(sinks.backup_tables(sources, root, run_id))
    sinks.backup_tables(sources, root, run_id)
    rows = []
    for name, source in sources.items():
        backup = sinks.read_backup(spark, root, name, run_id, source.schema)
        restored = sinks.write_snapshot(backup, f"{root.rstrip('/')}/restored/{name}", run_id)
        missing, extra = row_differences(source, restored)
        if missing or extra:
            raise RuntimeError(f"the restored {name} lacks {missing} rows of its source and has {extra} others")
        rows.append((name, counts[name], backup.count(), missing, extra))
    return spark.createDataFrame(rows, DRILL)
