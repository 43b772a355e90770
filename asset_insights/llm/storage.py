"""Intermediate tables in the cluster's shared folder.

A table that several jobs read is written once, so a lost executor costs a read and no
second computation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyarrow import fs
from pyspark.sql import DataFrame

from asset_insights.session import run_folder

#: Folders that ``stored`` and ``stored_in_turn`` have made since the innermost ``intermediate_tables`` began.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` as Parquet to a fresh shared folder and read them back."""
    folder = run_folder(rows.sparkSession, name)
    rows.write.parquet(folder, compression="zstd")
    if (made := _made.get()) is not None:
        made.append(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def stored_in_turn(tables: Iterable[DataFrame], name: str) -> DataFrame | None:
    """Write tables with the same columns one after the other to a fresh shared folder; read them back as one.

    Each is written before the next is asked for. Without any the result is None.
    """
    folder, rows = None, None
    for rows in tables:
        if folder is None:
            folder = run_folder(rows.sparkSession, name)
            if (made := _made.get()) is not None:
                made.append(folder)
        rows.write.mode("append").parquet(folder, compression="zstd")
    return None if rows is None else rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def intermediate_tables() -> Iterator[list[str]]:
    """Lists the folders made here inside the block, for ``remove`` once their results are written."""
    token = _made.set([])
    try:
        yield _made.get()
    finally:
        _made.reset(token)


def remove(folders: list[str]) -> None:
    """Delete tables that this module has made in this run and nothing reads any more."""
    for folder in folders:
        system, path = fs.FileSystem.from_uri(folder)
        system.delete_dir(path)
