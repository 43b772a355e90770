"""Text and identifier expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_id(c: Column) -> Column:
    """Remove every space and drop the text from the first '.' (``' 12.0'`` -> ``'12'``)."""
    return F.substring_index(F.replace(c, F.lit(" "), F.lit("")), ".", 1)


def whole_number(c: Column) -> Column:
    """A normalized ID read as a long; null when blank or not a whole number."""
    return F.when(F.regexp_like(c, F.lit(r"^[0-9]+$")), c.try_cast("bigint"))


def split_ids(c: Column) -> Column:
    """Split a comma list into its items, exactly as typed; ``''`` gives ``['']``."""
    return F.split(c, ",", -1)


def clean_region(c: Column) -> Column:
    """Drop underscores and keep the text before the first '-' (``NORTH_EAST-2`` -> ``NORTHEAST``)."""
    return F.substring_index(F.replace(c, F.lit("_"), F.lit("")), "-", 1)


def truncate_text(c: Column, length: int = 499) -> Column:
    """The first ``length`` characters (code points, not bytes); null stays null."""
    return F.substring(c, 1, length)


def report_key(request_id: Column) -> Column:
    """The report key of a request: four times its ID."""
    return (request_id * F.lit(4)).cast("bigint")


def report_url(template: str, key: Column) -> Column:
    """``template`` with every ``{key}`` replaced by the report key in decimal digits."""
    return F.replace(F.lit(template), F.lit("{key}"), key.cast("string"))


def coverage_state(c: Column) -> Column:
    """Coverage label compared after trimming spaces and ignoring case."""
    return F.upper(F.trim(c))


def is_covered(c: Column) -> Column:
    """True for ``COVERED`` in any case with surrounding spaces; null stays null."""
    return coverage_state(c) == F.lit("COVERED")


def is_not_covered(c: Column) -> Column:
    """True for ``NOT COVERED`` in any case with surrounding spaces; null stays null."""
    return coverage_state(c) == F.lit("NOT COVERED")


def not_in(c: Column, values: list[str]) -> Column:
    """True when ``c`` is null or not among ``values`` (a null passes)."""
    return ~F.coalesce(c.isin(values), F.lit(False))
