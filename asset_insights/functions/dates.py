"""Date expressions: support-end parsing, flags, sentinels and look-back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of a missing support end, as exported by the source systems.
MISSING_SPELLINGS = ["", "nan", "NaT", "None"]

# The date a missing support end stands for.
MISSING_SUPPORT_END = dt.datetime(2100, 1, 1)

# The date published in place of a missing date.
SENTINEL_DATE = "3500-01-01"

DEFAULT_AS_OF = dt.datetime(2025, 7, 1)

_US_STAMP = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$"
_ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"


def _group(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx).try_cast("int")


def parse_support_end(c: Column) -> Column:
    """Parse last-date-of-support text into a timestamp without zone.

    Accepts ``M/d/yyyy H:mm`` (one- or two-digit month, day and hour) and ISO
    ``yyyy-MM-dd`` at midnight. The missing spellings give 2100-01-01; anything
    else, impossible dates included, gives null. Parsing builds the value from
    its parts, so it does not depend on the session time zone.
    """
    text = F.trim(c)
    us = F.try_make_timestamp_ntz(
        _group(text, _US_STAMP, 3), _group(text, _US_STAMP, 1), _group(text, _US_STAMP, 2),
        _group(text, _US_STAMP, 4), _group(text, _US_STAMP, 5), F.lit(0))
    iso = F.try_make_timestamp_ntz(
        _group(text, _ISO_DATE, 1), _group(text, _ISO_DATE, 2), _group(text, _ISO_DATE, 3),
        F.lit(0), F.lit(0), F.lit(0))
    return (F.when(c.isNull() | text.isin(MISSING_SPELLINGS),
                   F.lit(MISSING_SUPPORT_END).cast("timestamp_ntz"))
            .when(F.regexp_like(text, F.lit(_US_STAMP)), us)
            .when(F.regexp_like(text, F.lit(_ISO_DATE)), iso))


def as_of_literal(as_of: dt.datetime | str) -> Column:
    """A reference time as a timestamp-without-zone literal."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    return F.lit(as_of).cast("timestamp_ntz")


def past_support_flag(support_end: Column, as_of: dt.datetime | str = DEFAULT_AS_OF) -> Column:
    """``'N'`` when support ends at or after ``as_of``, ``'Y'`` before, null when unknown."""
    ref = as_of_literal(as_of)
    return F.when(support_end >= ref, F.lit("N")).when(support_end < ref, F.lit("Y"))


def support_ended(support_end: Column, as_of: dt.datetime | str = DEFAULT_AS_OF) -> Column:
    """True when support ended before ``as_of``; an unknown end is not past."""
    return F.coalesce(support_end < as_of_literal(as_of), F.lit(False))


def sentinel_date(c: Column) -> Column:
    """A date as ``yyyy-MM-dd`` text, the far-future sentinel when missing."""
    return F.coalesce(F.date_format(c, "yyyy-MM-dd"), F.lit(SENTINEL_DATE))


def lookback_cutoff(day: Column) -> Column:
    """Intake look-back: four days back on Monday and Tuesday, otherwise one."""
    # dayofweek: 1 = Sunday, 2 = Monday, 3 = Tuesday.
    return F.date_sub(day, F.when(F.dayofweek(day).isin(2, 3), F.lit(4)).otherwise(F.lit(1)))
