"""QA verdict expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRECT = "Correct"
INCORRECT = "Incorrect"
EMPTY_VALUE = "Empty Value"
NEGATIVE_VALUE = "Negative Value"
BIG_VALUE = "Big value"
PACKAGE_INFO = "QA Package Info"
NO_IB_DATA = "No IB data"
NO_DATA = "No Data"

# Verdicts that fail a QA row, compared ignoring case.
FAILING_VERDICTS = [INCORRECT, NEGATIVE_VALUE, EMPTY_VALUE, BIG_VALUE, PACKAGE_INFO,
                    NO_IB_DATA, "No data"]

# Width at which a value no longer fits the dashboards that show it.
WIDTH_LIMIT = 8

# Largest number of items a request list may hold before it needs a look.
LIST_LIMIT = 11


def digit_count(value: Column) -> Column:
    """Characters of the value rounded half to even to a whole number, sign included."""
    return F.length(F.bround(value, 0).cast("decimal(38,0)").cast("string")).cast("int")


def value_check(value: Column) -> Column:
    """``Incorrect`` for a negative value, else ``Correct``."""
    return F.when(value < 0, F.lit(INCORRECT)).otherwise(F.lit(CORRECT))


def percentage_check(pct: Column) -> Column:
    """``Incorrect`` for a percentage that is missing or outside 0 to 100."""
    return F.when(F.coalesce(pct.between(0, 100), F.lit(False)), F.lit(CORRECT)).otherwise(F.lit(INCORRECT))


def quarter_check(quarter: Column) -> Column:
    """``Empty Value`` for a missing quarter, else ``Correct``."""
    return F.when(quarter.isNull(), F.lit(EMPTY_VALUE)).otherwise(F.lit(CORRECT))


def nonnegative_check(value: Column) -> Column:
    """``Correct`` at or above 0, else ``Negative Value``."""
    return F.when(F.coalesce(value >= 0, F.lit(False)), F.lit(CORRECT)).otherwise(F.lit(NEGATIVE_VALUE))


def width_check(digits: Column, limit: int = WIDTH_LIMIT) -> Column:
    """``Big value`` at ``limit`` or more digits, ``No Data`` when there is no value."""
    return (F.when(digits.isNull(), F.lit(NO_DATA))
            .when(digits >= limit, F.lit(BIG_VALUE)).otherwise(F.lit(CORRECT)))


def is_failing(verdict: Column) -> Column:
    """True when a verdict is one of the failing ones, ignoring case; null passes."""
    return F.coalesce(F.lower(verdict).isin([v.lower() for v in FAILING_VERDICTS]), F.lit(False))
