"""Date expressions."""

from pyspark.sql import Column, functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def iso_date(c) -> Column:
    """Parse text as a ``yyyy-MM-dd`` date after trimming; anything else becomes null.

    Date values pass through unchanged. One search finds the date between its white space and a plain
    cast reads it: short enough for Java to compile the code that Spark generates for several dates of a row.
    """
    found = F.regexp_extract(_col(c).cast("string"), r"(?U)\A\s*+([0-9]{4}-[0-9]{2}-[0-9]{2})\s*+\z", 1)
    return found.try_cast("date")


def weekday_name(c) -> Column:
    """Full English day name with a capital first letter, e.g. ``Monday``."""
    return F.date_format(_col(c), "EEEE")


def age_in_365_day_years(dob, as_of) -> Column:
    """Whole 365-day periods from ``dob`` to ``as_of``; leap days are ignored on purpose.

    A future birth date gives a negative age; a null one gives null.
    """
    return F.floor(F.datediff(_col(as_of), _col(dob)) / F.lit(365)).cast("int")


def month_start(c) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(c), "month")
