"""Conversions between ``YYYY-MM`` strings, first-of-month dates and consecutive month indices."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattmart.functions.columns import ColumnOrName, as_column
from wattmart.functions.numbers import integer_divide
from wattmart.functions.text import matches_fully

PERIOD_FORMAT_PATTERN = "[0-9]{4}-[0-9]{2}"
VALID_PERIOD_PATTERN = "(?!0000)[0-9]{4}-(?:0[1-9]|1[0-2])"


def period_start(period: ColumnOrName) -> Column:
    """Return the first day of a ``YYYY-MM`` period, or null if the period is invalid."""
    return F.when(
        matches_fully(period, VALID_PERIOD_PATTERN), as_column(period).try_cast("date")
    )


def format_period(date: ColumnOrName) -> Column:
    """Format a date as ``YYYY-MM``, independent of the session time zone."""
    return F.substring(as_column(date).cast("string"), 1, 7)


def month_index(date: ColumnOrName) -> Column:
    """Convert a date to an integer month index, where consecutive months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1


def month_start(index: ColumnOrName) -> Column:
    """Convert a ``month_index`` value to the first day of that month."""
    year = integer_divide(index, 12)
    month = as_column(index) % 12 + 1
    return F.make_date(year.cast("int"), month.cast("int"), F.lit(1))


def calendar_fields(date: ColumnOrName) -> dict[str, Column]:
    """Derive the ``year``, ``month`` and ``ym`` columns from a date."""
    return {"year": F.year(date), "month": F.month(date), "ym": format_period(date)}
