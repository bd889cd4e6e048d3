"""Date arithmetic on columns referenced by name.

Dates are never converted to timestamps, so results do not depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(date_col: str) -> Column:
    """Convert a date to an integer key in YYYYMMDD format."""
    return F.expr(
        f"year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col})"
    )


def month_number(date_col: str) -> Column:
    """Return a sequential month index that increases by one per calendar month."""
    return F.expr(f"year({date_col}) * 12 + month({date_col}) - 1")


def shift_month_end(date_col: str, months: str | int) -> Column:
    """Add `months` to a date and return the last day of the resulting month."""
    return F.expr(f"last_day(add_months({date_col}, {months}))")
