"""Business date and run time expressions. Times are local, independent of the session time zone."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, lit

from tillbook.settings import Settings


def sale_date() -> Column:
    """Return the business date of a POS, ledger or quarantine line."""
    return col("sold_at").cast("date")


def run_time(settings: Settings) -> Column:
    """Return the run timestamp as a literal column."""
    return lit(settings.run_at.isoformat()).cast("timestamp_ntz")


def age_in_days(date_col: Column | str, settings: Settings) -> Column:
    """Return the number of days from `date_col` to the run date."""
    return datediff(lit(settings.run_date), date_col)


def is_business_date_in_window(settings: Settings) -> Column:
    """True if business_date is in the invoicing window, which ends the day before the run date."""
    return _in_range("business_date", "date", settings.window_start, settings.run_date)


def is_sold_in_window(settings: Settings) -> Column:
    """True if sold_at is in the invoicing window."""
    return _in_range(
        "sold_at", "timestamp_ntz", settings.window_start, settings.run_date
    )


def is_sold_on(dates: Collection[date]) -> Column:
    """True if sold_at falls on one of the given dates."""
    if not dates:
        return lit(False)
    bounds = min(dates), max(dates) + timedelta(days=1)
    return _in_range("sold_at", "timestamp_ntz", *bounds) & sale_date().isin(*dates)


def _in_range(column: str, data_type: str, start: date, end: date) -> Column:
    """True if `column` is in [start, end). Only the bounds are cast, to allow predicate pushdown."""
    lower, upper = (lit(bound.isoformat()).cast(data_type) for bound in (start, end))
    return (col(column) >= lower) & (col(column) < upper)
