"""UTC date and time arithmetic that is independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_format, explode, expr, lit, sequence, trunc

DAY_MS = 86_400_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MILLISECOND = "INTERVAL '0.001' SECOND"


def epoch_ms(timestamp_col: str) -> Column:
    """Convert a UTC timestamp column to epoch milliseconds."""
    return expr(f"({timestamp_col} - {_EPOCH}) div {_MILLISECOND}")


def utc_time(millis_col: str) -> Column:
    """Convert an epoch-millisecond column to a UTC timestamp."""
    return expr(f"{_EPOCH} + {millis_col} * {_MILLISECOND}")


def utc_date(millis_col: str) -> Column:
    """Return the UTC date of an epoch-millisecond column."""
    return expr(f"date_from_unix_date(int(floor({millis_col} / {DAY_MS})))")


def utc_year(millis_col: str) -> Column:
    """Return the UTC year of an epoch-millisecond column as a string."""
    return F.year(utc_date(millis_col)).cast("string")


def utc_month(millis_col: str) -> Column:
    """Return the first day of the UTC month of an epoch-millisecond column."""
    return trunc(utc_date(millis_col), "month")


def month_label(day: Column | str) -> Column:
    """Format a date as 'yyyy-MM'. Formatting is slow, so it is best done after grouping."""
    return date_format(day, "yyyy-MM")


def day_number(day: str) -> Column:
    """Convert a 'yyyy-MM-dd' column to days since 1970-01-01."""
    return expr(f"unix_date(date({day}))")


def explode_date_range(start_date: date | str, end_date: date | str) -> Column:
    """Generate one row per date from `start_date` to `end_date`, inclusive."""
    return explode(sequence(lit(start_date).cast("date"), lit(end_date).cast("date")))


def midnight_ms(day: str) -> int:
    """Return 00:00 UTC on a 'yyyy-MM-dd' date in epoch milliseconds."""
    return (date.fromisoformat(day) - date(1970, 1, 1)).days * DAY_MS


def shift_days(day: str, days: int) -> str:
    """Add `days` days to a 'yyyy-MM-dd' date."""
    return (date.fromisoformat(day) + timedelta(days=days)).isoformat()


def shift_months(day: str, months: int) -> str:
    """Add `months` months to `day` and return the first day of the resulting month."""
    start_date = date.fromisoformat(day)
    year, month = divmod(start_date.year * 12 + start_date.month - 1 + months, 12)
    return date(year, month + 1, 1).isoformat()


def checked_date(day: str) -> str:
    """Validate and return a 'yyyy-MM-dd' date. The format is strict because load dates are directory names."""
    if date.fromisoformat(day).isoformat() != day:
        raise ValueError(f"not a yyyy-MM-dd date: {day!r}")
    return day
