"""Date and timestamp expressions that are independent of the session time zone."""

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
    year,
)

DateLike = datetime.date | str

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def date_literal(value: DateLike) -> Column:
    """Create a date literal from a ``date`` or a ``yyyy-MM-dd`` string."""
    return lit(datetime.date.fromisoformat(str(value)).isoformat()).cast("date")


def trade_year(date: Column) -> Column:
    """Return the calendar year of a quote date."""
    return year(date)


def trade_month(date: Column) -> Column:
    """Truncate a quote date to the first day of its calendar month."""
    return trunc(date, "month")


def utc_hour(instant: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    micros = unix_micros(instant)
    return timestamp_micros(micros - pmod(micros, lit(MICROS_PER_HOUR)))


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    micros = unix_micros(instant)
    midnight_micros = micros - pmod(micros, lit(MICROS_PER_DAY))
    return date_from_unix_date(
        call_function("div", midnight_micros, lit(MICROS_PER_DAY)).cast("int")
    )
