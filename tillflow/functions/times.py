"""UTC date and time expressions that do not depend on the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS

_MAX_EPOCH_MS = int(datetime(9999, 1, 1, tzinfo=UTC).timestamp()) * 1000


def timestamp_literal(iso_string: str) -> Column:
    """A timestamp literal from ISO text such as ``2025-03-08 12:00``, read as UTC."""
    return F.lit(datetime.fromisoformat(iso_string).replace(tzinfo=UTC))


def event_millis(column: str = "CreatedTime") -> Column:
    """Return the event time in epoch milliseconds, or null if outside the years 1970 to 9998."""
    return F.expr(f"IF({column} >= 0 AND {column} < {_MAX_EPOCH_MS}, {column}, NULL)")


def event_timestamp(column: str = "CreatedTime") -> Column:
    """Return the event time as a timestamp, or null if outside the years 1970 to 9998."""
    return F.timestamp_millis(event_millis(column))


def capped_event_millis() -> Column:
    """Return the event time in epoch milliseconds, capped at the message timestamp."""
    return F.when(
        event_millis().isNotNull(), F.least(event_millis(), F.unix_millis("timestamp"))
    )


def slot(value: Column, width: int) -> Column:
    """Floor-divide ``value`` by ``width``, using integer arithmetic to keep large values exact."""
    return F.call_function("div", value - F.pmod(value, F.lit(width)), F.lit(width))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(slot(F.unix_micros(timestamp), DAY_MICROS).cast("int"))


def sale_date(column: str = "CreatedTime") -> Column:
    """Return the UTC date of the event time."""
    return utc_date(event_timestamp(column))


def date_to_micros_sql(date: str) -> str:
    """Return SQL for the start of a UTC date in epoch microseconds."""
    return f"unix_date({date}) * {DAY_MICROS}"


def week_start(date: Column) -> Column:
    """Return the Monday of the week containing ``date``."""
    return F.date_sub(date, F.weekday(date))
