"""UTC date and time helpers that use epoch arithmetic to be independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_format, expr, trunc

HOUR = 3_600
DAY = 24 * HOUR
MICROS = 1_000_000
HOUR_MICROS = HOUR * MICROS
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def _period_index_sql(timestamp: str, seconds: int) -> str:
    return f"floor(unix_seconds({timestamp}) / {seconds})"


def period_index(timestamp: str, seconds: int) -> Column:
    """Return the number of whole periods of the given length since the epoch."""
    return expr(_period_index_sql(timestamp, seconds))


def period_start(timestamp: str, seconds: int) -> Column:
    """Truncate a timestamp to the start of its period of the given length."""
    return expr(
        f"timestamp_seconds({_period_index_sql(timestamp, seconds)} * {seconds})"
    )


def utc_date(timestamp: str = "timestamp") -> Column:
    """Return the UTC date of a timestamp."""
    return expr(f"date_from_unix_date(int({_period_index_sql(timestamp, DAY)}))")


def day_start(date: str) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return expr(f"timestamp_seconds(unix_date({date}) * {DAY}L)")


def utc_hour(timestamp: str = "timestamp") -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return expr(f"int(pmod({_period_index_sql(timestamp, HOUR)}, 24))")


def utc_month(timestamp: str = "timestamp") -> Column:
    """Return the first day of the UTC month, which is a cheaper grouping key than its label."""
    return trunc(utc_date(timestamp), "month")


def month_label(date: str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(date, "yyyy-MM")


def format_utc_timestamp(
    timestamp: str, suffix: str = "+00:00", fraction: bool = True
) -> Column:
    """Format a timestamp as ``2024-01-31 05:00:00+00:00``, omitting fractional seconds if zero."""
    unit, epoch_fn = (
        ("MICROSECOND", "unix_micros") if fraction else ("SECOND", "unix_seconds")
    )
    timestamp_ntz = f"timestampadd({unit}, {epoch_fn}({timestamp}), TIMESTAMP_NTZ'1970-01-01 00:00:00')"
    # Fast path: nearly all timestamps are whole hours, and a date is much cheaper to format.
    date = f"string(date_from_unix_date(int({_period_index_sql(timestamp, DAY)})))"
    hour_labels = ", ".join(f"' {hour:02d}:00:00{suffix}'" for hour in range(24))
    return expr(f"""
        CASE WHEN unix_micros({timestamp}) % {HOUR_MICROS} = 0
             THEN concat({date}, get(array({hour_labels}), int(pmod({_period_index_sql(timestamp, HOUR)}, 24))))
             ELSE concat(string({timestamp_ntz}), '{suffix}')
        END""")


def from_micros(micros: int) -> datetime:
    """Convert ``unix_micros`` to an aware datetime. Collected timestamps would be in local time."""
    return EPOCH + timedelta(microseconds=micros)


def to_micros(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds. A naive datetime is treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return (aware_dt - EPOCH) // timedelta(microseconds=1)
