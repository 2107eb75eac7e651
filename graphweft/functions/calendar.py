"""Helpers for dates and Sunday-to-Saturday weeks. Arguments are column names or SQL expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_sort,
    coalesce,
    date_add,
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    sequence,
    timestamp_seconds,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400
# 9999-12-31 23:59:59 UTC.
MAX_EPOCH_SECONDS = 253_402_300_799


def epoch_to_date(epoch_seconds: str, time_zone: str = "UTC") -> Column:
    """Convert epoch seconds to a date in `time_zone`."""
    if time_zone == "UTC":
        return expr(
            f"date_from_unix_date(try_cast(floor({epoch_seconds} / {SECONDS_PER_DAY}) AS INT))"
        )
    local_seconds = unix_seconds(
        from_utc_timestamp(timestamp_seconds(expr(epoch_seconds)), time_zone)
    )
    return date_from_unix_date(floor(local_seconds / SECONDS_PER_DAY).cast("int"))


def timestamp_to_date(timestamp: str, time_zone: str = "UTC") -> Column:
    """Convert a timestamp to a date in `time_zone`."""
    return epoch_to_date(f"unix_seconds({timestamp})", time_zone)


def week_start(date: str) -> Column:
    """Return the Sunday on or before `date`."""
    return expr(f"date_sub({date}, dayofweek({date}) - 1)")


def week_dates(date: str) -> Column:
    """Return the seven dates of the week containing `date`, starting on Sunday."""
    return sequence(week_start(date), date_add(week_start(date), 6))


def parse_dates(date_strings: str) -> Column:
    """Parse an array of `yyyy-MM-dd` strings into dates, replacing invalid elements with null."""
    parse_expr = r"if(text RLIKE r'^\d{4}-\d{2}-\d{2}\z', try_cast(text AS DATE), NULL)"
    return expr(f"transform({date_strings}, text -> {parse_expr})")


def parse_distinct_dates(date_strings: str) -> Column:
    """Return the sorted, distinct, valid dates in an array of strings, or an empty array for null input."""
    dates = array_sort(array_distinct(array_compact(parse_dates(date_strings))))
    return coalesce(dates, expr("CAST(array() AS ARRAY<DATE>)"))
