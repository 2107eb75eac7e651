"""Helpers for parsing server log lines. Arguments are column names or SQL expressions.

A header line has the format `date | time | level | thread | label | (unused) | message`. Any other
line is a continuation of the preceding record.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, rlike, split

from graphweft.functions.sql_text import ascii_lower, quoted

# A header starts with a date, or with a space and a time. Fields are delimited by whitespace-padded pipes.
HEADER_PATTERN = r"^(\d{1,2} [A-Za-z]{3} \d{4} | \d{2}:\d{2}:\d{2},\d{3})"
SEPARATOR_PATTERN = r"\s*\|\s+"
HEADER_FIELDS = ("date", "time", "level", "thread", "label")
NUM_HEADER_PARTS = 7
MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

_DATE_PATTERN = r"^\d{1,2} [A-Za-z]{3} (?!0000)\d{4}\z"
_TIME_PATTERN = r"^([01]\d|2[0-3]):[0-5]\d:[0-5]\d,\d{3}\z"


def is_header(line: str = "line", pattern: str = HEADER_PATTERN) -> Column:
    """Return whether a line starts a new record."""
    return rlike(expr(line), lit(pattern))


def split_header(line: str = "line", keep_pipes: bool = True) -> Column:
    """Split a header into fields; the seventh (message) ends at the next separator unless `keep_pipes` is set."""
    return split(
        expr(line),
        SEPARATOR_PATTERN,
        NUM_HEADER_PARTS if keep_pipes else NUM_HEADER_PARTS + 1,
    )


def parse_log_timestamp(date: str, time: str) -> Column:
    """Read `7 Mar 2024` and `09:15:00,120` as a UTC instant; null if there is no such instant."""
    month_name = ascii_lower(f"substr({date}, -8, 3)")
    month = f"array_position(array({quoted(*MONTHS)}), {month_name})"
    date_expr = (
        f"concat_ws('-', right({date}, 4), {month}, substring_index({date}, ' ', 1))"
    )
    timestamp = f"try_cast(concat({date_expr}, ' ', replace({time}, ',', '.'), 'Z') AS TIMESTAMP_LTZ)"
    return expr(
        f"if({date} RLIKE r'{_DATE_PATTERN}' AND {time} RLIKE r'{_TIME_PATTERN}', {timestamp}, NULL)"
    )


def extract_server_name(file_name: str = "file_name") -> Column:
    """Extract the server name, which is the part of the file name before the first slash."""
    return expr(f"substring_index({file_name}, '/', 1)")
