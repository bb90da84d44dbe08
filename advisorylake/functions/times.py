"""Feed time handling: RFC 3339 checks, parsing to UTC and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 3339 date-time with a zone ("Z" or +hh:mm); a space may stand for "T".
# Applied to upper-cased text, so "t" and "z" also pass.
RFC3339_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"

# Output format with every microsecond digit and an explicit UTC offset.
RFC3339_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def parse_rfc3339(text: Column) -> Column:
    """RFC 3339 text as a UTC timestamp; null when it is not RFC 3339.

    Digits below the microsecond are truncated.
    """
    up = F.upper(text)
    return F.when(up.rlike(RFC3339_PATTERN), F.try_to_timestamp(up))


def parse_utc(text: Column) -> Column:
    """Text read as a timestamp in the (UTC) session zone; zone-less text is UTC."""
    return F.try_to_timestamp(F.trim(text))


def format_rfc3339(ts: Column) -> Column:
    """A timestamp as RFC 3339 text in UTC with all microsecond digits."""
    return F.date_format(ts, RFC3339_MICROS)

def rfc3339_utc_sql(text: str) -> str:
    """DuckDB SQL equal to ``parse_rfc3339``: RFC 3339 text as a UTC timestamp, else NULL."""
    up = f"upper({text})"
    return (
        f"CASE WHEN regexp_matches({up}, '{RFC3339_PATTERN}') "
        f"THEN timezone('UTC', try_cast(regexp_replace({up}, '([.][0-9]{{6}})[0-9]+', '\\1') AS TIMESTAMPTZ)) END"
    )
