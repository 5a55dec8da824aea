"""Parsing report dates written in the eight layouts the site uses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from platewatch.config import WS_CLASS
from platewatch.functions.text import strip_ws

# Accepted layouts, each alone (midnight) or followed by whitespace and H:M:S:
#   yyyy-mm-dd, dd.mm.yyyy, dd-mm-yyyy, dd/mm/yyyy.
# The year has exactly four digits and isn't 0000; the other fields have one or two.
# Any other text matches as a whole, with all groups empty.
_YEAR, _FIELD = "((?!0000)[0-9]{4})", "([0-9]{1,2})"
_DATE_RE = (
    f"(?s)^(?:(?:{_YEAR}-{_FIELD}-{_FIELD}|{_FIELD}([-./]){_FIELD}\\5{_YEAR})"
    f"(?:{WS_CLASS}+([0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}))?|.*)\\z"
)


def parse_report_date(c) -> Column:
    """Wall-clock timestamp (TIMESTAMP_NTZ) of a date string, NULL when no layout fits.

    Outer whitespace is ignored.  The fields must form a real date-time: no 30
    February, no hour 24, no minute or second 60, no year 0000.  The result never
    depends on the session time zone.  One regex checks the layout and puts the
    fields in the order that a cast reads; what fits no layout is left without any.
    """
    return F.regexp_replace(strip_ws(c), _DATE_RE, "$1$7-$2$6-$3$4 $8").try_cast("timestamp_ntz")


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from a string or datetime, independent of the session zone."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if not isinstance(value, str):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def ntz_sql(value) -> str:
    """SQL text of the same literal (for SQL statements used in tests)."""
    if not isinstance(value, str):
        value = value.isoformat(sep=" ")
    return f"TIMESTAMP '{value}'"


_EPOCH_NTZ = "1970-01-01 00:00:00"


def ntz_epoch_seconds(c) -> Column:
    """Seconds from 1970-01-01 00:00:00 to a TIMESTAMP_NTZ value (wall clock, no zone)."""
    col = F.col(c) if isinstance(c, str) else c
    d = col - F.lit(_EPOCH_NTZ).cast("timestamp_ntz")
    return (F.extract(F.lit("DAY"), d).cast("long") * 86400 + F.extract(F.lit("HOUR"), d).cast("long") * 3600
            + F.extract(F.lit("MINUTE"), d).cast("long") * 60 + F.extract(F.lit("SECOND"), d).cast("double"))


def ntz_as_instant(c) -> Column:
    """A TIMESTAMP whose UTC reading equals the wall-clock NTZ value.

    Streaming watermarks need TIMESTAMP columns; this mapping keeps windows on
    whole wall-clock hours and days whatever the session time zone.
    """
    return F.timestamp_seconds(ntz_epoch_seconds(c))


def instant_as_ntz(c) -> Column:
    """Inverse of :func:`ntz_as_instant`."""
    col = F.col(c) if isinstance(c, str) else c
    secs = F.unix_seconds(col)
    return F.lit(_EPOCH_NTZ).cast("timestamp_ntz") + F.make_dt_interval(
        days=F.floor(secs / 86400).cast("int"), secs=F.pmod(secs, F.lit(86400)).cast("decimal(18,6)"))
