"""Registration plates: the region prefix and a normalised spelling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from platewatch.functions.text import WS_CLASS, strip_ws


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def region_code(plate) -> Column:
    """Registration prefix of a plate: its first one to three letters A-Z.

    The plate is stripped and upper-cased first, so case and outer whitespace do
    not matter.  A plate that does not start with A-Z gets ``UNK``; NULL stays
    NULL.  The prefix is not checked against real districts.
    """
    cleaned = F.upper(strip_ws(plate))
    prefix = F.regexp_extract(cleaned, "^[A-Z]{1,3}", 0)
    return F.when(_col(plate).isNull(), F.lit(None).cast("string")) \
        .when(prefix == "", F.lit("UNK")).otherwise(prefix)


def normalized_plate(plate) -> Column:
    """Upper-cased plate with all whitespace and hyphens removed."""
    return F.regexp_replace(F.upper(_col(plate)), f"(?:{WS_CLASS}|-)+", "")


REGION_CODE_SQL = (
    "CASE WHEN {p} IS NULL THEN NULL "
    "WHEN regexp_extract(upper(regexp_replace({p}, '^\\s+|\\s+$', '', 'g')), '^[A-Z]{{1,3}}') = '' THEN 'UNK' "
    "ELSE regexp_extract(upper(regexp_replace({p}, '^\\s+|\\s+$', '', 'g')), '^[A-Z]{{1,3}}') END"
)


def region_code_sql(plate_sql: str) -> str:
    """SQL text (DuckDB) of :func:`region_code`, for SQL statements used in tests."""
    return REGION_CODE_SQL.format(p=plate_sql)
