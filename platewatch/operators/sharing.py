"""A copy of the report table that may leave the house: pseudonyms for plates and authors.

Pseudonyms are HMAC-SHA-256 values under a secret, computed by built-in
functions, so they are stable from run to run and can't be worked out from a
plate or name without the secret.  Spark shows expressions in plans and event
logs, and there the inner keys made from the secret can be read; keep those logs
as private as the secret.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.functions.plates import normalized_plate
from platewatch.operators.extract import PLATE

# Block size of SHA-256; HMAC pads its key to this length.
BLOCK_BYTES = 64


def keyed_hash(text: Column, secret: str) -> Column:
    """HMAC-SHA-256 of a string column under ``secret``, in lower-case hex; NULL stays NULL."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > BLOCK_BYTES else key).ljust(BLOCK_BYTES, b"\0")
    inner, outer = (F.lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def share_reports(reports: DataFrame, secret: str) -> DataFrame:
    """One row per report with ``vehicle`` and ``author`` pseudonyms instead of plate and name.

    Spellings of a plate that differ in case, white space or hyphens share a
    pseudonym; author names count as stored.  The two kinds are hashed apart, so a
    plate and an equal name have nothing in common.  Plates named in the comment
    become ``[plate]``.  The secret must not be empty.
    """
    if not secret:
        raise ValueError("sharing reports needs a secret")
    return reports.select(
        "id", keyed_hash(F.concat(F.lit("vehicle:"), normalized_plate("license_plate")), secret).alias("vehicle"),
        "region_code", "report_date", F.regexp_replace("comment_text", PLATE, "[plate]").alias("comment_text"),
        keyed_hash(F.concat(F.lit("author:"), F.col("author_name")), secret).alias("author"))
