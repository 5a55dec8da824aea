"""Reading corpus tables and small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.sources.tables import table_path

# Rows handled at once inside a task, so that working memory follows a few
# hundred texts and not a whole Arrow batch.
SLICE_ROWS = 256


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``pages``, ``benchmark``, ``labels`` or ``embeddings``."""
    return spark.read.parquet(table_path(tables_dir, name))


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices of at most ``SLICE_ROWS`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a string column as UTF-8 bytes; NULL becomes the empty text."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def sha256_hex(column) -> F.Column:
    """Lowercase hex SHA-256 of a string or binary column."""
    return F.sha2(column.cast("binary"), 256)
