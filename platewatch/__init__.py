"""platewatch: Spark jobs for public reports about drivers and their vehicles.

Landed comment pages are turned into report rows (plate, time, author, comment,
registration region), validated and stored as Parquet; the report table then
feeds regional rankings, trends, plate and author breakdowns, data-quality
checks and streaming monitors. Every job is a plain function from DataFrames
to a DataFrame, so Catalyst plans the whole chain.
"""

__all__ = ["config", "session", "schemas"]
