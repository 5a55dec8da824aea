"""Structured Streaming jobs over landed pages and the report table.

Every job reads a folder of Parquet files as a file stream, keeps its state in
a checkpoint (Spark's state store or batch-keyed tables it writes itself) and
can run with ``trigger(availableNow=True)``: it processes everything that has
arrived and stops, so a stop and restart neither loses nor repeats rows.
Writes made from ``foreachBatch`` go to a folder per batch id and overwrite
it, so a replayed batch replaces its own earlier output.
"""
