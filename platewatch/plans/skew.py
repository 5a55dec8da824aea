"""Joins of per-row data with one-row-per-key tables that stay balanced under skew.

A single plate or group of copies may hold a large share of all rows.  A plain
shuffle join would send all of that key's rows to one task.  Here keys whose
row count reaches ``fraction`` of all rows are joined map-side against a
broadcast table; there can be at most ``1 / fraction`` such keys, so the
broadcast has a proven size bound.  The remaining rows are shuffled as usual
and no remaining key holds more than ``fraction`` of the rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from platewatch.session import materialize

# Keys holding at least this share of all rows take the broadcast path, so
# at most 10,000 keys (with their per-key columns) are ever broadcast.  Keys
# below it hold under 0.01% of the rows each; AQE's skew-join splitting
# covers what remains uneven among them.
HOT_KEY_FRACTION = 1e-4


def _key_condition(left: DataFrame, right: DataFrame, keys, null_safe: bool):
    parts = [left[k].eqNullSafe(right[k]) if null_safe else left[k] == right[k] for k in keys]
    return reduce(lambda a, b: a & b, parts)


def _join(left: DataFrame, right: DataFrame, keys, how: str, null_safe: bool) -> DataFrame:
    if not null_safe:
        return left.join(right, list(keys), how)
    r = right.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_k_{k}"]) for k in keys])
    joined = left.join(r, cond, how)
    if how in ("left_anti", "left_semi", "anti", "semi"):
        return joined
    return joined.drop(*[f"_k_{k}" for k in keys])


def split_hot_keys(keyed: DataFrame, count_col: str, fraction: float = HOT_KEY_FRACTION):
    """(hot, cold) halves of a per-key table by the keys' share of all rows."""
    total = keyed.agg(F.sum(count_col).alias("_total"))
    # ``total`` is a single row, so this is a scalar lookup, not a pair product.
    flagged = keyed.crossJoin(F.broadcast(total)).withColumn(
        "_hot", F.col(count_col) >= F.col("_total") * F.lit(fraction))
    hot = flagged.where(F.col("_hot")).drop("_total", "_hot")
    cold = flagged.where(~F.col("_hot")).drop("_total", "_hot")
    return hot, cold


def join_per_key(rows: DataFrame, keyed: DataFrame, keys, count_col: str,
                 null_safe: bool = False, fraction: float = HOT_KEY_FRACTION, how: str = "inner") -> DataFrame:
    """Join of ``rows`` with ``keyed`` (one row per key carrying its row count).

    ``how`` is ``inner``, or ``left`` to keep rows without a key in ``keyed``.

    Hot keys are joined against a broadcast of at most ``1 / fraction`` rows;
    the rest goes through an ordinary shuffle join after the hot rows are
    removed map-side.
    """
    # The per-key table feeds the total, the hot and the cold branch: write it
    # once to the checkpoint folder rather than recomputing its aggregate.
    keyed = materialize(keyed)
    hot, cold = split_hot_keys(keyed, count_col, fraction)
    hot_b = F.broadcast(hot)
    hot_part = _join(rows, hot_b, keys, "inner", null_safe)
    cold_rows = _join(rows, F.broadcast(hot.select(*keys)), keys, "left_anti", null_safe)
    cold_part = _join(cold_rows, cold, keys, how, null_safe)
    return hot_part.unionByName(cold_part)
