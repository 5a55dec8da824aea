"""The skew-safe per-key join equals a plain join on both of its paths."""

from __future__ import annotations

from platewatch.plans.skew import join_per_key
from tests.conftest import canonical


def test_join_per_key_hot_and_cold_paths(spark):
    # One key holds half of all rows; the others are spread thin.
    rows = spark.createDataFrame([("hot", i) for i in range(500)] + [(f"k{i % 97}", i) for i in range(500)] +
                                 [(None, 1)], "k string, v long")
    keyed = rows.groupBy("k").count().withColumnRenamed("count", "n")
    plain = rows.join(keyed, "k").collect()
    for fraction in (0.3, 1e-5, 0.9):
        got = join_per_key(rows, keyed, ["k"], "n", fraction=fraction).collect()
        assert canonical(got) == canonical(plain)
    safe = join_per_key(rows, keyed, ["k"], "n", null_safe=True, fraction=0.3).collect()
    assert len(safe) == len(plain) + 1
