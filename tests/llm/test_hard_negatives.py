"""Hard negatives against comparing every anchor with every row."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from platewatch.llm import hard_negatives
from platewatch.llm.hard_negatives import hilbert_index, mine_hard_negatives, score_bounds

SCHEMA = "vec_id long, embedding array<float>, label int, place string, block string"


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_the_curve_visits_every_cell_and_steps_to_a_neighbour(axes, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_zone_bounds_hold_for_every_row():
    rng = np.random.default_rng(5)
    anchors, rows = rng.integers(-90, 90, (20, 7)).astype(float), rng.integers(-90, 90, (50, 7)).astype(float)
    least, greatest = score_bounds(anchors, rows.min(axis=0)[None], rows.max(axis=0)[None])
    assert ((least <= anchors @ rows.T) & (anchors @ rows.T <= greatest)).all()


def plain_negatives(rows) -> set[tuple]:
    usable = sorted({(i, label, tuple(math.floor(256 * float(np.float32(x))) for x in v)) for i, v, label, *_ in rows
                     if v and label is not None and all(x is not None and math.isfinite(x) for x in v)})
    found = set()
    for i, label, v in usable:
        if i % 5:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), j, m) for j, m, w in usable if j != i and len(w) == len(v))
        for positive, j, _ in [s for s in scored if s[2] == label][:5]:
            window = [s for s in scored if s[2] != label and 50 * -positive <= 100 * -s[0] <= 95 * -positive]
            found |= {(i, j, rank, k, -positive, -score) for rank, (score, k, _) in enumerate(window[:3], 1)}
    return found


def made_up_rows() -> list[tuple]:
    rng = random.Random(11)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = [(i, [x + rng.gauss(0, 0.5) for x in rng.choice(centres)], rng.randrange(3), "x", None) for i in range(300)]
    rows += [(i, rows[7][1], rng.randrange(3), None, None) for i in range(300, 400)]
    rows += [(i, [1.0, float(i)], i % 2, None, None) for i in range(400, 430)]
    rows += [(500, None, 1, None, None), (505, [1.0, None], 1, None, None), (510, [float("nan")] * 6, 1, None, None),
             (515, [1.0] * 6, None, None, None), (520, [], 1, None, None), (525, [60_000.0] * 6, 1, None, None),
             (526, [50_000.0] * 6, 1, None, None), (527, [45_000.0] * 6, 2, None, None), (530, [0.0] * 6, 0, None, None)]
    return rows + rows[:20]


def test_negatives_equal_brute_force(spark):
    rows = made_up_rows()
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 5 == 0).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == plain_negatives(rows)


def test_small_blocks_give_the_same(spark, monkeypatch):
    for name in ("BLOCK_ROWS", "PACK_ROWS", "ZONES"):
        monkeypatch.setattr(hard_negatives, name, 8)
    rows = made_up_rows()
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0)
    assert {tuple(r) for r in got.collect()} == plain_negatives(rows)


def test_an_empty_table_gives_no_rows(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).count() == 0
