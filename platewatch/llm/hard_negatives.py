"""Hard negatives: rows of another label that score close below an anchor's positives.

Vectors are laid out along a Hilbert curve and written as blocks, each with a
zone map: the least and greatest value of every component.  Interval arithmetic
on a zone map bounds the scores that an anchor can reach in a block, so an
anchor reads only the blocks that can hold one of its positives, or a score in
one of its windows.  Anchors are packed in the same way; a pack and a block meet
as one row, which is one matrix product of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from platewatch.session import materialize

# Rows in a block of candidates and in a pack of anchors, and blocks whose zone maps are read at once.
BLOCK_ROWS = 4_096
PACK_ROWS = 1_024
ZONES = 1_024
# The curve runs through the first components of a vector, each cut into 16 steps.
CURVE_AXES = 15
CURVE_BITS = 4
# Scaled components up to this size give scores that fit a long, whatever the length of a vector.
LARGEST = 1 << 24


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of each row of ``cells`` (non-negative, under ``2 ** bits``).

    The method is Skilling's: undo the turns of the curve from the coarsest
    level to the finest, then read the axes as one Gray code.
    """
    axes = np.array(cells, np.int64).T
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in axes:
            inside = (axis >> level) & 1 == 1
            swap = np.where(inside, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(inside, below, swap)
            axis ^= swap
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turn = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    index = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes ^ turn:
            index = index << 1 | (axis >> level) & 1
    return index


def curve_cells(vectors: np.ndarray) -> np.ndarray:
    """Cells of unit directions: a component of average size lies one quarter from the middle."""
    size = np.sqrt((vectors.astype(np.float64) ** 2).mean(axis=1, keepdims=True))
    steps = (1 << CURVE_BITS) / 4
    cells = np.floor((vectors[:, :CURVE_AXES] / np.maximum(size, 1e-9) + 2) * steps)
    return np.clip(cells, 0, (1 << CURVE_BITS) - 1).astype(np.int64)


def curve_place(vectors: pd.Series) -> pd.Series:
    """Place of each vector along the curve; vectors of different lengths have curves of their own."""
    places = pd.Series(0, index=vectors.index, dtype="int64")
    for _, group in vectors.groupby(vectors.map(len)):
        if len(group.iloc[0]):
            places[group.index] = hilbert_index(curve_cells(np.stack(group.to_numpy())), CURVE_BITS)
    return places


def without_repeats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted rows without those that equal the row before."""
    last = None
    for batch in batches:
        keys = [(i, label, v.tobytes()) for i, label, v in zip(batch["vec_id"], batch["label"], batch["vector"])]
        yield batch[[key != before for key, before in zip(keys, [last, *keys])]]
        last = keys[-1] if keys else last


def pack_rows(rows: DataFrame, most: int) -> DataFrame:
    """Rows along the curve in blocks of at most ``most`` vectors of one length, with zone maps.

    ``zone`` holds the bounds of every component and the rows of every label; all
    columns but the vectors become arrays.  Rows that repeat as a whole count once.
    """
    names = [c for c in rows.columns if c != "vector"]
    kinds = {c: rows.schema[c].dataType.simpleString() for c in names}

    def block(part: pd.DataFrame, number: int) -> dict:
        vectors = np.stack(part["vector"].to_numpy()).astype("<i4")
        labels = part["label"].value_counts()
        return {"block": TaskContext.get().partitionId() << 40 | number, "dims": vectors.shape[1],
                "low": vectors.min(axis=0), "high": vectors.max(axis=0), "labels": labels.index.tolist(),
                "label_rows": labels.tolist(), "vectors": vectors.tobytes(), **{c: part[c].tolist() for c in names}}

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, held = 0, {}
        for batch in without_repeats(batches):
            for dims, group in batch.groupby(batch["vector"].map(len)):
                held[dims] = pd.concat([held[dims], group]) if dims in held else group
                while len(held[dims]) >= most:
                    yield pd.DataFrame([block(held[dims][:most], number)])
                    held[dims], number = held[dims][most:], number + 1
        for group in held.values():
            if len(group):
                yield pd.DataFrame([block(group, number)])
                number += 1

    lists = ", ".join(f"{c} array<{kind}>" for c, kind in kinds.items())
    place = F.pandas_udf(curve_place, LongType())
    return (rows.withColumn("place", place("vector")).repartitionByRange("place", "vec_id")
            .sortWithinPartitions("place", "vec_id", "label", "vector").select(*rows.columns)
            .mapInPandas(pack, f"block long, dims int, low array<int>, high array<int>, labels array<{kinds['label']}>, "
                               f"label_rows array<long>, vectors binary, {lists}"))


def unpack(data: bytes, dims: int) -> np.ndarray:
    return np.frombuffer(data, "<i4").reshape(-1, dims).astype(np.float64)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows; very large ones as Python numbers."""
    if np.abs(a).max() * np.abs(b).max() * a.shape[1] < 2 ** 53:
        return a @ b.T
    return a.astype(np.int64).astype(object) @ b.astype(np.int64).astype(object).T


def best_per_row(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``most`` greatest allowed scores in each row, the smaller id first among equals."""
    if scores.shape[1] > most:
        least = np.partition(np.where(allowed, scores, -np.inf), -most, axis=1)[:, -most]
        allowed = allowed & (scores >= least[:, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((ids[column], -scores[row, column].astype(np.int64), row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < most
    return row[first], column[first]


def score_bounds(vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score that each vector can reach within each pair of component bounds."""
    plus, minus = np.maximum(vectors, 0), np.minimum(vectors, 0)
    # Room for rounding, which only matters for very large components.
    room = 1e-12 * vectors.shape[1] * np.abs(vectors).max() * max(np.abs(low).max(), np.abs(high).max())
    return plus @ low.T + minus @ high.T - room, plus @ high.T + minus @ low.T + room


class Search:
    """What anchors look for in blocks: by zone map (``blocks_to_read``), then by row (``read``)."""

    result = ""

    def blocks_to_read(self, pack, own: np.ndarray, others: np.ndarray, least: np.ndarray, greatest: np.ndarray) -> np.ndarray:
        """Anchors x blocks: whether a block may hold a result; ``own`` and ``others`` count rows by label."""
        raise NotImplementedError

    def read(self, pack, anchors: np.ndarray, block, scores: np.ndarray, same: np.ndarray) -> Iterator[pd.DataFrame]:
        """The block's best results for ``anchors``, places in the pack."""
        raise NotImplementedError


class Positives(Search):
    """The ``most`` best other rows of an anchor's label."""

    result = "anchor_id long, positive_id long, score long"

    def __init__(self, most: int):
        self.most = most

    def blocks_to_read(self, pack, own, others, least, greatest):
        # A block with enough rows of the label promises that many scores above its least one.
        promised = np.where(own > self.most, least, -np.inf).max(axis=1, keepdims=True)
        return (own > 0) & (greatest >= promised)

    def read(self, pack, anchors, block, scores, same):
        names, ids = np.asarray(pack.vec_id)[anchors], np.asarray(block.vec_id)
        row, column = best_per_row(scores, same & (names[:, None] != ids), ids, self.most)
        yield pd.DataFrame({"anchor_id": names[row], "positive_id": ids[column], "score": scores[row, column]})


class Negatives(Search):
    """Per positive, the ``most`` best rows of other labels between two percentages of its score."""

    result = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"

    def __init__(self, most: int, percent: tuple[int, int]):
        self.most, self.percent = most, percent

    def windows(self, pack, anchors) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Anchors that have a first, second ... positive, with its ids and scores."""
        found = [pack.positives[i] for i in anchors]
        for place in range(max(map(len, found), default=0)):
            rows = np.array([i for i, positives in enumerate(found) if len(positives) > place])
            yield (rows, np.array([found[i][place]["positive_id"] for i in rows]),
                   np.array([found[i][place]["score"] for i in rows]))

    def blocks_to_read(self, pack, own, others, least, greatest):
        low, high = self.percent
        needed = np.zeros(own.shape, bool)
        for rows, _, scores in self.windows(pack, range(len(own))):
            needed[rows] |= (100 * greatest[rows] >= low * scores[:, None]) & (100 * least[rows] <= high * scores[:, None])
        return needed & (others > 0)

    def read(self, pack, anchors, block, scores, same):
        low, high = self.percent
        names, ids = np.asarray(pack.vec_id)[anchors], np.asarray(block.vec_id)
        for rows, positive_ids, positive in self.windows(pack, anchors):
            hundredfold = 100 * scores[rows]
            inside = (hundredfold >= low * positive[:, None]) & (hundredfold <= high * positive[:, None]) & ~same[rows]
            row, column = best_per_row(scores[rows], inside.astype(bool), ids, self.most)
            yield pd.DataFrame({"anchor_id": names[rows[row]], "positive_id": positive_ids[row], "positive_score": positive[row],
                                "negative_id": ids[column], "negative_score": scores[rows[row], column]})


def zone_pages(blocks: DataFrame) -> tuple[DataFrame, int]:
    """Zone maps of about :data:`ZONES` blocks per row, and the number of such pages."""
    pages = max(1, -(-blocks.count() // ZONES))
    zone = F.struct("block", "low", "high", "labels", "label_rows")
    return (blocks.groupBy("dims", F.pmod(F.xxhash64("block"), F.lit(pages)).cast("int").alias("page"))
            .agg(F.collect_list(zone).alias("zones"))), pages


def search_blocks(packs: DataFrame, blocks: DataFrame, search: Search) -> DataFrame:
    """Results of ``search`` for packed anchors, block by block."""
    zones, pages = zone_pages(blocks)

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pack in (row for batch in batches for row in batch.itertuples()):
            low, high = (np.array([zone[side] for zone in pack.zones], np.float64) for side in ("low", "high"))
            least, greatest = score_bounds(unpack(pack.vectors, pack.dims), low, high)
            rows = [dict(zip(zone["labels"], zone["label_rows"])) for zone in pack.zones]
            counts = {label: [r.get(label, 0) for r in rows] for label in set(pack.label)}
            own = np.array([counts[label] for label in pack.label])
            others = np.array([sum(r.values()) for r in rows]) - own
            needed = search.blocks_to_read(pack, own, others, least, greatest)
            yield pd.DataFrame([{"pack": pack.pack, "block": zone["block"], "readers": np.flatnonzero(readers)}
                                for zone, readers in zip(pack.zones, needed.T) if readers.any()],
                               columns=["pack", "block", "readers"])

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for batch in batches for row in batch.itertuples()):
            pack, block = Side(row, "pack_"), Side(row, "block_")
            anchors = np.asarray(row.readers)
            scores = products(unpack(pack.vectors, row.dims)[anchors], unpack(block.vectors, row.dims))
            same = np.asarray(pack.label)[anchors][:, None] == np.asarray(block.label)
            yield from search.read(pack, anchors, block, scores, same)

    packs = packs.withColumnRenamed("block", "pack").drop("low", "high", "labels", "label_rows")
    pairs = (packs.withColumn("page", F.explode(F.sequence(F.lit(0), F.lit(pages - 1)))).join(zones, ["dims", "page"])
             .mapInPandas(choose, "pack long, block long, readers array<int>"))
    sides = [side.select(name, *([] if name == "block" else ["dims"]), *[F.col(c).alias(f"{name}_{c}") for c in columns])
             for side, name, columns in ((packs, "pack", [c for c in packs.columns if c not in ("pack", "dims")]),
                                         (blocks, "block", ["vec_id", "label", "vectors"]))]
    return pairs.join(sides[0], "pack").join(sides[1], "block").mapInPandas(read, search.result)


class Side:
    """Columns of a joined row that start with ``prefix``."""

    def __init__(self, row, prefix: str):
        self.row, self.prefix = row, prefix

    def __getattr__(self, name: str):
        return getattr(self.row, self.prefix + name)


def scaled_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, label, vector`` of comparable rows, with components scaled and rounded down."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable & (F.size("embedding") > 0))
            .select(F.col("vec_id").cast("long"), "label",
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("vector")))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        percent: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    The score of two rows of ``vectors`` is the inner product of their embeddings,
    each component multiplied by ``scale`` and rounded down.  Anchors are the rows
    for which ``is_anchor`` (a condition on ``vec_id``) holds.  An anchor's
    positives are its best other rows of the same label; for each, the best rows
    of other labels whose score lies between the two ``percent`` of the
    positive's score are returned, ranked from 1.  Equal scores go by smaller id.

    Rows without id, label or embedding take no part, nor do those whose
    embedding is empty or holds a component that is NULL, not finite or, scaled,
    over ``LARGEST``.  Vectors of different lengths have no score.  Rows repeated
    as a whole count once; further columns are ignored; an empty table gives no
    rows.
    """
    rows = scaled_vectors(vectors, scale)
    blocks = materialize(pack_rows(rows, BLOCK_ROWS))
    anchors = rows.where(is_anchor)
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id")
    found = (search_blocks(materialize(pack_rows(anchors, PACK_ROWS)), blocks, Positives(positives))
             .withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
             .groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "score")).alias("positives")))
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (search_blocks(materialize(pack_rows(anchors.join(found, "vec_id"), PACK_ROWS)), blocks, Negatives(negatives, percent))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
