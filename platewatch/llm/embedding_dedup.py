"""Near-duplicate vectors by spherical k-means cells and blocked cosine products.

Centroids are fitted on a bounded sample.  Every vector lives in the cell of
its nearest centroid and also visits cells that are nearly as close, so that
close vectors on both sides of a border still meet.  Within a cell, vectors
are compared as blocks of matrix products; only counts of links and one link
per connected vector leave a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.operators.graph import connected_components
from platewatch.plans.skew import join_per_key
from platewatch.session import materialize

# Vectors the centroids are fitted on, and the most centroids there can be.
SAMPLE_ROWS = 20_000
MOST_CELLS = 2_048
# Vectors that a cell should hold, and rows of one side of a matrix product.
CELL_ROWS = 2_000
BLOCK_ROWS = 2_000
# A vector visits the cells whose centroid is at most this much less similar than its own.
VISIT_MARGIN = 0.15


def unit_rows(vectors: pd.Series) -> np.ndarray:
    rows = np.array(vectors.tolist(), np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spherical_kmeans(rows: np.ndarray, cells: int, rounds: int = 8, seed: int = 7) -> np.ndarray:
    """Unit centroids: each is the normalised sum of the vectors most similar to it."""
    centroids = rows[np.random.default_rng(seed).choice(len(rows), min(cells, len(rows)), replace=False)]
    for _ in range(rounds):
        nearest = (rows @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, rows)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centroids)
    return centroids


def connecting_links(close: np.ndarray, ids: np.ndarray, other_ids: np.ndarray) -> list[tuple[int, int]]:
    """Few links that connect the same vectors as all pairs of ``close`` do."""
    free, found = close.any(axis=1), []
    for row in np.flatnonzero(free):
        if not free[row]:
            continue
        # Walk from this row over shared partners to everything it is connected with.
        free[row], front, partners = False, np.array([row]), np.zeros(close.shape[1], bool)
        while len(front):
            new = close[front].any(axis=0) & ~partners
            partners |= new
            front = np.flatnonzero(free & close[:, new].any(axis=1))
            free[front] = False
            found += [(ids[i], ids[row]) for i in front]
        found += [(i, ids[row]) for i in other_ids[partners]]
    return [(int(i), int(j)) for i, j in found if i != j]


def link_blocks(group: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Two blocks of a cell, or one with itself: link counts (``links``), and links that connect (``linked``)."""
    low, high = int(group["low"].iloc[0]), int(group["high"].iloc[0])
    a, b = group[group["block"] == low], group[group["block"] == high]
    close = np.zeros((len(a), len(b)), bool)
    if close.size:
        close = unit_rows(a["embedding"]) @ unit_rows(b["embedding"]).T >= threshold
        # Two visitors meet in a cell where one of them lives.
        close &= a["home"].to_numpy()[:, None] | b["home"].to_numpy()[None, :]
    sides = [(a, b, close), (b, a, close.T)]
    if low == high:
        np.fill_diagonal(close, False)
        sides = sides[:1]
    counts = pd.concat([pd.DataFrame({"vec_id": x["vec_id"], "links": near @ y["copies"].to_numpy()}) for x, y, near in sides])
    pairs = connecting_links(close, a["vec_id"].to_numpy(), b["vec_id"].to_numpy())
    links = pd.DataFrame(pairs, columns=["vec_id", "linked"]).drop_duplicates()
    return pd.concat([counts[counts["links"] > 0].assign(linked=None), links.assign(links=None)])[
        ["vec_id", "links", "linked"]].astype("Int64")


def comparable() -> Column:
    """Whether a row has a label and a finite vector other than zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))


def assign_cells(distinct: DataFrame, centroids: np.ndarray) -> DataFrame:
    """One row per vector and cell that it lives in (``home``) or visits."""

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            likeness = unit_rows(batch["embedding"]) @ centroids.T if len(batch) else np.zeros((0, len(centroids)))
            home = likeness.argmax(axis=1) if len(batch) else np.zeros(0, int)
            near = likeness >= likeness.max(axis=1, keepdims=True, initial=-1) - VISIT_MARGIN
            # Visits go to lower-numbered cells only, so that no pair meets twice.
            near &= np.arange(len(centroids)) <= home[:, None]
            row, cell = np.nonzero(near)
            yield batch.iloc[row].assign(cell=cell, home=cell == home[row])

    return (distinct.select("label", F.col("first_id").alias("vec_id"), "copies", "embedding")
            .mapInPandas(assign, f"label {distinct.schema['label'].dataType.simpleString()}, vec_id long, copies long, "
                                 "embedding array<float>, cell int, home boolean"))


def link_vectors(distinct: DataFrame, threshold: float) -> DataFrame:
    """``vec_id, links, linked``: partial link counts and links, over distinct vectors."""
    total = distinct.count()
    picked = distinct.select("first_id").orderBy(F.xxhash64("first_id"), "first_id").limit(SAMPLE_ROWS)
    sample = distinct.join(F.broadcast(picked), "first_id").orderBy("first_id").select("embedding").toPandas()
    cells = min(MOST_CELLS, max(1, total // CELL_ROWS))
    centroids = spherical_kmeans(unit_rows(sample["embedding"]), cells) if total else np.zeros((1, 1))
    members = materialize(assign_cells(distinct, centroids))
    sizes = members.groupBy("label", "cell").agg(F.count("*").alias("size"))
    blocks = F.ceil(F.col("size") / BLOCK_ROWS).cast("int")
    placed = (join_per_key(members, sizes, ["label", "cell"], "size").withColumn("blocks", blocks)
              .withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    return (placed.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
            .groupBy("label", "cell", "low", "high")
            .applyInPandas(lambda group: link_blocks(group, threshold), "vec_id long, links long, linked long"))


def embedding_groups(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every vector.

    Vectors of equal label link at a cosine of ``threshold`` or more.  Vectors
    without a label, and those that are NULL, zero or hold NULL or non-finite
    components or have another length than most, link with nothing.  ``n_links`` counts other vectors linked
    directly, ``component_id`` is the smallest id reachable, and the vector of
    that id is the one ``kept``.  Repeated rows count as copies.
    """
    rows = vectors.select("vec_id", "label", "embedding")
    lengths = rows.where(comparable()).groupBy(F.size("embedding").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), "length").first()
    compared = comparable() & (F.size("embedding") == (usual["length"] if usual else 0))
    usable = rows.where(compared)
    distinct = materialize(usable.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")))
    links = materialize(link_vectors(distinct, threshold))
    edges = links.where("linked IS NOT NULL").select(F.col("vec_id").alias("src"), F.col("linked").alias("dst"))
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node")))
    groups = connected_components(edges, nodes).select(F.col("node").alias("first_id"), F.col("label").alias("component_id"))
    counts = links.groupBy(F.col("vec_id").alias("first_id")).agg(F.sum("links").alias("links"))
    labelled = (distinct.join(groups, "first_id", "left").join(counts, "first_id", "left")
                .select("label", "embedding", "copies",
                        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                        F.coalesce("component_id", "first_id").alias("component_id")))
    alone = rows.where(~compared).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return (join_per_key(usable, labelled, ["label", "embedding"], "copies")
            .select("vec_id", "n_links", "component_id").unionByName(alone)
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
