"""SimHash near-duplicates: documents whose fingerprints differ in a few bits.

A fingerprint is cut into twice as many blocks as bits may differ.  Two close
fingerprints then agree in at least half of the blocks, so they meet under a
key made of some half of them.  Fingerprints that meet are compared by Hamming
distance and linked; documents connected by links form one group.

Work is done on distinct fingerprints, so exact copies cost nothing more.  A
crowded key is not compared pair by pair: every fingerprint there lists its
neighbours within part of the distance, and those that share one are linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.llm.tables import utf8
from platewatch.operators.graph import connected_components
from platewatch.plans.skew import join_per_key
from platewatch.session import materialize

BITS = 64
# Fingerprints under one key that are compared pair by pair; beyond it they
# meet through shared neighbours, with the same links as result.
CROWDED = 2_000


def fingerprint(words: list[bytes], shingle: int) -> int:
    """SimHash over word shingles: a bit is set if over half of the shingle hashes set it.

    Shingles count as often as they occur; a text of fewer words is one
    shingle, and one without words has fingerprint 0.
    """
    if not words:
        return 0
    size = min(shingle, len(words))
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + size]), 42)
                       for i in range(len(words) - size + 1)], ">u8")
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65536):
        votes += np.unpackbits(hashes[at:at + 65536].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(hashes)).tobytes(), "big", signed=True)


def simhash(text: Column, shingle: int) -> Column:
    """Fingerprint (as a signed long) of a text's lower-cased words; NULL counts as the empty text."""

    def of(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in arrays:
            yield pa.array((fingerprint(x.lower().split(), shingle) for x in utf8(column)), pa.int64())

    of.__annotations__ = {"arrays": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(of, "long")(text)


def block_masks(distance: int) -> list[int]:
    """Bit masks of every half of the blocks; close fingerprints agree under at least one."""
    edges = np.linspace(0, BITS, 2 * distance + 1).astype(int) if distance else [0, BITS]
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    return [sum(half) for half in combinations(blocks, max(1, distance))]


def signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def link_bucket(prints: np.ndarray, nodes: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect what lies within ``distance``: each fingerprint to one earlier one of its group."""
    parent = np.arange(len(prints))
    for i in range(1, len(prints)):
        near = np.flatnonzero(np.bitwise_count(prints[:i] ^ prints[i]) <= distance)
        if len(near):
            groups = np.unique(parent[near])
            parent[i] = groups[0]
            if len(groups) > 1:
                parent[np.isin(parent, groups)] = groups[0]
    return [(int(nodes[i]), int(nodes[parent[i]])) for i in np.flatnonzero(parent != np.arange(len(prints)))]


def link_keys(batches: Iterator[pa.RecordBatch], distance: int, most: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of equal keys; a crowded run passes its members on instead.

    Rows come sorted by key, so only one run is held at a time, and never
    more than ``most`` rows of it.
    """
    names = ["src", "dst", "mask", "print"]
    key, prints, nodes, crowded = None, [], [], False

    def pack(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    def close(last: bool) -> list[tuple]:
        if crowded or not last:
            return [(node, None, key[0], p) for p, node in zip(prints, nodes)]
        return [(a, b, None, None) for a, b in link_bucket(np.array(prints, np.int64).view(np.uint64), np.array(nodes, np.int64), distance)]

    for batch in batches:
        rows = []
        for mask, masked, p, node in zip(*(batch.column(c).to_pylist() for c in ("mask", "masked", "print", "node"))):
            if (mask, masked) != key:
                if len(prints) > 1 or crowded:
                    rows += close(True)
                key, prints, nodes, crowded = (mask, masked), [], [], False
            elif len(prints) >= most:
                crowded = True
                rows += close(False)
                prints, nodes = [], []
            prints.append(p)
            nodes.append(node)
        yield pack(rows)
    if len(prints) > 1 or crowded:
        yield pack(close(True))


def link_crowded(members: DataFrame, distance: int) -> DataFrame:
    """Links among members of crowded keys, in proportion to their number.

    Fingerprints a and b differ in at most ``distance`` bits exactly if some x
    lies within the smaller half of it from one and the larger half from the
    other.  All that list x are connected as soon as one of them is that near.
    """
    near, far = distance // 2, distance - distance // 2
    flips = [sum(1 << bit for bit in bits) for n in range(far + 1) for bits in combinations(range(BITS), n)]
    table = members.sparkSession.createDataFrame([(signed(x), x.bit_count()) for x in flips], "flip long, flipped int")
    # The table of flips has a fixed size (2,081 rows for 3 bits); flips of key bits never meet within the key.
    around = members.join(F.broadcast(table), F.col("flip").bitwiseAND(F.col("mask")) == 0)
    return (around.groupBy("mask", F.col("print").bitwiseXOR(F.col("flip")).alias("x"))
            .agg(F.min("flipped").alias("nearest"), F.min("src").alias("hub"), F.max("src").alias("last"))
            .where((F.col("nearest") <= near) & (F.col("hub") < F.col("last")))
            .join(around.select("mask", F.col("print").bitwiseXOR(F.col("flip")).alias("x"), "src"), ["mask", "x"])
            .where("src > hub").select("src", F.col("hub").alias("dst")).distinct())


def near_duplicate_groups(prints: DataFrame, distance: int, crowded_from: int = CROWDED) -> DataFrame:
    """``doc_id, fingerprint, component_id`` from rows of ``doc_id, fingerprint``.

    Fingerprints link at ``distance`` or fewer differing bits; ``component_id``
    is the smallest ``doc_id`` reachable through links.
    """
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies")))
    masks = F.explode(F.lit([signed(m) for m in block_masks(distance)])).alias("mask")
    keyed = (distinct.select(masks, F.col("fingerprint").alias("print"), "node")
             .select("mask", F.col("print").bitwiseAND(F.col("mask")).alias("masked"), "print", "node"))
    found = materialize(keyed.repartition("mask", "masked").sortWithinPartitions("mask", "masked")
                        .mapInArrow(lambda batches: link_keys(batches, distance, crowded_from), "src long, dst long, mask long, print long"))
    crowded = found.where("dst IS NULL").select("src", "mask", "print")
    links = found.where("dst IS NOT NULL").select("src", "dst")
    if not crowded.isEmpty():
        links = links.unionByName(link_crowded(crowded, distance))
    links = links.distinct()
    groups = connected_components(links, links.select(F.col("src").alias("node")).unionByName(links.select(F.col("dst").alias("node"))))
    labelled = distinct.join(groups, "node", "left").select(
        "fingerprint", "copies", F.coalesce("label", "node").alias("component_id"))
    return join_per_key(prints, labelled, ["fingerprint"], "copies").select("doc_id", "fingerprint", "component_id")


def simhash_groups(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Near-duplicate group of every document: ``doc_id, fingerprint, component_id``.

    NULL and empty texts have fingerprint 0 and are copies of one another.  A
    repeated row is repeated in the result; an empty table gives no rows.
    """
    prints = materialize(docs.select("doc_id", simhash(F.col("text"), shingle).alias("fingerprint")))
    return near_duplicate_groups(prints, distance)


def keep_one_per_group(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: that of the smallest ``doc_id``.

    Of several rows with that ``doc_id`` in the group, one with the smallest
    fingerprint stays, and among those the one whose text sorts first.
    """
    own = F.when(F.col("doc_id") == F.col("component_id"), F.col("fingerprint"))
    judged = materialize(simhash_groups(docs, shingle, distance).groupBy("doc_id")
                         .agg(F.count("*").alias("n"), F.min(own).alias("kept")).where("n > 1 OR kept IS NULL"))
    single = docs.join(judged.select("doc_id"), "doc_id", "left_anti")
    repeated = judged.where("n > 1 AND kept IS NOT NULL").select("doc_id", F.col("kept").alias("_kept_fingerprint"))
    if repeated.isEmpty():
        return single
    rows = docs.join(repeated, "doc_id").where(simhash(F.col("text"), shingle) == F.col("_kept_fingerprint"))
    chosen = rows.groupBy("doc_id").agg(F.min_by(F.struct(*docs.columns), F.coalesce("text", F.lit(""))).alias("row"))
    return single.select(*docs.columns).unionByName(chosen.select("row.*"))
