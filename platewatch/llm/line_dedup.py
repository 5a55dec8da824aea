"""Line deduplication: drop lines that repeat an earlier line up to one changed, added or missing unit.

The units of a line are its words, or its characters if it has only a few
words.  Exact copies meet by the hash of the line.  Lines one unit apart share a
deletion variant: the line with one unit left out.  Lines emit their variants as
hashed keys, equal variants are joined, the earliest line under a key is the one
the others repeat, and the edit distance of each such pair is verified.

Two lines one unit apart also begin or end with the same units, half of the
shorter line or more.  Only lines that share a start or an end of nearly half
their length are read again, and they leave out units of the rest only.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewatch.llm.tables import slices
from platewatch.plans.skew import join_per_key
from platewatch.session import materialize

# Lines of fewer words are compared by characters; the shortest must be equal,
# because one character turns many of them into other words.
LEAST_WORDS = 10
LEAST_CHARS = 20
# Multipliers that spread the hashes of units over their places in a line.
SPREAD = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xBF58476D1CE4E5B9)


def units(line: str) -> list[str] | str | None:
    """Words or characters of a line; None if only an equal line repeats it."""
    words = line.split()
    if len(words) >= LEAST_WORDS:
        return words
    return line if len(line) >= LEAST_CHARS else None


def end_sizes() -> list[int]:
    """Sizes of shared ends, a quarter apart, so that lines of nearly equal length mostly have the same."""
    sizes = [1]
    while sizes[-1] < 1 << 31:
        sizes.append(max(sizes[-1] + 1, sizes[-1] * 5 // 4))
    return sizes


END_SIZES = end_sizes()


def shared_sizes(count: int) -> list[int]:
    """Sizes at which a line of ``count`` units meets lines of its length and of one unit more or less."""
    return sorted({END_SIZES[bisect(END_SIZES, half) - 1] for half in ((count - 1) // 2, count // 2)})


def end_keys(line: str) -> list[int]:
    """Keys of the start and the end of a line; those of ends are odd, the others even."""
    parts = units(line)
    if parts is None:
        return []
    gap = "" if parts is line else " "
    return [xxhash.xxh64_intdigest(f"{size}{gap}{gap.join(text)}") >> 2 << 1 | side
            for size in shared_sizes(len(parts)) for side, text in enumerate((parts[:size], parts[-size:]))]


def placed(hashes: np.ndarray, first: int) -> np.ndarray:
    """Hashes of units that stand at the places from ``first`` on."""
    mixed = (hashes ^ (np.arange(first, first + len(hashes)).astype(np.uint64) * SPREAD)) * MIX
    return (mixed ^ mixed >> np.uint64(31)) * SPREAD


def deletion_variants(line: str, start: bool, end: bool) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a line with one unit left out, and the place of that unit; -1 stands for the whole line.

    ``start`` and ``end`` tell which ends another line shares: the unit lies
    outside of one of them.  A key is the sum over the units that are left, each
    hashed with its place, so that all variants of a line take linear time.
    """
    parts = units(line)
    if parts is line:
        hashes = np.frombuffer(line.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1 << 40)
    else:
        hashes = np.array([xxhash.xxh64_intdigest(x) for x in parts], np.uint64)
    before = np.concatenate([[np.uint64(0)], np.cumsum(placed(hashes, 0))])
    after = np.concatenate([np.cumsum(placed(hashes, -1)[::-1])[::-1], [np.uint64(0)]])
    size = shared_sizes(len(hashes))[0]
    left_out = np.arange(0 if end else size, len(hashes) if start else len(hashes) - size)
    return np.append((before[:-1] + after[1:])[left_out], before[-1]).view(np.int64), np.append(left_out, -1)


def one_unit_apart(a: str, b: str) -> bool:
    """Whether two lines are of one kind and one changed, added or missing unit turns one into the other."""
    x, y = units(a), units(b)
    if x is None or y is None or isinstance(x, str) != isinstance(y, str) or abs(len(x) - len(y)) > 1:
        return False
    shorter, longer = sorted((x, y), key=len)
    same = next((i for i, (u, v) in enumerate(zip(shorter, longer)) if u != v), len(shorter))
    return shorter[same + (len(x) == len(y)):] == longer[same + 1:]


def place(doc_id: Column, line: Column) -> Column:
    """Position of a line in the corpus, in the order of ``doc_id`` and line number."""
    return doc_id.cast("decimal(20,0)") * F.lit(1 << 31).cast("decimal(10,0)") + line


def read_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, line, hash, ends, copies`` for every line that isn't blank; outer white space is ignored.

    ``copies`` holds later places of the same line among the next few documents,
    so that a very common line makes few rows.
    """
    at = pa.struct([("doc_id", pa.int64()), ("line", pa.int32())])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            places: dict[str, list[tuple[int, int]]] = {}
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                for number, line in enumerate((text or "").split("\n")):
                    if line := line.strip():
                        places.setdefault(line, []).append((doc_id, number))
            firsts = [min(found) for found in places.values()]
            copies = [[{"doc_id": d, "line": n} for d, n in found if (d, n) != first] if len(found) > 1 else None
                      for first, found in zip(firsts, places.values())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([d for d, _ in firsts], pa.int64()), pa.array([n for _, n in firsts], pa.int32()),
                 pa.array(map(xxhash.xxh128_digest, places), pa.binary()), pa.array(map(end_keys, places), pa.list_(pa.int64())),
                 pa.array(copies, pa.list_(at))], ["doc_id", "line", "hash", "ends", "copies"])

    return docs.where("text IS NOT NULL").select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"), "text").mapInArrow(
        split, "doc_id long, line int, hash binary, ends array<long>, copies array<struct<doc_id: long, line: int>>")


def sharing_an_end(lines: DataFrame) -> DataFrame:
    """``doc_id, line, start, end``: lines that share their start or their end with another line."""
    keyed = lines.select("doc_id", "line", F.explode("ends").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    return (join_per_key(keyed, shared, ["key"], "n").groupBy("doc_id", "line")
            .agg(F.bool_or(F.col("key") % 2 == 0).alias("start"), F.bool_or(F.col("key") % 2 == 1).alias("end")))


def read_texts(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """``place, text, start, end`` of the given lines."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [(doc_id, x["line"], split[x["line"]].strip(), x["start"], x["end"])
                    for doc_id, text, lines in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "lines")))
                    for split in [text.split("\n")] for x in lines if x["line"] < len(split)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows) if rows else [()] * 5, (pa.int64(), pa.int32(), pa.string(), pa.bool_(), pa.bool_()))],
                ["doc_id", "line", "text", "start", "end"])

    wanted = lines.groupBy("doc_id").agg(F.collect_list(F.struct("line", "start", "end")).alias("lines"))
    return (docs.where("text IS NOT NULL").select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id")
            .mapInArrow(pick, "doc_id long, line int, text string, start boolean, end boolean")
            .where("text != ''").select(place(F.col("doc_id"), F.col("line")).alias("place"), "text", "start", "end"))


def near_lines(docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """``place`` of distinct lines one unit from a line that stands earlier.

    ``firsts`` has the first place (``doc_id, line``) and the keys of the ends of every distinct line.
    """
    def vary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lines = [deletion_variants(*line) for line in zip(*(batch.column(c).to_pylist() for c in ("text", "start", "end")))]
            if lines:
                keys, left_out = zip(*lines)
                rows = np.repeat(np.arange(len(lines)), [len(k) for k in keys])
                yield pa.RecordBatch.from_arrays([batch.column("place").take(pa.array(rows)), pa.array(np.concatenate(keys)),
                                                  pa.array(np.concatenate(left_out), pa.int32())], ["place", "key", "unit"])

    def verify(texts: pa.Array, others: pa.Array) -> pa.Array:
        return pa.array([one_unit_apart(a, b) for a, b in zip(texts.to_pylist(), others.to_pylist())], pa.bool_())

    verify.__annotations__ = {"texts": pa.Array, "others": pa.Array, "return": pa.Array}
    verified = F.arrow_udf(verify, "boolean")
    texts = materialize(read_texts(docs, sharing_an_end(firsts)))
    variants = texts.mapInArrow(vary, f"place {texts.schema['place'].dataType.simpleString()}, key long, unit int")
    shared = variants.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    variants = materialize(join_per_key(variants, shared, ["key"], "n"))
    # A changed unit stands at the same place in both lines; an added one is left out of one line only.
    changed = variants.where("unit >= 0").select("place", F.xxhash64("key", "unit").alias("key"), F.lit(0).alias("role"))
    added = variants.select("place", "key", F.when(F.col("unit") < 0, 1).otherwise(2).alias("role"))
    keyed = changed.unionByName(added)
    first = [F.min(F.when(F.col("role") == role, F.col("place"))).alias(f"first_{role}") for role in range(3)]
    groups = keyed.groupBy("key").agg(F.count("*").alias("n"), *first).where("n > 1")
    earlier = (F.when(F.col("role") == 0, F.col("first_0")).when(F.col("role") == 1, F.col("first_2"))
               .otherwise(F.col("first_1")))
    pairs = materialize(join_per_key(keyed, groups, ["key"], "n").select("place", earlier.alias("earlier"))
                        .where("earlier < place").groupBy("place").agg(F.min("earlier").alias("earlier")))
    repeated = (pairs.groupBy("earlier").agg(F.count("*").alias("n"))
                .join(texts.select(F.col("place").alias("earlier"), F.col("text").alias("other")), "earlier"))
    return join_per_key(pairs.join(texts, "place"), repeated, ["earlier"], "n").where(verified("text", "other")).select("place")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, lines``: numbers (from 0) of each document's lines that repeat an earlier line of the corpus.

    Earlier means a smaller ``doc_id``, or the same document and a smaller
    line number.  Lines are judged on the input, not on what is left.
    """
    order = Window.partitionBy("hash").orderBy("doc_id", "line")
    # Only first places keep the keys of their ends; a first place that nothing can repeat is not written.
    lines = materialize(read_lines(docs).withColumn("ends", F.when(F.rank().over(order) == 1, F.col("ends")))
                        .where("ends IS NULL OR copies IS NOT NULL OR size(ends) > 0").select("doc_id", "line", "copies", "ends"))
    copies = (lines.where("ends IS NULL").select("doc_id", "line")
              .unionByName(lines.where("copies IS NOT NULL").select(F.inline("copies"))))
    unit = F.lit(1 << 31).cast("decimal(10,0)")
    near = near_lines(docs, lines.where("ends IS NOT NULL")).select(F.floor(F.col("place") / unit).cast("long").alias("doc_id"),
                                                         F.pmod("place", unit).cast("int").alias("line"))
    return copies.unionByName(near).groupBy("doc_id").agg(F.collect_set("line").alias("lines"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and ``n_lines`` and ``n_removed``.

    A line of at least ``LEAST_WORDS`` words repeats an earlier one that differs in
    one word, a shorter one of at least ``LEAST_CHARS`` characters one that differs
    in one character; all others must be equal.
    Blank lines stay and count as lines; NULL texts stay NULL with no lines.
    Every document stays, with an empty text if all its lines were repeats.
    Rows that share a ``doc_id`` get the same line numbers removed; those without
    one come before all others and keep their lines.  Existing
    columns named ``n_lines`` or ``n_removed`` are replaced.
    """
    removed = repeated_lines(docs).select(F.col("doc_id").alias("_id"), F.array_sort("lines").alias("_lines"))

    def keep(texts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for text, lines in texts:
            yield pa.array([x if x is None or not gone else "\n".join(
                line for number, line in enumerate(x.split("\n")) if number not in gone)
                for x, gone in zip(text.to_pylist(), (set(g or ()) for g in lines.to_pylist()))], pa.string())

    keep.__annotations__ = {"texts": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    kept = F.arrow_udf(keep, "string")
    return (docs.join(removed, docs["doc_id"] == removed["_id"], "left")
            .withColumn("n_lines", F.when(F.col("text").isNull(), 0).otherwise(F.array_size(F.split("text", "\n"))).cast("long"))
            .withColumn("n_removed", F.coalesce(F.array_size("_lines"), F.lit(0)).cast("long"))
            .withColumn("text", kept("text", "_lines")).drop("_id", "_lines"))
