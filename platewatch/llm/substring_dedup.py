"""Substring deduplication: remove passages that already stand earlier in the corpus.

A window is a fixed number of consecutive words.  Every word inside a window
whose word sequence starts earlier in the corpus is removed.

1. Each window names an anchor: the short word group in it with the smallest
   hash.  Equal windows name equal anchors, and neighbouring windows share one,
   so anchors are several times fewer than windows.
2. Anchors that occur once are dropped.  Only windows of the others can repeat.
3. Those windows are grouped by hash; the group keeps its earliest place.
4. A document loses the windows that aren't the earliest of their group.

Texts travel compressed, and no group is ever gathered: a passage that a third
of the corpus shares is reduced to its earliest place before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewatch.llm.tables import slices, utf8
from platewatch.session import materialize

WINDOW = 20
ANCHOR_WORDS = 8
REMEMBERED_WORDS = 500_000


class WordHashes(dict):
    """64-bit hash of each word, remembered for as long as it fits."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def hash_groups(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every group of ``size`` consecutive words, by doubling."""
    total, length, at = np.zeros(max(0, len(hashes) - size + 1), np.uint64), 1, 0
    part = hashes
    while size >> (length.bit_length() - 1):
        if size & length:
            total = mix(total + part[at:at + len(total)] + np.uint64(at))
            at += length
        part = mix(part[:-length] * np.uint64(3) + part[length:]) if len(part) > length else part[:0]
        length *= 2
    return total


def anchors(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window its anchor's place, and the hash of the word group at every place."""
    size = min(ANCHOR_WORDS, window)
    groups = hash_groups(hashes, size)
    if len(hashes) < window:
        return np.empty(0, np.int64), groups
    around = np.lib.stride_tricks.sliding_window_view(groups, window - size + 1)
    return np.arange(len(around)) + around.argmin(axis=1), groups


def word_hashes(words: list[bytes], known: WordHashes) -> np.ndarray:
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def repeated_anchors(docs: DataFrame, window: int) -> DataFrame:
    """``doc_id, places``: where each document holds an anchor that occurs more than once."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in slices(batches):
            ids, values, places = [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text"))):
                owners, groups = anchors(word_hashes(text.split(), known), window)
                at = np.unique(owners)
                ids.append(np.full(len(at), doc_id, np.int64))
                values.append(groups[at])
                places.append(at)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(values).view(np.int64)), pa.array(np.concatenate(ids)),
                 pa.array(np.concatenate(places).astype(np.int32))], ["anchor", "doc_id", "place"])

    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by anchor; keep those whose neighbour has the same one."""
        last = None
        for batch in batches:
            rows = pa.Table.from_batches([last, batch] if last else [batch]).combine_chunks()
            values = rows.column("anchor").to_numpy()
            same = values[1:] == values[:-1]
            # The last row waits for the next batch; ``carried`` rows were already paired.
            keep = np.append(False, same) | np.append(same, False)
            if last:
                keep[0] = len(same) > 0 and bool(same[0]) and not paired
            if last and paired and len(same) == 0:
                keep[0] = False
            paired = bool(keep[-1]) or (last is not None and len(values) == 1 and paired)
            yield from rows.filter(pa.array(keep)).select(["doc_id", "place"]).to_batches()
            last = rows.slice(len(values) - 1).to_batches()[0] if len(values) else last

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, "anchor long, doc_id long, place int")
    return (found.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(repeats, "doc_id long, place int")
            .groupBy("doc_id").agg(F.collect_list("place").alias("places")))


def candidate_windows(hashes: np.ndarray, places: list[int], window: int) -> np.ndarray:
    """Starts of the windows whose anchor stands at one of ``places``."""
    owners, _ = anchors(hashes, window)
    repeated = np.zeros(len(hashes) + 1, bool)
    repeated[[p for p in places if p < len(hashes)]] = True
    return np.flatnonzero(repeated[owners])


def earliest_windows(packed: DataFrame, window: int) -> DataFrame:
    """``doc_id, firsts``: starts of candidate windows that stand nowhere earlier."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, unpack = WordHashes(), zstandard.ZstdDecompressor().decompress
        for batch in slices(batches):
            ids, values, starts = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for doc_id, text, places in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "packed", "places"))):
                hashes = word_hashes(unpack(text).split(), known)
                at = candidate_windows(hashes, places, window)
                ids.append(np.full(len(at), doc_id, np.int64))
                values.append(hash_groups(hashes, window)[at])
                starts.append(at)
            # Copies within the slice are reduced to the earliest one here.
            ids, values, starts = map(np.concatenate, (ids, values, starts))
            order = np.lexsort((starts, ids, values))
            order = order[np.append(True, values[order][1:] != values[order][:-1])[:len(order)]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(values[order].view(np.int64)), pa.array(ids[order]), pa.array(starts[order].astype(np.int32))],
                ["window", "doc_id", "start"])

    windows = packed.where("places IS NOT NULL").mapInArrow(find, "window long, doc_id long, start int")
    unit = F.lit(1 << 31).cast("decimal(10,0)")
    first = F.min(F.col("doc_id").cast("decimal(20,0)") * unit + F.col("start")).alias("first")
    return (windows.groupBy("window").agg(first)
            .groupBy(F.floor(F.col("first") / unit).cast("long").alias("doc_id"))
            .agg(F.collect_list(F.pmod("first", unit).cast("int")).alias("firsts")))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` for every document.

    Words are runs without ASCII white space, compared unchanged; the kept
    ones are joined by one space.  Earlier means a smaller ``doc_id``, or an
    earlier start in the same document; windows are judged on the input.  NULL
    and empty texts have no words.  Rows that share a ``doc_id`` stand at the
    same place, so neither counts as earlier than the other.
    """
    def pack(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for column in texts:
            yield pa.array(map(compress, utf8(column)), pa.binary())

    def cut(columns: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        known, unpack = WordHashes(), zstandard.ZstdDecompressor().decompress
        kind = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])
        for batch in columns:
            rows = []
            for text, places, firsts in zip(*(c.to_pylist() for c in batch)):
                words = unpack(text).split()
                gone = np.zeros(len(words) + 1, np.int64)
                if places:
                    repeats = np.setdiff1d(candidate_windows(word_hashes(words, known), places, window), firsts or [])
                    np.add.at(gone, repeats, 1)
                    np.add.at(gone, repeats + window, -1)
                gone = np.cumsum(gone)[:-1] > 0
                kept = [w for w, g in zip(words, gone.tolist()) if not g] if places else words
                rows.append({"n_words": len(words), "n_removed": len(words) - len(kept), "text": b" ".join(kept).decode()})
            yield pa.array(rows, kind)

    pack.__annotations__ = {"texts": Iterator[pa.Array], "return": Iterator[pa.Array]}
    cut.__annotations__ = {"columns": Iterator[tuple[pa.Array, ...]], "return": Iterator[pa.Array]}
    places = materialize(repeated_anchors(docs, window))
    packed = (docs.select(F.col("doc_id").cast("long"), F.arrow_udf(pack, "binary")("text").alias("packed"))
              .join(places, "doc_id", "left"))
    cut_text = F.arrow_udf(cut, "n_words long, n_removed long, text string")
    return (packed.join(earliest_windows(packed, window), "doc_id", "left")
            .select("doc_id", cut_text("packed", "places", "firsts").alias("cut")).select("doc_id", "cut.*"))
