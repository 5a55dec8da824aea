"""Benchmark decontamination by suffix arrays over the training documents.

Each task sorts the word suffixes of a shard of documents and looks every
suffix of the benchmark texts up by binary search.  A benchmark window (a
fixed number of consecutive words, or the whole text if it is shorter) that
occurs marks all its words in the documents.  Occurrences of neighbouring
windows side by side make up longer verbatim matches; of each benchmark text the
longest match is kept, with its place in both texts.

Benchmark texts are sent to the tasks in blocks of bounded size; a larger
benchmark takes more passes over the documents, not more memory.  Words that
no benchmark text of the block holds end a suffix, because no match can cross
them, and suffixes ended before a full window are left out of the array.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from platewatch.llm.tables import slices, utf8
from platewatch.session import materialize

WINDOW = 10
# Words of benchmark text per pass, and words of documents per suffix array.
BLOCK_WORDS = 1_000_000
SHARD_WORDS = 2_000_000

# Letters, digits and all non-ASCII bytes make words; A-Z is lower-cased.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def split_words(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


@dataclass(frozen=True)
class BenchmarkBlock:
    """Benchmark words as numbers from 1, and the windows: first word, length, place in the text and item of each."""

    numbers: dict[bytes, int]
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    places: np.ndarray
    items: list


def make_block(rows: list[tuple], window: int) -> BenchmarkBlock:
    numbers: dict[bytes, int] = {}
    words, starts, lengths, places, items = [], [], [], [], []
    for item, text in rows:
        found = [numbers.setdefault(w, len(numbers) + 1) for w in split_words(text)]
        size = min(window, len(found))
        count = len(found) - size + 1 if found else 0
        starts += range(len(words), len(words) + count)
        lengths += [size] * count
        places += range(count)
        items += [item] * count
        words += found
    return BenchmarkBlock(numbers, np.array(words, np.int64), np.array(starts, np.int64),
                          np.array(lengths, np.int64), np.array(places, np.int64), items)


def benchmark_blocks(benchmark: DataFrame, window: int, block_words: int) -> Iterator[BenchmarkBlock]:
    """Read the benchmark in blocks of about ``block_words`` words, one block at a time."""
    rows, size = [], 0
    for row in benchmark.select("item_id", F.col("text").cast("binary").alias("text")).toLocalIterator():
        rows.append((row["item_id"], bytes(row["text"] or b"")))
        size += len(split_words(rows[-1][1]))
        if size >= block_words:
            yield make_block(rows, window)
            rows, size = [], 0
    if rows:
        yield make_block(rows, window)


def suffix_array(words: np.ndarray, depth: int, heads: np.ndarray) -> np.ndarray:
    """Suffixes sorted by their first ``depth`` words, all of them known and the first one of ``heads``."""
    unknown = np.append(np.flatnonzero(words == 0), len(words))
    first = np.zeros(max(words.max(initial=0), heads.max(initial=0)) + 1, bool)
    first[heads] = True
    suffixes = np.flatnonzero(first[words])
    suffixes = suffixes[unknown[np.searchsorted(unknown, suffixes)] - suffixes >= depth]
    return suffixes[np.lexsort([words[suffixes + i] for i in reversed(range(depth))])]


def search(words: np.ndarray, suffixes: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every window (a row of words), the range of suffixes that start with it: binary search, word by word."""

    def bound(a: np.ndarray, b: np.ndarray, depth: int, wanted: np.ndarray) -> np.ndarray:
        """First place in [a, b) whose word at ``depth`` is at least ``wanted``."""
        while (open_ := a < b).any():
            middle = np.minimum((a + b) // 2, len(suffixes) - 1)
            less = words[suffixes[middle] + depth] < wanted
            a, b = np.where(open_ & less, middle + 1, a), np.where(open_ & ~less, middle, b)
        return a

    low, high = np.zeros(len(windows), np.int64), np.full(len(windows), len(suffixes), np.int64)
    for depth in range(windows.shape[1]):
        live = np.flatnonzero(low < high)
        wanted = windows[live, depth]
        low[live], high[live] = (bound(low[live], high[live], depth, wanted),
                                 bound(low[live], high[live], depth, wanted + 1))
    return low, high


def joined_runs(places: np.ndarray, length: int, before: tuple[np.ndarray, np.ndarray] | None) -> np.ndarray:
    """Words matched up to the end of a window at each place; ``before`` has the places and runs of the window before."""
    runs = np.full(len(places), length)
    if before is not None:
        at = np.minimum(np.searchsorted(before[0], places - 1), len(before[0]) - 1)
        runs = np.where(before[0][at] == places - 1, before[1][at] + 1, runs)
    return runs


def match_shard(texts: list[np.ndarray], block: BenchmarkBlock) -> list[tuple[int, np.ndarray, list[tuple]]]:
    """For each text that holds a window: its place in ``texts``, a mask of hit words and the matches.

    There is one match per benchmark text, the longest: ``(item, words, place in
    the text, place in the item)``.
    """
    # A zero after each text keeps matches inside it.
    words = np.concatenate([np.append(t, 0) for t in texts])
    ends = np.cumsum([len(t) + 1 for t in texts])
    marks, longest = np.zeros(len(words) + 1, np.int64), {}
    for length in np.unique(block.lengths):
        chosen = np.flatnonzero(block.lengths == length)
        windows = block.words[block.starts[chosen][:, None] + np.arange(length)]
        suffixes = suffix_array(words, int(length), windows[:, 0])
        if not len(suffixes):
            continue
        low, high = search(words, suffixes, windows)
        last, before = -1, None
        for i in np.flatnonzero(low < high):
            places = np.sort(suffixes[low[i]:high[i]])
            np.add.at(marks, places, 1)
            np.add.at(marks, places + length, -1)
            at = block.places[chosen[i]]
            runs = joined_runs(places, int(length), before if last == i - 1 and at else None)
            last, before = i, (places, runs)
            held_by = np.searchsorted(ends, places, "right")
            best = np.lexsort((-runs, held_by))
            for j in best[np.unique(held_by[best], return_index=True)[1]]:
                text, run = int(held_by[j]), int(runs[j])
                found = longest.setdefault(text, {})
                if run > found.get(block.items[chosen[i]], (0,))[0]:
                    start = ends[text] - len(texts[text]) - 1
                    found[block.items[chosen[i]]] = (run, int(places[j] - start + length - run), int(at + length - run))
    hit = np.cumsum(marks) > 0
    return [(text, hit[ends[text] - len(texts[text]) - 1:ends[text] - 1], [(item, *match) for item, match in found.items()])
            for text, found in longest.items()]


MATCH_FIELDS = ("words", "doc_place", "item_place")


def match_documents(docs: DataFrame, block: BenchmarkBlock, item_type: DataType) -> DataFrame:
    """``doc_id, row, n_words, hits, matches`` per row of ``docs``; ``hits`` are the places of hit words."""
    shared = docs.sparkSession.sparkContext.broadcast(block)
    match_type = pa.list_(pa.struct([("item_id", to_arrow_type(item_type)), *((f, pa.int32()) for f in MATCH_FIELDS)]))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        number = block.numbers.get
        ids, rows, texts, size = [], [], [], 0

        def flush() -> pa.RecordBatch:
            hits, matches = [None] * len(texts), [None] * len(texts)
            for text, hit, found in match_shard(texts, block):
                hits[text] = np.flatnonzero(hit)
                matches[text] = [dict(zip(("item_id", *MATCH_FIELDS), m)) for m in found]
            return pa.RecordBatch.from_arrays(
                [pa.concat_arrays(ids), pa.concat_arrays(rows), pa.array(map(len, texts), pa.int64()),
                 pa.array(hits, pa.list_(pa.int32())), pa.array(matches, match_type)],
                ["doc_id", "row", "n_words", "hits", "matches"])

        for batch in slices(batches):
            ids.append(batch.column("doc_id"))
            rows.append(batch.column("row"))
            for text in utf8(batch.column("text")):
                texts.append(np.array([number(w, 0) for w in split_words(text)], np.int64))
                size += len(texts[-1])
            if size >= SHARD_WORDS:
                yield flush()
                ids, rows, texts, size = [], [], [], 0
        if texts:
            yield flush()

    kind = docs.schema["doc_id"].dataType.simpleString()
    fields = ", ".join(f"{f}: int" for f in MATCH_FIELDS)
    return docs.select("doc_id", "row", "text").mapInArrow(
        match, f"doc_id {kind}, row long, n_words long, hits array<int>, "
               f"matches array<struct<item_id: {item_type.simpleString()}, {fields}>>")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``doc_id, n_words, n_hit, matches`` for every row of ``docs``.

    ``n_hit`` counts words inside any occurrence of a benchmark window.
    ``matches`` has an entry for each benchmark text with a window in the document:
    the longest verbatim match, as ``item_id``, its ``words``, and the places (from
    0) of its first word in the document and in the item.  NULL and empty texts
    have no words; an empty benchmark hits nothing.  Rows that repeat a ``doc_id``
    are judged one by one.

    One block of benchmark texts is held at a time, on the driver as in the tasks.
    """
    item_type = benchmark.schema["item_id"].dataType
    blocks = benchmark_blocks(benchmark, window, block_words)
    block, following = next(blocks, make_block([], window)), next(blocks, None)
    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    if following is None:
        found = match_documents(rows, block, item_type)
    else:
        # Every pass has to see the same row numbers, so they are written first.
        rows, passes = materialize(rows), []
        while block:
            passes.append(materialize(match_documents(rows, block, item_type)))
            block, following = following, next(blocks, None)
        found = reduce(DataFrame.unionByName, passes).groupBy("row").agg(
            F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
            F.array_distinct(F.flatten(F.collect_list("hits"))).alias("hits"),
            F.flatten(F.collect_list("matches")).alias("matches"))
    return found.select("doc_id", "n_words", F.coalesce(F.array_size("hits"), F.lit(0)).cast("long").alias("n_hit"),
                        F.coalesce("matches", F.array().cast(found.schema["matches"].dataType)).alias("matches"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without documents that hold a benchmark window."""
    hit = contamination(docs, benchmark, window).where("n_hit > 0").select("doc_id").distinct()
    return docs.join(hit, "doc_id", "left_anti")
