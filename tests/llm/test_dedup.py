"""Deduplication operators against brute force over all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from platewatch.llm import embedding_dedup, line_dedup, simhash, substring_dedup
from tests.llm.corpus import documents, random_texts, sentence


def components(count: int, links: list[tuple[int, int]]) -> list[int]:
    label = list(range(count))
    for _ in range(count):
        old = list(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
        if label == old:
            return label
    return label


def edits(a: str | list[str], b: str | list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, diagonal + (x != y))
    return row[-1]


def test_repeated_passages(spark):
    texts = random_texts(2, 150)
    seen, expected = set(), {}
    for doc_id, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for start in range(len(words) - 19):
            window = tuple(words[start:start + 20])
            if window in seen:
                gone.update(range(start, start + 20))
            seen.add(window)
        expected[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    rows = substring_dedup.remove_repeated_passages(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in rows} == expected
    assert sum(e[1] for e in expected.values()) > 500
    assert substring_dedup.remove_repeated_passages(documents(spark, texts).limit(0)).count() == 0


def test_anchor_repeats_are_found_across_arrow_batches(spark):
    texts = random_texts(3, 60)
    whole = substring_dedup.remove_repeated_passages(documents(spark, texts)).collect()
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        assert sorted(substring_dedup.remove_repeated_passages(documents(spark, texts)).collect()) == sorted(whole)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)


def test_repeated_lines(spark):
    rng = random.Random(4)
    lines = ["", "  ", "ok", "is", "as", "Read more about this topic", "Read more about that topic", "read more about this topic"]
    base = "the quick brown fox jumps over it"
    for _ in range(60):
        at = rng.randrange(len(base))
        lines.append(rng.choice([base[:at] + base[at + 1:], base[:at] + "q" + base[at:], base[:at] + "z" + base[at + 1:], base]))
    texts = [None, ""] + ["\n".join(rng.choice(lines) for _ in range(rng.randint(1, 6))) for _ in range(40)]
    earlier, expected = [], {}
    for doc_id, text in enumerate(texts):
        kept = []
        for line in (text or "").split("\n"):
            x = line.strip()
            near = any(x == y or min(len(x), len(y)) >= line_dedup.LEAST_CHARS and edits(x, y) <= 1 for y in earlier)
            if not x or not near:
                kept.append(line)
            if x:
                earlier.append(x)
        expected[doc_id] = None if text is None else "\n".join(kept)
    rows = line_dedup.drop_repeated_lines(documents(spark, texts)).collect()
    assert {r.doc_id: r.text for r in rows} == expected
    assert line_dedup.drop_repeated_lines(documents(spark, texts).limit(0)).count() == 0


def test_lines_of_documents_delivered_twice_or_without_id(spark):
    line = "the quick brown fox jumps over it"
    docs = spark.createDataFrame([(1, line), (1, line), (2, line + "\n" + line), (None, "other line of the page"),
                                  (3, "other line of the page\nend"), (4, None)], "doc_id long, text string").repartition(4)
    rows = line_dedup.drop_repeated_lines(docs.withColumn("lines", F.lit("x")).withColumn("place", F.lit("y"))).collect()
    assert sorted(((r.doc_id or 0, r.text, r.n_removed) for r in rows), key=str) == [
        (0, "other line of the page", 0), (1, line, 0), (1, line, 0), (2, "", 2), (3, "end", 1), (4, None, 0)]


def test_changed_words_in_long_lines(spark):
    rng = random.Random(8)
    lines = []
    for words in (6, 9, 14, 20, 30):
        for base in [sentence(rng, words) for _ in range(3)]:
            lines.append(base)
            for _ in range(8):
                changed = base.split(" ")
                for _ in range(rng.randint(1, 3)):
                    at = rng.randrange(len(changed))
                    changed[at] = rng.choice(["", "kara", changed[at][:-2] + "m", "so" + changed[at]])
                lines.append(" ".join(changed).strip())
    rng.shuffle(lines)
    lines += [f"{'the same words stand in this long line but for ' * 2}number {i}" for i in range(60)]
    lines += ["", "one " * 50_000 + "end", "one " * 49_999 + "two end"]

    def near(x: str, y: str) -> bool:
        a, b = x.split(), y.split()
        if len(a) >= 10 and len(b) >= 10:
            return abs(len(a) - len(b)) <= 1 and (a[1:] == b[1:] or len(a) < 1000 and edits(a, b) <= 1 or a[:-2] == b[:-2])
        return max(len(a), len(b)) < 10 and min(len(x), len(y)) >= 20 and edits(x, y) <= 1

    expected = [bool(x) and any(x == y or near(x, y) for y in lines[:i]) for i, x in enumerate(lines)]
    rows = line_dedup.drop_repeated_lines(documents(spark, lines)).collect()
    assert [r.n_removed == 1 for r in sorted(rows)] == expected
    assert 20 < sum(expected) < len(lines) - 20


def brute_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark):
    texts = random_texts(5, 150)
    prints = [brute_fingerprint(t) for t in texts]
    links = [(i, j) for j in range(len(texts)) for i in range(j) if (prints[i] ^ prints[j]).bit_count() <= 3]
    label = components(len(texts), links)
    rows = simhash.simhash_groups(documents(spark, texts)).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in rows} == dict(enumerate(zip(prints, label)))
    kept = simhash.keep_one_per_group(documents(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(label))


def test_one_row_stays_of_a_document_delivered_twice(spark):
    first, second, third = random_texts(9, 40)[-3:]
    rows = [(3, first), (3, first), (5, first), (5, second), (5, second), (7, third)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("kept", F.lit("x"))
    kept = simhash.keep_one_per_group(docs)
    assert sorted(map(tuple, kept.collect())) == [(3, first, "x"), (5, second, "x"), (7, third, "x")]


@pytest.mark.parametrize("crowded", [2, 7, 2000])
def test_close_fingerprints_link_however_crowded_a_key_is(spark, crowded):
    rng = random.Random(6)
    centres = [rng.getrandbits(64) for _ in range(4)]
    prints = [0, 0, 2**64 - 1] + [c ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(0, 4))}) for c in centres for _ in range(40)]
    links = [(i, j) for j in range(len(prints)) for i in range(j) if (prints[i] ^ prints[j]).bit_count() <= 3]
    rows = spark.createDataFrame([(i, simhash.signed(p)) for i, p in enumerate(prints)], "doc_id long, fingerprint long")
    found = simhash.near_duplicate_groups(rows, 3, crowded).collect()
    assert [r.component_id for r in sorted(found)] == components(len(prints), links)


@pytest.mark.parametrize("rows_per_cell, block", [(2000, 2000), (40, 15)])
def test_close_vectors(spark, rows_per_cell, block, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CELL_ROWS", rows_per_cell)
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", block)
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(60, 32))
    vectors = [(c + rng.normal(size=32) * rng.choice([0.0, 0.2, 0.3])).astype(np.float32) for c in centres for _ in range(4)]
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 32, 1), (902, [float("nan")] * 32, 1), (903, [None] + [1.0] * 31, 1), (904, rows[0][1], None),
           (905, [1.0, 2.0], 1), (906, [], 1)]
    unit = np.array([r[1] for r in rows]) / np.linalg.norm([r[1] for r in rows], axis=1)[:, None]
    close = unit @ unit.T >= 0.93
    close &= np.equal.outer([r[2] for r in rows], [r[2] for r in rows])
    np.fill_diagonal(close, False)
    label = components(len(rows), [(int(i), int(j)) for i, j in zip(*np.nonzero(close)) if i < j])
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").withColumn("links", F.lit("x"))
    found = {r.vec_id: r for r in embedding_dedup.embedding_groups(table).collect()}
    assert [(found[i].n_links, found[i].component_id, found[i].kept) for i in range(900, 907)] == [(0, i, True) for i in range(900, 907)]
    counted = np.array([found[i].n_links for i in range(len(rows))])
    assert (counted <= close.sum(1)).all() and counted.sum() >= (0.9 if rows_per_cell < 2000 else 1.0) * close.sum() > 0
    if rows_per_cell == 2000:
        assert [found[i].component_id for i in range(len(rows))] == label
    assert embedding_dedup.embedding_groups(table.limit(0)).count() == 0
