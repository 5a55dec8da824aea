"""Made-up corpora for the tests: random words with planted copies, and odd rows."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b + c for a in ("ka", "lo", "mi", "su", "te", "zä") for b in ("ra", "no", "vi", "du") for c in ("", "n", "st", "—")]


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(words)).capitalize() + "."


def random_texts(seed: int, count: int) -> list[str | None]:
    """Texts of 0 to 200 words with shared passages, repeated lines, copies, NULL and odd white space."""
    rng = random.Random(seed)
    passages = [sentence(rng, n) for n in (12, 19, 20, 21, 45)]
    texts: list[str | None] = [None, "", " ", "\n\n", "x", "kara " * 60, "a\tb\u00a0c\x0bd  e\r\nf"]
    while len(texts) < count:
        parts = [sentence(rng, rng.randint(1, 40)) for _ in range(rng.randint(1, 5))]
        if rng.random() < 0.5:
            parts.insert(rng.randint(0, len(parts)), rng.choice(passages))
        texts.append(rng.choice("\n ").join(parts))
        if rng.random() < 0.2:
            texts.append(texts[rng.randrange(len(texts))])
        if rng.random() < 0.2:
            words = texts[-1].split(" ") if texts[-1] else ["y"]
            words[rng.randrange(len(words))] = rng.choice(WORDS)
            texts.append(" ".join(words))
    return texts[:count]


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return spark.createDataFrame([(i, t, None, "src0", None if t is None else len(t)) for i, t in enumerate(texts)],
                                 SCHEMA).repartition(3)
