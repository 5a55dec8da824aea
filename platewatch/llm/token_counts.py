"""Token counts of whole texts without producing token ids.

A sentencepiece BPE model never merges across certain borders (before a space,
around a line break, after a word).  Texts are cut there into pre-tokens, each
distinct pre-token of the corpus is counted once, and a document's count is
the sum over its pre-token frequencies.

Word frequencies are very uneven, so the counts of the most frequent
pre-tokens (a fixed number) are broadcast and summed where the text is read;
only the rare remainder is shuffled to meet its counts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewatch.llm.tables import slices
from platewatch.session import materialize

# Frequent pre-tokens whose counts are broadcast: at most this many, each at
# most FREQUENT_LENGTH characters long (about 30 MB in a Python worker).
FREQUENT_PRETOKENS = 250_000
FREQUENT_LENGTH = 40

# Partial frequencies held by a task before it passes them on.
PARTIAL_ENTRIES = 200_000


def pretoken_pattern(processor: sentencepiece.SentencePieceProcessor) -> str:
    """A pattern cutting text only where no piece of the model spans the cut.

    Cuts fall before spaces, around line breaks, and between a letter and a
    following character that is neither letter nor space.  Letters that some
    piece joins to such a character count as non-letters.
    """
    pieces = [processor.id_to_piece(i) for i in range(len(processor))
              if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i))]
    if any("\n" in piece or "▁" in piece.lstrip("▁") for piece in pieces):
        raise ValueError("pieces of this model span spaces or line breaks")
    joined = {a for piece in pieces for a, b in zip(piece, piece[1:])
              if re.match(r"[^\W\d_]", a) and not re.match(r"[^\W\d_]", b)}
    letter = r"[^\W\d_" + re.escape("".join(sorted(joined))) + "]"
    other = rf"(?:(?!{letter})[^ \n])" if joined else r"(?:[\W\d_](?<![ \n]))"
    return rf" *{other}*{letter}+| *{other}+| +|\n"


def load_processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def pretokens(text: str, find) -> list[str]:
    """Pre-tokens of a text; the model puts one space in front and reads U+2581 as a space."""
    return find(" " + text.replace("▁", " ")) if text else []


def count_pieces(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    """Tokens of each distinct pre-token, behind a line break so that no space is added to it."""
    processor = load_processor(model)
    border = len(processor.encode("\n"))
    for batch in batches:
        found = batch.column("pretoken").to_pylist()
        tokens = [len(ids) - border for ids in processor.encode(["\n" + p for p in found], num_threads=1)]
        yield pa.RecordBatch.from_arrays([batch.column("pretoken"), batch.column("uses"), pa.array(tokens, pa.int64())],
                                         ["pretoken", "uses", "n_tokens"])


def count_vocabulary(docs: DataFrame, model: bytes) -> DataFrame:
    """``pretoken, uses, n_tokens`` over all texts, one row per distinct pre-token."""
    pattern = pretoken_pattern(load_processor(model))

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, uses = re.compile(pattern).findall, Counter()

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(uses.keys(), pa.string()), pa.array(uses.values(), pa.int64())],
                                             ["pretoken", "uses"])
            uses.clear()
            return out

        for batch in slices(batches):
            for text in batch.column(0).to_pylist():
                uses.update(pretokens(text or "", find))
            if len(uses) > PARTIAL_ENTRIES:
                yield flush()
        yield flush()

    uses = (docs.select("text").mapInArrow(partial, "pretoken string, uses long")
            .groupBy("pretoken").agg(F.sum("uses").alias("uses")))
    return uses.mapInArrow(lambda batches: count_pieces(batches, model), "pretoken string, uses long, n_tokens long")


def most_frequent(vocabulary: DataFrame, most: int) -> dict[str, int]:
    """Token counts of the most used pre-tokens, at most ``most`` of them.

    Uses are first counted by size class, so that only the chosen rows reach the driver.
    """
    short = vocabulary.where(F.length("pretoken") <= FREQUENT_LENGTH)
    size_class = F.floor(F.log2("uses") * 8)
    total, least = 0, None
    for row in short.groupBy(size_class.alias("size")).count().orderBy(F.desc("size")).collect():
        total += row["count"]
        if total > most:
            break
        least = row["size"]
    if least is None:
        return {}
    return {row["pretoken"]: row["n_tokens"] for row in
            short.where(size_class >= least).select("pretoken", "n_tokens").collect()}


def count_tokens(docs: DataFrame, model: bytes, limit: int, frequent: int = FREQUENT_PRETOKENS) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every document.

    ``model`` is a serialised sentencepiece BPE model.  Counts exclude begin
    and end tokens; NULL and empty texts have none.  Rows that repeat both
    ``doc_id`` and text are one document; an empty table gives no rows.
    ``frequent`` bounds the pre-tokens whose counts are broadcast.
    """
    pattern = pretoken_pattern(load_processor(model))
    vocabulary = materialize(count_vocabulary(docs, model))
    shared = docs.sparkSession.sparkContext.broadcast(most_frequent(vocabulary, frequent))

    def frequencies(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        find, known = re.compile(pattern).findall, shared.value
        kind = pa.struct([("known_tokens", pa.int64()), ("rare", pa.list_(pa.struct([("pretoken", pa.string()), ("uses", pa.int64())])))])
        for column in arrays:
            rows = []
            for text in column:
                rare, tokens = Counter(), 0
                for pretoken in pretokens(text.as_py() or "", find):
                    n = known.get(pretoken)
                    if n is None:
                        rare[pretoken] += 1
                    else:
                        tokens += n
                rows.append({"known_tokens": tokens, "rare": [{"pretoken": p, "uses": n} for p, n in rare.items()]})
            yield pa.array(rows, kind)

    frequencies.__annotations__ = {"arrays": Iterator[pa.Array], "return": Iterator[pa.Array]}
    counted = F.arrow_udf(frequencies, "known_tokens long, rare array<struct<pretoken: string, uses: long>>")
    per_text = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                           F.xxhash64("text").alias("text_hash"), counted(F.col("text")).alias("found"))
    return sum_tokens(per_text, vocabulary, limit)


def sum_tokens(per_text: DataFrame, vocabulary: DataFrame, limit: int) -> DataFrame:
    """Join rare pre-tokens to their counts and sum per document."""
    # Each text adds one entry of its own, under a key that no pre-token has.  It
    # alone carries the size and the tokens already known, so the others stay small.
    own = F.struct(F.concat_ws("", F.lit("\n\n"), F.col("doc_id").cast("string")).alias("pretoken"),
                   F.col("found.known_tokens").alias("uses"), F.col("n_bytes"))
    rare = F.transform("found.rare", lambda entry: F.struct(
        entry["pretoken"].alias("pretoken"), entry["uses"].alias("uses"), F.lit(None).cast("long").alias("n_bytes")))
    rows = per_text.select("doc_id", "text_hash", F.inline(F.concat(F.array(own), rare)))
    tokens = F.sum(F.col("uses") * F.coalesce("n_tokens", F.lit(1)))
    return (rows.join(vocabulary.select("pretoken", "n_tokens"), "pretoken", "left")
            .groupBy("doc_id", "text_hash")
            .agg(F.max("n_bytes").alias("n_bytes"), (tokens / F.count("n_bytes")).cast("long").alias("n_tokens"))
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
