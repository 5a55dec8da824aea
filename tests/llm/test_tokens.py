"""Encoding, decoding and counting against the tokenizer libraries themselves."""

from __future__ import annotations

import base64
import os

import numpy as np
import pytest
import regex
import sentencepiece
import tiktoken
from pyspark.sql import functions as F

from platewatch.llm import bpe, token_counts
from tests.llm.corpus import documents, random_texts

ODD_TEXTS = [
    "", None, " ", "  two  spaces ", "tab\tand\nlines\r\n\n\n end  ", "it's they'll I'D", "123 4567 ½ ²x x².",
    "<s></s><|endoftext|> <unk>", "▁already ▁▁marked", "emoji 👩‍👩‍👧 and नमस्ते दुनिया, 日本語。", "\x00\x1c\x1d\x85\u2003\u180e\u200b x",
    "a" * 5000, "word " * 3000, "    " * 50, "Ünï-cödé… “quotes” — dash", "x.y,z;w!?(a)[b]{c}", "end with space ", "\n", " \n ",
]


# Letters and numbers that Unicode got lately, beside older ones.
NEW_CHARACTERS = ["a\u088fb", " \u088f\u088f!?", "12\U00011de0 3", "x \ua7ce\u0558y 1\U00016ff4", "\U00012550\U000323b0 漢字 word"]


@pytest.fixture(scope="module")
def texts():
    return ODD_TEXTS + NEW_CHARACTERS + random_texts(1, 60)


def test_byte_level_ids_match_the_library(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    rows = bpe.encode_documents(documents(spark, texts), path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = library.encode_ordinary(texts[row.doc_id] or "")
        assert np.frombuffer(row.token_ids, "<u4").tolist() == expected
        assert row.n_tokens == len(expected)
        assert bytes(row.decoded) == (texts[row.doc_id] or "").encode()


def test_split_rules_name_newer_characters_by_ranges():
    newer, exact = bpe.split_rules()
    assert len(exact) < len(newer)
    assert set(regex.findall(bpe.character_class(newer), "".join(map(chr, range(0x110000))))) == newer


def test_encoding_keeps_rows_and_replaces_clashing_columns(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = documents(spark, ["the", "the"]).withColumn("doc_id", F.lit(5)).withColumn("n_tokens", F.lit("old"))
    assert [r.n_tokens for r in bpe.encode_documents(docs, path).collect()] == [1, 1]
    assert bpe.encode_documents(docs.limit(0), path).count() == 0


def test_encoding_and_decoding_share_a_python_worker(spark, capsys):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    bpe.encode_documents(documents(spark, ["the"]), path).explain("simple")
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


@pytest.mark.parametrize("frequent", [0, 50, 100_000])
def test_token_counts_match_the_library(spark, texts, frequent):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    docs = documents(spark, texts)
    rows = token_counts.count_tokens(docs.union(docs.where("doc_id < 9")), model, 100, frequent).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for row in rows:
        text = texts[row.doc_id] or ""
        n = len(library.encode(text))
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n, n > 100), text[:60]
