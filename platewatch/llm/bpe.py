"""Byte-level BPE encoding and decoding of whole texts through sentencepiece.

A rank file (base64 token, space, rank) is turned directly into a sentencepiece
BPE model: every byte is written as one printable character, every token
becomes a piece scored by its negative rank, and normalisation is the identity.
Merging the best-scored pair first is then the same as merging the pair of
lowest rank first.  Texts are cut by the split pattern and each pre-token is
encoded on its own; decoding looks every id up in the inverse mapping.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from platewatch.llm.tables import SLICE_ROWS

SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
                 .replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}")
                 .replace(r"\S", r"\P{White_Space}"))

def newer_characters(kind: str) -> set[str]:
    """Letters (``L``) or numbers (``N``) that the tokenizer library doesn't take for such yet.

    It follows an older Unicode version than the split expressions here.
    """
    known = tiktoken.Encoding(kind, pat_str=rf"\p{{{kind}}}", mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
    here = "".join(regex.findall(rf"\p{{{kind}}}", "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))))
    return set(here) - set(known.decode(known.encode_ordinary(here)))


def character_class(characters: frozenset[str]) -> str:
    """A regular expression for any of ``characters``; neighbours form ranges, which are quick to match."""
    codes = sorted(map(ord, characters))
    firsts = [c for c in codes if chr(c - 1) not in characters]
    lasts = [c for c in codes if chr(c + 1) not in characters]
    return "[" + "".join(f"\\U{a:08X}-\\U{b:08X}" for a, b in zip(firsts, lasts)) + "]"


def split_rules() -> tuple[frozenset[str], str]:
    """The newer characters, and the split pattern that takes them for symbols."""
    characters = frozenset(newer_characters("L") | newer_characters("N"))
    if not characters:
        return characters, SPLIT_PATTERN
    newer = character_class(characters)
    exact = (SPLIT_PATTERN.replace(r"[^\p{White_Space}\p{L}\p{N}]", rf"(?:[^\p{{White_Space}}\p{{L}}\p{{N}}]|{newer})")
             .replace(r" ?\p{L}+", rf" ?(?:(?!{newer})\p{{L}})+").replace(r" ?\p{N}+", rf" ?(?:(?!{newer})\p{{N}})+"))
    return characters, exact


# Bytes 0-255 are written as the characters U+0100-U+01FF, none of which is a space.
BYTE_CHARS = {b: 0x100 + b for b in range(256)}

# Pre-tokens remembered per Python worker, and the longest one worth keeping.
CACHE_ENTRIES = 300_000
CACHE_LENGTH = 64


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a rank file, indexed by rank (ranks run from 0 without gaps)."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


def as_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(BYTE_CHARS)


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the ranks of ``tokens``."""
    model = sentencepiece_model_pb2.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=as_piece(token), score=-float(rank))
    # The format needs an unknown piece; every byte is a token, so it never occurs.
    model.pieces.add(piece="<unk>", score=0.0, type=model.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = model.trainer_spec.BPE
    model.trainer_spec.unk_id = len(tokens)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class Encoder:
    """Text to little-endian 32-bit ids, remembering frequent pre-tokens."""

    def __init__(self, tokens: list[bytes], model: bytes, newer: frozenset[str], exact: str):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.newer, self.split_exactly = newer, regex.compile(exact).findall
        self.known: dict[str, bytes] = {}

    def learn(self, pretokens: set[str]) -> dict[str, bytes]:
        """Ids of pre-tokens; one that is itself a token is that token, without merging."""
        found, rest = {}, []
        for pretoken in pretokens:
            rank = self.ranks.get(pretoken.encode())
            if rank is None:
                rest.append(pretoken)
            else:
                found[pretoken] = rank.to_bytes(4, "little")
        coded = self.processor.encode([as_piece(p.encode()) for p in rest], num_threads=1)
        found.update((p, np.array(ids, "<u4").tobytes()) for p, ids in zip(rest, coded))
        return found

    def encode(self, text: str) -> bytes:
        pretokens = self.split(text)
        new = set(pretokens).difference(self.known)
        if not self.newer.isdisjoint("".join(new)):
            # Such pre-tokens are never remembered, so a text that holds one always gets here.
            pretokens = self.split_exactly(text)
            found = self.learn(set(pretokens))
            return b"".join(map(found.__getitem__, pretokens))
        if new:
            found = self.learn(new)
            if len(self.known) > CACHE_ENTRIES:
                self.known.clear()
                found = self.learn(set(pretokens))
            self.known.update(found)
            ids = b"".join(map(self.known.__getitem__, pretokens))
            for pretoken in new:
                if len(pretoken) > CACHE_LENGTH:
                    del self.known[pretoken]
            return ids
        return b"".join(map(self.known.__getitem__, pretokens))


def encode_and_decode(text: Column, tokens: list[bytes]) -> Column:
    """``ids`` and ``decoded`` of a text: its little-endian unsigned 32-bit token ids, and their bytes put together.

    NULL and empty texts give no ids.  Special strings are ordinary text.  Both
    steps share a Python worker, and results leave it a slice at a time, so that
    memory follows a few hundred texts.
    """
    model = sentencepiece_model(tokens)
    newer, exact = split_rules()

    def convert(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(tokens, model, newer, exact)
        for column in arrays:
            for at in range(0, len(column), SLICE_ROWS):
                ids = [encoder.encode(x or "") for x in column.slice(at, SLICE_ROWS).to_pylist()]
                decoded = [b"".join(map(tokens.__getitem__, np.frombuffer(x, "<u4").tolist())) for x in ids]
                yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())], ["ids", "decoded"])

    convert.__annotations__ = {"arrays": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(convert, "ids binary, decoded binary")(text)


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``docs`` with ``token_ids`` (binary), ``n_tokens`` and ``decoded`` (binary).

    Each row is encoded on its own, so repeated rows stay repeated and an
    empty table gives an empty result.  Existing columns of these names are
    replaced; all others pass through.
    """
    coded = encode_and_decode(F.col("text"), read_ranks(ranks_path))
    return docs.withColumns({"token_ids": coded["ids"], "n_tokens": (F.octet_length(coded["ids"]) / 4).cast("long"),
                             "decoded": coded["decoded"]})
