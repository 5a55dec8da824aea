"""Trie of conversation prefixes, walked with vertical bitmaps.

A node is a distinct sequence of first turns; conversations that start with it
are its members.  Turns are dealt out in shards of bounded size.  A shard indexes
(position, turn) to a bitset of its conversations and walks depth first: the
members of a child are the parent's members that also stand under the child's
turn.  Nodes are named by a hash of their turns, so the figures of all shards
add up by name, however many shards a prefix is spread over.

Sums over subtrees come from a second walk.  The smallest member of a node leads
it.  Counting, among a node's members, those that lead a leaf gives its leaves;
adding the text of members that lead nothing yet gives the text saved by
computing each shared prefix once.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewatch.llm.chat_format import in_batches, read_rows
from platewatch.llm.tables import sha256_hex
from platewatch.plans.skew import join_per_key
from platewatch.session import materialize

# A shard ends with the conversation that reaches one of these numbers.
SHARD_CONVERSATIONS = 4_096
SHARD_TURNS = 65_536
NAME_BYTES = 16
ROOT = b""

NODES = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()),
                   ("n_convs", pa.int64()), ("ends", pa.list_(pa.int64()))])
SUMS = pa.schema([("node", pa.binary()), ("n_leaves", pa.int64()), ("saved", pa.int64())])


def child_name(parent: bytes, turn: bytes) -> bytes:
    return hashlib.blake2b(parent + turn, digest_size=NAME_BYTES).digest()


@dataclass
class Conversation:
    """Hashes and lengths of the turns, and what the second walk knows of the conversation."""

    conv_id: int
    turns: list[tuple[bytes, int]] = field(default_factory=list)
    # Depth from which it leads its nodes (None: nowhere), and whether it leads a leaf.
    leads_from: int | None = None
    leads_leaf: bool = False


def cut_shards(rows: Iterator[tuple], most_convs: int) -> Iterator[list[Conversation]]:
    """Shards of conversations from rows ``conv_id, turn, chars, leads_from, alone_from, leads_leaf`` in order.

    A row without ``turn`` names a conversation and may carry marks for the second
    walk, which leaves out nodes from depth ``alone_from`` on.
    """
    shard, size = [], 0
    for conv_id, turns in groupby(rows, itemgetter(0)):
        conversation, alone_from = Conversation(conv_id), None
        for _, turn, chars, leads_from, alone, leads_leaf in turns:
            if turn is not None:
                if alone_from is None or len(conversation.turns) + 1 < alone_from:
                    conversation.turns.append((turn, chars))
            elif leads_leaf is not None:
                conversation.leads_from, conversation.leads_leaf, alone_from = leads_from, leads_leaf, alone
        shard.append(conversation)
        size += len(conversation.turns)
        if len(shard) >= most_convs or size >= SHARD_TURNS:
            yield shard
            shard, size = [], 0
    if shard:
        yield shard


def bitset(places: Iterator[int]) -> int:
    bits = 0
    for i in places:
        bits |= 1 << i
    return bits


def lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def walk(shard: list[Conversation]) -> Iterator[tuple[bytes, bytes | None, int, int, int, int, int]]:
    """``name, parent, depth, members, ending, chars, parent's place`` of every node, depth first.

    ``members`` and ``ending`` are bitsets, bit ``i`` standing for conversation
    ``i`` of the shard; places count the nodes in the order they come.
    """
    postings: dict[tuple[int, bytes], int] = defaultdict(int)
    lengths: dict[int, int] = defaultdict(int)
    for i, conversation in enumerate(shard):
        lengths[len(conversation.turns)] |= 1 << i
        for position, (turn, _) in enumerate(conversation.turns):
            postings[position, turn] |= 1 << i
    waiting = [(ROOT, None, 0, (1 << len(shard)) - 1, 0, -1)]
    place = 0
    while waiting:
        name, parent, depth, members, chars, above = waiting.pop()
        ending = members & lengths.get(depth, 0)
        yield name, parent, depth, members, ending, chars, above
        rest = members ^ ending
        while rest:
            turn, turn_chars = shard[lowest(rest)].turns[depth]
            child = rest & postings[depth, turn]
            rest ^= child
            waiting.append((child_name(name, turn), name, depth + 1, child, turn_chars, place))
        place += 1


def shard_nodes(shard: list[Conversation]) -> Iterator[tuple]:
    """Rows of :data:`NODES`: the nodes of one shard with their members there."""
    for name, parent, depth, members, ending, *_ in walk(shard):
        ends = []
        while ending:
            ends.append(shard[lowest(ending)].conv_id)
            ending &= ending - 1
        yield name, parent, depth, shard[lowest(members)].conv_id, members.bit_count(), ends


def shard_sums(shard: list[Conversation]) -> Iterator[tuple]:
    """Rows of :data:`SUMS`: what the members in one shard add to the subtree of each node."""
    leaves = bitset(i for i, c in enumerate(shard) if c.leads_leaf)
    starting: dict[int, int] = defaultdict(int)
    for i, conversation in enumerate(shard):
        if conversation.leads_from is not None:
            starting[conversation.leads_from] |= 1 << i
    leading = [starting.get(0, 0)]
    for depth in range(1, max(len(c.turns) for c in shard) + 1):
        leading.append(leading[-1] | starting.get(depth, 0))
    nodes = list(walk(shard))
    saved = [chars * (members & ~leading[depth]).bit_count() for _, _, depth, members, _, chars, _ in nodes]
    # Parents come before their children, so going backwards completes each subtree first.
    for place in range(len(nodes) - 1, 0, -1):
        saved[nodes[place][-1]] += saved[place]
    for (name, _, _, members, *_), total in zip(nodes, saved):
        yield name, (members & leaves).bit_count(), total


def in_shards(turns: DataFrame, most_convs: int, rows_of, schema: pa.Schema, ddl: str) -> DataFrame:
    """``rows_of`` every shard of ``turns``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_batches((row for shard in cut_shards(read_rows(batches), most_convs) for row in rows_of(shard)), schema)

    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "hash")
            .select("conv_id", "hash", "chars", "leads_from", "alone_from", "leads_leaf").mapInArrow(run, ddl))


def hashed_turns(turns: DataFrame, others: DataFrame | None) -> DataFrame:
    """Turns as short hashes of role and text, and a row without hash for each of ``others``."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    whole = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    no_marks = [F.lit(None).cast(t).alias(n) for n, t in (("leads_from", "long"), ("alone_from", "long"), ("leads_leaf", "boolean"))]
    rows = turns.select(F.col("conv_id").cast("long"), "turn", F.substring(F.unhex(F.sha2(whole, 256)), 1, NAME_BYTES).alias("hash"),
                        F.length(text).cast("long").alias("chars"), *no_marks)
    if others is None:
        return rows
    return rows.unionByName(others.select(F.col("conv_id").cast("long"), *no_marks), allowMissingColumns=True)


def end_digests(nodes: DataFrame) -> DataFrame:
    """``node, ends_sha256``: hash of the comma-joined ids that end at a node, in ascending order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_batches(digest_ids(read_rows(batches)), pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())]))

    return (nodes.select("node", F.explode("ends").alias("conv_id"))
            .repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(run, "node binary, ends_sha256 string"))


def digest_ids(rows: Iterator[tuple]) -> Iterator[tuple]:
    for node, ids in groupby(rows, itemgetter(0)):
        digest = hashlib.sha256(str(next(ids)[1]).encode())
        for _, conv_id in ids:
            digest.update(b",%d" % conv_id)
        yield node, digest.hexdigest()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None,
                shard_conversations: int = SHARD_CONVERSATIONS) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``conv_id`` is the smallest member, ``depth`` the number of turns,
    ``parent_conv_id`` the smallest member one turn up (root: NULL), ``n_convs``
    the members, ``n_children`` the distinct next turns, ``n_leaves`` the nodes
    without children in the subtree, ``saved_tokens`` the characters that the
    subtree's members share beyond the first of each node, and ``ends_sha256`` a
    hash of the ids that end here.

    Turns are ordered by ``turn`` (NULL first), equal ones by a hash of role and
    text; NULL roles and texts count as empty, and repeated rows as turns of their
    own.  ``conversations`` may name ids that have no turn; they end at the root.
    Further columns are ignored; rows without ``conv_id`` belong to no
    conversation, and without any conversation there are no rows.  The turn hashes of one conversation must fit in a task (a million take 0.2 GB).
    """
    hashed = materialize(hashed_turns(turns.where("conv_id IS NOT NULL"), conversations))
    parts = materialize(in_shards(hashed, shard_conversations, shard_nodes, NODES,
                                  "node binary, parent binary, depth long, conv_id long, n_convs long, ends array<long>"))
    merged = parts.groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))
    children = merged.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = materialize(merged.join(children, "node", "left").fillna(0, ["n_children"]))

    marks = nodes.groupBy("conv_id").agg(
        F.min("depth").alias("leads_from"), F.min(F.when(F.col("n_convs") == 1, F.col("depth"))).alias("alone_from"),
        F.bool_or(F.col("n_children") == 0).alias("leads_leaf"))
    sums = (in_shards(hashed.unionByName(marks, allowMissingColumns=True), shard_conversations, shard_sums, SUMS,
                      "node binary, n_leaves long, saved long")
            .groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens")))
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
                                                   F.col("n_children").alias("siblings"))
    # A node with one member has one leaf below it and shares nothing.
    return (join_per_key(nodes, parents, ["parent"], "siblings", how="left")
            .join(sums, "node", "left").join(end_digests(parts), "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
                    F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"),
                    F.coalesce("ends_sha256", sha256_hex(F.lit(""))).alias("ends_sha256")))
