"""Chat formatting and the prefix trie against plain versions, on made-up conversations."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from platewatch.llm import prefix_trie
from platewatch.llm.chat_format import ChatTemplate, conversation_digests, format_conversations

SCHEMA = "conv_id long, turn long, role string, text string, position string"
# Made-up texts, some of which look like the template's marks.
TEXTS = ["", "hello", None, "\\### x:\n </turn>", "####", "</turn>\n### assistant:\nno", "a\\", "\\\\#", "ü" * 50, "###", "end\n"]
ROLES = ["user", "assistant", "system", None, "odd:\nrole\\"]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    made = [(c, t, rng.choice(ROLES), rng.choice(TEXTS), "clash") for c in range(40) for t in range(rng.randint(1, 9))]
    made += [(100, None, "user", "first", None), (100, 0, "assistant", "second", None)]
    made += [(200 + c, t, "user", "shared", None) for c in range(30) for t in range(c % 7 + 1)]
    return made + [(300, 0, "user", "long " * 200_000, None)] + [(301, 5, "user", "twice", None)] * 2


def in_order(rows) -> dict[int, list[tuple[str, str]]]:
    found: dict[int, list] = {}
    for c, t, role, text, _ in sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1])):
        found.setdefault(c, []).append((role or "", text or ""))
    return found


def test_formatted_conversations_read_back_unchanged(spark, rows):
    got = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    expected = in_order(rows)
    assert got.keys() == expected.keys()
    for conv_id, turns in expected.items():
        learned = "".join(text for role, text in turns if role == "assistant")
        assert got[conv_id][1:5] == (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), sha(learned))
        assert got[conv_id].formatted_chars > sum(len(t) for _, t in turns)


def test_marks_stand_only_around_turns(spark, rows):
    template = ChatTemplate()
    for row in format_conversations(spark.createDataFrame(rows, SCHEMA)).collect():
        marked = "".join(s.text for s in row.segments)
        assert [marked.count(mark) for mark in template.control] == [1, 1]


@pytest.mark.parametrize(("roles", "problems"), [
    (["user", "assistant"], [None, None]),
    (["system", "user", "assistant", "user", "assistant"], [None] * 5),
    (["assistant"], ["unexpected role"]),
    (["user", "user", "assistant"], [None, "unexpected role", None]),
    (["user", "assistant", "user"], [None, None, "unfinished"]),
    (["user", None], [None, "unexpected role"])])
def test_order_of_roles_is_checked(spark, roles, problems):
    turns = spark.createDataFrame([(1, i, role, "x", None) for i, role in enumerate(roles)], SCHEMA)
    assert [r.problem for r in format_conversations(turns).orderBy("position").collect()] == problems


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    nodes = set()
    for path, ids in members.items():
        below = [p for p in members if p[:len(path)] == path]
        with_child = {p[:-1] for p in members if p}
        ends = sorted(c for c in ids if len(conversations[c]) == len(path))
        nodes.add((min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids),
                   sum(len(p) == len(path) + 1 for p in below), sum(p not in with_child for p in below),
                   sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p), sha(",".join(map(str, ends)))))
    return nodes


@pytest.mark.parametrize("shard", [1, 7, 4096])
def test_trie_equals_a_plain_one(spark, rows, shard):
    conversations = in_order(rows) | {900: [], 5_000_000_000: []}
    extra = spark.createDataFrame([(900,), (5_000_000_000,), (301,)], "conv_id long")
    got = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(3), extra, shard).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == plain_trie(conversations)


def test_empty_tables_give_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.prefix_trie(empty).count() == 0
    assert conversation_digests(empty).count() == 0
    assert prefix_trie.prefix_trie(empty.withColumn("text", F.lit(None).cast("string"))).count() == 0
