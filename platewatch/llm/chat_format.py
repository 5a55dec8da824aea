"""Chat formatting: conversations as marked text with a loss flag on every piece.

A :class:`ChatTemplate` declares the marks around a turn, the roles a model
learns from, and which role may follow which.  The turns of a conversation pass
through a finite-state machine over roles in order; each turn gives its marks
and its text as separate segments, so that the loss covers nothing but the text.
Marks that a text holds itself are broken up by an escape character and come
back when the output is read.

A conversation is one sequence, so one task reads it, but turn by turn: memory
does not grow with its length.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewatch.llm.tables import slices

# State of the machine before the first turn.
START = ""
# Rows and characters after which finished rows leave a task.
BATCH_ROWS = 1_024
BATCH_CHARS = 8_000_000

SEGMENTS = "array<struct<text: string, loss: boolean>>"
DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                     ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
                     ("problem", pa.string())])


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around a turn, roles under the loss, and the order of roles.

    ``follows`` maps each state (the last role, ``START`` at first) to the roles
    that may come next; a conversation may end after a role of ``final``.
    """

    turn_start: str = "### "
    role_end: str = ":\n"
    turn_end: str = "\n</turn>\n"
    control: tuple[str, ...] = ("###", "</turn>")
    escape: str = "\\"
    learned: frozenset[str] = frozenset({"assistant"})
    follows: Mapping[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    final: frozenset[str] = frozenset({"assistant"})

    def escaped(self, text: str, *more: str) -> str:
        """``text`` without any control string (or one of ``more``): each is broken after its first character."""
        starts = [f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in (*self.control, *more)]
        pattern = f"({re.escape(self.escape)})|({'|'.join(starts)})"
        return re.sub(pattern, lambda found: found[0] + self.escape, text)

    def unescaped(self, text: str) -> str:
        """The text that :meth:`escaped` was given."""
        return re.sub(f"{re.escape(self.escape)}(.)", r"\1", text, flags=re.DOTALL)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """Marked text of one turn in pieces, each with its loss flag."""
        head = self.turn_start + self.escaped(role, self.role_end) + self.role_end
        return [(head, False), (self.escaped(text), role in self.learned), (self.turn_end, False)]

    def read_turn(self, marked: str) -> tuple[str, str]:
        """Role and text of a marked turn."""
        role, text = marked.removeprefix(self.turn_start).removesuffix(self.turn_end).split(self.role_end, 1)
        return self.unescaped(role), self.unescaped(text)

    def problem(self, state: str, role: str, last: bool) -> str | None:
        """What is wrong with ``role`` coming after ``state``, if anything."""
        if role not in self.follows.get(state, self.follows[START]):
            return "unexpected role"
        return "unfinished" if last and role not in self.final else None


def in_batches(rows: Iterator[tuple], schema: pa.Schema, size=lambda row: 0) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of bounded length; ``size`` gives the characters of a row."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += size(row)
        if len(held) >= BATCH_ROWS or chars >= BATCH_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def read_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples, a few hundred at a time."""
    for batch in slices(batches):
        yield from zip(*(column.to_pylist() for column in batch.columns))


def format_turns(rows: Iterator[tuple], template: ChatTemplate) -> Iterator[tuple]:
    """``(conv_id, position, segments, problem)`` of turns that come in order."""
    for conv_id, turns in groupby(rows, itemgetter(0)):
        state = START
        for position, (turn, following) in enumerate(pairwise(chain(turns, [None]))):
            role, text = turn[1] or "", turn[2] or ""
            pieces = [{"text": t, "loss": loss} for t, loss in template.segments(role, text)]
            yield conv_id, position, pieces, template.problem(state, role, following is None)
            state = role


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """``conv_id, position, segments, problem``: one row per turn, with its marked text in segments.

    The segments of a conversation, put together by ``position``, are its
    training text; ``loss`` tells which of them a model learns.  ``problem`` is
    ``unexpected role`` where the machine allows no such turn (it goes on from
    there), ``unfinished`` at a last turn that can't be one, else NULL.

    Turns are ordered by ``turn`` (NULL first), then role and text; a NULL role
    or text counts as empty.  Repeated rows are turns of their own, rows without
    ``conv_id`` form one conversation, further columns are ignored, and an empty
    table gives no rows.  The rows of a conversation stay together and in order
    in one partition.
    """
    text = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("segments", text), ("problem", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_batches(format_turns(read_rows(batches), template), schema, lambda row: len(row[2][1]["text"]))

    ordered = (turns.select(F.col("conv_id").cast("long"), "role", "text", "turn")
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return (ordered.select("conv_id", "role", "text")
            .mapInArrow(run, f"conv_id long, position long, segments {SEGMENTS}, problem string"))


def digest_turns(rows: Iterator[tuple], template: ChatTemplate) -> Iterator[tuple]:
    """One row of :data:`DIGESTS` per conversation, read from formatted turns that come in order."""
    for conv_id, turns in groupby(rows, itemgetter(0)):
        all_turns, learned = hashlib.sha256(), hashlib.sha256()
        count = loss_chars = chars = 0
        problem = None
        for _, _, segments, found in turns:
            marked = "".join(s["text"] for s in segments)
            role, text = template.read_turn(marked)
            loss = template.unescaped("".join(s["text"] for s in segments if s["loss"]))
            all_turns.update(f"{role}\n{text}\n".encode())
            learned.update(loss.encode())
            count, loss_chars, chars = count + 1, loss_chars + len(loss), chars + len(marked)
            problem = problem or found
        yield conv_id, count, all_turns.hexdigest(), loss_chars, learned.hexdigest(), chars, problem


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format conversations, read the output back, and give one row of figures for each.

    ``n_turns`` and ``turns_sha256`` (role, line feed, text, line feed per turn)
    cover what was read back; ``loss_chars`` and ``loss_sha256`` the text under the
    loss; ``formatted_chars`` the marked text; ``problem`` is the first one found.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_batches(digest_turns(read_rows(batches), template), DIGESTS)

    return format_conversations(turns, template).mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
             "formatted_chars long, problem string")
