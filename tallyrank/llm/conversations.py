"""Conversations brought back to the form a chat model learns from, by the cheapest edits.

A sound conversation is empty, or has an optional system turn and then user and assistant turns in
alternation, the last one the assistant's. Each turn is kept, given another role or deleted, and turns
without text may be inserted. Which edits cost least is found by divide and conquer: costs forward from the
start and backward from the end, for each of the four states that the pattern can be in, meet in the middle
of the conversation. The best crossing there splits the task in two. So memory stays at a
byte for each turn, however long the conversation.

Edits are written as letters: D (delete), I (insert), K (keep), R (another role).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrank.llm.scratch import partitions

SPACE = " \t\n\x0b\f\r"
KEEP, RENAME, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5  # costs; the last is for each truncated turn that stays
FINE, BLANK, DUPLICATE, CUT_OFF = range(4)  # what is wrong with a turn
SYSTEM, USER, ASSISTANT, OTHER = range(4)  # first letters of roles

# States of the pattern: nothing yet, then after a system, a user and an assistant turn.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
_NEXT = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)  # the state after the one user or assistant turn that may follow
_END = ((0, ""), (2 * INSERT, "II"), (INSERT, "I"), (0, ""))  # what completes the pattern
_NEVER = 10**12
_HOPELESS = 20  # a state this much dearer than another one never leads to the cheapest edits


def _edits(kind: int) -> list[list[tuple[int, str]]]:
    """Cheapest edits (cost, letters) from each state to each other one that use up one turn; equal costs by letters."""
    fault, role = divmod(kind, 4)
    stay = TRUNCATED if fault == CUT_OFF else 0
    best = [[(_NEVER, "")] * 4 for _ in STATES]
    for state in STATES:
        at, cost, letters = state, 0, ""
        for _ in range(3):
            ways = [(DELETE, "D", at)]
            if fault in (FINE, CUT_OFF):
                ways.append((RENAME + stay, "R", _NEXT[at]))
                if (role == SYSTEM and at == START) or (role == USER and at != AFTER_USER) or (role == ASSISTANT and at == AFTER_USER):
                    ways.append((KEEP + stay, "K", AFTER_SYSTEM if role == SYSTEM else _NEXT[at]))
            for price, letter, to in ways:
                best[state][to] = min(best[state][to], (cost + price, letters + letter))
            at, cost, letters = _NEXT[at], cost + INSERT, letters + "I"
    return best


_EDITS = [_edits(kind) for kind in range(16)]


@lru_cache(maxsize=100_000)
def _forward(costs: tuple, order: tuple, kind: int) -> tuple[tuple, tuple]:
    """Costs of reaching each state after one more turn, less the least, and the order of the letters that lead there.

    No two states share their letters, and none's are the start of another's: each list ends with an edit
    of the last turn. So the order of longer lists follows from that of the shorter ones.
    """
    ways = [min((costs[p] + _EDITS[kind][p][q][0], order[p], _EDITS[kind][p][q][1]) for p in STATES) for q in STATES]
    least = min(ways)[0]
    rank = sorted(STATES, key=lambda q: ways[q][1:])
    return tuple(w[0] - least if w[0] - least <= _HOPELESS else _NEVER for w in ways), tuple(rank.index(q) for q in STATES)


@lru_cache(maxsize=100_000)
def _backward(costs: tuple, kind: int) -> tuple:
    """Costs from each state to the end with one more turn before it, less the least."""
    ways = [min(_EDITS[kind][p][q][0] + costs[q] for q in STATES) for p in STATES]
    least = min(ways)
    return tuple(w - least if w < _NEVER else _NEVER for w in ways)


def cheapest_edits(turns: bytes) -> str:
    """The letters of the cheapest edits, the least in ASCII order among equals; a turn is ``4 * fault + role``."""
    letters: list[str] = []
    todo: list[tuple[bytes, int, int | None]] = [(turns, START, None)] if turns else []
    while todo:
        part, start, end = todo.pop()
        if len(part) == 1:
            ways = _EDITS[part[0]][start]
            if end is None:
                letters.append(min((w[0] + e[0], w[1] + e[1]) for w, e in zip(ways, _END))[1])
            else:
                letters.append(ways[end][1])
            continue
        middle = len(part) // 2
        costs = tuple(0 if s == start else _NEVER for s in STATES)
        order = tuple(STATES)
        for kind in part[:middle]:
            costs, order = _forward(costs, order, kind)
        rest = tuple(_END[s][0] if end is None else 0 if s == end else _NEVER for s in STATES)
        for kind in reversed(part[middle:]):
            rest = _backward(rest, kind)
        crossing = min(STATES, key=lambda s: (costs[s] + rest[s], order[s]))
        todo += [(part[middle:], crossing, end), (part[:middle], start, crossing)]
    return "".join(letters)


def _runs(ids: pa.Array) -> Iterator[tuple[int | None, int, int]]:
    """Runs of equal ids (id, from, to); null equals null."""
    if len(ids):
        value, null = ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False)
        edge = np.flatnonzero((value[1:] != value[:-1]) | (null[1:] != null[:-1])) + 1
        for a, b in zip([0, *edge.tolist()], [*edge.tolist(), len(ids)]):
            yield ids[a].as_py(), a, b


_AUDITS = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"
)


def _audit(conv: int | None, turns: bytes, first: int | None, last: int | None, numbers: int) -> tuple:
    kinds = np.frombuffer(turns, np.uint8)
    fault, role = kinds // 4, kinds % 4
    pair = role[:-1] * 4 + role[1:]
    illegal = ~np.isin(pair, [SYSTEM * 4 + USER, USER * 4 + ASSISTANT, ASSISTANT * 4 + USER])
    audit = cheapest_edits(turns)
    letters = np.frombuffer(audit.encode(), np.uint8)
    own = letters[letters != ord("I")]
    cost = sum(audit.count(letter) * price for letter, price in (("R", RENAME), ("D", DELETE), ("I", INSERT)))
    cost += TRUNCATED * int(((fault == CUT_OFF) & (own != ord("D"))).sum())
    gaps = 0 if first is None else last - first + 1 - numbers
    counts = np.bincount(fault, minlength=4).tolist()
    return (conv, gaps, counts[BLANK], counts[DUPLICATE], counts[CUT_OFF], int(illegal.sum()), cost, audit)


def _find_audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [column.split()[0] for column in _AUDITS.split(", ")]
    types = [pa.int64()] * 7 + [pa.string()]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    now = None  # conversation, kinds of its turns, first and last turn number, how many numbers
    for batch in batches:
        done = []
        kinds, turn = batch["kind"].to_numpy().astype(np.uint8), batch["turn"]
        for conv, a, b in _runs(batch["conv_id"]):
            if now is None or now[0] != conv:
                done += [_audit(now[0], bytes(now[1]), *now[2:])] if now else []
                now = [conv, bytearray(), None, None, 0]
            now[1] += kinds[a:b].tobytes()
            numbers = turn[a:b].drop_null().to_numpy()  # in ascending order
            if len(numbers):
                now[4] += int((np.diff(numbers) != 0).sum()) + (now[3] != numbers[0])
                now[2], now[3] = int(numbers[0]) if now[2] is None else now[2], int(numbers[-1])
        if done:
            yield table(done)
    if now:
        yield table([_audit(now[0], bytes(now[1]), *now[2:])])


def _turns(rows: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return rows.select(
        F.col(conv_col).cast("bigint").alias("conv_id"),
        F.col(turn_col).cast("bigint").alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        text.alias("text"),
        F.left(text, F.lit(64)).alias("opening"),
        F.unhex(F.sha2(text, 256)).alias("mark"),
    )


# Turns without a number come first. Turns of one number stand in the order of their role and text; two texts that open alike, in that of their digests.
_ORDER = ("turn", "role", "opening", "mark")


def conversation_audits(
    rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that mend it.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` (role and text occurred earlier) and ``truncated``
    (no ``.``, ``!`` or ``?`` at the end) turns are counted by the first that applies; ``illegal`` counts
    neighbours whose roles may not follow each other. ``cost`` and ``audit`` are those of the edits.
    Turns without a number come first. Null texts are blank, null roles fit nowhere, and null ids are one conversation.
    Texts stay where they are: only marks of them are shuffled, and a conversation takes a byte a turn in its task.
    """
    rows = _turns(rows, conv_col, turn_col, role_col, text_col)
    end = F.rtrim("text", F.lit(SPACE))
    first = F.left("role", F.lit(1))
    role = F.when(first == "s", SYSTEM).when(first == "u", USER).when(first == "a", ASSISTANT).otherwise(OTHER)
    marked = rows.withColumn("first", role).withColumn(
        "fault", F.when(end == "", BLANK).when(~F.right(end, F.lit(1)).isin(".", "!", "?"), CUT_OFF).otherwise(FINE)
    )
    same = Window.partitionBy("conv_id", "role", "mark").orderBy(F.col("turn").asc_nulls_first())
    repeat = (F.col("fault") != BLANK) & (F.col("copy") > 1)
    marked = marked.drop("text").withColumn("copy", F.row_number().over(same))
    kind = F.when(repeat, DUPLICATE).otherwise(F.col("fault")) * 4 + F.col("first")
    return (
        marked.withColumn("kind", kind)
        .repartition(partitions(rows), "conv_id")
        .sortWithinPartitions("conv_id", *_ORDER)
        .select("conv_id", "turn", "kind")
        .mapInArrow(_find_audits, _AUDITS)
    )


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns after the edits, from rows in order in which each conversation's first one holds its audit as text."""
    conv, audit, at, place, state = None, None, 0, 0, START
    out: list[tuple] = []

    def add(role: str, text: str) -> None:
        nonlocal place, state
        state = AFTER_SYSTEM if role[:1] == "s" else _NEXT[state]
        out.append((conv, place, role, text))
        place += 1

    def insert() -> None:
        nonlocal at
        while at < len(audit) and audit[at] == "I":
            add("assistant" if state == AFTER_USER else "user", "")
            at += 1

    def table() -> pa.RecordBatch:
        columns = zip(*out) if out else [()] * 4
        types = (pa.int64(), pa.int64(), pa.string(), pa.string())
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=["conv_id", "place", "role", "text"])

    for batch in batches:
        for row_conv, role, text, is_turn in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text", "is_turn"))):
            if not is_turn:
                conv, audit, at, place, state = row_conv, text, 0, 0, START
                insert()
                continue
            edit, at = audit[at], at + 1
            if edit == "K":
                add(role, text)
            elif edit == "R":
                add("assistant" if state == AFTER_USER else "user", text)
            insert()
        yield table()
        out.clear()


def repaired_turns(
    rows: DataFrame, audits: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """The conversations after the edits in ``audits``: ``conv_id``, ``place`` (from 0), ``role``, ``text``.

    ``rows`` are those that the audits were made from. Each partition holds whole conversations, in order. They
    stream through their task; none is held in memory.
    """
    turns = _turns(rows, conv_col, turn_col, role_col, text_col).withColumn("is_turn", F.lit(True))
    heads = audits.select("conv_id", F.col("audit").alias("text"), F.lit(False).alias("is_turn"))
    return (
        turns.unionByName(heads, allowMissingColumns=True)
        .repartition(partitions(rows), "conv_id")
        .sortWithinPartitions("conv_id", "is_turn", *_ORDER)
        .select("conv_id", "role", "text", "is_turn")
        .mapInArrow(_apply, "conv_id bigint, place bigint, role string, text string")
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and the ``sha256`` of its ``role:text`` lines; takes the result of :func:`repaired_turns` as it comes."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, found = None, None
        for batch in batches:
            done = []
            for row_conv, place, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "place", "role", "text"))):
                if place == 0:
                    done += [(conv, found.hexdigest())] if found else []
                    conv, found = row_conv, hashlib.sha256()
                found.update((f"\n{role}:{text}" if place else f"{role}:{text}").encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), (pa.int64(), pa.string()))], ["conv_id", "sha256"])
        if found:
            yield pa.RecordBatch.from_arrays([pa.array([conv], pa.int64()), pa.array([found.hexdigest()])], ["conv_id", "sha256"])

    return turns.mapInArrow(digest, "conv_id bigint, sha256 string")
