"""Conversation structure repair: the cheapest edits that make every conversation well formed.

A well-formed conversation is empty, or an optional system message followed by
pairs of a user and an assistant message. Each message is kept (``K``), given
the role that fits (``R``) or deleted (``D``), and empty messages are inserted
(``I``); messages without content or said before must go, and keeping one whose
text breaks off costs extra.

The cheapest edits are a shortest path, found from the end by a Viterbi search
whose conversations are cut into chunks that run at the same time. Every chunk
starts from a guess of the costs behind it. Fix-up passes run a chunk again
from its successor's true costs, and only until these differ from the earlier
ones by a constant, because from there on both lead to the same edits. The
stitched costs then tell from the front which edit is both cheapest and first
in the alphabet.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerpulse import session
from sellerpulse.functions.ranking import with_position

REROLE, DELETE, INSERT, BROKEN_OFF = 1, 2, 5, 5
BLANKS = " \t\n\x0b\f\r"
CHUNK_ROWS = 4096

# States: what the conversation ends with so far.
START, SYSTEM, USER, ASSISTANT = range(4)
KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
NEW = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}

# Costs from each state to a well-formed end, with nothing left but inserts.
END = bytes((0, 2 * INSERT, INSERT, 0))

# One code per message: its role's initial, in upper case when its text breaks off; GONE if it must be deleted.
GONE = "x"


@cache
def edits(code: str, state: int) -> tuple[tuple[str, int, int], ...]:
    """What can be done with a message: letter, cost and the state it leads to."""
    found = [("D", DELETE, state)]
    if code != GONE:
        extra = BROKEN_OFF if code.isupper() else 0
        if state in KEPT.get(code.lower(), {}):
            found.append(("K", extra, KEPT[code.lower()][state]))
        found.append(("R", REROLE + extra, NEW[state]))
    return tuple(found)


@cache
def costs(code: str, after: bytes) -> tuple[int, ...]:
    """Least cost from each state before a message, given those after it."""
    found = [min(cost + after[to] for _, cost, to in edits(code, state)) for state in range(4)]
    for _ in range(2):
        found = [min(cost, INSERT + found[to]) for cost, to in zip(found, NEW, strict=True)]
    return tuple(found)


@cache
def before(code: str, after: bytes) -> bytes:
    """The same costs less their minimum, so vectors that differ by a constant are equal."""
    found = costs(code, after)
    return bytes(cost - min(found) for cost in found)


@cache
def cheapest(code: str, after: bytes, state: int) -> tuple[tuple[tuple[str, str | None], ...], int, int]:
    """The edits at one message from ``state``: letters with new roles, their cost and the state they lead to.

    Of equally cheap edits the first in the alphabet is taken, message by message.
    """
    left, done, spent = costs(code, after), [], 0
    while True:
        options = [(letter, cost, to) for letter, cost, to in edits(code, state) if cost + after[to] == left[state]]
        if INSERT + left[NEW[state]] == left[state]:
            options.append(("I", INSERT, NEW[state]))
        letter, cost, state = min(options)
        done.append((letter, ROLES[state] if letter in "IR" else None))
        spent += cost
        if letter != "I":
            return tuple(done), spent, state


def first_pass(codes: str, after: bytes) -> bytes:
    """Costs before a chunk, given those after it."""
    for code in reversed(codes):
        after = before(code, after)
    return after


def fix_up(codes: str, after: bytes, guessed: bytes, result: bytes) -> bytes:
    """Costs before a chunk that was run from ``guessed`` with ``result``; stops where both runs agree."""
    for code in reversed(codes):
        if after == guessed:
            return result
        after, guessed = before(code, after), before(code, guessed)
    return after


def stitch(chunks: Sequence[Sequence[tuple[bytes, bytes]]]) -> list[tuple[bytes | None, bytes | None]]:
    """Follow the costs from the end of a conversation through its chunks' runs, pairs of costs after and before a chunk.

    Returns for each chunk the true costs after it or, from the first chunk on
    that was never run from them, the costs that it has to be run from.
    """
    now, found = END, []
    for runs in reversed(chunks):
        known = dict(runs)
        if now not in known:
            found += [(None, now)] * (len(chunks) - len(found))
            break
        found.append((now, None))
        now = known[now]
    return found[::-1]


def leads_to(codes: str, after: bytes) -> list[int]:
    """The state behind a chunk for each state before it."""
    vectors = _vectors(codes, after)
    states = list(range(4))
    for code, behind in zip(codes, vectors, strict=True):
        states = [cheapest(code, behind, state)[2] for state in states]
    return states


def trace(codes: str, after: bytes, state: int, last: bool) -> tuple[list[tuple[int, str, str | None]], int]:
    """Edits of a chunk entered in ``state``, each with the number of its message, and their cost."""
    done, spent = [], 0
    for row, (code, behind) in enumerate(zip(codes, _vectors(codes, after), strict=True)):
        steps, cost, state = cheapest(code, behind, state)
        done += [(row, letter, role) for letter, role in steps]
        spent += cost
    while last and END[state]:
        state, spent = NEW[state], spent + INSERT
        done.append((len(codes), "I", ROLES[state]))
    return done, spent


def _vectors(codes: str, after: bytes) -> list[bytes]:
    """Costs after every message of a chunk."""
    found = [after]
    for code in reversed(codes[1:]):
        found.append(before(code, found[-1]))
    return found[::-1]


def _written(frame: DataFrame) -> DataFrame:
    path = session.fresh_dir(frame.sparkSession, "conversation-repair")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def with_faults(messages: DataFrame) -> DataFrame:
    """Messages with their ``position`` in the order of conversations and turns, and their first ``fault``.

    A message is ``blank`` without any character but white space, a
    ``duplicate`` if its conversation has the same role and text earlier, and
    ``truncated`` if its last character but white space is none of ``.!?``.
    """
    texts = messages.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = with_position(texts, [F.col("conv_id"), F.col("turn"), F.col("role"), F.col("text")])
    same = ["conv_id", "role", F.sha2("text", 256).alias("digest")]
    copies = rows.groupBy(*same).agg(F.min("position").alias("first"), F.count("*").alias("n")).where("n > 1")
    key = F.struct("conv_id", "role", F.sha2("text", 256).alias("digest"))
    copies = copies.select(F.struct("conv_id", "role", "digest").alias("said"), "first")
    rows = rows.withColumn("said", key).join(copies, "said", "left").drop("said")
    content = F.rtrim("text", F.lit(BLANKS))
    fault = (
        F.when(content == "", "blank")
        .when(F.col("position") > F.col("first"), "duplicate")
        .when(~F.right(content, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    return rows.select("conv_id", "turn", "role", "text", "position", fault.alias("fault"))


class Repair(NamedTuple):
    """``conversations``: faults, cost and audit of each; ``messages``: those of the repaired ones, in order of ``place``."""

    conversations: DataFrame
    messages: DataFrame


def repair_conversations(messages: DataFrame, chunk_rows: int = CHUNK_ROWS) -> Repair:
    """Repair every conversation at the least cost.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Messages are ordered by turn, nulls first, then by role and
    text. Null roles and texts are empty, and messages with a null ``conv_id``
    form one conversation. Conversations of any length are spread over tasks.

    ``conversations`` has one row per ``conv_id``: ``gaps`` (turn numbers missing
    between the smallest and the largest), ``blank``, ``duplicate`` and
    ``truncated`` messages by first fault, ``illegal`` (neighbours whose roles
    can't follow each other), ``cost`` and ``audit``, the letters of all edits.
    ``messages`` has ``conv_id``, ``place``, ``role`` and ``text``.
    """
    session.ship_package(messages.sparkSession)
    rows = _written(with_faults(messages))
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("o")
    code = F.when(F.col("fault").isin("blank", "duplicate"), GONE).when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    block = F.floor(F.col("position") / chunk_rows)
    ordered = F.array_sort(F.collect_list(F.struct("position", code.alias("code"), initial.alias("initial"))))
    chunks = rows.groupBy("conv_id", block.alias("block")).agg(ordered.alias("rows")).select(
        "conv_id",
        F.col("rows")[0].position.alias("start"),
        F.array_join(F.transform("rows", lambda r: r.code), "").alias("codes"),
        F.array_join(F.transform("rows", lambda r: r.initial), "").alias("initials"),
    )
    chunks = _solved(chunks)

    steps = chunks.select("conv_id", "start", F.posexplode("edits").alias("step", "edit"))
    place = F.struct("start", "step").alias("place")
    changed = steps.where("edit.letter in ('K', 'R')").select(place, (F.col("start") + F.col("edit.row")).alias("position"), F.col("edit.role").alias("new_role"))
    stay = rows.join(changed, "position").select("conv_id", "place", F.coalesce("new_role", "role").alias("role"), "text")
    added = steps.where("edit.letter = 'I'").select("conv_id", place, F.col("edit.role").alias("role"), F.lit("").alias("text"))

    parts = F.array_sort(F.collect_list(F.struct("start", "initials", F.array_join(F.transform("edits", lambda e: e.letter), "").alias("audit"))))
    whole = chunks.groupBy("conv_id").agg(parts.alias("parts"), F.sum("cost").alias("cost"))
    roles = F.array_join(F.transform("parts", lambda p: p.initials), "")
    whole = whole.select(
        F.struct("conv_id").alias("key"),
        (F.length(roles) - 1 - F.regexp_count(roles, F.lit("(?=su|ua|au)"))).cast("long").alias("illegal"),
        "cost",
        F.array_join(F.transform("parts", lambda p: p.audit), "").alias("audit"),
    )
    count = lambda fault: F.count_if(F.coalesce(F.col("fault") == fault, F.lit(False))).alias(fault)
    by_turn = rows.groupBy("conv_id", "turn").agg(count("blank"), count("duplicate"), count("truncated"))
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long")
    counted = by_turn.groupBy("conv_id").agg(gaps.alias("gaps"), *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")])
    conversations = counted.withColumn("key", F.struct("conv_id")).join(whole, "key")
    return Repair(
        conversations.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"),
        stay.unionByName(added),
    )


def _solved(chunks: DataFrame) -> DataFrame:
    """``chunks`` with their ``edits`` and ``cost``.

    A fix-up pass runs all chunks before the first gap in a conversation's
    costs from the costs that are wanted there. Few different costs exist, so
    few passes do, however long a conversation is.
    """
    pairs = "array<struct<after:binary,before:binary>>"
    guess = F.udf(lambda codes: [(END, first_pass(codes, END))], pairs, useArrow=True)
    runs = _written(chunks.withColumn("runs", guess("codes")))
    follow = F.udf(
        lambda parts: [(part.start, *known) for part, known in zip(parts, stitch([part.runs for part in parts]), strict=True)],
        "array<struct<start:long,after:binary,wanted:binary>>",
        useArrow=True,
    )
    again = F.udf(
        lambda codes, known, wanted: known if wanted is None else [*known, (wanted, fix_up(codes, wanted, *known[-1]))], pairs, useArrow=True
    )
    while True:
        parts = runs.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("start", "runs"))).alias("parts"))
        behind = _written(parts.select(F.inline(follow("parts"))))
        runs = runs.join(behind, "start")
        if behind.where("wanted IS NOT NULL").isEmpty():
            break
        runs = _written(runs.withColumn("runs", again("codes", "runs", "wanted")).drop("after", "wanted"))

    ends = F.udf(leads_to, "array<int>", useArrow=True)
    settled = _written(runs.drop("runs", "wanted").withColumn("leads_to", ends("codes", "after")))

    def entered(parts: Sequence) -> list[tuple[int, int, bool]]:
        state, found = START, []
        for number, part in enumerate(parts, 1):
            found.append((part.start, state, number == len(parts)))
            state = part.leads_to[state]
        return found

    enter = F.udf(entered, "array<struct<start:long,state:int,last:boolean>>", useArrow=True)
    parts = settled.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("start", "leads_to"))).alias("parts"))
    found = F.udf(trace, "struct<edits:array<struct<row:int,letter:string,role:string>>,cost:long>", useArrow=True)
    traced = settled.join(parts.select(F.inline(enter("parts"))), "start").withColumn("found", found("codes", "after", "state", "last"))
    return _written(traced.select("conv_id", "start", "initials", "found.edits", "found.cost"))
