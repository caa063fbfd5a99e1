"""Conversation repair against a search over all edits, in one and in many chunks. All messages are made up."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from functools import cache

import pytest

from sellerpulse.llm import conversation_repair as cr

FORM = re.compile(r"(s?(ua)+)?")


def faults_of(messages):
    seen, found = set(), []
    for role, text in messages:
        said = text.strip(" \t\n\x0b\f\r")
        found.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def cheapest_by_search(messages):
    """Least cost, then least audit, over all edits, with the roles and texts they give."""
    faults = faults_of(messages)

    @cache
    def rest(i, roles, inserts):
        """``roles`` are the initials written so far; more than two inserts in a row never pay."""
        if i == len(messages) and FORM.fullmatch(roles):
            return 0, "", ()
        options = [("I", 5, new, "", i, inserts + 1) for new in ("user", "assistant") if inserts < 2]
        if i < len(messages):
            role, text = messages[i]
            options.append(("D", 2, None, None, i + 1, 0))
            if faults[i] not in ("blank", "duplicate"):
                extra = 5 if faults[i] == "truncated" else 0
                options += [("K", extra, role, text, i + 1, 0), ("R", 1 + extra, "user", text, i + 1, 0), ("R", 1 + extra, "assistant", text, i + 1, 0)]
        found = [(float("inf"), "", ())]
        for letter, cost, role, text, after, so_far in options:
            written = roles if role is None else roles + (role[:1] or "-")
            if re.fullmatch(r"s?(ua)*u?", written):
                more, audit, out = rest(after, written, so_far)
                found.append((cost + more, letter + audit, out if role is None else ((role, text), *out)))
        return min(found, key=lambda f: f[:2])

    return rest(0, "", 0)


def made_up(seed, size):
    draw = random.Random(seed)
    texts = ["Yes.", "No!", "Why?", "broken off", "", " \n", "Ok. ", "x", "fine.\v"]
    texts += [f"{i}." for i in range(8)]
    return [(draw.choice(["user", "assistant", "user", "assistant", "system", "", "tool"]), draw.choice(texts)) for _ in range(size)]


@pytest.mark.parametrize("chunk_rows", [3, 4096])
def test_repairs_are_the_cheapest_and_first_in_the_alphabet(spark, chunk_rows):
    own = {c: made_up(c, c % 12) for c in range(1, 120)}
    own[120] = [("user", f"cut {i}") for i in range(40)]
    own[121] = [("user", "again.")] * 30 + [("system", "late.")]
    own[None] = [("system", "Hi."), ("assistant", "Yes.")]
    rows = [(c, i, role, text, "clash") for c, said in own.items() for i, (role, text) in enumerate(said)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, position string").repartition(3)
    done = cr.repair_conversations(messages, chunk_rows)
    reports = {r.conv_id: r for r in done.conversations.collect()}
    repaired = defaultdict(list)
    for r in done.messages.orderBy("place").collect():
        repaired[r.conv_id].append((r.role, r.text))
    assert set(reports) == {c for c, said in own.items() if said}
    for c in reports:
        cost, audit, out = cheapest_by_search(tuple(own[c]))
        row = reports[c]
        assert (row.cost, row.audit, repaired[c]) == (cost, audit, list(out)), own[c]
        faults = faults_of(own[c])
        initials = [role[:1] for role, _ in own[c]]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert (row.blank, row.duplicate, row.truncated, row.illegal, row.gaps) == (*[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, 0)


def test_odd_rows(spark):
    """Null turns, roles and texts, missing turns and an empty table."""
    rows = [(1, None, None, None), (1, 2, "user", "Hi."), (1, 5, "assistant", "Hm." * 100_000), (2, None, "user", "Hi."), (2, None, "assistant", "Ok.")]
    schema = "conv_id long, turn long, role string, text string"
    found = {r.conv_id: r for r in cr.repair_conversations(spark.createDataFrame(rows, schema)).conversations.collect()}
    assert (found[1].gaps, found[1].blank, found[1].audit, found[1].cost) == (2, 1, "DKK", 2)
    assert (found[2].gaps, found[2].audit, found[2].cost) == (0, "RR", 2)
    empty = cr.repair_conversations(spark.createDataFrame([], schema))
    assert empty.conversations.count() == empty.messages.count() == 0


def test_fix_ups_give_the_costs_of_a_run_from_the_true_end():
    draw = random.Random(5)
    for _ in range(300):
        codes = "".join(draw.choices("uaosUAx", k=draw.randrange(1, 30)))
        after = cr.first_pass("".join(draw.choices("uaUAo", k=3)), cr.END)
        assert cr.fix_up(codes, after, cr.END, cr.first_pass(codes, cr.END)) == cr.first_pass(codes, after)
