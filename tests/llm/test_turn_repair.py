"""Repair of conversations against a search through all edits, on made-up turns."""

import heapq
import random
import re

import pytest

from civicprep.llm import turn_repair

BLANK = re.compile(r"[^\x20\x09-\x0D]")


def cheapest(turns):
    """(cost, edits, repaired turns) by trying edits in order of cost and then of the alphabet.

    ``turns`` are (role, text, fault).
    """
    todo, done = [(0, "", 0, ())], set()
    while todo:
        cost, edits, i, kept = heapq.heappop(todo)
        initials = "".join(role[:1] or "-" for role, _ in kept)
        if (i, initials[:1] == "s", len(initials)) in done:
            continue
        done.add((i, initials[:1] == "s", len(initials)))
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, edits, [f"{r}:{t}" for r, t in kept]
        following = "user" if not kept or initials[-1] in "sa" else "assistant"
        if len(kept) < len(turns) * 2 + 2:
            heapq.heappush(todo, (cost + 2, edits + "I", i, (*kept, (following, ""))))
        if i < len(turns):
            role, text, fault = turns[i]
            heapq.heappush(todo, (cost + 3, edits + "D", i + 1, kept))
            if fault not in ("blank", "duplicate"):
                cut = fault == "truncated"
                if role[:1] == following[0] or (role[:1] == "s" and not kept):
                    heapq.heappush(todo, (cost + cut, edits + "K", i + 1, (*kept, (role, text))))
                heapq.heappush(todo, (cost + 2 + cut, edits + "R", i + 1, (*kept, (following, text))))


def faults(turns):
    seen, found = set(), []
    for _, role, text in turns:
        if not BLANK.search(text):
            fault = "blank"
        elif (role, text) in seen:
            fault = "duplicate"
        else:
            fault = None if [c for c in text if BLANK.match(c)][-1] in ".!?" else "truncated"
        seen.add((role, text))
        found.append((role, text, fault))
    return found


@pytest.fixture(scope="module")
def log():
    # made-up conversations: odd roles, empty and cut-off texts, repeats, ties, turns without a number
    r = random.Random(5)
    texts = ["Yes.", "No!", "Why? ", "so then", "", " \n", "Well.\n", "ends, not"]
    rows = []
    for conv in range(150):
        roles = r.choice([["user", "assistant"], ["user"], ["system", "user", "assistant"], ["user", "assistant", "tool", ""]])
        for turn in range(r.randrange(1, 9)):
            text = r.choice(texts) if r.random() < 0.5 else f"{r.random()}."
            rows.append((conv, None if r.random() < 0.05 else turn * r.choice([1, 1, 1, 2]), r.choice(roles), text))
    return rows


@pytest.mark.parametrize("chunk_turns", [3, 50_000])
def test_repairs_equal_a_search_through_all_edits(spark, log, chunk_turns):
    df = spark.createDataFrame([(*row, "x") for row in log], "conv_id long, turn long, role string, text string, conv string")
    turns = turn_repair.inspect(df)
    plan = turn_repair.plan_edits(turns, chunk_turns)
    left = {}
    for row in sorted(turn_repair.repaired(turns, plan).collect(), key=lambda x: (x["conv"], x["at"], x["part"])):
        left.setdefault(row["conv"], []).append(f"{row.role}:{row.text}")
    got = {row["conv"]: row for row in turn_repair.report(turns, plan).collect()}
    for conv in {row[0] for row in log}:
        mine = sorted((x[1:] for x in log if x[0] == conv), key=lambda x: (x[0] is not None, x[0] or 0, x[1], x[2]))
        judged = faults(mine)
        cost, audit, repaired = cheapest(judged)
        row = got[conv]
        assert (row.cost, row.audit, left.get(conv, [])) == (cost, audit, repaired)
        numbers = [t for t, _, _ in mine if t is not None]
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        assert (row.blank, row.duplicate, row.truncated) == tuple(sum(f == k for _, _, f in judged) for k in ("blank", "duplicate", "truncated"))
        initials = [role[:1] for role, _, _ in judged]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_a_long_conversation_of_one_role_needs_few_passes(spark):
    # made up: turns of one role never make costs from different starts meet
    df = spark.createDataFrame([(1, i, "user", f"Turn {i}.") for i in range(2001)], "conv_id long, turn long, role string, text string")
    turns = turn_repair.inspect(df)
    row = turn_repair.report(turns, turn_repair.plan_edits(turns, 20)).first()
    edits, _, cost, _ = turn_repair.trace("u" * 2001, turn_repair.END, 0, True)
    assert (row.cost, row.audit, row.illegal) == (cost, "".join(edits), 2000)


def test_no_turns_give_no_rows(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    turns = turn_repair.inspect(empty)
    plan = turn_repair.plan_edits(turns)
    assert turn_repair.report(turns, plan).collect() == turn_repair.repaired(turns, plan).collect() == []
