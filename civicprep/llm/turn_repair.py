"""Cheapest repair of conversations whose turns were lost, repeated, cut off or given a wrong role.

A sound conversation is an optional system turn followed by pairs of a user and an assistant
turn. Each turn is kept (K), given another role (R) or deleted (D), and empty turns may be
inserted (I). The cheapest edits come from a Viterbi pass, which is sequential by nature: what
a turn costs depends on all that follow. To run it in parallel, the turns are cut into chunks,
and every chunk starts from a speculative vector of the costs behind it. Vectors that differ only
by a constant lead to the same edits, and after a few turns the vectors from two different starts
mostly do. So a fix-up pass, which runs the chunks again from the vectors that their successors really
have, stops inside a chunk as soon as its vector meets the earlier one. Passes are repeated until
no chunk lacks a vector. Costs then stand stitched together from the last turn to the first, and
a trace from the first turn takes the cheapest edits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicprep.operators.numbering import prefix_offsets
from civicprep.sources.tables import materialise

#: Turns in one chunk.
CHUNK = 50_000
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1

WORD = r"[^\x20\x09-\x0D]"
#: States are what the repaired conversation ends with: 0 nothing, 1 a system turn, 2 a user's, 3 an assistant's.
#: The turn that may follow, besides a system turn at the start, and the state it leads to.
FOLLOWS = (("user", 2), ("user", 2), ("assistant", 3), ("user", 2))
#: Costs of ending in each state: a pair that is open has to be filled up.
END = "0420"
#: A turn is one letter: its role's initial, in upper case if the text is cut off, or x for a turn that has to go.
MUST_GO = "x"


def _kept(state: int, turn: str) -> int | None:
    """The state after keeping a turn, or None where its role may not stand."""
    role = turn.lower()
    if role == "s":
        return 1 if state == 0 else None
    following, after = FOLLOWS[state]
    return after if role == following[0] else None


def _choices(state: int, turn: str, behind: str) -> list[tuple[int, str, int]]:
    """What can become of a turn: (cost to the end, edit, next state), given the costs behind it."""
    found = [(DELETE + int(behind[state]), "D", state)]
    if turn != MUST_GO:
        cut = CUT_OFF if turn.isupper() else 0
        kept, after = _kept(state, turn), FOLLOWS[state][1]
        if kept is not None:
            found.append((cut + int(behind[kept]), "K", kept))
        found.append((REROLE + cut + int(behind[after]), "R", after))
    return found


def _before(turn: str, behind: str) -> list[int]:
    """Costs from before a turn to the end, by state. Two insertions lead to every state that any number leads to."""
    direct = [min(_choices(q, turn, behind))[0] for q in range(4)]
    once = [FOLLOWS[q][1] for q in range(4)]
    return [min(direct[q], INSERT + direct[once[q]], 2 * INSERT + direct[once[once[q]]]) for q in range(4)]


@lru_cache(maxsize=None)
def costs_before(turn: str, behind: str) -> str:
    """Costs from before a turn to the end, by state, less the smallest of them.

    Insertions join the states, so costs never differ by much. There are few such vectors, and
    each is computed once and then looked up.
    """
    costs = _before(turn, behind)
    return "".join(str(c - min(costs)) for c in costs)


@lru_cache(maxsize=None)
def decide(state: int, turn: str, behind: str) -> tuple[str, str, int, int]:
    """The cheapest edits up to and including a turn, the initials of the turns that remain, the cost and the next state.

    Of edits that cost the same, those that come first in the alphabet are taken.
    """
    edits, roles, cost = "", "", 0
    while not edits or edits[-1] == "I":
        inserted = FOLLOWS[state][1]
        options = [*_choices(state, turn, behind), (INSERT + _before(turn, behind)[inserted], "I", inserted)]
        _, edit, after = min(options)
        if edit != "D":
            roles += "sua"[after - 1]
            cost += 0 if edit == "I" or turn.islower() else CUT_OFF
        edits, state, cost = edits + edit, after, cost + {"D": DELETE, "I": INSERT, "K": 0, "R": REROLE}[edit]
    return edits, roles, cost, state


def run_back(turns: str, behind: str, known: tuple[str, str] | None = None) -> str:
    """Costs before a chunk, given those behind it.

    ``known`` is the start and result of an earlier run. Once both runs have the same
    vector, up to a constant, the rest of the chunk is as it was.
    """
    other = known[0] if known else None
    for turn in reversed(turns):
        if behind == other:
            return known[1]
        behind = costs_before(turn, behind)
        other = costs_before(turn, other) if known else None
    return behind


def trace(turns: str, behind: str, state: int, last: bool = False) -> tuple[list[str], list[str], int, int]:
    """Per turn of a chunk its edits and the roles that remain; their cost and the state at the end.

    Turns inserted at the very end of a conversation belong to its last turn.
    """
    vectors = [behind]
    for turn in reversed(turns):
        vectors.append(costs_before(turn, vectors[-1]))
    edits, roles, cost = [], [], 0
    for turn, behind in zip(turns, reversed(vectors[:-1])):
        edit, role, price, state = decide(state, turn, behind)
        edits.append(edit)
        roles.append(role)
        cost += price
    while last and state in (1, 2):
        following, state = FOLLOWS[state]
        edits[-1] += "I"
        roles[-1] += following[0]
        cost += INSERT
    return edits, roles, cost, state


def _chain(links: DataFrame, start: str, backwards: bool) -> DataFrame:
    """``conv, chunk, state, missing``: the state in which each chunk is entered, carried from chunk to chunk.

    ``links`` has ``conv``, ``chunk`` and ``leads``, a map from states to the next chunk's. Where
    a state is not in it, the row says so, and the conversation's other chunks are left out. These
    rows are one per chunk, and a task holds one at a time.
    """

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, state = None, None
        for part in parts:
            found = []
            for c, chunk, leads in zip(part["conv"], part["chunk"], part["leads"]):
                if c != conv:
                    conv, state = c, start
                if state is not None:
                    after = dict(leads).get(state)
                    found.append((c, chunk, state, after is None))
                    state = after
            yield pd.DataFrame(found, columns=["conv", "chunk", "state", "missing"])

    order = F.desc("chunk") if backwards else F.asc("chunk")
    conv = links.schema["conv"].dataType.simpleString()
    rows = links.select("conv", "chunk", "leads").repartition("conv").sortWithinPartitions("conv", order)
    return rows.mapInPandas(run, f"conv {conv}, chunk long, state string, missing boolean")


def _text_udf(function: Callable[..., str]) -> Callable[..., Column]:
    """A function of one chunk's values, as a column function."""
    return F.pandas_udf(lambda *values: pd.Series([function(*v) for v in zip(*values)], dtype=object), "string")


def _stitched(chunks: DataFrame) -> DataFrame:
    """``conv, chunk, behind, state``: the costs behind each chunk and the state it is entered in.

    When a conversation lacks a vector, the next pass runs all of its chunks from it. As there are
    few vectors, there are few passes, however many chunks a conversation has.
    """
    speculative = _text_udf(lambda turns: run_back(turns, END))
    again = _text_udf(lambda turns, wanted, first: run_back(turns, wanted, (END, first)))
    tried = materialise(chunks.withColumn("leads", F.create_map(F.lit(END), speculative("turns"))))
    while True:
        behind = materialise(_chain(tried, END, backwards=True))
        wanted = behind.filter("missing").select("conv", F.col("state").alias("wanted"))
        if wanted.isEmpty():
            break
        asked = tried.join(wanted, "conv").filter(~F.map_contains_key("leads", F.col("wanted")))
        more = asked.select("conv", "chunk", F.create_map("wanted", again("turns", "wanted", F.col("leads")[END])).alias("more"))
        tried = tried.join(more, ["conv", "chunk"], "left")
        tried = materialise(tried.withColumn("leads", F.coalesce(F.map_concat("leads", "more"), "leads")).drop("more"))
    behind = behind.select("conv", "chunk", F.col("state").alias("behind"))
    ends = _text_udf(lambda turns, behind: "".join(str(trace(turns, behind, q)[3]) for q in range(4)))
    known = materialise(chunks.join(behind, ["conv", "chunk"]).withColumn("ends", ends("turns", "behind")))
    leads = F.create_map(*(x for q in range(4) for x in (F.lit(str(q)), F.substring("ends", q + 1, 1))))
    states = _chain(known.withColumn("leads", leads), "0", backwards=False)
    return behind.join(states.select("conv", "chunk", F.col("state").cast("int").alias("state")), ["conv", "chunk"])


def inspect(log: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``conv, turn, role, text, at, fault`` per row of ``log``; ``at`` numbers all turns in their order.

    The fault is ``blank`` (no character but white space), else ``duplicate`` (role and text stood
    earlier in the conversation), else ``truncated`` (no end of a sentence), else null. Turns are ordered by
    number, null first, then by role and text. A null role or text counts as empty; rows
    without a conversation id are left out. The rows are numbered by ranges, so a conversation
    with a third of all turns is spread over many tasks.
    """
    turns = log.select(
        log[conv_col].alias("conv"),
        log[turn_col].alias("turn"),
        F.coalesce(log[role_col], F.lit("")).alias("role"),
        F.coalesce(log[text_col], F.lit("")).alias("text"),
    ).filter("conv is not null")
    # copies of a row differ by their number, so that ranges can part them too
    turns = turns.withColumn("copy", F.monotonically_increasing_id())
    turns = prefix_offsets(turns, ["conv", "turn", "role", "text", "copy"]).withColumnRenamed("offset", "at").drop("copy")
    said = (F.xxhash64("role", "text").alias("h1"), F.xxhash64(F.lit("second"), "role", "text").alias("h2"))
    first = turns.groupBy("conv", *said).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("new"))
    fault = (
        F.when(~F.col("text").rlike(WORD), "blank")
        .when(F.col("new").isNull(), "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    return turns.join(first, "at", "left").select("conv", "turn", "role", "text", "at", fault.alias("fault"))


EDITS = T.StructType().add("edits", T.ArrayType(T.StringType())).add("roles", T.ArrayType(T.StringType())).add("cost", T.LongType())


@F.pandas_udf(EDITS)
def _edits(turns: pd.Series, behind: pd.Series, state: pd.Series, last: pd.Series) -> pd.DataFrame:
    found = [trace(*chunk)[:3] for chunk in zip(turns, behind, state, last)]
    return pd.DataFrame(found, columns=["edits", "roles", "cost"])


def plan_edits(turns: DataFrame, chunk_turns: int = CHUNK) -> DataFrame:
    """``conv, chunk, at, initials, edits, roles, cost``: the cheapest edits for the turns of :func:`inspect`.

    A row holds up to ``chunk_turns`` turns, the first of them numbered ``at``. ``edits`` has one string per
    turn, its insertions first, and ``roles`` the initials of the turns that stand there afterwards.
    """
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    packed = F.array_sort(F.collect_list(F.struct("at", letter.alias("letter"), initial.alias("initial"))))
    chunks = materialise(
        turns.groupBy("conv", F.floor(F.col("at") / chunk_turns).alias("chunk"))
        .agg(packed.alias("p"))
        .select("conv", "chunk", F.col("p.at")[0].alias("at"), F.array_join("p.letter", "").alias("turns"), F.array_join("p.initial", "").alias("initials"))
    )
    several = chunks.groupBy("conv").agg(F.max("chunk").alias("final"), F.count("*").alias("n")).filter("n > 1").drop("n")
    stitched = _stitched(chunks.join(several, "conv", "left_semi").select("conv", "chunk", "turns"))
    # a conversation in one chunk has nothing before or behind it
    placed = chunks.join(stitched.join(several, "conv"), ["conv", "chunk"], "left")
    found = _edits("turns", F.coalesce("behind", F.lit(END)), F.coalesce("state", F.lit(0)), F.coalesce(F.col("final") == F.col("chunk"), F.lit(True)))
    return materialise(placed.select("conv", "chunk", "at", "initials", found.alias("found")).select("conv", "chunk", "at", "initials", "found.*"))


def repaired(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """``conv, at, part, role, text``: the conversations after the edits of ``plan``, ordered by ``at`` and ``part``."""
    each = plan.select("conv", "at", F.posexplode(F.arrays_zip("edits", "roles")).alias("i", "e"))
    each = each.select((F.col("at") + F.col("i")).alias("at"), F.replace("e.edits", F.lit("D"), F.lit("")).alias("edits"), F.col("e.roles").alias("roles"))
    left = turns.select("conv", "at", "role", "text").join(each.filter("roles <> ''"), "at")
    left = left.withColumn("part", F.explode(F.sequence(F.lit(1), F.length("roles"))))
    edit, initial = F.substring("edits", F.col("part"), F.lit(1)), F.substring("roles", F.col("part"), F.lit(1))
    role = F.when(edit == "K", F.col("role")).when(initial == "u", "user").otherwise("assistant")
    return left.select("conv", "at", "part", role.alias("role"), F.when(edit == "I", "").otherwise(F.col("text")).alias("text"))


def report(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """One row per conversation: its missing turn numbers (``gaps``), turns by fault, neighbours in an
    illegal order (``illegal``), and the ``cost`` and letters (``audit``) of the edits.

    Turns without a number count for everything but gaps.
    """
    count = lambda fault: F.count(F.when(F.col("fault") == fault, 1)).alias(fault)
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long")
    faults = turns.groupBy("conv").agg(count("blank"), count("duplicate"), count("truncated"))
    gaps = turns.groupBy("conv").agg(gaps.alias("gaps"))
    # one short string of initials per chunk, in order: a pair may lie across two chunks
    wrong = lambda text: F.length(text) - 1 - F.regexp_count(text, F.lit("s(?=u)|u(?=a)|a(?=u)"))
    inner = plan.select("conv", "chunk", "cost", F.array_join("edits", "").alias("audit"), wrong(F.col("initials")).alias("wrong"),
                        F.concat(F.left("initials", F.lit(1)), F.right("initials", F.lit(1))).alias("ends"))
    parts = F.array_sort(F.collect_list(F.struct("chunk", "audit", "ends")))
    whole = inner.groupBy("conv").agg(F.sum("cost").alias("cost"), F.sum("wrong").alias("wrong"), parts.alias("parts"))
    seams = F.regexp_replace(F.substring(F.array_join("parts.ends", ""), 2, 1 << 30), "(..)", "$1 ")
    seams = F.size(F.filter(F.split(seams, " "), lambda p: (F.length(p) == 2) & ~p.isin("su", "ua", "au")))
    whole = whole.select("conv", "cost", (F.col("wrong") + seams).cast("long").alias("illegal"), F.array_join("parts.audit", "").alias("audit"))
    return gaps.join(faults, "conv").join(whole, "conv").select(
        "conv", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"
    )
