"""Quality rules as a ledger: measure and test every document once, decide later.

Every rule owns one bit. :func:`ledger` reads each text once and stores the
measurements together with one integer, the bits of the rules that the document
fails. A :class:`Policy` is a named set of rules, so keeping, rejecting and comparing
versions of a policy are bitwise operations on that integer: the texts are never
read again. Everything runs as built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicprep.sources.tables import materialise

WORD_BREAKS = r"[\x20\x09-\x0D]"
WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """A document fails where ``fails`` is true. ``bit`` identifies the rule for good: never reuse one."""

    bit: int
    name: str
    fails: Callable[[], Column]


@dataclass(frozen=True)
class Policy:
    """A version of the decision: a document that fails any of these rules is rejected."""

    version: str
    rules: tuple[str, ...]


RULES = (
    Rule(0, "few_words", lambda: F.col("n_words") < 10),
    Rule(1, "repeated_passages", lambda: 100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
    Rule(2, "symbols", lambda: 10 * F.col("n_symbols") > 3 * F.col("n_words")),
    Rule(3, "repeated_lines", lambda: 100 * F.col("n_dup_lines") > 50 * F.col("n_lines")),
    Rule(4, "shouting", lambda: 2 * F.col("n_shouts") > F.col("n_words")),
    Rule(5, "word_length", lambda: (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 20 * F.col("n_words"))),
)
BASE = Policy("base", ("few_words", "repeated_passages"))
STANDARD = Policy("standard", tuple(r.name for r in RULES))


def _measure(rows: DataFrame) -> DataFrame:
    """Counts for the column ``text``, which no row has as null."""
    # Separate steps: each keeps an array that the next one uses several times.
    rows = rows.withColumn("words", F.array_remove(F.split("text", f"{WORD_BREAKS}+"), ""))
    rows = rows.withColumn("lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    starts = F.sequence(F.lit(0), F.size("words") - WINDOW)
    rows = rows.withColumn(
        "windows",
        F.when(
            F.size("words") > WINDOW,
            F.transform(starts, lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(WINDOW)))),
        ),
    )
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    rows = rows.withColumn(
        "sorted", F.when(repeats, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    )
    # after sorting, equal windows are neighbours
    again = F.filter(
        "sorted", lambda w, j: (F.get("sorted", j - 1)["h"] == w["h"]) | F.coalesce(F.get("sorted", j + 1)["h"] == w["h"], F.lit(False))
    )
    rows = rows.withColumn("again", F.sort_array(F.transform(again, lambda w: w["i"])))
    # words under at least one repeated window: overlapping windows count their common words once
    covered = F.aggregate(
        "again",
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda s, i: F.struct((s["n"] + F.least(F.lit(WINDOW), i - s["last"])).alias("n"), i.alias("last")),
        lambda s: s["n"],
    )
    return rows.select(
        "id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.regexp_count("text", F.lit("!!")).cast("long").alias("n_shouts"),
    )


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per row of ``docs``: its id, its measurements, and ``failed``, the bits of the rules it fails.

    Words are runs of characters other than ASCII white space. A null text counts as an
    empty one. ``n_repeat_words`` counts the words inside any five-word window that the
    text holds twice or more, the first time included; ``n_dup_lines`` counts lines with a
    word that equal an earlier line. A rule whose condition is null does not fail.
    """
    rows = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    bits = [F.when(r.fails(), F.lit(1 << r.bit)).otherwise(0).cast("long") for r in rules]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    # Stored, as a ledger is meant to be. Besides, the optimizer would move a later filter on
    # a measurement below the steps above and repeat them many times over.
    return materialise(_measure(rows).withColumn("failed", failed).withColumnRenamed("id", id_col))


def mask(policy: Policy, rules: Sequence[Rule] = RULES) -> int:
    """The bits of a policy's rules."""
    bits = {r.name: 1 << r.bit for r in rules}
    return sum(bits[name] for name in dict.fromkeys(policy.rules))


def passes(policy: Policy, rules: Sequence[Rule] = RULES) -> Column:
    """Whether a ledger row passes ``policy``."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy, rules)).cast("long")) == 0


def ablation(entries: DataFrame, policy: Policy, rules: Sequence[Rule] = RULES) -> DataFrame:
    """What each rule of ``policy`` does: ``rule, n_failed, n_only``.

    ``n_failed`` documents fail the rule, and ``n_only`` of them fail no other rule of the
    policy, so they would come back without it. The ledger is first counted by failure
    bits, of which there are few, so each rule is tested per combination, not per document.
    """
    combos = entries.groupBy(F.col("failed").bitwiseAND(F.lit(mask(policy, rules)).cast("long")).alias("bits")).count()
    chosen = [r for r in rules if r.name in policy.rules]
    named = F.array(*(F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).cast("long").alias("bit")) for r in chosen))
    hit = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return (
        combos.select("bits", "count", F.inline(named))
        .groupBy("rule")
        .agg(
            F.coalesce(F.sum(F.when(hit, F.col("count"))), F.lit(0)).alias("n_failed"),
            F.coalesce(F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count"))), F.lit(0)).alias("n_only"),
        )
    )


def keep_passing(docs: DataFrame, policy: Policy = STANDARD, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass ``policy``, with their columns as they are.

    Rows that share an id are measured each on its own and stay only if all of them pass.
    Rows with a null id cannot be looked up in the ledger and are rejected.
    """
    rejected = ledger(docs, id_col, text_col).filter(~passes(policy)).select(id_col)
    return docs.join(rejected, id_col, "left_anti").filter(docs[id_col].isNotNull())
