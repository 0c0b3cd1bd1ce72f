"""Removal of repeated lines across documents, also when they differ by a typing error.

Equal lines meet by their hashes. Lines one edit apart meet by segments: of two halves, the
edit leaves one unchanged. A line is indexed by its halves together with its length, once for
lines as long as itself and once for lines that are a character longer, whose second half stands one
place further on. Lines that meet are verified with a banded edit distance that keeps a whole
column of the band in the bits of one integer.

A half that very many lines share, say of one long text with small changes, would make
every pair of them a candidate. There the other half is cut in two again, and so on, until few
lines meet or only one character is open. All lines that agree up to one character are near
each other, so no pair of them need be looked at. Everything runs as built-in column functions.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicprep.sources.tables import materialise, save_table

#: Lines with a key in common that are compared pair by pair; larger groups are divided further.
FEW = 10


def _lines(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """``id, pos, line`` for every line with at least ``min_chars`` characters; two hashes stand for its text."""
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).filter("id is not null and text is not null")
    rows = rows.select("id", F.posexplode(F.split("text", "\n")).alias("pos", "line")).filter(F.length("line") >= min_chars)
    return rows.filter(F.col("line").rlike(r"[^\x20\x09-\x0D]")).withColumns(
        {"h1": F.xxhash64("line"), "h2": F.xxhash64(F.lit("second"), "line")}
    )


def _halves(line: Column, key: Column, start: Column, end: Column, short: Column) -> Column:
    """Two ways to go on for lines that agree outside ``start`` to ``end``: the first half agrees, or the second.

    Places count in the longer of two lines. In a shorter one (``short`` is 1) all that
    follows the edit stands one place earlier. Returns structs of a key for the lines that agree so
    far and the places still open.
    """
    middle = F.floor((start + end) / 2).cast("int")
    first, second = F.substring(line, start + 1, middle - start), F.substring(line, middle + 1 - short, end - middle)
    return F.array(
        F.struct(F.xxhash64(key, F.lit(1), first).alias("key"), middle.alias("start"), end.alias("end")),
        F.struct(F.xxhash64(key, F.lit(2), second).alias("key"), start.alias("start"), middle.alias("end")),
    )


def _first_keys(line: Column) -> Column:
    """Keys of both halves: first among lines of its own length or shorter, then among longer ones."""
    zero, one = F.lit(0), F.lit(1)
    n = F.length(line)
    own, longer = _halves(line, n, zero, n, zero), _halves(line, n + 1, zero, n + 1, one)
    return F.concat(F.transform(own, lambda h: h["key"]), F.transform(longer, lambda h: h["key"]))


def within_edits(a: Column, b: Column, max_edits: int) -> Column:
    """Whether two strings are at most ``max_edits`` insertions, deletions or replacements apart.

    ``a`` and ``b`` must be columns of characters (arrays), neither empty. For each character
    of ``b``, the band of ``2 * max_edits + 1`` cells around the diagonal moves down one row.
    Bits say where the distance rises (``up``) or falls (``down``) from one cell to the next.
    ``score`` follows the band's last cell, and from the end of ``a`` on its last row.
    """
    k, width = max_edits, 2 * max_edits + 1
    full = (1 << width) - 1
    m, n = F.size(a), F.size(b)

    def inverted(x: Column) -> Column:
        return x.bitwiseXOR(F.lit(full).cast("long"))

    def matches(j: Column) -> Column:
        bits = F.lit(0).cast("long")
        for t in range(width):
            i = j + (t - k)
            bits = bits + F.when((i >= 1) & (F.get(a, i - 1) == F.get(b, j - 1)), F.lit(1 << t)).otherwise(0).cast("long")
        return bits

    def step(s: Column, j: Column) -> Column:
        up, down, same = s["up"], s["down"], s["same"]
        # carries of the addition pass a match on along a run of rising cells
        diagonal = (same.bitwiseAND(up) + up).bitwiseXOR(up).bitwiseOR(same).bitwiseOR(down).bitwiseAND(F.lit(full).cast("long"))
        right_up = down.bitwiseOR(inverted(diagonal.bitwiseOR(up)))
        right_down = diagonal.bitwiseAND(up)
        below = F.shiftright(diagonal, 1)
        at = F.call_function("shiftleft", F.lit(1).cast("long"), F.greatest(m - j + k, F.lit(0)))
        along = F.when(right_up.bitwiseAND(at) != 0, 1).when(right_down.bitwiseAND(at) != 0, -1).otherwise(0)
        aslant = F.when(diagonal.bitwiseAND(F.lit(1 << (width - 1)).cast("long")) != 0, 0).otherwise(1)
        return F.struct(
            right_down.bitwiseOR(inverted(below.bitwiseOR(right_up))).alias("up"),
            below.bitwiseAND(right_up).alias("down"),
            (s["score"] + F.when(j + k <= m, aslant).otherwise(along)).cast("int").alias("score"),
            matches(j + 1).alias("same"),
        )

    rising = full & ~((1 << k) - 1)
    start = F.struct(
        F.lit(rising).cast("long").alias("up"),
        F.lit(0).cast("long").alias("down"),
        F.least(F.lit(k), m).cast("int").alias("score"),
        matches(F.lit(1)).alias("same"),
    )
    # each column left can lower the score by one at most, so most pairs are settled early
    hopeless = lambda s, j: s["score"] > 2 * k + F.greatest(n - m, F.lit(0))
    end = F.aggregate(F.sequence(F.lit(1), n), start, lambda s, j: F.when(hopeless(s, j), s).otherwise(step(s, j)))
    return (F.abs(m - n) <= k) & (end["score"] <= k)


def _shared(rows: DataFrame) -> DataFrame:
    """``rows`` whose ``key`` two lines share that may be one edit apart, with the group's size and first line."""
    groups = rows.groupBy("key").agg(F.count("*").alias("size"), F.min("first").alias("least"), F.min("short").alias("shortest"))
    # two lines that are both shorter than the key's length are compared under their own length
    return rows.join(groups.filter("size > 1 and shortest = 0").drop("shortest"), "key")


def _near_lines(lines: DataFrame, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``first`` of every line that is one edit from a line first written before it."""
    keys = lines.select("first", F.posexplode("keys").alias("i", "key")).withColumn("short", F.floor(F.col("i") / 2).cast("int"))
    met = materialise(_shared(keys).select("first", "i"))
    # A stored table of ids has a known size, by which Spark decides whether every task can hold it.
    # If so, only the documents with such lines leave the scan.
    ids = save_table(met.select("first.id").distinct(), f"line_candidates_{uuid.uuid4().hex}")
    texts = (
        docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
        .join(ids, "id", "left_semi")
        .select(F.col("id"), F.posexplode(F.split("text", "\n")).alias("pos", "line"))
        .select(F.struct("id", "pos").alias("first"), "line")
    )
    short = F.floor(F.col("i") / 2).cast("int")
    length = F.length("line") + F.col("short")
    half = F.get(_halves(F.col("line"), length, F.lit(0), length, F.col("short")), F.col("i") % 2)
    open_ = materialise(met.join(texts, "first").withColumn("short", short).select("first", "line", "short", half.alias("h")).select("first", "line", "short", "h.*"))
    near = []
    while not open_.isEmpty():
        groups = materialise(_shared(open_))
        near.append(groups.filter("end - start <= 1 and first > least").select("first"))
        few = groups.filter(f"end - start > 1 and size <= {FEW}")
        a = few.filter("short = 0").select("key", F.col("first").alias("one"), F.split("line", "").alias("a"))
        b = few.select("key", F.col("first").alias("other"), F.split("line", "").alias("b"))
        pairs = a.join(b, "key").filter("one <> other").filter(within_edits(F.col("a"), F.col("b"), 1))
        near.append(pairs.select(F.greatest("one", "other").alias("first")))
        many = groups.filter(f"end - start > 1 and size > {FEW}")
        halves = _halves(F.col("line"), F.col("key"), F.col("start"), F.col("end"), F.col("short"))
        open_ = materialise(many.select("first", "line", "short", F.inline(halves)))
    return reduce(DataFrame.union, near, lines.select("first").limit(0)).distinct()


def repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10
) -> DataFrame:
    """``id, pos`` of every line that repeats an earlier one, positions counted from 0 within the text.

    Earlier means in a document with a smaller id, or higher up in the same one. A line
    goes if it equals an earlier line, or if the line first written that way is one edit (a
    character added, lost or replaced) from one first written before it. Lines under ``min_chars`` characters,
    and those without a word, are never repeats.

    Equal lines are counted per task before they are shuffled, so a line in a third of all
    documents is as cheap as any other. ``id_col`` should be unique; rows with a null id or
    text have no lines here.
    """
    lines = _lines(docs, id_col, text_col, min_chars)
    different = materialise(
        lines.select("h1", "h2", F.struct("id", "pos").alias("at"), _first_keys(F.col("line")).alias("keys"))
        .groupBy("h1", "h2")
        .agg(F.min("at").alias("first"), F.count("*").alias("n"), F.any_value("keys").alias("keys"))
    )
    near = _near_lines(different, docs, id_col, text_col)
    near = near.withColumn("near", F.lit(True))
    repeats = materialise(different.select("h1", "h2", "first", "n").join(near, "first", "left").filter("n > 1 or near"))
    return lines.join(repeats, ["h1", "h2"]).filter("near or first <> struct(id, pos)").select("id", "pos")


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10
) -> DataFrame:
    """``docs`` without repeated lines, and with ``n_removed``, how many each text lost.

    One copy of every line stays in the corpus: see :func:`repeated_lines`. A text that
    loses every line that had a word becomes empty. All rows and other columns stay as
    they are; a column already called ``n_removed`` is replaced.
    """
    gone = repeated_lines(docs, id_col, text_col, min_chars)
    gone = gone.groupBy(F.col("id").alias("_gone_id")).agg(F.collect_list("pos").alias("_gone"))
    rows = docs.drop("n_removed").join(gone, F.col(id_col) == F.col("_gone_id"), "left").withColumn("_lines", F.split(text_col, "\n"))
    left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_gone"))
    text = F.array_join(F.transform(left, lambda i: F.get("_lines", i)), "\n")
    text = F.when(F.col("_gone").isNull(), F.col(text_col)).when(text.rlike(r"[^\x20\x09-\x0D]"), text).otherwise("")
    return rows.withColumn(text_col, text).select(
        *(F.col(f"`{c}`") for c in docs.columns if c != "n_removed"), F.coalesce(F.size("_gone"), F.lit(0)).alias("n_removed")
    )
