"""Training text from logged conversations, without the snapshots taken along the way.

A log that stores a conversation after every turn holds each one many times, as ever
longer copies. Hashes of every prefix of a conversation's turns tell which conversations
are the start of a longer one; only the longest remain and are rendered. Everything runs
as built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicprep.sources.tables import materialise


def _turns(log: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    return log.select(
        log[conv_col].alias("conv"),
        log[turn_col].alias("turn"),
        F.coalesce(log[role_col], F.lit("unknown")).alias("role"),
        F.coalesce(log[text_col], F.lit("")).alias("text"),
    ).filter("conv is not null")


def maximal_conversations(log: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``conv, n_turns`` of every conversation that is not the start of a longer one.

    Of conversations with the same turns, the one with the smallest id stays. Turns are
    equal if role and text are; a null role counts as ``unknown``, a null text as empty. A
    repeated row counts once. Turns stand in the order of their number, null first. Rows
    without a conversation id belong to none.
    """
    turns = _turns(log, conv_col, turn_col, role_col, text_col).select(
        "conv", "turn", F.xxhash64("role", "text").alias("h1"), F.xxhash64(F.lit("second"), "role", "text").alias("h2")
    )
    in_order = Window.partitionBy("conv").orderBy("turn", "h1", "h2")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # each turn is hashed with its position, so the running XOR stands for the turns in their order
    prefixes = materialise(
        turns.distinct()
        .withColumn("n", F.row_number().over(in_order))
        .select(
            "conv",
            "n",
            F.bit_xor(F.xxhash64("n", "h1", "h2")).over(so_far).alias("p1"),
            F.bit_xor(F.xxhash64("h2", "n", "h1")).over(so_far).alias("p2"),
            F.lead("n").over(in_order).isNull().alias("complete"),
        )
    )
    whole = prefixes.filter("complete").groupBy("n", "p1", "p2").agg(F.min("conv").alias("conv"))
    begun = prefixes.filter("not complete").select("n", "p1", "p2").distinct()
    return whole.join(begun, ["n", "p1", "p2"], "left_anti").select("conv", F.col("n").alias("n_turns"))


def _turn_text(role: Column, text: Column) -> Column:
    """One turn in ChatML; markers inside the text are broken up, so that no text can open or close a turn."""
    safe = lambda c: F.replace(c, F.lit("<|im_"), F.lit("<| im_"))
    return F.concat(F.lit("<|im_start|>"), safe(role), F.lit("\n"), safe(text), F.lit("<|im_end|>\n"))


def render(log: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``<conv_col>, n_turns, text``: each maximal conversation as one ChatML text.

    See :func:`maximal_conversations` for which conversations stay. One conversation is one
    text, so it must fit in a task's memory.
    """
    kept = maximal_conversations(log, conv_col, turn_col, role_col, text_col)
    turns = _turns(log, conv_col, turn_col, role_col, text_col).join(kept, "conv")
    order = (F.xxhash64("role", "text"), F.xxhash64(F.lit("second"), "role", "text"))
    said = F.struct("turn", order[0].alias("h1"), order[1].alias("h2"), _turn_text(F.col("role"), F.col("text")).alias("said"))
    # equal turns are neighbours once sorted, so a repeated row is dropped there
    texts = turns.groupBy("conv").agg(F.first("n_turns").alias("n_turns"), F.array_sort(F.collect_set(said)).alias("turns"))
    return texts.select(F.col("conv").alias(conv_col), "n_turns", F.array_join(F.col("turns.said"), "").alias("text"))
