"""Positions in a linked list that no single machine holds.

Following a list of ``n`` links one by one takes ``n`` steps. Here every round lets about a
quarter of the elements step out at once: a coin is tossed for each, and an element with
tails leaves if the one before it has heads, which takes over its link. What is left is a shorter
list with the distances between its elements. Once few elements are left, one task walks along
them, and then the rounds are undone: whoever left stands at a known distance behind the
element it left to. The work of all rounds together grows with ``n``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicprep.sources.tables import materialise

#: Elements that one task walks along.
FEW = 50_000


def _walk(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Positions of a list that lies in one task, from its ``id, next, steps``."""
    rows = pd.concat([pd.DataFrame(columns=["id", "next", "steps"]), *parts], ignore_index=True)
    links = {i: (n, s) for i, n, s in zip(rows["id"], rows["next"], rows["steps"])}
    found = []
    for at in links.keys() - {n for n, _ in links.values()}:
        position = 0
        while at in links:
            found.append((at, position))
            at, steps = links[at]
            position += steps
    yield pd.DataFrame(found, columns=["id", "position"])


def positions(links: DataFrame, few: int = FEW) -> DataFrame:
    """``id, position`` from ``id, next`` (longs): how many elements stand before each in its list.

    ``id`` must be unique and not negative, and ``next`` null at the end of a list. No rows give no positions. Each
    round is stored, so that a lost executor costs one round.
    """
    live = materialise(links.select("id", "next", F.lit(1).cast("long").alias("steps")))
    gone, turn = [], 0
    while live.count() > few:
        turn += 1
        tails = F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(2)) == 1
        stay = live.filter(~tails)
        leave = live.filter(tails).select(F.col("id").alias("v"), F.col("next").alias("v_next"), F.col("steps").alias("v_steps"))
        met = materialise(stay.join(leave, stay.next == leave.v, "full"))
        both = F.col("id").isNotNull() & F.col("v").isNotNull()
        gone.append(met.filter(both).select(F.col("v").alias("id"), F.col("id").alias("before"), "steps"))
        live = materialise(
            met.select(
                F.coalesce("id", "v").alias("id"),
                F.when(F.col("v").isNull(), F.col("next")).otherwise(F.col("v_next")).alias("next"),
                (F.coalesce("steps", F.lit(0)) + F.coalesce("v_steps", F.lit(0))).alias("steps"),
            )
        )
    last = live.select("id", F.coalesce("next", F.lit(-1)).alias("next"), "steps")
    placed = materialise(last.repartition(1).mapInPandas(_walk, "id long, position long"))
    for left in reversed(gone):
        ahead = placed.select(F.col("id").alias("before"), "position")
        placed = materialise(placed.union(left.join(ahead, "before").select("id", (F.col("position") + F.col("steps")).alias("position"))))
    return placed
