"""The tree of beginnings that conversations share, with totals for every subtree.

A node is a sequence of first turns; below it are the longer sequences that start with it. Totals
over subtrees usually need a recursion from the leaves up, as deep as the longest conversation.
An Euler tour needs none: it walks around the tree, entering every node once and leaving it once, and
between the two it passes exactly the node's subtree. So each node makes an arc for entering and an
arc for leaving, every arc knows the next one from the node's parent, first child and next sibling, the
linked list of arcs is ranked by :mod:`civicprep.llm.list_rank`, and a subtree's total is the
difference of two running sums along the tour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civicprep.llm import list_rank
from civicprep.operators.numbering import prefix_offsets
from civicprep.sources.tables import materialise

#: Arcs whose running sum is taken in one group.
BLOCK = 1 << 16
PREFIX = ("depth", "p1", "p2")


def _beginnings(log: DataFrame, conversations: DataFrame | None, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """``conv, depth, p1, p2, up1, up2, bytes, whole`` for each conversation and number of first turns, from none on.

    Two hashes stand for the sequence, and two more for the sequence without its last turn.
    """
    text = F.coalesce(log[text_col], F.lit(""))
    said = (F.coalesce(log[role_col], F.lit("")), text)
    turns = log.select(
        log[conv_col].alias("conv"),
        log[turn_col].alias("turn"),
        F.xxhash64(*said).alias("h1"),
        F.xxhash64(F.lit("second"), *said).alias("h2"),
        F.octet_length(text).cast("long").alias("bytes"),
    ).filter("conv is not null")
    in_order = Window.partitionBy("conv").orderBy("turn", "h1", "h2")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # each turn is hashed with its position, so the running XOR stands for the turns in their order
    turns = turns.withColumn("depth", F.row_number().over(in_order))
    mine = {"x1": F.xxhash64("depth", "h1", "h2"), "x2": F.xxhash64("h2", "depth", "h1")}
    turns = turns.withColumns(mine).withColumns(
        {"p1": F.bit_xor("x1").over(so_far), "p2": F.bit_xor("x2").over(so_far), "whole": F.lead("depth").over(in_order).isNull()}
    )
    before = (F.col("p1").bitwiseXOR(F.col("x1")).alias("up1"), F.col("p2").bitwiseXOR(F.col("x2")).alias("up2"))
    turns = materialise(turns.select("conv", *PREFIX, *before, "bytes", "whole"))
    ids = turns.select("conv").distinct() if conversations is None else conversations.select(F.col(conv_col).alias("conv")).filter("conv is not null").distinct()
    some = turns.filter("depth = 1").select("conv", F.lit(True).alias("some"))
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    roots = ids.join(some, "conv", "left").select(
        "conv", F.lit(0).alias("depth"), zero.alias("p1"), zero.alias("p2"), none.alias("up1"), none.alias("up2"), zero.alias("bytes"), F.col("some").isNull().alias("whole")
    )
    return turns.union(roots)


def _tour(nodes: DataFrame) -> DataFrame:
    """``id, next`` for the arcs around the tree: ``2 * node`` enters a node, ``2 * node + 1`` leaves it."""
    enter, leave = lambda node: 2 * F.col(node), lambda node: 2 * F.col(node) + 1
    into = nodes.select(enter("node").alias("id"), F.coalesce(enter("first_child"), leave("node")).alias("next"))
    onward = F.when(F.col("node") < F.col("last_sibling"), 2 * (F.col("node") + 1)).otherwise(leave("parent"))
    return into.union(nodes.select(leave("node").alias("id"), onward.alias("next")))


def _running(tour: DataFrame, *weights: str) -> DataFrame:
    """``tour`` with every weight replaced by its sum over all arcs before, in the order of ``position``.

    Positions have no gaps, so blocks of them are equally large, and one row per block is left to sum up alone.
    """
    tour = tour.withColumn("block", F.floor(F.col("position") / BLOCK))
    ahead = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = tour.groupBy("block").agg(*(F.sum(w).alias(w) for w in weights))
    starts = totals.select("block", *(F.coalesce(F.sum(w).over(ahead), F.lit(0)).alias(f"{w}_start") for w in weights))
    within = Window.partitionBy("block").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    sums = {w: F.coalesce(F.sum(w).over(within), F.lit(0)) for w in weights}
    tour = tour.withColumns(sums).join(starts, "block")
    return tour.withColumns({w: F.col(w) + F.col(f"{w}_start") for w in weights}).drop("block", *(f"{w}_start" for w in weights))


def build(
    log: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
    text_col: str = "text", few: int = list_rank.FEW,
) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and where each conversation ends.

    Nodes have ``depth, p1, p2`` (their key), ``conv`` (the smallest conversation that starts this way; with the
    depth it names the node), ``parent_conv``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in
    the subtree) and ``saved_bytes`` (text in the subtree that need not be stored or read again because it is shared).
    Ends have ``conv, depth, p1, p2``.

    Turns stand in the order of their number, null first, then of their hash. A null role or text counts as empty. Rows without
    a conversation id are left out. ``conversations`` may name further ones, without turns; they end at the root. Without
    any conversation there are no nodes. One conversation's turns are ordered by one task, as rows of hashes.
    """
    starts = materialise(_beginnings(log, conversations, conv_col, turn_col, role_col, text_col))
    nodes = starts.groupBy(*PREFIX).agg(
        F.min("conv").alias("conv"), F.count("*").alias("n_convs"), F.any_value("bytes").alias("bytes"),
        F.any_value("up1").alias("up1"), F.any_value("up2").alias("up2"),
    )
    # siblings get consecutive numbers, also where one parent has a third of all nodes
    nodes = materialise(prefix_offsets(nodes, ["depth", "up1", "up2", "conv"]).withColumnRenamed("offset", "node"))
    families = nodes.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up1").alias("p1"), F.col("up2").alias("p2")).agg(
        F.min("node").alias("first_child"), F.max("node").alias("last_child"), F.count("*").alias("n_children")
    )
    nodes = materialise(nodes.join(families, [*PREFIX], "left"))
    parents = nodes.filter("first_child is not null").select(
        (F.col("depth") + 1).alias("depth"), F.col("p1").alias("up1"), F.col("p2").alias("up2"),
        F.col("node").alias("parent"), F.col("conv").alias("parent_conv"), F.col("last_child").alias("last_sibling"),
    )
    nodes = materialise(nodes.join(parents, ["depth", "up1", "up2"], "left"))

    weights = nodes.select(
        (2 * F.col("node")).alias("id"), F.when(F.col("first_child").isNull(), 1).otherwise(0).alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_bytes"),
    )
    tour = list_rank.positions(_tour(nodes), few).join(weights, "id", "left").fillna(0, ["n_leaves", "saved_bytes"])
    sums = _running(tour, "n_leaves", "saved_bytes").groupBy(F.floor(F.col("id") / 2).alias("node")).agg(
        *((F.max(w) - F.min(w)).alias(w) for w in ("n_leaves", "saved_bytes"))
    )
    found = nodes.join(sums, "node").select(
        *PREFIX, "conv", "parent_conv", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_bytes"
    )
    return found, starts.filter("whole").select("conv", *PREFIX)
