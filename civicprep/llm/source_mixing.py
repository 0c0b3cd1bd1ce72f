"""Mixing a corpus to target weights: raking by iterative proportional fitting, then sampling.

Tokens are summed per cell, one for each combination of source, language and topic. The
cell weights are scaled to the target shares of each margin in turn, again and again, until
all margins fit at once. A budget of tokens for the whole sample turns weights into tokens. Cells
that have fewer than they should give are kept whole, and the others are fitted again to make up
for them. A document's probability of being sampled is the share of its cell's tokens that the
sample takes. So the sample's tokens have the target shares in expectation, as far as there is
text for them, and a source with a handful of documents has no say in how much of the others is
kept. All of it works on tables, so the number of sources may grow with the corpus.
"""

from __future__ import annotations

import uuid
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicprep.sources.tables import materialise, save_table

UNKNOWN = "unknown"
#: The share of all tokens, those most wanted, that together set how large a sample can be.
SCARCE = 0.05


def word_profile(text: Column) -> tuple[Column, Column]:
    """The number of words in ``text``, and how many of them fall on either side of two random splits of all words.

    A word's side is a bit of its hash, the same in every document. The two counts are
    packed in one integer, the second above bit 32.
    """
    words = F.array_remove(F.split(text, r"[\s\p{Punct}]+"), "")
    sides = F.aggregate(words, F.lit(0).cast("long"), lambda n, w: n + F.xxhash64(w).bitwiseAND(F.lit((1 << 32) + 1)))
    return F.size(words).cast("long"), sides


def with_topics(rows: DataFrame) -> DataFrame:
    """``rows`` (``lang``, ``n_tokens``, ``sides``) with ``topic``, a coarse class of vocabulary, in place of ``sides``.

    Texts that use the same words more often than their language does fall on the same sides
    of the two splits. That gives four classes, each found in every language, without a
    model or labels. Pass ``topic_col`` to :func:`mix` where documents have topics of their own.
    """
    one, two = F.col("sides").bitwiseAND(F.lit((1 << 32) - 1)), F.shiftright("sides", 32)
    total = F.greatest(F.sum("n_tokens"), F.lit(1))
    usual = rows.groupBy("lang").agg((F.sum(one) / total).alias("one"), (F.sum(two) / total).alias("two"))
    above = (one > F.col("one") * F.col("n_tokens")).cast("int") * 2 + (two > F.col("two") * F.col("n_tokens")).cast("int")
    topic = F.when(F.col("n_tokens") > 0, F.concat(F.lit("vocabulary_"), above)).otherwise(UNKNOWN)
    return rows.join(usual, "lang").withColumn("topic", topic).drop("sides", "one", "two")


def tempered(cells: DataFrame, margin: str, power: float) -> DataFrame:
    """Target shares that even out a margin: observed token shares raised to ``power`` (1: as they are, 0: all equal)."""
    seen = cells.groupBy(margin).agg(F.sum("n_tokens").alias("n")).filter("n > 0").withColumn("share", F.pow("n", F.lit(power)))
    total = seen.agg(F.sum("share")).first()[0]
    return seen.select(margin, (F.col("share") / F.lit(total)).alias("share"))


def rake(
    cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-3, max_turns: int = 20, capped: bool = False
) -> DataFrame:
    """``cells`` with ``weight``, fitted to the ``share`` of every margin in ``targets``.

    ``cells`` holds the margins' columns and ``n_tokens``, one row per combination. A cell
    whose value has no target, or that has no tokens, gets weight 0. Targets that the cells
    cannot meet together (a value that has no cell) are met as nearly as scaling can; after
    ``max_turns`` the last weights stand. Weights start from the column ``weight`` if there is
    one, else from the tokens. If ``capped``, no weight passes its cell's tokens.
    """
    now = cells.withColumn("weight", F.col("weight" if "weight" in cells.columns else "n_tokens").cast("double"))
    columns = [c for c in cells.columns if c != "weight"]
    most = F.col("n_tokens") if capped else F.lit(float("inf"))
    for _ in range(max_turns):
        off = F.lit(0.0)
        for margin, target in targets.items():
            sums = now.groupBy(margin).agg(F.sum("weight").alias("_sum"))
            scale = sums.join(target, margin).select(margin, F.when(F.col("_sum") > 0, F.col("share") / F.col("_sum")).alias("_scale"))
            now = now.join(scale, margin, "left").withColumn("_scale", F.coalesce("_scale", F.lit(0.0)))
            now = now.withColumn(f"_off_{margin}", F.when(F.col("weight") > 0, F.abs(F.col("_scale") - 1)).otherwise(0.0))
            now = now.withColumn("weight", F.least(F.col("weight") * F.col("_scale"), most)).drop("_scale")
            off = F.greatest(off, F.col(f"_off_{margin}"))
        now = materialise(now.select(*columns, "weight", off.alias("_off")))
        worst = now.agg(F.max("_off")).first()[0]
        now = now.drop("_off")
        if worst is None or worst <= tolerance:
            break
    return now


def sample_size(weights: DataFrame) -> float:
    """Tokens of the largest sample for which the most wanted tokens, a share ``SCARCE`` of all, just suffice.

    Their mean weight per token decides, not the highest. So a cell counts by what it should
    give to the sample, which is little for a small one however high its weight per token.
    """
    rate = F.col("weight") / F.col("n_tokens")
    rows = weights.filter("weight > 0").select("n_tokens", "weight", rate.alias("rate"))
    # rounded, so that few different rates are counted; the mean below hardly depends on where it starts
    edge = rows.agg(F.percentile(F.exp(F.round(F.log("rate"), 2)), F.lit(1 - SCARCE), F.col("n_tokens"))).first()[0]
    if edge is None:
        return 0.0
    over = F.sum(F.greatest(F.col("rate") - F.lit(edge), F.lit(0.0)) * F.col("n_tokens"))
    total, mean = rows.agg(F.sum("weight"), F.lit(edge) + over / (F.sum("n_tokens") * SCARCE)).first()
    return total / mean


def affordable(cells: DataFrame, margin: str, target: DataFrame, budget: float) -> DataFrame:
    """``target`` with each ``share`` in tokens that add up to ``budget``, none more than its value has.

    What scarce values cannot give is divided among the others by their shares.
    """
    rows = cells.groupBy(margin).agg(F.sum("n_tokens").alias("n")).join(target, margin).filter("n > 0 and share > 0")
    rows, factor = materialise(rows.select(margin, "n", "share")), 0.0
    while True:
        whole = F.col("share") * F.lit(factor) >= F.col("n")
        given, shares = rows.agg(F.sum(F.when(whole, F.col("n"))), F.sum(F.when(~whole, F.col("share")))).first()
        if not shares or (budget - (given or 0)) / shares <= factor * (1 + 1e-9):
            return rows.select(margin, F.when(whole, F.col("n")).otherwise(F.col("share") * F.lit(factor)).alias("share"))
        factor = (budget - (given or 0)) / shares


def mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    lang_col: str = "lang",
    topic_col: str | None = None,
    power: float = 0.7,
    targets: dict[str, DataFrame] | None = None,
    budget: float | None = None,
    seed: int = 1,
    out_dir: str | None = None,
) -> DataFrame:
    """Per row of ``docs``: id, ``source``, ``lang``, ``topic``, ``n_tokens``, ``probability`` and ``sampled``.

    ``targets`` maps ``source``, ``lang`` and ``topic`` to tables of a value and its ``share``;
    a margin without one is evened out by :func:`tempered`. ``budget`` is the number of tokens to
    sample, by default :func:`sample_size`. Sources, languages and topics with fewer tokens than
    their share of it are kept whole. Whether a document is sampled
    depends on a hash of its id and ``seed``, so a repeated or resumed run samples the same
    ones. A null or empty source, language or topic counts as ``unknown``. Documents without
    a word have probability 0. No rows give no rows.
    """
    margins = ["source", "lang", "topic"]
    label = lambda c: F.coalesce(F.nullif(docs[c].cast("string"), F.lit("")), F.lit(UNKNOWN))
    n_tokens, sides = word_profile(F.coalesce(docs[text_col], F.lit("")))
    given = label(topic_col).alias("topic") if topic_col else sides.alias("sides")
    rows = materialise(
        docs.select(docs[id_col].alias("id"), label(source_col).alias("source"), label(lang_col).alias("lang"), n_tokens.alias("n_tokens"), given)
    )
    rows = rows if topic_col else materialise(with_topics(rows))
    cells = materialise(rows.groupBy(*margins).agg(F.sum("n_tokens").alias("n_tokens")))
    shares = {m: (targets or {}).get(m) or tempered(cells, m, power) for m in margins}
    weights = rake(cells, shares)
    budget = sample_size(weights) if budget is None else budget
    total = weights.agg(F.sum("weight")).first()[0] or 1.0
    weights = weights.withColumn("weight", F.col("weight") * F.lit(budget / total))
    if not weights.filter("weight > n_tokens").isEmpty():
        wanted = weights.filter("weight > 0")
        weights = rake(weights, {m: affordable(wanted, m, shares[m], budget) for m in margins}, capped=True)
    # the fit ends within a thousandth of its targets, so that near all tokens means all
    taken = F.when(F.col("weight") >= F.col("n_tokens") * 0.999, 1.0).otherwise(F.col("weight") / F.col("n_tokens"))
    rates = weights.select(*margins, F.when(F.col("n_tokens") > 0, taken).otherwise(0.0).alias("probability"))
    # a stored table has a known size, by which Spark decides whether it can be sent to every task
    rates = save_table(rates, f"mixing_rates_{uuid.uuid4().hex}", out_dir)
    drawn = F.pmod(F.xxhash64("id", F.lit(f"sample {seed}")), F.lit(1 << 40)) / float(1 << 40)
    return (
        rows.join(rates, margins)
        .withColumn("probability", F.when(F.col("n_tokens") > 0, F.col("probability")).otherwise(0.0))
        .select(F.col("id").alias(id_col), *margins, "n_tokens", "probability", (drawn < F.col("probability")).alias("sampled"))
    )
