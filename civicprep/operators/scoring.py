"""Scoring distinct damage descriptions with a caller-supplied language model.

The model is any callable taking a list of prompts and returning one reply
text per prompt. Each distinct prompt is sent once, however many points share it and
however often the job runs (see :mod:`civicprep.operators.replies`). Replies are kept raw; the
score is the reply read as a decimal with two places, accepted only from 0 to 1.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicprep.operators.replies import Model, replies

PROMPT_HEAD = ("Rate the severity of the following tornado damage on a scale from 0 (none) to 1 "
               "(total destruction). Reply with the number only.")


def prompt(degree, comments):
    """Prompt text from the damage description and comments; a missing part is left out."""
    return F.concat_ws(
        "\n",
        F.lit(PROMPT_HEAD),
        F.when(degree.isNotNull(), F.concat(F.lit("Degree of damage: "), degree)),
        F.when(comments.isNotNull(), F.concat(F.lit("Comments: "), comments)),
    )


def degree_scale_model(prompts: list[str]) -> list[str]:
    """Offline scorer used when no model is supplied: the degree-of-damage number over ten.

    Degree-of-damage texts start with their number on the 1 to 10 scale
    (``'6 - Uplift of roof deck ...'``); without one the reply is ``unknown``.
    """
    out = []
    for p in prompts:
        m = re.search(r"Degree of damage: (\d+)", p or "")
        out.append(f"{min(int(m.group(1)), 10) / 10:.2f}" if m else "unknown")
    return out


def score(groups: DataFrame, path: str, model: Model = degree_scale_model) -> DataFrame:
    """Each group with its ``prompt``, the model's ``reply``, the ``error`` of a failed call and the score.

    ``path`` is the table in which the model's replies are kept.
    """
    g = groups.withColumn("prompt", prompt(F.col("degree_of_damage"), F.col("comments")))
    s = F.trim(F.col("reply")).try_cast("decimal(3,2)")
    return g.join(replies(g, model, path), "prompt", "left").withColumn("damage_estimate", F.when((s >= 0) & (s <= 1), s))


DESCRIPTION_HEAD = ("Turn this description of tornado damage into a single decimal from 0.0 to 1.0 for the severity of "
                    "structural destruction. Return only the number.")


def score_descriptions(points: DataFrame, path: str, model: Model = degree_scale_model) -> DataFrame:
    """``damage_estimate`` per distinct ``degree_of_damage``, comments left aside.

    The model is asked once for each description, and its replies are kept in the table at ``path``. A reply
    that is not a number from 0 to 1, like a missing description, gives no estimate.
    """
    known = F.concat(F.lit(f"{DESCRIPTION_HEAD}\nDegree of damage: "), "degree_of_damage")
    asked = points.select("degree_of_damage").distinct().withColumn("prompt", known)
    number = F.trim("reply").try_cast("decimal(38,18)")
    estimate = F.when((number >= 0) & (number <= 1), F.round(number, 2)).cast("decimal(3,2)")
    return asked.join(replies(asked, model, path), "prompt", "left").select("degree_of_damage", estimate.alias("damage_estimate"))
