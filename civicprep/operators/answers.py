"""Answers to questions from passages of reports, written by a language model that cites them."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civicprep.operators.replies import Model, replies

#: Keeps the first few ranks of one list from outweighing agreement between lists.
SMOOTHING = 60
HEAD = ("Answer the question from the numbered passages alone, in one or two sentences. Put the number of each passage you "
        "used in square brackets. If they do not answer it, say so.")


def fused(rankings: list[DataFrame], k: int) -> DataFrame:
    """``question, rank, file_name, part, text``: the ``k`` best passages over several rankings of the same passages.

    Each ranking has those columns. A passage scores ``1 / (60 + rank)`` in every ranking that holds it, so one
    that words and vectors both find comes first, and scores of different kinds need not be compared.
    """
    columns = ["question", "rank", "file_name", "part", "text"]
    ranked = rankings[0].select(columns)
    for more in rankings[1:]:
        ranked = ranked.unionAll(more.select(columns))
    scored = ranked.groupBy("question", "file_name", "part").agg(F.sum(1 / (SMOOTHING + F.col("rank"))).alias("score"), F.any_value("text").alias("text"))
    best = Window.partitionBy("question").orderBy(F.desc(F.round("score", 12)), "file_name", "part")
    return scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(columns)


def quoting_model(prompts: list[str]) -> list[str]:
    """Offline model used when none is supplied: quotes the line that shares most words with the question."""
    found = []
    for prompt in prompts:
        question, _, passages = prompt.partition("\nQuestion: ")[2].partition("\n")
        asked, best = set(re.findall(r"\w+", question.lower())), (0, "The passages do not answer the question.")
        for number, passage in re.findall(r"(?ms)^\[(\d+)\] (.*?)(?=^\[\d+\] |\Z)", passages):
            for line in filter(None, map(str.strip, passage.split("\n"))):
                shared = len(asked & set(re.findall(r"\w+", line.lower())))
                if shared > best[0]:
                    best = (shared, f"{line} [{number}]")
        found.append(best[1])
    return found


def answer(passages: DataFrame, path: str, model: Model = quoting_model) -> DataFrame:
    """``question, answer, error, citations`` per question of ``passages`` (the columns of :func:`fused`).

    ``citations`` lists the ``number``, ``file_name`` and ``text`` of the passages that the answer names; numbers that stand for
    no passage are left out. ``path`` is the table in which the model's replies are kept.
    """
    passage = F.struct(F.col("rank").alias("number"), "file_name", "text")
    asked = passages.groupBy("question").agg(F.array_sort(F.collect_list(passage)).alias("passages"))
    listed = F.transform("passages", lambda p: F.concat(F.lit("["), p["number"].cast("string"), F.lit("] "), p["text"]))
    asked = asked.withColumn("prompt", F.concat_ws("\n", F.lit(HEAD), F.concat(F.lit("Question: "), F.regexp_replace("question", r"\s+", " ")), F.array_join(listed, "\n")))
    cited = F.regexp_extract_all("reply", F.lit(r"\[(\d+)\]"), F.lit(1))
    replied = asked.join(replies(asked, model, path), "prompt").withColumn("cited", F.coalesce(cited, F.array().cast("array<string>")))
    used = F.filter("passages", lambda p: F.array_contains("cited", p["number"].cast("string")))
    return replied.select("question", F.col("reply").alias("answer"), "error", used.alias("citations"))
