"""Keyword search over report sections with an inverted index.

The index has one row per term and section (``postings``), one row per section with its text
(``sections``), and the number and mean length of all sections (``totals``). Postings are stored in folders by
a hash of the term and sorted by term, so a question reads the folders of its own terms and skips
the blocks of other terms in them. Texts are stored in folders by a hash of the file, and only those of
the best sections are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civicprep.functions.casefold import fold
from civicprep.sources import versions
from civicprep.sources.tables import materialise

TERM = r"[\p{L}\p{Nd}]+"
#: A heading begins a new section.
HEADING = r"\n(?=#{1,6} )"
BUCKETS = 64
WHITE = " \t\n\r\x0b\x0c"


def terms(text: Column) -> Column:
    """The runs of letters and digits in a text, in order, letter case ignored."""
    return F.regexp_extract_all(fold(text), F.lit(TERM), F.lit(0))


def _bucket(value: Column | str, n: int) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(n)).cast("int")


def sections(texts: DataFrame) -> DataFrame:
    """``file_name, section, section_text`` for every section of ``texts`` (``file_name, text``), numbered from 0."""
    return texts.select("file_name", F.posexplode(F.split("text", HEADING)).alias("section", "section_text"))


def build(passages: DataFrame, path: str, n_buckets: int = BUCKETS) -> None:
    """Write the index over passages (``file_name, section, section_text``) into the folder ``path``, replacing an earlier one.

    Passages without terms are left out. A term's occurrences are counted within each passage before anything is
    shuffled. The folder of a very common term is written by several tasks.
    """
    parts = passages.withColumn("terms", terms(F.col("section_text"))).filter(F.size("terms") > 0)
    parts = materialise(parts.withColumn("section_text", F.btrim("section_text", F.lit(WHITE))))
    n_terms = F.size("terms").alias("n_terms")
    counts = parts.select("file_name", "section", n_terms, F.explode("terms").alias("term"))
    counts = counts.groupBy("term", "file_name", "section").agg(F.count("*").alias("n"), F.first("n_terms").alias("n_terms"))
    counts = counts.withColumn("bucket", _bucket("term", n_buckets)).hint("rebalance", "bucket").sortWithinPartitions("bucket", "term")
    stored = parts.select("file_name", "section", "section_text", _bucket("file_name", n_buckets).alias("bucket"))
    stored = stored.hint("rebalance", "bucket").sortWithinPartitions("bucket", "file_name", "section")
    # the totals come last and name the parts they belong to, so a search never mixes two versions
    names = [versions.write_part(counts, f"{path}/postings", "bucket"), versions.write_part(stored, f"{path}/sections", "bucket")]
    totals = parts.agg(F.count("*").alias("n_sections"), F.avg(F.size("terms")).alias("mean_terms"))
    totals = totals.select("*", F.lit(names[0]).alias("postings"), F.lit(names[1]).alias("texts"), F.lit(n_buckets).alias("n_buckets"))
    versions.replace_table(totals, f"{path}/totals", "Size of the keyword index and the parts it consists of.")


def question_terms(spark: SparkSession, questions: Sequence[str]) -> DataFrame:
    """``question, term``: the distinct terms of every distinct question."""
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(questions)], "question string")
    return asked.select("question", F.explode(F.array_distinct(terms(F.col("question")))).alias("term"))


def search(spark: SparkSession, path: str, questions: Sequence[str], k: int = 5) -> DataFrame:
    """``question, rank, file_name, section, section_text, score``: the ``k`` best sections of the index for every question.

    A section scores by the question's terms in it: more for rare terms, for repeated ones and in short sections
    (BM25 with ``k1 = 1.2`` and ``b = 0.75``). Scores are rounded to six decimals; of equal ones the
    lower file name comes first, then the earlier section. Sections without any of the terms are left out.
    """
    total = versions.read(spark, f"{path}/totals").first()
    if not total.n_sections:
        return spark.createDataFrame([], "question string, rank int, file_name string, section int, section_text string, score double")
    # as many rows as the questions have words
    asked = question_terms(spark, questions).withColumn("bucket", _bucket("term", total.n_buckets)).collect()
    wanted = {r.term for r in asked}
    postings = versions.read(spark, f"{path}/postings", [total.postings])
    postings = postings.filter(F.col("bucket").isin({r.bucket for r in asked}) & F.col("term").isin(wanted)).drop("bucket")
    rarity = postings.groupBy("term").agg(F.count("*").alias("df")).select(
        "term", F.log1p((F.lit(total.n_sections) - F.col("df") + 0.5) / (F.col("df") + 0.5)).alias("idf"))
    asked = spark.createDataFrame([(r.question, r.term) for r in asked], "question string, term string")
    weighted = asked.join(rarity, "term")
    weight = F.col("idf") * 2.2 * F.col("n") / (F.col("n") + 0.3 + 0.9 * F.col("n_terms") / F.lit(total.mean_terms))
    scored = postings.join(F.broadcast(weighted), "term").groupBy("question", "file_name", "section").agg(F.round(F.sum(weight), 6).alias("score"))
    best = Window.partitionBy("question").orderBy(F.desc("score"), "file_name", "section")
    top = scored.filter("score > 0").withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    top = materialise(top.withColumn("bucket", _bucket("file_name", total.n_buckets)))
    buckets = [r.bucket for r in top.select("bucket").distinct().collect()]
    texts = versions.read(spark, f"{path}/sections", [total.texts]).filter(F.col("bucket").isin(buckets))
    return texts.join(F.broadcast(top.drop("bucket")), ["file_name", "section"]).select(
        "question", "rank", "file_name", "section", "section_text", "score")
