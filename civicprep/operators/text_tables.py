"""Measurements read from the pipe tables that stand in report texts.

Each text is taken apart inside its own row; only the measurements found are
shuffled, under the text's hash, so that copies of a text count once without
moving the texts themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULE_CELL = "^:?-+:?$"
NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _trimmed(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def _cells(line: Column) -> Column:
    return F.transform(F.split(F.substring(line, F.lit(2), F.length(line) - 2), r"\|"), _trimmed)


def pipe_tables(texts: DataFrame) -> DataFrame:
    """Every table of every text: ``(text_hash, table_no, header, lines)``, ``lines`` without header and rule.

    A table is a longest run of lines that start and end with a bar, the second
    of which holds only dashes, with colons at their ends or not.
    """
    def table_line(line):
        return (F.length(line) >= 2) & line.startswith("|") & line.endswith("|")

    lines = F.transform(F.split("text", "\n"), _trimmed)
    # any other line is emptied, so that runs of table lines are parted by two or more newlines
    runs = F.split(F.array_join(F.transform(lines, lambda ln: F.when(table_line(ln), ln).otherwise("")), "\n"), "\n\n+")
    t = texts.filter(F.col("text").contains("|")).select(
        F.sha2("text", 256).alias("text_hash"), F.posexplode_outer(runs).alias("table_no", "run"))
    t = t.withColumn("lines", F.filter(F.split("run", "\n"), lambda ln: ln != "")).filter(F.size("lines") >= 2)
    t = t.filter(F.forall(_cells(F.get("lines", F.lit(1))), lambda c: c.rlike(RULE_CELL)))
    return t.select("text_hash", "table_no", _cells(F.get("lines", F.lit(0))).alias("header"),
                    F.slice("lines", 3, F.size("lines")).alias("lines"))


def station_levels(texts: DataFrame) -> DataFrame:
    """Per sampling station: the distinct texts and measurements it occurs in, with their mean and maximum.

    Read are tables with exactly one column ``Station`` and one ``Result``, letter
    case ignored. Lines without a station or without a plain decimal number as
    result, such as ``<1.25``, are no measurements.
    """
    t = pipe_tables(texts)
    for name in ("station", "result"):
        t = t.withColumn(f"{name}_at", F.filter(F.transform("header", lambda c, i: F.when(F.lower(c) == name, i)),
                                                lambda i: i.isNotNull()))
    t = t.filter((F.size("station_at") == 1) & (F.size("result_at") == 1))
    rows = t.select("text_hash", "table_no", "station_at", "result_at", F.posexplode_outer("lines").alias("line_no", "line"))
    rows = rows.withColumn("cells", _cells(F.col("line")))
    found = rows.select("text_hash", "table_no", "line_no", F.get("cells", F.col("station_at")[0]).alias("station"),
                        F.get("cells", F.col("result_at")[0]).alias("result"))
    found = found.filter((F.col("station") != "") & F.col("result").rlike(NUMBER))
    once = found.dropDuplicates(["text_hash", "table_no", "line_no", "station"])
    per_text = once.groupBy("station", "text_hash").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("result").cast("double")).alias("total"),
        F.max(F.col("result").cast("double")).alias("highest"))
    return per_text.groupBy("station").agg(
        F.count(F.lit(1)).alias("n_reports"), F.sum("n").alias("n_results"),
        (F.sum("total") / F.sum("n")).alias("mean_result"), F.max("highest").alias("max_result"))
