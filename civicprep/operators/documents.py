"""Report documents: positioned words to pages and lines, texts to chunks.

Words arrive as ``(file, page, x0, x1, top, bottom, text)`` with points
measured from the top left. Page-level work groups words by ``(file, page)``;
a page holds at most a few thousand words, so building its lines inside one
row with higher-order functions is bounded, and it stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicprep.functions.chunking import chunk_udf

LINE_TOLERANCE = 4.0


def page_range(words: DataFrame, pages: tuple[int, int] | None = (262, 502)) -> DataFrame:
    """Words on pages ``first`` to ``stop - 1``; ``None`` keeps every page."""
    if pages is None:
        return words
    first, stop = pages
    if stop <= first:
        return words.filter(F.lit(False))
    return words.filter((F.col("page") >= first) & (F.col("page") < stop))


def page_words(words: DataFrame, pages: tuple[int, int] | None = (262, 502)) -> DataFrame:
    w = page_range(words, pages)
    return w.groupBy("file", "page").agg(
        F.count("text").alias("n_words"),
        F.coalesce(F.sum(F.length("text")), F.lit(0)).cast("bigint").alias("n_chars"),
    )


def _assign_lines(words_col, tolerance: float):
    """Line number (from 0) for each word of a page sorted by (top, x0, text).

    A word joins the current line when its top is within ``tolerance`` of the
    top of the line's first word; otherwise it opens a new line.
    """
    init = F.struct(
        F.lit(None).cast("double").alias("anchor"),
        F.lit(-1).alias("line"),
        F.array().cast("array<int>").alias("ids"),
    )

    def step(acc, w):
        new_line = acc["anchor"].isNull() | ((w["top"] - acc["anchor"]) > tolerance)
        return F.when(
            new_line,
            F.struct(w["top"].alias("anchor"), (acc["line"] + 1).alias("line"),
                     F.array_append(acc["ids"], acc["line"] + 1).alias("ids")),
        ).otherwise(
            F.struct(acc["anchor"].alias("anchor"), acc["line"].alias("line"),
                     F.array_append(acc["ids"], acc["line"]).alias("ids"))
        )

    return F.aggregate(words_col, init, step)


def page_lines(words: DataFrame, tolerance: float = LINE_TOLERANCE) -> DataFrame:
    """Per page: an array of lines, each an array of words ordered by x0 then text."""
    w = words.filter(F.col("text").isNotNull() & F.col("top").isNotNull() & F.col("x0").isNotNull())
    pages = w.groupBy("file", "page").agg(
        F.array_sort(F.collect_list(F.struct("top", "x0", "text", "x1", "bottom"))).alias("words")
    )
    pages = pages.withColumn("lines_acc", _assign_lines(F.col("words"), tolerance))
    pages = pages.withColumn("n_lines", (F.col("lines_acc.line") + 1).cast("int"))
    tagged = F.arrays_zip(F.col("lines_acc.ids").alias("line"), F.col("words").alias("w"))
    lines = F.transform(
        F.sequence(F.lit(0), F.col("n_lines") - 1),
        lambda i: F.array_sort(
            F.transform(F.filter(tagged, lambda t: t["line"] == i), lambda t: F.struct(
                t["w"]["x0"].alias("x0"), t["w"]["text"].alias("text"), t["w"]["x1"].alias("x1"),
                t["w"]["top"].alias("top"), t["w"]["bottom"].alias("bottom"),
            ))
        ),
    )
    return pages.select("file", "page", "n_lines", lines.alias("lines"))


def layout_text(words: DataFrame, tolerance: float = LINE_TOLERANCE) -> DataFrame:
    """Layout-preserving text per page: words joined by spaces, lines by newlines."""
    p = page_lines(words, tolerance)
    text = F.array_join(F.transform("lines", lambda ln: F.array_join(F.transform(ln, lambda w: w["text"]), " ")), "\n")
    return p.select("file", "page", "n_lines", text.alias("text"))


def duplicate_texts(texts: DataFrame) -> DataFrame:
    """Texts held under two or more file names, grouped by content hash.

    Grouping by the SHA-256 of the text rather than the text itself keeps
    the shuffled rows small however long the texts are.
    """
    t = texts.filter(F.col("text").isNotNull()).select(
        "file_name", F.sha2(F.col("text"), 256).alias("text_hash"), F.length("text").alias("n")
    )
    g = t.groupBy("text_hash").agg(
        F.count_distinct("file_name").alias("n_files"),
        F.min("file_name").alias("first_file"),
        F.max("n").cast("bigint").alias("total_chars"),
    )
    return g.filter(F.col("n_files") >= 2)


def chunks(texts: DataFrame, folder: str | None = "site_reports/", size: int = 1500, overlap: int = 200) -> DataFrame:
    """Overlapping chunks of each text under ``folder``, numbered and hashed."""
    t = texts if folder is None else texts.filter(F.col("file_name").startswith(folder))
    c = t.select("file_name", chunk_udf(size, overlap)(F.col("text")).alias("chunks"))
    # the outer generator keeps the optimizer from adding a size filter below it, which would
    # run the chunking UDF a second time; the null row it gives an empty text is dropped here
    c = c.select("file_name", F.posexplode_outer("chunks").alias("chunk_index", "chunk_text"))
    c = c.filter(F.col("chunk_index").isNotNull())
    return c.select(
        "file_name", F.col("chunk_index").cast("int").alias("chunk_index"), "chunk_text",
        F.sha2(F.col("chunk_text"), 256).alias("chunk_id"),
    )
