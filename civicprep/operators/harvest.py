"""Data-file links from landed web pages, their landing names, and downloads.

Pages are read tag by tag, so comments, quoted signs and anchors that are never closed don't
mislead the search. Pages that don't hold the wanted text at all are left out before that, inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from urllib.parse import urljoin, urlsplit

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicprep.functions.anchors import anchors as read_anchors
from civicprep.functions.anchors import decoded
from civicprep.operators.numbering import prefix_offsets
from civicprep.sources.tables import save_table

ANCHORS = "page_url string, pos int, href string, link_text string"


def _absolute(base: str | None, href: str | None) -> str | None:
    """``href``, as written in a page, seen from ``base``; None if either is missing or malformed."""
    try:
        return urljoin(base, decoded(href).strip()) if isinstance(base, str) and isinstance(href, str) else None
    except ValueError:
        return None


def _last_segment(url: str | None) -> str | None:
    try:
        return urlsplit(url).path.split("/")[-1] if isinstance(url, str) else None
    except ValueError:
        return None


@F.pandas_udf(T.StringType())
def resolve_url(base: pd.Series, href: pd.Series) -> pd.Series:
    return pd.Series([_absolute(b, h) for b, h in zip(base, href)], dtype=object)


@F.pandas_udf(T.StringType())
def last_path_segment(url: pd.Series) -> pd.Series:
    """Last ``/``-separated segment of the URL path, query and fragment excluded, as written."""
    return pd.Series([_last_segment(u) for u in url], dtype=object)


def anchors(pages: DataFrame) -> DataFrame:
    """Every ``<a>`` element with an ``href`` attribute: page, position, href as written, and text."""

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = [(url, *anchor) for url, page in zip(part["url"], part["html"]) for anchor in read_anchors(page)]
            yield pd.DataFrame(found, columns=["page_url", "pos", "href", "link_text"])

    return pages.select("url", "html").mapInPandas(run, ANCHORS)


def data_links(pages: DataFrame, token: str = "LIFE_EXPECTANCY", extension: str = ".CSV") -> DataFrame:
    """Links whose upper-cased href holds ``token`` and ``extension``, one per absolute URL.

    The first occurrence (by page URL, then position) of a URL keeps its text. Links that can't be
    resolved are left out. Columns: page_url, pos, link_text, url, file_type.
    """
    wanted = lambda c: F.upper(c).contains(token) & F.upper(c).contains(extension)
    a = anchors(pages.filter(wanted("html"))).filter(wanted("href"))
    a = a.withColumn("url", resolve_url(F.col("page_url"), F.col("href"))).filter("url is not null")
    first = a.groupBy("url").agg(F.min_by(F.struct("page_url", "pos", "link_text"), F.struct("page_url", "pos")).alias("f"))
    return first.select(
        F.col("f.page_url").alias("page_url"), F.col("f.pos").alias("pos"), F.col("f.link_text").alias("link_text"),
        "url", F.lit(extension).alias("file_type"),
    )


def numbered(links: DataFrame) -> DataFrame:
    """Links numbered from 1 by page URL, then position.

    The number is one more than the count of links sorting before, from a
    range-partitioned prefix sum on ``(page_url, pos)``, so a page with a
    great many links is split over tasks like any other key range.
    """
    return prefix_offsets(links, ["page_url", "pos"]).withColumn(
        "link_number", (F.col("offset") + 1).cast("int")
    ).drop("offset")


def file_names(links: DataFrame) -> DataFrame:
    """Landing file name per link: the URL's last path segment, or ``file_<n><type>``."""
    n = numbered(links)
    seg = last_path_segment(F.col("url"))
    fallback = F.concat(F.lit("file_"), F.col("link_number").cast("string"), F.col("file_type"))
    name = F.when(seg.isNull() | (seg == "") | ~seg.contains("."), fallback).otherwise(seg)
    return n.select("url", "link_number", name.alias("filename"))


Transport = Callable[[str, float], bytes]

LANDED = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("filename", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("n_bytes", T.LongType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("error", T.StringType()),
])


def download(named: DataFrame, transport: Transport, out_dir: str | None = None, timeout: float = 30.0,
             n_tasks: int | None = None) -> DataFrame:
    """Fetch each URL into the table ``downloaded_files`` and return that table, one row per link.

    Files are landed as rows keyed by URL, so that every executor can read them,
    a repeated task leaves no partial file, and two links with one file name
    both keep theirs. A failure becomes a ``failed`` row carrying the error.
    Without its ``content`` the table is the manifest. Work is spread over
    ``n_tasks`` tasks (default: one per 8 links, at least 1).
    """
    def fetch(batches):
        for pdf in batches:
            for url, name in zip(pdf["url"], pdf["filename"]):
                try:
                    data = transport(url, timeout)
                    row = (url, name, "ok", len(data), data, None)
                except Exception as exc:  # any transport failure is recorded, not raised
                    row = (url, name, "failed", None, None, str(exc))
                yield pd.DataFrame([row], columns=LANDED.names).astype({"n_bytes": "Int64"})

    parts = n_tasks or max(1, 1 + named.count() // 8)
    return save_table(named.repartition(parts, "url").mapInPandas(fetch, LANDED), "downloaded_files", out_dir)
