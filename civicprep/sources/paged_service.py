"""Paging through a remote feature service and landing each raw reply.

The service is reached through a transport, ``transport(offset, count) ->
reply text``, supplied by the caller (an HTTP client in production). The first
page is requested on its own to learn how many records the service really
returns per page (some service areas cap pages below the requested size).
Later pages are requested in waves of ``wave`` offsets, one Spark task per
offset, each spaced by that observed page size. After a page of another size the
next wave starts from the records received so far, so no record is skipped or
kept twice. Paging stops at the first page that is empty, lacks
``exceededTransferLimit`` or has it false; pages after it in the same wave are
discarded. A reply without ``features`` is an error and stops the job.

Each page is written as one row ``(service, file_path, page_no, fetched_at,
body)`` to the landing table, the same shape as landed feature pages, so
flattening and summaries apply unchanged. Only per-page status rows (page
number, record count, continuation flag) come back to the driver.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

Transport = Callable[[int, int], str]

PAGE_SCHEMA = T.StructType([
    T.StructField("service", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
    T.StructField("n_records", T.IntegerType()),
    T.StructField("more", T.BooleanType()),
])


class ServiceError(RuntimeError):
    """A reply that is not a feature page."""


def _status(body: str) -> tuple[int, bool]:
    doc = json.loads(body)
    if not isinstance(doc, dict) or not isinstance(doc.get("features"), list):
        raise ServiceError(f"reply without features: {body}")
    return len(doc["features"]), bool(doc.get("exceededTransferLimit") is True)


def page_path(prefix: str, page_no: int) -> str:
    return f"{prefix}/page_{page_no:05d}.json"


def fetch_pages(
    spark: SparkSession,
    service: str,
    transport: Transport,
    landing_prefix: str,
    table_path: str,
    page_size: int = 2000,
    wave: int = 16,
) -> DataFrame:
    """Land every page of ``service`` into the table at ``table_path`` and return it.

    Each wave is written with dynamic overwrite of its ``page_no`` partitions
    as soon as its status is known, so a rerun replaces pages instead of
    duplicating them.
    """

    def fetch(plan: DataFrame) -> DataFrame:
        def run(batches):
            for pdf in batches:
                rows = []
                for page_no, offset in zip(pdf["page_no"], pdf["offset"]):
                    body = transport(int(offset), page_size)
                    n, more = _status(body)
                    rows.append((service, page_path(landing_prefix, int(page_no)), int(page_no),
                                 dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), body, n, more))
                yield pd.DataFrame(rows, columns=[f.name for f in PAGE_SCHEMA.fields])
        return plan.mapInPandas(run, PAGE_SCHEMA)

    def land(pages: DataFrame) -> None:
        (pages.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("page_no").parquet(table_path))

    first = fetch(spark.createDataFrame([(0, 0)], "page_no int, offset long")).persist()
    head = first.select("n_records", "more").collect()[0]
    land(first)
    first.unpersist()
    stride = received = head.n_records
    more, last_page = head.more and stride > 0, 0
    while more:
        plan = spark.range(0, wave, numPartitions=wave).select(
            (F.col("id") + last_page + 1).cast("int").alias("page_no"), (F.col("id") * stride + received).alias("offset"))
        pages = fetch(plan).persist()
        status = pages.select("page_no", "n_records", "more").orderBy("page_no").collect()
        for page in status:
            last_page, more = page.page_no, page.more and page.n_records > 0
            received += page.n_records
            if not more or page.n_records != stride:
                break
        land(pages.filter(F.col("page_no") <= last_page))
        pages.unpersist()
    landed = spark.read.parquet(table_path).filter(F.col("page_no") <= last_page)
    return landed.select(*[f.name for f in PAGE_SCHEMA.fields if f.name not in ("n_records", "more")])
