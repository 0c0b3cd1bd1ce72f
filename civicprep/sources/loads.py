"""Tables that hold what was made of each source, such as a landed file, and are renewed source by source.

Rows are appended under the number of the load that made them, and a small keyed table holds the
last load of every source. Readers see only the rows of last loads. So a changed source costs as much as
that source, and one that has no rows any more loses its earlier ones too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicprep.sources import keyed_table, versions


def replace_sources(rows: DataFrame, sources: DataFrame, path: str, key: str) -> None:
    """Let ``rows`` replace all earlier rows of ``sources``; both have the column ``key``.

    Further columns of ``sources``, one row each, are kept with it. A load that is stopped half-way has a number that
    no source refers to.
    """
    number = F.lit(versions.next_number(rows.sparkSession, f"{path}/rows"))
    versions.append(rows.withColumn("_load", number), f"{path}/rows")
    keyed_table.merge_latest(sources.withColumn("_load", number), f"{path}/sources", key, order="_load")


def loaded_sources(spark: SparkSession, path: str, key: str) -> DataFrame | None:
    """The sources in the table, with what was kept about them; None if there never was a load."""
    known = versions.current(spark, f"{path}/sources")
    return keyed_table.read_keyed(spark, f"{path}/sources", key, "_load") if known else None


def read_loaded(spark: SparkSession, path: str, key: str) -> DataFrame:
    """The rows of every source's last load."""
    last = loaded_sources(spark, path, key).select(key, "_load")
    rows = versions.read(spark, f"{path}/rows")
    return rows.join(last, [key, "_load"], "left_semi").select(*(c for c in rows.columns if c != "_load"))
