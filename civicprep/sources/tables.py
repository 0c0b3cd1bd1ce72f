"""Reading landed tables and writing job outputs.

Landed tables are Parquet datasets named ``<name>.parquet`` inside a data
folder. Job outputs go under a shared output folder: the caller may pass one,
otherwise the folder named by the session's ``spark.checkpoint.dir`` is used,
so that every executor of a cluster sees the same files.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from civicprep.sources import versions


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one landed table; filters and projections are pushed to Parquet."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for job outputs and stream checkpoints."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach; "
            "civicprep writes its tables and stream checkpoints there"
        )
    return path.rstrip("/")


def output_path(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    base = out_dir.rstrip("/") if out_dir else os.path.join(shared_dir(spark), "civicprep")
    return f"{base}/{name}"


def source_tag(source: str) -> str:
    """A short name for a source folder, the same from wherever the job is started."""
    path = source if "://" in source else os.path.abspath(source)
    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:12]


def with_comments(df: DataFrame, comments: dict[str, str]) -> DataFrame:
    """Attach column comments (kept in the Parquet schema metadata)."""
    cols = []
    for field in df.schema.fields:
        c = df[field.name]
        if field.name in comments:
            c = c.alias(field.name, metadata={"comment": comments[field.name]})
        cols.append(c)
    return df.select(*cols)


def save_table(df: DataFrame, name: str, out_dir: str | None = None, comment: str = "") -> DataFrame:
    """Write ``df`` as the table ``name``, replacing an earlier one in one step, and return the written copy.

    A failed job never leaves a partial table visible, and a result returned before stays readable
    (see :mod:`civicprep.sources.versions`). Reading the result back also cuts the lineage, so later stages
    and retries start from the stored files instead of recomputing the whole plan.
    """
    return versions.replace_table(df, output_path(df.sparkSession, name, out_dir), comment)


def saved_table(spark: SparkSession, name: str, out_dir: str | None = None) -> DataFrame:
    """The table that the last :func:`save_table` under this name wrote."""
    return versions.read(spark, output_path(spark, name, out_dir))


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    The eager checkpoint runs the plan in a single job that writes the rows to
    the cluster's shared checkpoint folder. Every later read, and every retry
    after a lost executor, starts from those files instead of recomputing the
    plan, so model calls or expensive parsing upstream are never repeated.
    """
    return df.checkpoint(eager=True)


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)
