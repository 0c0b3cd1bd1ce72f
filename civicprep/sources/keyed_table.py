"""A Parquet table with one row per key, kept current by appending batches.

A batch adds a part with its own latest row per key; nothing that is stored gets rewritten for
it. Readers take the latest row per key over all parts. So that parts stay few, a new part is merged with
those before it as long as they are less than twice its size. Sizes then at least double from part to
part, and each row is rewritten about once per doubling of the table. Ties are broken by row
content, so merging the same rows in any order or batching gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicprep.operators.features import latest_per_key
from civicprep.sources import versions


def merge_latest(updates: DataFrame, path: str, key: str, order: str = "fetched_at", batch: int | None = None) -> None:
    """Upsert ``updates`` into the table at ``path``: the later ``order`` wins per key.

    ``batch`` is the number of a stream's batch. One that went into the table before is left out, so a
    stream that repeats its last batch after a stop writes nothing twice.
    """
    spark = updates.sparkSession
    before = versions.current(spark, path) or versions.Version()
    if batch is not None and batch <= before.batch:
        return
    parts, sizes = [*before.parts], [*before.sizes]

    def add(rows: DataFrame) -> None:
        parts.append(versions.write_part(latest_per_key(rows, key, order), path))
        sizes.append(versions.read(spark, path, parts[-1:]).count())

    add(updates)
    if sizes[-1] == 0 and len(parts) > 1:  # nothing new; the first part stays, for its columns
        parts.pop(), sizes.pop()
    start = len(parts) - 1
    while start > 0 and sizes[start - 1] < 2 * sum(sizes[start:]):
        start -= 1
    if start < len(parts) - 1:
        small = versions.read(spark, path, parts[start:])
        del parts[start:], sizes[start:]
        add(small)
    number = before.batch if batch is None else batch
    versions.commit(spark, path, versions.Version(parts=tuple(parts), sizes=tuple(sizes), comment=before.comment, batch=number))


def read_keyed(spark: SparkSession, path: str, key: str, order: str = "fetched_at") -> DataFrame:
    """The latest row per key. A table in one part is read as it is."""
    parts = versions.current(spark, path).parts
    rows = versions.read(spark, path, parts)
    return rows if len(parts) == 1 else latest_per_key(rows, key, order)
