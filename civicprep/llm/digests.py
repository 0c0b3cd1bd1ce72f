"""Digests of long values that stand in many rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def joined_sha256(rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, separator: str) -> DataFrame:
    """``keys, sha256``: SHA-256 (lowercase hex) of every group's ``value`` strings, joined in ``order``.

    A hash has to see its values one after the other, so a group goes through one task. They
    pass it as a stream: the joined text never exists, and memory does not grow with the
    group. A null value counts as empty. No rows give no groups.
    """
    sorted_rows = rows.select(*keys, *order, F.coalesce(F.col(value), F.lit("")).alias("_value"))
    sorted_rows = sorted_rows.repartition(*keys).sortWithinPartitions(*keys, *order).select(*keys, "_value")
    n, glue = len(keys), separator.encode("utf-8")
    result = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in sorted_rows.schema.fields[:n])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, digest, fields = None, None, None
        for batch in batches:
            fields, done = list(batch.schema)[:n], []
            for *key, text in zip(*(column.to_pylist() for column in batch.columns)):
                if digest is None or key != group:
                    if digest is not None:
                        done.append((*group, digest.hexdigest()))
                    group, digest = key, hashlib.sha256()
                else:
                    digest.update(glue)
                digest.update(text.encode("utf-8", "surrogatepass"))
            yield _batch(done, fields)
        if digest is not None:
            yield _batch([(*group, digest.hexdigest())], fields)

    return sorted_rows.mapInArrow(run, f"{result}, sha256 string")


def _batch(rows: list[tuple], fields: list[pa.Field]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * (len(fields) + 1)
    types = [f.type for f in fields] + [pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [f.name for f in fields] + ["sha256"])
