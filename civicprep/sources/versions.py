"""Tables that are replaced or extended in one step, while earlier results stay readable.

A table is a folder with ``data``, where every write makes a new folder of Parquet files, and
``log``, where every version is a small file that names the folders it consists of. The
version with the highest number is the current one. It appears in one step, when its file gets its name,
so readers see the table as it was or as it is now, and a failed write leaves no trace but unused files.

Nothing is deleted by a write. :func:`drop_superseded` removes what the same run has written and
replaced; :func:`superseded` lists all that no current version needs, for the store's own clean-up rules.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from civicprep.sources import files


@dataclass(frozen=True)
class Version:
    """What one version of a table consists of."""

    number: int = 0
    parts: tuple[str, ...] = ()
    #: Rows per part.
    sizes: tuple[int, ...] = ()
    comment: str = ""
    #: The last batch of a stream that went into the table.
    batch: int = -1


#: Data folders written by this run, by table.
_written: dict[str, set[str]] = {}


def current(spark: SparkSession, path: str) -> Version | None:
    """The current version of the table at ``path``; None if there is none."""
    entries = files.names(spark, f"{path}/log")
    entries = [name for name in entries if name.endswith(".json")]
    if not entries:
        return None
    entry = json.loads(files.read_text(spark, f"{path}/log/{entries[-1]}"))
    return Version(**{k: tuple(v) if isinstance(v, list) else v for k, v in entry.items()})


def write_part(df: DataFrame, path: str, *partition_by: str) -> str:
    """Write rows into a new data folder of the table, which no version names yet, and return the folder's name."""
    part = uuid.uuid4().hex
    df.write.partitionBy(*partition_by).parquet(f"{path}/data/{part}")
    _written.setdefault(path, set()).add(part)
    return part


def commit(spark: SparkSession, path: str, version: Version) -> Version:
    """Make ``version`` the current one."""
    version = replace(version, number=next_number(spark, path))
    files.write_text(spark, f"{path}/log/{version.number:012d}-{uuid.uuid4().hex}.json", json.dumps(asdict(version)))
    return version


def read(spark: SparkSession, path: str, parts: Sequence[str] | None = None) -> DataFrame:
    """The rows of the table's current version, or those of some parts of it."""
    if parts is None:
        version = current(spark, path)
        if version is None:
            raise FileNotFoundError(f"no table at {path}")
        parts = version.parts
    return spark.read.parquet(*(f"{path}/data/{part}" for part in parts))


def replace_table(df: DataFrame, path: str, comment: str = "") -> DataFrame:
    """Make ``df`` the whole content of the table and return what was written.

    The result reads this version's files, so it stays as it is when the table is replaced again.
    """
    part = write_part(df, path)
    commit(df.sparkSession, path, Version(parts=(part,), comment=comment))
    return read(df.sparkSession, path, [part])


def next_number(spark: SparkSession, path: str) -> int:
    """The number that the table's next version will have."""
    latest = current(spark, path)
    return latest.number + 1 if latest else 1


def append(df: DataFrame, path: str, batch: int | None = None) -> None:
    """Add rows to the table, unless they belong to a stream's batch that went into it before."""
    before = current(df.sparkSession, path) or Version()
    if batch is None or batch > before.batch:
        part = write_part(df, path)
        commit(df.sparkSession, path, replace(before, parts=(*before.parts, part), batch=before.batch if batch is None else batch))


def describe(spark: SparkSession, path: str) -> dict[str, str]:
    """The table's comment under the key ``""``, and its columns' comments under their names."""
    version = current(spark, path)
    fields = read(spark, path, version.parts).schema.fields
    return {"": version.comment} | {f.name: f.metadata["comment"] for f in fields if "comment" in f.metadata}


def superseded(spark: SparkSession, path: str) -> list[str]:
    """Data folders that the current version does not need."""
    version = current(spark, path)
    return [part for part in files.names(spark, f"{path}/data") if version and part not in version.parts]


def drop_superseded(spark: SparkSession, path: str) -> int:
    """Remove data that this run wrote and has replaced since, and say how many folders that were.

    Results that were returned by the replaced writes can't be read after that. Folders of other runs
    stay, as their results may be in use.
    """
    mine = [part for part in superseded(spark, path) if part in _written.get(path, ())]
    for part in mine:
        files.delete(spark, f"{path}/data/{part}")
        _written[path].discard(part)
    return len(mine)
