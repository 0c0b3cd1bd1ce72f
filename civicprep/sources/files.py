"""Small files and folders in any store that Spark can reach, handled from the driver."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    place, fs = _at(spark, path)
    return fs.exists(place)


def is_folder(spark: SparkSession, path: str) -> bool:
    place, fs = _at(spark, path)
    return fs.exists(place) and fs.getFileStatus(place).isDirectory()


def names(spark: SparkSession, folder: str) -> list[str]:
    """The names in a folder, sorted; none if there is no such folder."""
    place, fs = _at(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(place)) if fs.exists(place) else []


def read_text(spark: SparkSession, path: str) -> str:
    place, fs = _at(spark, path)
    stream = fs.open(place)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small file. It gets its name once it is complete, so nobody reads half of it."""
    place, fs = _at(spark, path)
    partial = _at(spark, f"{path.rsplit('/', 1)[0]}/.{uuid.uuid4().hex}")[0]
    stream = fs.create(partial, False)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()
    if not fs.rename(partial, place):
        raise OSError(f"could not write {path}")


def delete(spark: SparkSession, folder: str) -> None:
    place, fs = _at(spark, folder)
    fs.delete(place, True)
