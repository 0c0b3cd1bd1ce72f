"""Finding places by any part of their name through an index of short letter groups.

A name that contains a text also contains each of its groups of three letters. The index lists the
places for every group of one, two and three letters. A search counts the lists of its own groups, reads the
shortest, and compares only the names in it. Texts of one or two letters are a group themselves. Letter
case is ignored as in :mod:`civicprep.functions.casefold`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicprep.functions.casefold import fold
from civicprep.sources import versions

LONGEST = 3
BUCKETS = 64


def _groups(name: Column, sizes: range) -> Column:
    """The distinct groups of letters in a folded name, of the given sizes."""

    def of_size(size: int) -> Column:
        last = F.length(name) - size + 1
        starts = F.when(last >= 1, F.sequence(F.lit(1), F.greatest(last, F.lit(1))))
        return F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda i: F.substring(name, i, F.lit(size)))

    return F.array_distinct(F.concat(*map(of_size, sizes)))


def _bucket(group: Column | str) -> Column:
    return F.pmod(F.xxhash64(group), F.lit(BUCKETS)).cast("int")


def build(places: DataFrame, path: str) -> None:
    """Write the index over ``places`` (``geo_id, geo_name, level``) into the folder ``path``, replacing an earlier one.

    Places without a name are left out. The lists hold whole places, so a search needs no other table.
    """
    named = places.select("geo_id", "geo_name", "level", fold(F.col("geo_name")).alias("folded")).filter("folded is not null")
    lists = named.withColumn("letters", F.explode(_groups(F.col("folded"), range(1, LONGEST + 1)))).withColumn("bucket", _bucket("letters"))
    lists = lists.hint("rebalance", "bucket").sortWithinPartitions("bucket", "letters")
    part = versions.write_part(lists, path, "bucket")
    versions.commit(places.sparkSession, path, versions.Version(parts=(part,), comment="Places by the letter groups in their names."))


def search(spark: SparkSession, path: str, q: str) -> DataFrame:
    """``geo_id, geo_name, level`` of the places whose name contains ``q``, which must not be empty."""
    if not q:
        raise ValueError("an empty text is part of every name; read the places instead")
    wanted = spark.range(1).select(fold(F.lit(q)).alias("q"))
    groups = _groups(F.col("q"), range(min(len(q), LONGEST), min(len(q), LONGEST) + 1))
    # as many groups as the text has letters
    asked = wanted.select("q", F.explode(groups).alias("letters")).withColumn("bucket", _bucket("letters")).collect()
    lists = versions.read(spark, path)
    sizes = lists.filter(F.col("bucket").isin({a.bucket for a in asked}) & F.col("letters").isin({a.letters for a in asked}))
    sizes = {r.letters: r["count"] for r in sizes.groupBy("letters").count().collect()}
    rarest = min(asked, key=lambda a: (sizes.get(a.letters, 0), a.letters))
    found = lists.filter((F.col("bucket") == rarest.bucket) & (F.col("letters") == rarest.letters) & F.col("folded").contains(rarest.q))
    return found.select("geo_id", "geo_name", "level")
