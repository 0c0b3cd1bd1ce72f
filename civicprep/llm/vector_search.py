"""Exact search for the vectors with the largest inner products, by buckets of equal length.

Vectors are dealt into buckets by their length, longest first. A query's best scores so far
tell how long and how well aligned a better candidate must be. In a bucket that gives a
threshold on the cosine. A low one is hardly selective, so only vectors that are too
short are passed over. A high one also bounds every single coordinate, so the query's
largest coordinates rule out most of the bucket. What is left is scored in full, so the
result is exact.

Vectors are multiplied as integers, ``floor(256 * x)`` of each component, so that scores
do not depend on the order of additions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicprep.sources.tables import materialise

BUCKET, QUERY_BLOCK = 8192, 4096
#: Above this cosine, coordinates are worth checking before the product.
SELECTIVE, FOCUS = 0.3, 3
_EXACT = float(1 << 53)
_LARGEST = (1 << 63) - 1


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor holds a null, infinite or undefined component."""
    unfit = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~unfit


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of equal width; missing components count as zero."""
    lists = vectors.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    if len(sizes) and np.all(sizes == width):
        return flat.reshape(-1, width)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products of the rows of ``a`` with those of ``b``, as bigint, held at its limits."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(a.shape[1], 1) < _EXACT:
        return (a @ b.T).astype(np.int64)
    whole = lambda m: np.array([[int(x) for x in row] for row in m], dtype=object).reshape(m.shape)
    exact = whole(a) @ whole(b).T
    return np.clip(exact, -_LARGEST - 1, _LARGEST).astype(np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` best scores, smaller ids first among equals."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        among = np.flatnonzero(scores >= least)
    else:
        among = np.arange(len(scores))
    return among[np.lexsort((ids[among], -scores[among]))[:k]]


def search_bucket(
    query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(query id, ids, scores)`` of the bucket's best candidates for each query, never below the query's floor."""
    lengths = np.linalg.norm(vectors, axis=1)
    order = np.argsort(-lengths, kind="stable")
    ids, vectors, lengths = ids[order], vectors[order], lengths[order]
    directions = vectors / np.maximum(lengths, 1e-300)[:, None]
    sizes = np.linalg.norm(queries, axis=1)
    for q, query, floor, size in zip(query_ids, queries, floors, sizes):
        least = floor * (1 - 1e-9) if floor > 0 else floor  # leave room for rounding
        chosen = slice(None)
        if floor > 0:
            # no product exceeds the product of the lengths
            long_enough = int(np.searchsorted(-lengths, -least / max(size, 1e-300), side="right"))
            if not long_enough:
                continue
            chosen = slice(long_enough)
            cosine = min(1.0, least / (size * lengths[0]))
            if cosine > SELECTIVE:
                direction = query / size
                fits = np.ones(long_enough, bool)
                for f in np.argsort(-np.abs(direction))[:FOCUS]:
                    spread = np.sqrt((1 - cosine**2) * max(0.0, 1 - direction[f] ** 2)) + 1e-9
                    # the interval for a coordinate of a unit vector at this cosine or more from the query
                    upper = 1.0 if direction[f] >= cosine else direction[f] * cosine + spread
                    lower = -1.0 if direction[f] <= -cosine else direction[f] * cosine - spread
                    fits &= (directions[:long_enough, f] >= lower - 1e-9) & (directions[:long_enough, f] <= upper + 1e-9)
                chosen = np.flatnonzero(fits)
        found = ids[chosen]
        scores = _products(query[None], vectors[chosen])[0]
        good = (scores >= least) & (found != q)
        found, scores = found[good], scores[good]
        top = _best(scores, found, k)
        if len(top):
            yield q, found[top], scores[top]


def _search(queries: DataFrame, buckets: DataFrame, k: int) -> DataFrame:
    """Best candidates of each bucket for each query; a task holds one bucket and one block of queries."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        width = max((len(v) for side in (left["asked"], right["v"]) for v in side.combine_chunks()), default=0)
        asked, known = _matrix(left["asked"], width), _matrix(right["v"], width)
        found = list(search_bucket(left["asker"].to_numpy(), asked, left["floor"].to_numpy(), right["id"].to_numpy(), known, k))
        none = np.empty(0, np.int64)
        return pa.table(
            {
                "query_id": np.concatenate([none, *(np.full(len(i), q) for q, i, _ in found)]),
                "vec_id": np.concatenate([none, *(i for _, i, _ in found)]),
                "score": np.concatenate([none, *(s for _, _, s in found)]),
            }
        )

    keys = ("block", "bucket")
    return queries.groupBy(*keys).cogroup(buckets.groupBy(*keys)).applyInArrow(run, "query_id bigint, vec_id bigint, score bigint")


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: for every query its ``k`` largest inner products with all other vectors.

    Queries are the rows of ``vectors`` for which ``is_query`` is true. Equal scores go to the
    smaller id, and a query with fewer than ``k`` others gets them all. Rows with a null id,
    and vectors that are null or hold a null or non-finite component, take no part. Shorter
    vectors count as filled up with zeros. A row repeated with its id counts once.
    """
    as_integers = F.transform(F.col("raw"), lambda x: F.floor(x.cast("double") * 256).cast("double"))
    rows = vectors.select(vectors[id_col].cast("long").alias("id"), vectors[vector_col].alias("raw"), is_query.alias("asks"))
    rows = rows.filter(F.col("id").isNotNull() & usable(F.col("raw"))).select("id", "asks", as_integers.alias("v")).dropDuplicates(["id"])
    rows = materialise(rows.withColumn("length", F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))))
    total, asked = rows.agg(F.count("*"), F.count_if("asks")).first()
    n_buckets, n_blocks = -(-total // BUCKET) or 1, -(-asked // QUERY_BLOCK) or 1
    # ids split ties, so that a vector with many copies does not fill one bucket
    buckets = rows.repartitionByRange(n_buckets, F.col("length").desc(), "id")
    buckets = materialise(buckets.select("id", "v", F.spark_partition_id().alias("bucket")))
    last = buckets.agg(F.max("bucket")).first()[0] or 0
    # new names: both sides of the search come from the same rows
    queries = rows.filter("asks").select(F.col("id").alias("asker"), F.col("v").alias("asked"), F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int").alias("block"))
    all_blocks = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block")

    # the longest vectors give every query a first floor, which the other buckets must reach
    longest = buckets.filter("bucket = 0").select("id", "v", "bucket", all_blocks)
    no_floor = F.lit(float("-inf")).alias("floor")
    first = materialise(_search(queries.select("asker", "asked", "block", F.lit(0).alias("bucket"), no_floor), longest, k))
    floors = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("least"))
    informed = queries.join(floors, F.col("asker") == F.col("query_id"), "left")
    found = first
    if last:
        others = F.explode(F.sequence(F.lit(1), F.lit(last))).alias("bucket")
        informed = informed.select("asker", "asked", "block", others, F.coalesce("least", F.lit(float("-inf"))).alias("floor"))
        found = first.union(_search(informed, buckets.filter("bucket > 0").select("id", "v", "bucket", all_blocks), k))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
