"""Near-duplicate documents by SimHash fingerprints, linked through a Gray-order hierarchical index.

Fingerprints that differ in at most ``k`` of 64 bits share an upper node of the index:
a masked bit pattern, chosen so that ``k`` differences must leave at least one mask's
bits equal. Spark deals the fingerprints out by upper node. Below it they stand in Gray
rank, where neighbours differ in few bits, and every run of neighbours forms a node that
holds the bits its members have in common. Two nodes are compared by those common bits
alone. If they already differ in more than ``k``, no pair below can be within ``k``, and
the whole group goes; if all bits that vary in either node number ``k`` or fewer, every
pair below is linked, and one link stands for them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicprep.operators.components import connected_components
from civicprep.sources.tables import materialise

#: Blocks in which the differences may fall beyond their number: more make upper nodes smaller and more numerous.
SPARE_BLOCKS = 2
#: Members compared in one group; larger upper nodes are dealt out as pairs of slices.
SLICE = 20_000
FAN_OUT = 8
_BLOCK = 1 << 18


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of a whole text over its word shingles, repeats included; 0 if it has no word.

    Letters A-Z count as a-z, and words end at ASCII white space. A bit is set if it is
    set in over half of the shingles' XXH64 values (seed 42).
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _BLOCK // 8):
        part = hashes[at : at + _BLOCK // 8].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """``id, fp`` per row of ``docs``; ``fp`` holds the 64 bits as a signed bigint."""
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["id", "fp"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fp bigint")


def _masks(max_bits: int) -> list[int]:
    """Masks of which one at least covers only equal bits of two fingerprints within ``max_bits``."""
    n = max_bits + SPARE_BLOCKS
    edges = [64 * i // n for i in range(n + 1)]
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, SPARE_BLOCKS)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def gray_rank(fp: np.ndarray) -> np.ndarray:
    """Position of each bit pattern in the Gray code, in which neighbours differ in one bit."""
    rank = fp.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Hierarchy over the fingerprints of several upper nodes at once, each a tree of its own."""

    def __init__(self, group: np.ndarray, fp: np.ndarray):
        order = np.lexsort((gray_rank(fp), group))
        self.fp, group = fp[order], group[order]
        #: per level, the leaves first: bits set in all members, bits set in any, and where a node's children start
        self.all, self.any, self.starts = [self.fp], [self.fp], [None]
        while len(group) and np.any(group[1:] == group[:-1]):
            first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
            within = np.arange(len(group)) - np.repeat(first, np.diff(np.r_[first, len(group)]))
            starts = np.flatnonzero(within % FAN_OUT == 0)
            self.all.append(np.bitwise_and.reduceat(self.all[-1], starts))
            self.any.append(np.bitwise_or.reduceat(self.any[-1], starts))
            self.starts.append(np.r_[starts, len(group)])
            group = group[starts]

    def links(self, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions (a, b) in ``fp`` that connect all fingerprints within ``max_bits`` of each other in a group."""
        top = len(self.all) - 1
        roots = np.arange(len(self.all[top]))
        todo = [(top, a, a) for a in np.array_split(roots, len(roots) // _BLOCK + 1)]
        while todo:
            level, a, b = todo.pop()
            all_a, all_b, any_a, any_b = self.all[level][a], self.all[level][b], self.any[level][a], self.any[level][b]
            # bits set in all of one node and in none of the other
            differ = np.bitwise_count((all_a & ~any_b) | (all_b & ~any_a))
            near = differ <= max_bits
            if level == 0:
                near &= a != b
                yield a[near], b[near]
                continue
            vary = np.bitwise_count((any_a | any_b) & ~(all_a & all_b))
            whole = near & (vary <= max_bits)
            yield from self._star(level, a[whole], b[whole])
            a, b = a[near & ~whole], b[near & ~whole]
            for at in range(0, len(a), _BLOCK // FAN_OUT**2):
                part = slice(at, at + _BLOCK // FAN_OUT**2)
                todo.append((level - 1, *self._children(level, a[part], b[part])))

    def _children(self, level: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = self.starts[level]
        i, j = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
        x, y = starts[a][:, None] + i, starts[b][:, None] + j
        real = (x < starts[a + 1][:, None]) & (y < starts[b + 1][:, None]) & (x <= y)
        return x[real], y[real]

    def _star(self, level: int, a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """One link from the first leaf under ``a`` to each leaf under ``a`` and ``b``."""
        first, last = self._leaves(level, a)
        for lo, hi in ((first, last), self._leaves(level, b)):
            sizes = hi - lo
            leaf = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(lo, sizes)
            yield np.repeat(first, sizes), leaf

    def _leaves(self, level: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lo, hi = nodes, nodes + 1
        for at in range(level, 0, -1):
            lo, hi = self.starts[at][lo], self.starts[at][hi]
        return lo, hi


def _forest(n: int, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``n`` positions, the smallest one it is connected to."""
    root = np.arange(n)
    for a, b in links:
        while len(a):
            a, b = root[a], root[b]
            open_ = a != b
            a, b = a[open_], b[open_]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while np.any((up := root[root]) != root):
                root = up
    return root


def links(fps: DataFrame, max_bits: int = 4) -> DataFrame:
    """``a, b``: links that connect all fingerprints ``fp`` that differ in at most ``max_bits`` bits.

    Any two such fingerprints are connected by the result, though not always by a link
    of their own: each group sends a spanning forest, never all of its pairs. Equal
    fingerprints count once. An upper node with more than ``SLICE`` members is cut into
    slices, and each pair of slices becomes a group, so no task holds a whole hot node.
    """
    masks = F.array(*(F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(_masks(max_bits))))
    keyed = fps.select("fp").distinct().select("fp", F.inline(masks))
    slices = keyed.groupBy("mask", "bits").agg(F.ceil(F.count("*") / SLICE).cast("int").alias("n")).filter("n > 1")
    mine = F.pmod(F.xxhash64("fp"), F.coalesce("n", F.lit(1))).cast("int")
    groups = (
        keyed.join(slices, ["mask", "bits"], "left")
        .withColumn("mine", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("n", F.lit(1)) - 1)))
        .select(F.xxhash64("mask", "bits", F.least("mine", "other"), F.greatest("mine", "other")).alias("g"), "fp")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, fp in _whole_groups(batches):
            index = GrayIndex(group, fp)
            root = _forest(len(fp), index.links(max_bits))
            linked = np.flatnonzero(root != np.arange(len(root)))
            ends = index.fp.view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[linked]), pa.array(ends[root[linked]])], ["a", "b"])

    return groups.repartition("g").sortWithinPartitions("g").mapInArrow(run, "a bigint, b bigint").distinct()


def _whole_groups(batches: Iterator[pa.RecordBatch], least: int = 1 << 16) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted ``g, fp`` rows in blocks of about ``least`` rows that end where a group ends; lone members are left out."""

    def ready(g: np.ndarray, fp: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        same = g[1:] == g[:-1]
        paired = np.r_[same, False] | np.r_[False, same]
        if paired.any():
            yield g[paired], fp[paired].view(np.uint64)

    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        held.append((batch.column(0).to_numpy(), batch.column(1).to_numpy()))
        if sum(len(g) for g, _ in held) >= least:
            g, fp = (np.concatenate(x) for x in zip(*held))
            cut = int(np.searchsorted(g, g[-1]))
            yield from ready(g[:cut], fp[:cut])
            held = [(g[cut:], fp[cut:])]
    if held:
        yield from ready(*(np.concatenate(x) for x in zip(*held)))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """``<id>, fingerprint, component_id`` per document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and a
    component is all that links reach; it is named by its smallest id. Texts that are
    null, empty or blank have fingerprint zero and are linked like any other. Repeated
    rows stay as they are. A row with a null id is returned, but names no component
    unless all its rows have null ids.
    """
    prints = materialise(fingerprints(docs, id_col, text_col, shingle_words))
    least = prints.groupBy("fp").agg(F.min("id").alias("least"))
    found = connected_components(links(least, max_bits))
    named = least.join(found.withColumnRenamed("node", "fp"), "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    named = materialise(named)
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = materialise(named.join(smallest, "component").select(F.col("fp").alias("class_fp"), "component_id"))
    return prints.join(classes, prints.fp == classes.class_fp).select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )
