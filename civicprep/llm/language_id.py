"""Language of a text by cross-parsing: how few pieces of known text is it made of?

For every language, a suffix automaton holds all substrings of some labelled text. A new
text is read from left to right and cut wherever the longest match in that text ends. In
its own language a text needs the fewest phrases. The count is weighted by the logarithm of
the known text's length, which long matches profit from: the entropy estimate of
cross-parsing.

The automaton's jumps are stored as a table in which a failed match leads on to the first
state of the next phrase. Parsing is then one lookup per character, done for thousands of
text blocks at once.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNDETERMINED = "und"
BLOCK = 256
_SLICE = 1 << 20
#: Codes that letters without a code of their own are written with, two for each letter.
DIGITS = 64


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Jumps of the smallest automaton that reads exactly the substrings of ``codes``; state 0 is the start."""
    jumps: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for c in codes:
        new = len(jumps)
        jumps.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in jumps[p]:
            jumps[p][c] = new
            p = link[p]
        if p >= 0:
            q = jumps[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:  # part the shorter substrings of q from the longer ones
                copy = len(jumps)
                jumps.append(dict(jumps[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[new] = copy
                while p >= 0 and jumps[p].get(c) == q:
                    jumps[p][c] = copy
                    p = link[p]
        last = new
    return jumps


@lru_cache(1)
def _letters() -> np.ndarray:
    """Lower-case form of every letter by code point; 0 for all other characters."""
    table = np.zeros(0x110000, np.int32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            low = c.lower()
            table[i] = ord(low) if len(low) == 1 else i
    return table


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


class Languages:
    """Parsing tables for labelled texts, one for each language.

    The ``letters`` commonest letters of all texts have codes of their own. The next ``DIGITS ** 2``, as
    large scripts have them, are written as pairs of further codes. Letters in no labelled text share
    one. All characters that are not letters count as one space.
    """

    def __init__(self, texts: dict[str, str], letters: int = 180):
        self.names = sorted(texts)
        seen = Counter()
        points = {}
        for name, text in texts.items():
            points[name] = _letters()[_code_points(unicodedata.normalize("NFC", text))]
            seen.update(points[name][points[name] > 0].tolist())
        ranked = [c for c, _ in sorted(seen.items(), key=lambda x: (-x[1], x[0]))]
        chosen, rare = ranked[:letters], ranked[letters : letters + DIGITS**2]
        #: 0 is a space, 1 any other letter, and the last code marks the end of a text
        self.end = len(chosen) + 2 + (DIGITS if rare else 0)
        codes = np.where(_letters() > 0, 1, 0).astype(np.uint8)
        second = np.zeros(len(codes), np.uint8)
        codes[chosen] = np.arange(len(chosen)) + 2
        codes[rare], second[rare] = (x + len(chosen) + 2 for x in np.divmod(np.arange(len(rare)), DIGITS))
        self.codes = codes[_letters()]
        self.second = second[_letters()] if rare else None
        self.tables = [self._table(self._encode(points[name])) for name in self.names]
        self.weights = np.array([math.log2(2 + len(texts[name])) for name in self.names])

    def _encode(self, points: np.ndarray) -> np.ndarray:
        """Codes of a text's characters, without spaces that follow a space."""
        codes = self.codes[points]
        kept = (codes != 0) | np.r_[True, codes[:-1] != 0]
        if self.second is None:
            return codes[kept]
        pairs = np.stack([codes[kept], self.second[points[kept]]], axis=1)
        return pairs[np.stack([np.full(len(pairs), True), pairs[:, 1] > 0], axis=1)]

    def _table(self, known: np.ndarray) -> np.ndarray:
        """By state and code: four times the next row's start, plus the number of phrases that end on the way."""
        jumps = suffix_automaton(known.tolist())
        width = self.end + 1
        table = np.empty((len(jumps), width), np.int64)
        start = np.full(width, 1, np.int64)  # a letter that the language lacks is a phrase of its own
        for c, to in jumps[0].items():
            start[c] = 4 * to * width
        start[self.end] = 0
        table[0] = start
        table[1:] = start + 1
        for state, outgoing in enumerate(jumps):
            for c, to in outgoing.items():
                table[state, c] = 4 * to * width
        return table.ravel().astype(np.int32 if 4 * table.size < 1 << 31 else np.int64)

    def phrases(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Per text, the phrases it needs in each language, and the number of codes of its letters.

        Texts are parsed in blocks of ``BLOCK`` codes, so a phrase also ends where a block does.
        """
        counts, letters = np.zeros((len(texts), len(self.names)), np.int64), np.zeros(len(texts), np.int64)
        blocks: list[np.ndarray] = []
        owners: list[int] = []
        held = 0
        for i, text in enumerate(texts):
            for at in range(0, len(text or ""), _SLICE):
                codes = self._encode(_code_points(unicodedata.normalize("NFC", text[at : at + _SLICE])))
                letters[i] += np.count_nonzero(codes)
                n = -(-len(codes) // BLOCK)
                padded = np.full(n * BLOCK, self.end, np.uint8)
                padded[: len(codes)] = codes
                blocks.append(padded.reshape(n, BLOCK))
                owners += [i] * n
                held += len(codes)
                if held >= 4 * _SLICE:
                    self._parse(blocks, owners, counts)
                    blocks, owners, held = [], [], 0
        if blocks:
            self._parse(blocks, owners, counts)
        return counts, letters

    def _parse(self, blocks: list[np.ndarray], owners: list[int], counts: np.ndarray) -> None:
        columns = np.ascontiguousarray(np.concatenate(blocks).T)
        for k, table in enumerate(self.tables):
            at = np.zeros(columns.shape[1], table.dtype)
            ended = np.zeros(columns.shape[1], np.int64)
            for codes in columns:
                found = table[at + codes]
                ended += found & 3
                at = found >> 2
            ended += at > 0
            np.add.at(counts[:, k], owners, ended)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text.

        The score is 1 less the ratio of phrases in the best language to those in the second
        best: 0 if both fit alike, nearer 1 the clearer the choice. With one language it is 1.
        """
        counts, letters = self.phrases(texts)
        needed = counts * self.weights
        best = np.argmin(needed, axis=1) if self.names else np.zeros(len(texts), int)
        ranked = np.sort(needed, axis=1)
        score = 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1e-9) if len(self.names) > 1 else np.ones(len(texts))
        known = (letters > 0) & bool(self.names)
        return [self.names[b] if k else UNDETERMINED for b, k in zip(best, known)], np.where(known, score, 0.0)


def labelled_sample(docs: DataFrame, training: Column, id_col: str, text_col: str, lang_col: str, pieces: int, piece_chars: int) -> dict[str, str]:
    """Up to ``pieces`` pieces of ``piece_chars`` characters per language, from documents that a hash of the id picks.

    A piece starts at a place that the hash picks too, so that common openings are not all that is learned.
    Each task first reduces its rows to one piece per language and hash bucket, so what
    reaches the driver is bounded by the number of languages, not of documents.
    """
    places = F.greatest(F.length(docs[text_col]) - piece_chars, F.lit(0)) + 1
    start = F.pmod(F.xxhash64(docs[id_col], F.lit("place")), places).cast("int") + 1
    rows = docs.filter(training & docs[lang_col].isNotNull() & docs[text_col].rlike(r"\p{L}")).select(
        docs[lang_col].cast("string").alias("lang"),
        F.xxhash64(docs[id_col], F.lit("language")).alias("h"),
        F.substring(docs[text_col], start, F.lit(piece_chars)).alias("piece"),
    )
    chosen = rows.groupBy("lang", F.pmod("h", F.lit(pieces)).alias("bucket")).agg(F.min(F.struct("h", "piece")).alias("one"))
    texts: dict[str, list[str]] = {}
    for row in chosen.select("lang", "bucket", "one.piece").orderBy("lang", "bucket").collect():
        texts.setdefault(row.lang, []).append(row.piece)
    return {lang: " ".join(found) for lang, found in texts.items()}


_models: dict[tuple, Languages] = {}


def identify(
    docs: DataFrame,
    training: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    pieces: int = 64,
    piece_chars: int = 600,
) -> DataFrame:
    """``<id_col>, lang_pred, score`` for every row, by its whole text.

    Learns from ``lang_col`` of the rows for which ``training`` is true, of which at most
    ``pieces * piece_chars`` characters per language are used. A text that is null or has no
    letter is ``und`` with score 0, and so is every text if no row is labelled.
    """
    texts = labelled_sample(docs, training, id_col, text_col, lang_col, pieces, piece_chars)
    shared = docs.sparkSession.sparkContext.broadcast(texts)
    rows = docs.select(docs[id_col], docs[text_col])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = tuple(sorted(shared.value.items()))
        if key not in _models:
            _models.clear()
            _models[key] = Languages(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                langs, scores = _models[key].predict(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(langs, pa.string()), pa.array(scores)], [id_col, "lang_pred", "score"])

    schema = T.StructType([rows.schema[0], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(run, schema)
