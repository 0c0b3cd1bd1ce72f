"""BPE encoding and decoding of whole texts with a published vocabulary.

A word starts as one symbol per character. Every adjacent pair has the rank of
its merge rule, and a segment tree over those ranks holds the minimum of each
span. Its root therefore names the leftmost pair of the lowest rank. Merging
that pair changes at most three leaves, each updated in logarithmic time, until
the root says that no pair can be merged. A word without spaces that is a
megabyte long is encoded in ``n log n`` steps.

Texts are cut at ASCII white space first: neither the vocabulary's normaliser nor
its split pattern reaches across it. Tasks keep the symbols of frequent pieces
in a table of bounded size.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

NO_PAIR = 1 << 62
_PIECES = re.compile("[^ \t-\r]+")
#: Pieces and words kept per Python process, and the longest worth keeping; neither changes a result.
CACHED, CACHED_LENGTH = 500_000, 64
SIMPLE_BELOW = 0x130


class PairTree:
    """Minimum over the ranks of adjacent pairs, leftmost first among equals."""

    def __init__(self, ranks: list[int]):
        size = 1
        while size < len(ranks):
            size *= 2
        self.size = size
        # rank and position in one number: the smaller number is the lower rank, then the pair further left
        leaves = [r if r == NO_PAIR else r * size + i for i, r in enumerate(ranks)]
        tree = [NO_PAIR] * size + leaves + [NO_PAIR] * (size - len(ranks))
        for node in range(size - 1, 0, -1):
            left, right = tree[2 * node], tree[2 * node + 1]
            tree[node] = left if left < right else right
        self.tree = tree

    def best(self) -> int | None:
        """Position of the next pair to merge, or None."""
        root = self.tree[1]
        return None if root == NO_PAIR else root % self.size

    def put(self, i: int, rank: int) -> None:
        tree = self.tree
        node = i + self.size
        value = rank if rank == NO_PAIR else rank * self.size + i
        if tree[node] == value:
            return
        tree[node] = value
        while node > 1:
            other = tree[node ^ 1]
            node >>= 1
            value = value if value < other else other
            if tree[node] == value:
                return
            tree[node] = value


class Codec:
    """Encoder and decoder of one vocabulary file in the JSON format of the ``tokenizers`` library."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        spec = json.loads(definition)
        model = spec["model"]
        whole = Tokenizer.from_str(definition)
        # only the library's text clean-up and word split are used; merging is done here
        self.normalise = whole.normalizer.normalize_str if whole.normalizer else str
        self.split = whole.pre_tokenizer.pre_tokenize_str
        self.vocab: dict[str, int] = model["vocab"]
        self.end = model.get("end_of_word_suffix") or ""
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ranks = {(self.vocab[a], self.vocab[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.merged = {(self.vocab[a], self.vocab[b]): self.vocab[a + b] for a, b in pairs}
        self.words: dict[str, list[int]] = {}
        # Below U+0130 no two characters combine, so characters can be cleaned up and spelled in bytes one by one.
        # That spares most pieces the slower calls into the library.
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.simple_words = regex.compile(split["pattern"]["Regex"]).findall
        simple = [c for c in map(chr, range(SIMPLE_BELOW)) if c.isprintable() and c != " "]
        self.cleaned = {ord(c): self.normalise(c) for c in simple}
        self.spelled = {ord(c): "".join(w for w, _ in self.split(c)) for c in simple}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.tokens = {i: t for t, i in (*self.vocab.items(), *self.special.items())}
        self.known: dict[str, bytes] = {}

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply the merge rules to the symbols of one word."""
        n = len(symbols)
        if n < 2:
            return symbols
        rank = self.ranks.get
        tree = PairTree([rank(pair, NO_PAIR) for pair in pairwise(symbols)])
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while (i := tree.best()) is not None:
            j = after[i]
            new = symbols[i] = self.merged[symbols[i], symbols[j]]
            symbols[j] = -1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                tree.put(j, NO_PAIR)
                tree.put(i, rank((new, symbols[k]), NO_PAIR))
            else:
                tree.put(i, NO_PAIR)
                if j < n - 1:
                    tree.put(j, NO_PAIR)
            if i:
                h = before[i]
                tree.put(h, rank((symbols[h], new), NO_PAIR))
        return [s for s in symbols if s >= 0]

    def _plain(self, text: str) -> list[int]:
        if text.isprintable() and ord(max(text)) < SIMPLE_BELOW:
            words = [w.translate(self.spelled) for w in self.simple_words(text.translate(self.cleaned))]
        else:
            words = [w for w, _ in self.split(self.normalise(text))]
        ids: list[int] = []
        for word in words:
            if (known := self.words.get(word)) is None:
                chars = [*word[:-1], word[-1] + self.end]
                known = self.merge([self.vocab[c] for c in chars if c in self.vocab])
                if len(word) <= CACHED_LENGTH:
                    if len(self.words) >= CACHED:
                        self.words.clear()
                    self.words[word] = known
            ids += known
        return ids

    def _piece(self, piece: str) -> bytes:
        """Ids of a piece without white space, as little-endian 32-bit integers."""
        ids: list[int] = []
        for part in self.special_pattern.split(piece) if self.special_pattern else [piece]:
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                ids += self._plain(part)
        out = np.array(ids, "<u4").tobytes()
        if len(piece) <= CACHED_LENGTH:
            if len(self.known) >= CACHED:
                self.known.clear()
            self.known[piece] = out
        return out

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a whole text; none for a null or empty one."""
        known, piece = self.known, self._piece
        return np.frombuffer(b"".join([known.get(p) or piece(p) for p in _PIECES.findall(text or "")]), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """Tokens joined by spaces: the form that this kind of vocabulary, which has no decoder of its own, defines."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


_codecs: dict[str, Codec] = {}


def _codec(shared) -> Codec:
    """One codec per vocabulary and Python process, so that tasks share the table of frequent pieces."""
    definition = shared.value
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = Codec(definition)
    return _codecs[key]


def _share(df: DataFrame, vocabulary: str):
    """The vocabulary file's text for every task. It is read where the job is planned; executors need no copy."""
    with open(vocabulary, encoding="utf-8") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def _slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts stay near ``most`` bytes, so that long texts do not add up in memory."""
    for batch in batches:
        start, held = 0, 0
        for i, value in enumerate(batch.column(column)):
            held += len(value.as_buffer()) if value.is_valid else 0
            if held >= most:
                yield batch.slice(start, i + 1 - start)
                start, held = i + 1, 0
        if start < batch.num_rows:
            yield batch.slice(start)


def _replace(batch: pa.RecordBatch, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    kept = {n: batch.column(i) for i, n in enumerate(batch.schema.names) if n not in columns}
    return pa.RecordBatch.from_pydict(kept | columns)


def _with(df: DataFrame, fields: list[T.StructField]) -> T.StructType:
    names = {f.name for f in fields}
    return T.StructType([f for f in df.schema.fields if f.name not in names] + fields)


def encode(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``, the ids of each whole text under the vocabulary file.

    A null or empty text has no ids. Special-token strings inside a text count as
    those tokens. Every row stays, repeated ones too; a column already called
    ``token_ids`` is replaced.
    """
    shared = _share(docs, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared)
        for batch in _slices(batches, text_col):
            ids = [codec.encode(t.as_py()) for t in batch.column(text_col)]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            flat = np.concatenate([*ids, np.empty(0, "<u4")]).astype(np.int32)
            yield _replace(batch, {"token_ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))})

    return docs.mapInArrow(run, _with(docs, [T.StructField("token_ids", T.ArrayType(T.IntegerType()))]))


def decode(encoded: DataFrame, vocabulary: str, ids_col: str = "token_ids") -> DataFrame:
    """``encoded`` with ``decoded``, the text of each row's token ids; null ids give an empty text."""
    shared = _share(encoded, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [codec.decode(np.array(ids.as_py() or [], "<u4")) for ids in part.column(ids_col)]
                yield _replace(part, {"decoded": pa.array(texts, pa.string())})

    return encoded.mapInArrow(run, _with(encoded, [T.StructField("decoded", T.StringType())]))


def fingerprints(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its token count and SHA-256 digests of its ids and of the text they decode to.

    Two tokenised copies of a corpus can be compared by these without storing either.
    Ids are hashed as little-endian unsigned 32-bit integers, the decoded text as UTF-8.
    """
    shared = _share(docs, vocabulary)
    rows = docs.select(docs[id_col], docs[text_col])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared)
        for batch in batches:
            counts, of_ids, of_text = [], [], []
            for text in batch.column(1):
                ids = codec.encode(text.as_py())
                counts.append(len(ids))
                of_ids.append(hashlib.sha256(ids).hexdigest())
                of_text.append(hashlib.sha256(codec.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
                [id_col, "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    schema = T.StructType(
        [
            rows.schema[0],
            T.StructField("n_tokens", T.LongType()),
            T.StructField("ids_sha256", T.StringType()),
            T.StructField("decoded_sha256", T.StringType()),
        ]
    )
    return rows.mapInArrow(run, schema)
