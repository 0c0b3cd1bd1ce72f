"""Secrets in texts: assigned passwords, access keys, long hex strings, and tokens that prove themselves.

One Aho-Corasick automaton reads a text once and reports where a keyword stands. Regular
expressions are tried at those places alone, anchored to them, so plain prose costs no more than
that one pass. Long hex strings have no keyword of their own, but any four hex digits in a row are
one. Some tokens end in a checksum of themselves; a match whose checksum is wrong is no token.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Digits of base 62 as code-hosting tokens use them, and of base 58 as wallet keys use them.
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"


def _number(digits: str, alphabet: str) -> int:
    value = 0
    for d in digits:
        value = value * len(alphabet) + alphabet.index(d)
    return value


def token_checksum_holds(token: str) -> bool:
    """The last six characters are the CRC-32 of the thirty before, in base 62."""
    return zlib.crc32(token[-36:-6].encode("ascii")) == _number(token[-6:], BASE62)


def wallet_checksum_holds(key: str) -> bool:
    """The last four of the 82 bytes begin the double SHA-256 of the rest."""
    value = _number(key, BASE58)
    if value.bit_length() > 8 * 82:
        return False
    raw = value.to_bytes(82, "big")
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


def _anything(match: str) -> bool:
    return True


#: Per kind: keywords in lower case (hex: every four digits), the expression to match from there on,
#: the shortest length of its last group (or of the whole), and a check.
KINDS: dict[str, tuple[tuple[str, ...] | None, str, int, Callable[[str], bool]]] = {
    "assign": (
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, _anything,
    ),
    "access": (("akia",), r"AKIA[A-Z0-9]+", 20, _anything),
    "hex": (None, r"[0-9a-f]+", 24, _anything),
    "signed": (
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"), r"(?:gh[pousr]|npm)_[A-Za-z0-9]{36}(?![A-Za-z0-9])", 40, token_checksum_holds,
    ),
    "wallet": (("xprv",), r"xprv[1-9A-HJ-NP-Za-km-z]{107}(?![A-Za-z0-9])", 111, wallet_checksum_holds),
}


@cache
def _automaton() -> ahocorasick.Automaton:
    """All keywords, each with its length and its kind's number."""
    found = ahocorasick.Automaton()
    for i, (keywords, *_) in enumerate(KINDS.values()):
        for word in keywords or map("".join, product("0123456789abcdef", repeat=4)):
            found.add_word(word, (len(word), i))
    found.make_automaton()
    return found


@cache
def _rules() -> list[tuple[str, re.Pattern, int, Callable[[str], bool]]]:
    return [(kind, re.compile(pattern, re.ASCII), least, check) for kind, (_, pattern, least, check) in KINDS.items()]


def scan(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret, by start and then in the order of ``KINDS``; in code points.

    Matches of one kind don't overlap, and the leftmost counts. One that is too short, or whose
    checksum is wrong, is dropped, and the search goes on behind it. Null has no secrets.
    """
    if not text:
        return []
    rules, past, found = _rules(), [0] * len(KINDS), []
    # only A-Z change, so places stay the same
    lower = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    for end, (size, i) in _automaton().iter(lower):
        start = end + 1 - size
        if start < past[i]:
            continue
        kind, pattern, least, check = rules[i]
        match = pattern.match(text, start)
        if match:
            past[i] = match.end()
            if len(match[match.lastindex or 0]) >= least and check(match[0]):
                found.append((start, i, kind, match.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


SPANS = "array<struct<kind: string, start: int, end: int>>"


def find(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, spans`` per row of ``docs``: its secrets as structs of ``kind``, ``start`` and ``end``.

    See :func:`scan`. Rows stay as they are, also repeated ones and those with a null id. Each text is
    read on its own, so nothing is shuffled.
    """
    rows = docs.select(docs[id_col].alias(id_col), docs[text_col].alias("_text"))
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[{"kind": k, "start": a, "end": b} for k, a, b in scan(t.as_py())] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, span)], [id_col, "spans"])

    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, spans {SPANS}")


def redacted(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with every span replaced by ``mask``; spans that overlap become one."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(s: Column, x: Column) -> Column:
        gap = F.substring(text, s["at"] + 1, F.greatest(x["start"] - s["at"], F.lit(0)))
        more = F.when(x["start"] >= s["at"], F.concat(s["done"], gap, F.lit(mask))).otherwise(s["done"])
        return F.struct(more.alias("done"), F.greatest(s["at"], x["end"]).alias("at"))

    end = F.aggregate(F.array_sort(F.transform(spans, lambda x: F.struct(x["start"], x["end"]))), start, step)
    return F.when(F.size(spans) == 0, text).otherwise(F.concat(end["done"], F.substring(text, end["at"] + 1, F.length(text))))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")
