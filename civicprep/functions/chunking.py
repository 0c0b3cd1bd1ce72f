"""Recursive, Markdown-aware splitting of long texts into overlapping chunks.

A chunk is a substring of 1 to ``size`` characters (code points) that neither
starts nor ends with white space. Cuts prefer, in order: the start of a
Markdown heading, a blank line, a line end, a space; an unbroken run longer
than ``size`` is cut at ``size``. Each next chunk starts at the earliest word
start within the last ``overlap`` characters of the previous chunk (never at
or before the previous start), so consecutive chunks overlap by at most
``overlap`` characters and every non-white-space character lands in some
chunk. The whole text is always processed.
"""

from __future__ import annotations

import re

from pyspark.sql import functions as F
from pyspark.sql import types as T

SEPARATORS = (re.compile(r"\n(?=#)"), re.compile(r"\n[ \t]*\n"), re.compile(r"\n"), re.compile(r"\s"))
_NON_WS = re.compile(r"\S")
_WORD_START = re.compile(r"(?<=\s)\S")


def _next_non_ws(text: str, pos: int) -> int:
    m = _NON_WS.search(text, pos)
    return m.start() if m else len(text)


def _cut(text: str, start: int, lo: int, hi: int) -> int:
    """End (exclusive) of the chunk beginning at ``start``: the last preferred break in ``(lo, hi]``."""
    for sep in SEPARATORS:
        best = -1
        for m in sep.finditer(text, lo, hi + 1):
            if lo < m.start() <= hi:
                best = m.start()
        if best > start:
            return best
    return hi


def split_spans(text: str, size: int = 1500, overlap: int = 200) -> list[tuple[int, int]]:
    """``(start, end)`` offsets of the chunks of ``text``."""
    spans: list[tuple[int, int]] = []
    if not text:
        return spans
    rest_end = len(text.rstrip())
    s = _next_non_ws(text, 0)
    prev_end = s
    while s < rest_end:
        if rest_end - s <= size:
            spans.append((s, rest_end))
            break
        hi = s + size
        lo = max(s + size // 4, prev_end)
        e = _cut(text, s, lo, hi)
        end = e
        while end > s and text[end - 1].isspace():
            end -= 1
        spans.append((s, end))
        nxt = _next_non_ws(text, end)
        m = _WORD_START.search(text, max(end - overlap, s + 1), end)
        if m is not None and m.start() > s:
            nxt = m.start()
        prev_end = end
        s = nxt
    return spans


def split_text(text: str | None, size: int = 1500, overlap: int = 200) -> list[str]:
    if text is None:
        return []
    return [text[a:b] for a, b in split_spans(text, size, overlap)]


def chunk_udf(size: int = 1500, overlap: int = 200):
    """UDF from a text column to an array of chunk texts.

    It isn't an Arrow UDF, as those hold thousands of whole texts at once.
    """

    @F.udf(T.ArrayType(T.StringType()), useArrow=False)
    def chunks(text: str | None) -> list[str]:
        return split_text(text, size, overlap)

    return chunks
