"""Decoding selected pages of landed PDF reports into positioned words.

Files arrive as rows ``(file, content)``; Spark spreads them over tasks, and a
decoder turns one file's bytes into words: ``decoder(content, pages) ->
iterable of (page, x0, x1, top, bottom, text)`` with pages numbered from 1 and
positions in points from the top left. ``pages`` is the half-open range of page
numbers wanted, or None for every page. A file the decoder cannot read yields
one row with the error, and the other files carry on.

``text_words``, the default decoder, reads text set in a fixed-width font, as
report generators print it: pages in the order of the page tree, contents plain
or Flate-compressed. Scanned images, encrypted files and proportional fonts
need a decoder of the caller's own.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

Word = tuple[int, float, float, float, float, str]
Decoder = Callable[[bytes, range | None], Iterable[Word]]

WORDS_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("x0", T.DoubleType()),
    T.StructField("x1", T.DoubleType()),
    T.StructField("top", T.DoubleType()),
    T.StructField("bottom", T.DoubleType()),
    T.StructField("text", T.StringType()),
    T.StructField("error", T.StringType()),
])

CHAR_WIDTH = 0.6  # of the font size: every character of Courier
REF = re.compile(rb"(\d+)\s+\d+\s+R")
TOKEN = re.compile(rb"\((?:\\.|[^\\()])*\)|\[|\]|/[^\s/\[\]()<>]+|[-+.\d]+|[A-Za-z'\"][A-Za-z*]*", re.S)
ESCAPE = re.compile(rb"\\([0-7]{1,3}|\r?\n|.)", re.S)
ESCAPED = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f", b"\n": b"", b"\r\n": b""}


def _object_offsets(content: bytes) -> tuple[dict[int, int], bytes]:
    """Where each object starts, by the cross-reference table, and the trailer."""
    end = re.search(rb"startxref\s+(\d+)\s+%%EOF\s*$", content)
    if not end:
        raise ValueError("the file is cut off: it has no end marker")
    table, _, trailer = content[int(end.group(1)):end.start()].partition(b"trailer")
    offsets, number = {}, 0
    for line in table.splitlines()[1:]:
        fields = line.split()
        if len(fields) == 2:
            number = int(fields[0])
        elif len(fields) == 3:
            if fields[2] == b"n":
                offsets[number] = int(fields[0])
            number += 1
    return offsets, trailer


def _refs(body: bytes, key: bytes) -> list[int]:
    """Object numbers under ``key``, which holds one reference or a list of them."""
    found = re.search(key + rb"\s*(\[[^\]]*\]|\d+\s+\d+\s+R)", body)
    return [int(n) for n in REF.findall(found.group(1))] if found else []


class _Document:
    def __init__(self, content: bytes):
        self.content = content
        self.offsets, self.trailer = _object_offsets(content)

    def head(self, number: int) -> tuple[bytes, int]:
        """An object's dictionary, and where its stream begins if it has one."""
        start = self.offsets[number]
        stop = re.compile(rb"endobj|stream\r?\n").search(self.content, start)
        if not stop:
            raise ValueError(f"object {number} does not end")
        return self.content[start:stop.start()], stop.end()

    def stream(self, number: int) -> bytes:
        head, start = self.head(number)
        length = re.search(rb"/Length\s+(\d+)(\s+\d+\s+R)?", head)
        size = int(length.group(1))
        if length.group(2):
            size = int(re.search(rb"obj\s*(\d+)", self.head(size)[0]).group(1))
        data = self.content[start:start + size]
        return zlib.decompress(data) if b"/FlateDecode" in head else data

    def pages(self) -> Iterator[tuple[list[int], float]]:
        """The content streams and the height of every page, in reading order."""
        root = _refs(self.trailer, rb"/Root")[0]
        stack = [(n, 792.0) for n in _refs(self.head(root)[0], rb"/Pages")]
        while stack:
            number, height = stack.pop()
            node = self.head(number)[0]
            box = re.search(rb"/MediaBox\s*\[([^\]]*)\]", node)
            if box:
                height = float(box.group(1).split()[3])
            if b"/Kids" in node:
                stack.extend((kid, height) for kid in reversed(_refs(node, rb"/Kids")))
            else:
                yield _refs(node, rb"/Contents"), height


def _plain(literal: bytes) -> str:
    def char(found):
        code = found.group(1)
        return bytes([int(code, 8) & 255]) if code[:1].isdigit() else ESCAPED.get(code, code)

    return ESCAPE.sub(char, literal[1:-1]).decode("cp1252", "replace")


def _shown_text(data: bytes) -> Iterator[tuple[float, float, float, str]]:
    """Every piece of text a content stream shows: left edge, baseline, font size and the text."""
    args: list[bytes] = []
    size, leading, x, y, pen = 0.0, 0.0, 0.0, 0.0, 0.0
    for token in TOKEN.findall(data):
        if token[:1] in b"(/[]+-.0123456789":
            args.append(token)
            continue
        if token == b"BT":
            x = y = pen = 0.0
        elif token == b"Tf":
            size = float(args[-1])
        elif token == b"TL":
            leading = float(args[-1])
        elif token == b"Tm":
            x, y = float(args[-2]), float(args[-1])
            pen = x
        elif token in (b"Td", b"TD"):
            x, y = x + float(args[-2]), y + float(args[-1])
            pen = x
            if token == b"TD":
                leading = -float(args[-1])
        elif token in (b"T*", b"'", b'"'):
            y, pen = y - leading, x
        if token in (b"Tj", b"TJ", b"'", b'"'):
            for arg in args:
                if arg[:1] == b"(":
                    text = _plain(arg)
                    yield pen, y, size, text
                    pen += len(text) * CHAR_WIDTH * size
                elif token == b"TJ" and arg not in b"[]":
                    pen -= float(arg) / 1000 * size
        args = []


def text_words(content: bytes, pages: range | None = None) -> Iterator[Word]:
    """Words of a text PDF set in a fixed-width font; raises ``ValueError`` for a damaged file."""
    document = _Document(content)
    for page, (streams, height) in enumerate(document.pages(), start=1):
        if pages is not None and page not in pages:
            continue
        data = b"\n".join(document.stream(n) for n in streams)
        for left, baseline, size, text in _shown_text(data):
            for word in re.finditer(r"\S+", text):
                x0, x1 = (left + i * CHAR_WIDTH * size for i in word.span())
                yield page, x0, x1, height - baseline - size, height - baseline, word.group()


def scan(files: DataFrame, decoder: Decoder = text_words, pages: tuple[int, int] | None = None) -> DataFrame:
    """Positioned words of the pages ``first`` to ``stop - 1`` of every file, None for all.

    A file that cannot be read gives one row with the ``error`` and no words. One file's words
    are held at a time.
    """
    wanted = None if pages is None else range(*pages)

    def run(batches):
        for pdf in batches:
            for name, content in zip(pdf["file"], pdf["content"]):
                try:
                    rows = [(name, *word, None) for word in decoder(bytes(content or b""), wanted)]
                except Exception as exc:  # whatever a decoder raises is reported, the other files carry on
                    rows = [(name, None, None, None, None, None, None, f"{type(exc).__name__}: {exc}")]
                yield pd.DataFrame(rows, columns=WORDS_SCHEMA.names).astype({"page": "Int32"})

    return files.select("file", "content").mapInPandas(run, WORDS_SCHEMA)
