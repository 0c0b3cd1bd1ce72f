"""Links of an HTML page, read tag by tag."""

from __future__ import annotations

import html
import re
from html.parser import HTMLParser

# A tag's attributes: a name, and a value in double, single or no quotes.
ATTRIBUTE = re.compile(r"""([^\s/>=][^\s/>=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
# Character references; one without a semicolon counts unless a letter, digit or = follows, as in a query string.
REFERENCE = re.compile(r"&(?:#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]*)(?:;|(?![=A-Za-z0-9]))")


def raw_href(tag: str) -> str | None:
    """The value of a start tag's first ``href`` attribute as it is written; None without one."""
    for name, *values in ATTRIBUTE.findall(tag[2:].rstrip(">")):
        if name.lower() == "href":
            return "".join(values)
    return None


def decoded(value: str) -> str:
    """An attribute's value with its character references resolved."""
    return REFERENCE.sub(lambda m: html.unescape(m[0]), value)


class _Anchors(HTMLParser):
    """Collects ``(href as written, text)`` of all anchors, with None for those without an href."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str | None, str]] = []
        self.open: tuple[str | None, list[str]] | None = None

    def finish(self) -> None:
        if self.open:
            self.found.append((self.open[0], "".join(self.open[1]).strip()))
            self.open = None

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "a":  # anchors don't nest: a new one ends the one before
            self.finish()
            self.open = (raw_href(self.get_starttag_text()), [])

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.finish()

    def handle_data(self, data: str) -> None:
        if self.open:
            self.open[1].append(data)


def anchors(page: str | None) -> list[tuple[int, str, str]]:
    """``(position, href as written, text)`` of every anchor with an href attribute.

    Comments and tags are not text, references in it are resolved, and white space around it goes. An anchor that
    is never closed reaches to the next one or to the end of the page.
    """
    reader = _Anchors()
    reader.feed(page or "")
    reader.close()
    reader.finish()
    return [(i, href, text) for i, (href, text) in enumerate(reader.found) if href is not None]
