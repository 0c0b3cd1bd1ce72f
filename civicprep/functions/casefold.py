"""Comparing text without letter case, by Unicode simple case folding.

Lower-casing is not enough for that: a long s and the micro sign are lower case already, but equal
to S and to a capital mu, and a dotted capital I has no simple partner at all. Simple folding maps
each character to one other, so places in a text stay the same.
"""

from __future__ import annotations

import sys
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters whose simple folding is neither their full folding nor their lower case.
EXCEPTIONS = {"\ufb05": "\ufb06", "\u1fd3": "\u0390", "\u1fe3": "\u03b0"}


def _folded(c: str) -> str:
    """One character's simple folding: the full one, or lower case where that is longer, or itself."""
    return next((x for x in (c.casefold(), EXCEPTIONS.get(c, c.lower())) if len(x) == 1), c)


@cache
def _table() -> tuple[str, str]:
    """All characters that folding changes, and what they become."""
    pairs = [(c, _folded(c)) for c in map(chr, range(sys.maxunicode + 1)) if not "\ud800" <= c <= "\udfff"]
    return tuple("".join(side) for side in zip(*((c, f) for c, f in pairs if c != f)))


def fold(text: Column) -> Column:
    """``text`` with every character folded; null stays null."""
    return F.translate(text, *_table())
