"""Two-column HTML property tables embedded in feature descriptions.

A description is trimmed and repaired (every ``<`` that is followed by a digit
or a space becomes ``&lt;``, keeping that character), then parsed as XML. The
parse runs in an Arrow-batched pandas UDF because it must reject anything that
is not exactly one well-formed element followed only by white space, and must
report why; Spark's own XML reader tolerates trailing content. Each row's work
is a few hundred bytes, so this helper stays small and the rest of the job is
Spark built-ins.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPAIR_RE = r"<(?=[0-9 ])"

PARSED_TYPE = T.StructType(
    [
        T.StructField("markup_ok", T.BooleanType()),
        T.StructField("error", T.StringType()),
        T.StructField("n_rows", T.IntegerType()),
        T.StructField("keys", T.ArrayType(T.StringType())),
        T.StructField("values", T.ArrayType(T.StringType())),
    ]
)


def repaired_description(desc: Column) -> Column:
    """Trim, then escape each ``<`` that starts no tag (followed by a digit or space)."""
    trimmed = F.regexp_replace(desc, r"^\s+|\s+$", "")
    return F.regexp_replace(trimmed, REPAIR_RE, "&lt;")


def label_key(label: str) -> str:
    """Property key from a label: spaces to ``_``, lower case, punctuation kept."""
    return label.replace(" ", "_").lower()


def _text(el: ET.Element) -> str:
    return "".join(el.itertext())


def _ends_with_root(markup: str) -> bool:
    """Whether no comment or instruction follows the root element of well-formed markup."""
    parser = ET.XMLPullParser(["end", "comment", "pi"])
    parser.feed(markup)
    parser.close()
    return list(parser.read_events())[-1][0] == "end"


def parse_table(markup: str | None) -> tuple:
    """(markup_ok, error, n_rows, keys, values) for one repaired description."""
    if markup is None:
        return (None, None, 0, None, None)
    try:
        root = ET.fromstring(markup)
        if markup.rstrip().endswith(("-->", "?>")) and not _ends_with_root(markup):
            return (False, "text after the root element", 0, None, None)
    except ET.ParseError as exc:
        return (False, str(exc) or "not well-formed", 0, None, None)
    rows = []
    if root.tag == "table":
        for child in root:
            if child.tag == "tr":
                rows.append(child)
            elif child.tag == "tbody":
                rows.extend(tr for tr in child if tr.tag == "tr")
    keys, values = [], []
    for tr in rows:
        cells = [c for c in tr if c.tag in ("td", "th")]
        keys.append(label_key(_text(cells[0])) if cells else None)
        value = _text(cells[1]) if len(cells) > 1 else ""
        values.append(value if value != "" else None)
    return (True, None, len(rows), keys, values)


@F.pandas_udf(PARSED_TYPE)
def parse_tables(markup: pd.Series) -> pd.DataFrame:
    out = [parse_table(m if isinstance(m, str) else None) for m in markup]
    return pd.DataFrame(out, columns=[f.name for f in PARSED_TYPE.fields])


def properties_map(keys: Column, values: Column) -> Column:
    """Map from keys to values; null when a key repeats or is missing."""
    distinct_ok = (F.size(F.array_distinct(keys)) == F.size(keys)) & ~F.exists(keys, lambda k: k.isNull())
    return F.when(distinct_ok, F.map_from_arrays(keys, values))
