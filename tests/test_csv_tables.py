import re

import pytest

from civicprep.plans import landed_jobs
from civicprep.sources import csv_tables, versions
from civicprep.sources.tables import saved_table

LINES = "file_path string, line_no int, line string"


def _fields(line):
    raw = [m[1:] for m in re.findall(r',(?:[^,"]+|"[^"]*"|"[^"]*$)*', "," + line)]
    raw = [f[1:-1] if len(f) > 1 and f[0] == f[-1] == '"' else f for f in raw]
    return tuple(None if f in ("", "NULL") else f for f in raw)


def _number(v):
    return re.fullmatch(r"-?(0|[1-9]\d*)(\.\d+)?", v, re.ASCII) and sum(c.isdigit() for c in v) <= 15


def _described(lines):
    """Columns of all tables, file by file and value by value."""
    files, tables = {}, {}
    for path, no, line in sorted(lines):
        files.setdefault(path, []).append(line)
    for path, (header, *data) in files.items():
        first, rows = tables.setdefault(_fields(header), (path, []))
        rows += [f for f in map(_fields, filter(str.strip, data)) if len(f) == len(_fields(header))]
    found = []
    for header, (first, rows) in tables.items():
        for i, name in enumerate(header):
            values = [r[i] for r in rows if r[i] is not None]
            numbers = [v for v in values if _number(v)]
            kind = "string" if len(numbers) < len(values) or not values else "double" if any("." in v for v in values) else "bigint"
            found.append((first, i + 1, name, kind, len(rows), len(values), len(numbers), len(set(values))))
    return sorted(found)


# made-up landed lines for the test
MADE_UP = [
    ("b.csv", 3, "id,Name,name,,share"), ("b.csv", 4, '007,"Park, North",x,1,0.5'), ("b.csv", 5, "  "), ("b.csv", 6, "008,NULL,,2,-3"),
    ("b.csv", 7, "009,short"), ("a.csv", 1, '"id",Name,name,NULL,share'), ("a.csv", 2, "010,y,z,-0,1e5"), ("a.csv", 3, "1,2,3,4,5,6"),
    ("c.csv", 1, "id;Name"), ("d.csv", 1, "n,big"), ("d.csv", 2, "1,1234567890123456"), ("d.csv", 3, "-20,1"), ("d.csv", 4, ",1"), ("e.csv", 1, ""),
]


def test_made_up_files(spark, out_dir):
    found = csv_tables.load_all(spark.createDataFrame(MADE_UP, LINES), out_dir)
    columns = found.columns.collect()
    assert sorted(tuple(r)[1:] for r in columns) == _described(MADE_UP)
    assert sorted((r.file_path, r.line_no) for r in found.set_aside.collect()) == [("a.csv", 3), ("b.csv", 7)]
    table = {r.first_file: f"landed_tables/{r.table_id}" for r in columns}
    people = saved_table(spark, table["a.csv"], out_dir)
    assert people.dtypes[2:] == [("id", "string"), ("Name", "string"), ("name_3", "string"), ("column_4", "bigint"), ("share", "string")]
    assert sorted(map(tuple, people.collect())) == [("a.csv", 2, "010", "y", "z", 0, "1e5"), ("b.csv", 4, "007", "Park, North", "x", 1, "0.5"),
                                                    ("b.csv", 6, "008", None, None, 2, "-3")]
    assert sorted(r.n or 0 for r in saved_table(spark, table["d.csv"], out_dir).collect()) == [-20, 0, 1]
    assert saved_table(spark, table["c.csv"], out_dir).isEmpty()

    again = csv_tables.load_all(spark.createDataFrame([r for r in MADE_UP if r[0] != "a.csv"], LINES), out_dir)
    assert {r.first_file: f"landed_tables/{r.table_id}" for r in again.columns.collect()}["b.csv"] == table["a.csv"]
    assert saved_table(spark, table["a.csv"], out_dir).count() == 2
    assert versions.describe(spark, f"{out_dir}/{table['a.csv']}")[""]


def test_no_files(spark, out_dir):
    found = csv_tables.load_all(spark.createDataFrame([], LINES), out_dir)
    assert found.columns.isEmpty() and found.set_aside.isEmpty()


def test_names_differ():
    names = csv_tables.column_names(["a", "A", "a_2", None, "line_no", "a"])
    assert len({n.lower() for n in names} | {"line_no"}) == 7 and names[0] == "a"


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_landed_files(spark, request, which, out_dir):
    data_dir = request.getfixturevalue(which)
    lines = [tuple(r) for r in spark.read.parquet(f"{data_dir}/landed_csv.parquet").select("file_path", "line_no", "line").collect()]
    assert sorted(map(tuple, landed_jobs.landed_csv_autoload(spark, data_dir, out_dir).collect())) == _described(lines)
