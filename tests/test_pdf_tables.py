from civicprep.operators import pdf_tables as pt


def _page(file, page, n_rows, header=("Station", "Depth", "Result"), top_line=("Sample", "Ra-226"), jitter=True):
    # made-up positioned words for the test: a title, a blank line, a two-line header, data rows
    words = [(file, page, 72.0, 90.0, 70.0, 78.0, "Table"), (file, page, 100.0, 120.0, 70.5, 78.0, "4-1")]
    xs = (72.0, 160.0, 250.0)
    top = 100.0
    words.append((file, page, 160.5, 180.0, top, top + 8, top_line[0]))
    words.append((file, page, 250.5, 280.0, top + 0.7, top + 8, top_line[1]))
    top += 14
    for x, h in zip(xs, header):
        words.append((file, page, x, x + 30, top, top + 8, h))
    for r in range(n_rows):
        top += 14
        for c, x in enumerate(xs):
            dx = ((r + c) % 3 - 1) * 0.8 if jitter else 0.0
            words.append((file, page, x + dx, x + 30, top + dx, top + 8, f"v{r}_{c}"))
    return words


SCHEMA = "file string, page int, x0 double, x1 double, top double, bottom double, text string"


def test_table_headers_and_stitching(spark):
    rows = _page("f.pdf", 1, 12) + _page("f.pdf", 2, 11) + _page("f.pdf", 4, 5)
    words = spark.createDataFrame(rows, SCHEMA)
    tables, skipped = pt.find_tables(pt.grid_cells(words))
    t = tables.collect()
    assert {(r.page, r.table_index) for r in t} == {(1, 0), (2, 0)}
    p1 = {(r.row, r.col): r.value for r in t if r.page == 1}
    assert p1[(0, 1)] == "Sample" and p1[(1, 0)] == "Station" and p1[(2, 2)] == "v0_2"
    assert [r.n_rows for r in skipped.collect()] == [7]
    names = pt.headers(tables)
    got = sorted((r.page, r.col, r.name, r.header_rows) for r in names.collect())
    assert got[:3] == [(1, 0, "Station", 2), (1, 1, "Sample Depth", 2), (1, 2, "Ra-226 Result", 2)]
    st = pt.stitched(tables, names).collect()
    assert {r.first_page for r in st} == {1}
    assert sorted({r.row for r in st}) == list(range(23))
    errors = pt.extraction_errors(skipped, names).collect()
    assert [(e.page, e.table_index, e.reason, e.n_rows) for e in errors] == [(4, 0, "too_few_rows", 7)]


def _lines(lines):
    # made-up lines for the test: (top, [(x0, text), ...])
    return [("t.pdf", 1, x, x + 6.0 * len(t), top, top + 9, t) for top, cells in lines for x, t in cells]


def _data(first_top, n):
    return [(first_top + 14 * r, [(72.0, f"S{r}"), (160.0, f"{r}.5"), (250.0, f"{r}.0")]) for r in range(n)]


def test_header_begins_after_the_first_blank_row(spark):
    lines = [(70.0, [(72.0, "Table"), (160.0, "7")]), (98.0, [(160.0, "Sample"), (250.0, "Lead")]),
             (112.0, [(72.0, "Station"), (160.0, "Depth"), (250.0, "Result")])] + _data(126.0, 10)
    tables, _ = pt.find_tables(pt.grid_cells(spark.createDataFrame(_lines(lines), SCHEMA)))
    names = pt.headers(tables)
    assert sorted((r.col, r.name, r.header_rows) for r in names.collect()) == [
        (0, "Station", 3), (1, "Sample Depth", 3), (2, "Lead Result", 3)]
    rows = {r.row: r.cells for r in pt.as_rows(pt.stitched(tables, names)).collect()}
    assert sorted(rows) == list(range(10))
    assert rows[0] == {"Station": "S0", "Sample Depth": "0.5", "Lead Result": "0.0"}


def test_cells_keep_all_their_words(spark):
    lines = [(98.0, [(72.0, "Station"), (160.0, "Depth"), (250.0, "Result")])] + _data(112.0, 4)
    lines += [(163.0, [(72.0, "(again)")])]  # the second line of the cell above, set closer
    lines += [(177.0 + 14 * r, [(72.0, f"T{r}"), (90.0, "east"), (160.0, "1.5"), (250.0, "2")]) for r in range(3)]
    lines += [(219.0, [(72.0, "T3")])] + [(t + 121.0, c) for t, c in _data(112.0, 4)]
    tables, _ = pt.find_tables(pt.grid_cells(spark.createDataFrame(_lines(lines), SCHEMA)))
    first = {r.row: r.value for r in tables.collect() if r.col == 0}
    assert [first[i] for i in range(13)] == ["Station", "S0", "S1", "S2", "S3 (again)", "T0 east", "T1 east", "T2 east",
                                             "T3", "S0", "S1", "S2", "S3"]


def test_running_text_is_neither_table_nor_error(spark):
    text = "the depth of each hole was read twice and written down by hand".split()
    words = []
    for line in range(20):
        x = 72.0
        for w in text[line % 5:] + text[:line % 5]:
            words.append(("p.pdf", 1, x, x + 5.4 * len(w), 70.0 + 14 * line, 79.0 + 14 * line, w))
            x += 5.4 * (len(w) + 1)
    tables, skipped = pt.find_tables(pt.grid_cells(spark.createDataFrame(words, SCHEMA)))
    assert tables.count() == 0 and skipped.count() == 0


def test_duplicate_names_are_renamed(spark):
    rows = _page("g.pdf", 7, 10, header=("Station", "Result", "Result"), top_line=("Ra-226", "Ra-226"))
    names = pt.headers(pt.find_tables(pt.grid_cells(spark.createDataFrame(rows, SCHEMA)))[0]).collect()
    assert sorted((r.col, r.name) for r in names) == [(0, "Station"), (1, "c_001"), (2, "Ra-226 Result")]


def test_tables_do_not_depend_on_partitioning(spark, sf001):
    words = spark.read.parquet(f"{sf001}/pdf_words.parquet")
    prev = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n_in, n_shuffle in ((1, 3), (7, 11)):
            spark.conf.set("spark.sql.shuffle.partitions", str(n_shuffle))
            tables, skipped = pt.find_tables(pt.grid_cells(words.repartition(n_in)))
            results.append((sorted(tables.collect()), sorted(skipped.collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", prev)
    assert results[0][0] and results[0] == results[1]
