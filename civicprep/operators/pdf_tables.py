"""Tables found on report pages from word alignment, as long cells.

Rows are the layout lines of a page (words whose tops lie within the snap
tolerance of the line's first word). Row numbers follow the page's line pitch
(the median gap between line tops): a blank line leaves a gap in the numbering,
and a line set closer than three quarters of the pitch continues the row above,
as the second line of a cell does. A word opens a cell when it is its line's
first or stands further from the word before than the text is high, which is
more than a space. Columns are clusters of the left edges of such words: sorted
``x0`` values split wherever the gap exceeds the snap tolerance, kept when they
open cells on at least ``min_col_lines`` lines, narrow (within three snap
tolerances) and opening at most one cell per line, on at least ``min_col_share``
of the page's lines. Other words belong to the column on their left. A table is a run of consecutive rows with cells in two or more
columns; runs under ``min_rows`` rows are skipped and reported.

Words are shuffled once, into pages; every later step up to the tables is a
window or aggregate whose key starts with ``(file, page)``, so it reuses that
partitioning and never moves the words again. No page needs more than its own
words. Jobs that read the tables several times materialise them once (see
``civicprep.plans.report_jobs``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicprep.operators.documents import LINE_TOLERANCE, page_lines
from civicprep.operators.numbering import prefix_offsets

SNAP = 4.0
MIN_ROWS = 10
MIN_COL_LINES = 3
MIN_COL_SHARE = 0.3
HEADER_SCAN = 10
NAME_LIMIT = 80
SAME_ROW = 0.75  # of the line pitch: a line closer to the one above continues its row


def word_rows(words: DataFrame, tolerance: float = LINE_TOLERANCE) -> DataFrame:
    """One row per word with its page line, that line's row number, the page's line count and whether it opens a cell.

    Lines are built per page (one row per page); the line pitch, taken as the
    median gap between consecutive line tops, and each line's row number are
    computed inside that row. The only shuffle is the one grouping words into
    pages, and the result stays partitioned by ``(file, page)``.
    """
    p = page_lines(words, tolerance)
    p = p.withColumn("tops", F.transform("lines", lambda ln: F.array_min(F.transform(ln, lambda w: w["top"]))))
    n = F.size("tops")
    p = p.withColumn("gaps", F.zip_with(F.slice("tops", 2, n - 1), F.slice("tops", 1, n - 1), lambda a, b: a - b))
    # the median as an exact lower median: the smallest gap with at least half of the gaps at or below it
    p = p.withColumn("pitch", F.get(F.array_sort("gaps"), F.ceil(F.size("gaps") / 2).cast("int") - 1))

    def next_row(rows, gap):
        step = F.when(gap < SAME_ROW * F.col("pitch"), 0).otherwise(F.greatest(F.lit(1), F.round(gap / F.col("pitch"))))
        return F.array_append(rows, (F.element_at(rows, -1) + step).cast("int"))

    p = p.withColumn("rows", F.aggregate("gaps", F.array(F.lit(0)).cast("array<int>"), next_row))
    # pages and lines are never empty, so the outer generators give the same rows; unlike the
    # plain ones they do not make the optimizer add a size filter that re-evaluates the
    # whole line-building expression below the generator
    lines = p.select("file", "page", "n_lines", "rows", F.posexplode_outer("lines").alias("line", "ws"))

    def with_gap(w, i):
        before = F.when(i > 0, F.get("ws", i - 1)["x1"])
        return w.withField("opens", F.coalesce(w["x0"] - before <= w["bottom"] - w["top"], F.lit(False)) == F.lit(False))

    out = lines.select("file", "page", "n_lines", "line", F.get("rows", F.col("line")).alias("row"),
                       F.explode_outer(F.transform("ws", with_gap)).alias("w"))
    return out.select("file", "page", "n_lines", "line", "row", "w.x0", "w.text", "w.opens")


def column_words(wr: DataFrame, snap: float = SNAP, min_col_lines: int = MIN_COL_LINES,
                 min_col_share: float = MIN_COL_SHARE) -> DataFrame:
    """Words of pages with a column grid, each with its column number ``col`` on the page.

    Word left edges are sorted per page and split into clusters wherever the
    gap exceeds ``snap``. Cluster statistics are window aggregates over
    ``(file, page, cluster)``, which the page partitioning of ``wr`` already
    satisfies, so nothing is shuffled again. ``aligned`` tells the words that
    open a cell of a column from those that follow in it.
    """
    page = Window.partitionBy("file", "page")
    by_x = page.orderBy("x0")
    c = wr.withColumn("edge", F.when(F.col("opens"), F.col("x0")))
    edge_before = F.last("edge", ignorenulls=True).over(by_x.rowsBetween(Window.unboundedPreceding, -1))
    c = c.withColumn("new", F.when(~F.col("opens") | (F.col("edge") - edge_before <= snap), 0).otherwise(1))
    c = c.withColumn("cluster", F.sum("new").over(by_x))
    cluster = Window.partitionBy("file", "page", "cluster")
    c = c.select(
        "*",
        F.size(F.collect_set(F.when(F.col("opens"), F.col("line"))).over(cluster)).alias("col_lines"),
        F.count("edge").over(cluster).alias("col_cells"),
        F.min("edge").over(cluster).alias("x_min"),
        F.max("edge").over(cluster).alias("x_max"),
    )
    # a column opens at most one cell per line, is only as wide as the jitter and
    # covers a good share of the page's lines; running prose yields no such
    # clusters besides its left margin
    is_column = (
        (F.col("col_lines") >= min_col_lines) & (F.col("col_cells") == F.col("col_lines"))
        & ((F.col("x_max") - F.col("x_min")) <= 3 * snap)
        & (F.col("col_lines") >= min_col_share * F.col("n_lines"))
    )
    c = c.withColumn("aligned", is_column & F.col("opens"))
    # columns begun up to and including this word; words of equal x0 count alike
    begun = F.sum(F.when(F.col("aligned"), F.col("new")).otherwise(0)).over(by_x)
    c = c.withColumn("col", F.greatest(begun - 1, F.lit(0)).cast("int"))
    c = c.withColumn("has_grid", F.max("aligned").over(page)).filter("has_grid")
    return c.select("file", "page", "line", "row", "x0", "text", "col", "aligned")


def grid_cells(words: DataFrame, snap: float = SNAP, min_col_lines: int = MIN_COL_LINES) -> DataFrame:
    """Cells of every page grid: ``(file, page, row, col, value, aligned)``.

    A cell joins its words line by line, in ``x0`` then text order, with single
    spaces, so line breaks inside a cell become spaces; ``aligned`` is true when
    one of them starts the column. The grouping key starts with ``(file, page)``,
    so the aggregation reuses the page partitioning.
    """
    placed = column_words(word_rows(words), snap, min_col_lines)
    in_order = F.array_sort(F.collect_list(F.struct("line", "x0", "text")))
    joined = F.array_join(F.transform(in_order, lambda s: s["text"]), " ")
    return placed.groupBy("file", "page", "row", "col").agg(
        F.regexp_replace(joined, r"[\r\n]+", " ").alias("value"), F.max("aligned").alias("aligned"))


def find_tables(cells: DataFrame, min_rows: int = MIN_ROWS, scan: int = HEADER_SCAN) -> tuple[DataFrame, DataFrame]:
    """Tables as long cells, and the runs skipped for having too few rows.

    A table is a run of rows with aligned cells in two or more columns; one
    blank row, or one row with a single cell, may stand between two of them.
    Both results number the runs of a page alike in ``table_index``.

    ``header_start`` is the table's row after its first blank row, looked for
    among the first ``scan`` rows: what stands above is a title. It is 0 when
    there is no such row, or when the blank row lies right above the table.
    Everything is a window over keys starting with ``(file, page)``, so it runs
    where the cells already are.
    """
    page = Window.partitionBy("file", "page").orderBy("row")
    c = cells.withColumn("n_cols", F.count(F.when(F.col("aligned"), 1)).over(Window.partitionBy("file", "page", "row")))
    full = F.when(F.col("n_cols") >= 2, F.col("row"))
    earlier = page.rangeBetween(Window.unboundedPreceding, -1)
    c = c.select(
        "*",
        F.max("row").over(earlier).alias("above"),
        F.max(full).over(earlier).alias("full_above"),
        F.max(full).over(page.rangeBetween(1, 1)).alias("full_below"),
    )
    between = (F.col("full_above") == F.col("row") - 1) & F.col("full_below").isNotNull()
    c = c.filter((F.col("n_cols") >= 2) | between)
    # cells of one row are adjacent in row order, so only a row's first cell can open a run
    c = c.withColumn("brk", F.when((F.col("row") - F.lag("row").over(page)) <= 2, 0).otherwise(1))
    c = c.withColumn("table_index", (F.sum("brk").over(page) - 1).cast("int"))
    table = Window.partitionBy("file", "page", "table_index")
    c = c.withColumn("n_rows", F.size(F.collect_set("row").over(table)))
    c = c.withColumn("table_row", (F.dense_rank().over(table.orderBy("row")) - 1).cast("int"))
    after_blank = F.col("row") - F.coalesce("above", F.lit(0)) >= 2
    first = F.min(F.when(after_blank & (F.col("table_row") < scan), F.col("table_row"))).over(table)
    c = c.withColumn("header_start", F.coalesce(first, F.lit(0)))
    tables = c.filter(F.col("n_rows") >= min_rows).select(
        "file", "page", "table_index", F.col("table_row").alias("row"), "col", "value", "header_start")
    skipped = c.filter(F.col("n_rows") < min_rows).select(
        "file", "page", "table_index", F.col("n_rows").cast("bigint").alias("n_rows")).distinct()
    return tables, skipped


def headers(tables: DataFrame, scan: int = HEADER_SCAN, limit: int = NAME_LIMIT) -> DataFrame:
    """Header names per table column, merged over the header lines and made unique.

    Header lines run from the table's ``header_start`` down to the first row,
    among ``scan`` rows, whose first cell is not blank. Each column's name joins
    its header cells top to bottom; newlines become spaces and names are cut
    to ``limit`` characters; a missing name becomes ``COLnnn`` and every
    repeat of a name but the last becomes ``c_nnn`` (zero-based position).
    Also returns ``header_rows`` (how many rows stand above the data, a title
    included) per table, null when no row in the scan has a first cell.
    """
    key = ["file", "page", "table_index"]
    first_cells = tables.filter((F.col("col") == 0) & F.col("row").between(F.col("header_start"), F.col("header_start") + scan - 1)
                                & (F.trim("value") != ""))
    hdr = first_cells.groupBy(*key).agg((F.min("row") + 1).alias("header_rows"))
    width = tables.groupBy(*key).agg((F.max("col") + 1).alias("n_cols"))
    all_cols = width.select(*key, F.explode(F.sequence(F.lit(0), F.col("n_cols") - 1)).alias("col"))
    hcells = tables.join(hdr, key).filter((F.col("row") >= F.col("header_start")) & (F.col("row") < F.col("header_rows")))
    merged = hcells.groupBy(*key, "col").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("row", "value"))), lambda s: s["value"]), " ")
        .alias("raw_name")
    )
    names = all_cols.join(hdr, key, "left").join(merged, key + ["col"], "left")
    clean = F.substring(F.trim(F.regexp_replace(F.coalesce("raw_name", F.lit("")), r"[\r\n]+", " ")), 1, limit)
    names = names.withColumn("name", F.when(clean == "", F.format_string("COL%03d", F.col("col"))).otherwise(clean))
    last = Window.partitionBy(*key, "name").orderBy(F.col("col").desc())
    names = names.withColumn("name", F.when(F.row_number().over(last) > 1, F.format_string("c_%03d", F.col("col")))
                             .otherwise(F.col("name")))
    return names.select(*key, "col", "raw_name", "name", F.col("header_rows").cast("int").alias("header_rows"))


def stitched(tables: DataFrame, names: DataFrame) -> DataFrame:
    """Data cells of tables that continue over consecutive pages with equal headers, numbered as one table.

    Tables are ordered per file by page and index; a table continues the one
    before it when it is its page's first table, the previous page's last
    table has the same header name list, and that page is the one right
    before. The previous page's last table is found by an equi-join on
    ``(file, page)``, and the run numbers and row offsets are prefix sums over
    the table order, so no task needs every table of a file.
    """
    key = ["file", "page", "table_index"]
    sig = names.groupBy(*key).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("col", "name"))), lambda s: s["name"]), "\x1f")
        .alias("sig"),
        F.coalesce(F.first("header_rows"), F.lit(0)).alias("header_rows"),
    )
    per_page = Window.partitionBy("file", "page")
    sig = sig.withColumn("first_on_page", F.col("table_index") == F.min("table_index").over(per_page))
    sig = sig.withColumn("last_on_page", F.col("table_index") == F.max("table_index").over(per_page))
    prev = sig.filter("last_on_page").select("file", (F.col("page") + 1).alias("page"), F.col("sig").alias("prev_sig"))
    sig = sig.join(prev, ["file", "page"], "left")
    cont = F.col("first_on_page") & (F.col("prev_sig") == F.col("sig"))
    sig = sig.withColumn("starts", F.when(F.coalesce(cont, F.lit(False)), 0).otherwise(1)).drop("prev_sig")
    # run number: how many tables up to and including this one start a run
    sig = prefix_offsets(sig, key, "starts").withColumn("group", F.col("offset") + F.col("starts")).drop("offset")
    data = tables.join(sig, key).filter(F.col("row") >= F.col("header_rows"))
    nrows = data.groupBy(*key, "group").agg((F.max("row") + 1 - F.first("header_rows")).alias("n"))
    # rows before a table within its run: rows of all earlier tables less those before the run's first table
    before = prefix_offsets(nrows, key, "n")
    run_start = before.groupBy("file", "group").agg(F.min("offset").alias("run_offset"))
    offs = before.join(run_start, ["file", "group"]).select(*key, (F.col("offset") - F.col("run_offset")).alias("offset"))
    firsts = sig.groupBy("file", "group").agg(F.min(F.struct("page", "table_index")).alias("start"))
    out = data.join(offs, key).join(firsts, ["file", "group"]).join(
        names.select(*key, "col", "name"), key + ["col"]
    )
    return out.select(
        "file",
        F.col("start.page").alias("first_page"),
        F.col("start.table_index").alias("first_table_index"),
        "page",
        (F.col("offset") + F.col("row") - F.col("header_rows")).cast("int").alias("row"),
        "col",
        "name",
        "value",
    )


def as_rows(cells: DataFrame) -> DataFrame:
    """Stitched cells as one row per table row, its cells a map from column name to value."""
    key = ["file", "first_page", "first_table_index", "page", "row"]
    in_order = F.array_sort(F.collect_list(F.struct("col", "name", "value")))
    return cells.groupBy(*key).agg(
        F.map_from_entries(F.transform(in_order, lambda c: F.struct(c["name"], c["value"]))).alias("cells"))


def extraction_errors(skipped: DataFrame, names: DataFrame) -> DataFrame:
    """One row per file, page and table whose extraction failed, with the reason.

    Pages of running text hold no table and are no failures.
    """
    key = ["file", "page", "table_index"]
    few = skipped.select(*key, F.lit("too_few_rows").alias("reason"), "n_rows")
    no_header = names.filter(F.col("header_rows").isNull()).select(*key).distinct().select(
        *key, F.lit("no_header").alias("reason"), F.lit(None).cast("bigint").alias("n_rows")
    )
    return few.unionByName(no_header)
