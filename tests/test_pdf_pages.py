import zlib

import pytest
from pyspark.sql import functions as F

from civicprep.plans import report_jobs as rj
from civicprep.sources import pdf_pages, versions
from tests.compare import normalised


def _pdf(pages, compressed=True):
    """A small report file, made up for the test, whose pages stand in reverse order in the file."""
    kids = " ".join(f"{3 + 2 * i} 0 R" for i in range(len(pages)))
    objects = {1: b"<< /Type /Catalog /Pages 2 0 R >>",
               2: f"<< /Type /Pages /Kids [{kids}] /Count {len(pages)} /MediaBox [0 0 612 792] >>".encode()}
    for i, content in reversed(list(enumerate(pages))):
        data = zlib.compress(content) if compressed else content
        flate = b" /Filter /FlateDecode" if compressed else b""
        objects[3 + 2 * i] = b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (4 + 2 * i)
        objects[4 + 2 * i] = b"<< /Length %d%s >>\nstream\n%s\nendstream" % (len(data), flate, data)
    out, at = b"%PDF-1.4\n", {}
    for n, body in objects.items():
        at[n] = len(out)
        out += b"%d 0 obj\n%s\nendobj\n" % (n, body)
    start = len(out)
    out += b"xref\n0 %d\n0000000000 65535 f \n" % (len(objects) + 1)
    out += b"".join(b"%010d 00000 n \n" % at[n] for n in sorted(at))
    return out + b"trailer\n<< /Size %d /Root 1 0 R >>\nstartxref\n%d\n%%%%EOF\n" % (len(objects) + 1, start)


PAGES = [rb"BT /F1 10 Tf 1 0 0 1 50 700 Tm (Depth \(ft\)) Tj 0 -12 Td (b\101c) Tj ET", b"",
         b"BT /F1 10 Tf 14 TL 1 0 0 1 20 600 Tm [(on) -600 (e)] TJ T* (two) Tj ET"]


@pytest.mark.parametrize("compressed", [True, False])
def test_words_stand_where_the_page_shows_them(compressed):
    words = [(p, round(x0, 1), round(x1, 1), top, bottom, t)
             for p, x0, x1, top, bottom, t in pdf_pages.text_words(_pdf(PAGES, compressed))]
    assert words == [(1, 50, 80, 82, 92, "Depth"), (1, 86, 110, 82, 92, "(ft)"), (1, 50, 68, 94, 104, "bAc"),
                     (3, 20, 32, 182, 192, "on"), (3, 38, 44, 182, 192, "e"), (3, 20, 38, 196, 206, "two")]


def test_scan_selects_pages_and_reports_damaged_files(spark):
    whole = _pdf(PAGES)
    files = spark.createDataFrame([("a", whole), ("cut", whole[:300]), ("none", None)], "file string, content binary")
    rows = pdf_pages.scan(files, pages=(2, 4)).collect()
    assert [(r.page, r.text) for r in rows if r.file == "a"] == [(3, "on"), (3, "e"), (3, "two")]
    assert sorted(r.file for r in rows if r.error) == ["cut", "none"]
    assert {r.file for r in pdf_pages.scan(files, pages=(2, 2)).collect() if not r.error} == set()


def test_published_tables_have_clean_headers(spark, sf001):
    out = rj.appendix_tables_publish(spark, sf001).collect()
    cells = [r.cells for r in out if r.error is None]
    assert cells and all("\n" not in v for c in cells for v in c.values())
    assert {name for c in cells for name in c} == {
        "Borehole", "Sample Depth", "Th-230 Result", "Result", "Qualifier", "Date"}
    files = {r.file_path for r in spark.read.parquet(f"{sf001}/report_pdfs.parquet").select("file_path").collect()}
    assert {r.file for r in out} == files  # every file gave rows or an error


def test_only_changed_reports_are_extracted_again(spark, sf001, out_dir):
    pdfs = spark.read.parquet(f"{sf001}/report_pdfs.parquet")
    a, b, c = (r.file_path for r in pdfs.select("file_path").orderBy("file_path").limit(3).collect())
    pdfs.filter(pdfs.file_path.isin(a, b)).write.parquet(f"{out_dir}/one/report_pdfs.parquet")
    # made up: one report stays, one is replaced by the content of a third, and a damaged one is new
    later = pdfs.filter(pdfs.file_path == a).union(pdfs.filter(pdfs.file_path == c).withColumn("file_path", F.lit(b)))
    damaged = spark.createDataFrame([("new", b"%PDF")], pdfs.schema)
    later.union(damaged).write.parquet(f"{out_dir}/two/report_pdfs.parquet")
    first = rj.appendix_tables_publish(spark, f"{out_dir}/one", out_dir=out_dir).collect()
    second = rj.appendix_tables_publish(spark, f"{out_dir}/two", out_dir=out_dir)
    parts = versions.current(spark, f"{out_dir}/appendix_tables/rows").parts
    assert {r.file for r in versions.read(spark, f"{out_dir}/appendix_tables/rows", parts[1:]).collect()} == {b, "new"}
    whole = rj.appendix_tables_publish(spark, f"{out_dir}/two", out_dir=f"{out_dir}/afresh").collect()
    assert normalised(second.collect()) == normalised(whole)
    assert normalised(r for r in first if r.file == a) == normalised(r for r in whole if r.file == a)
    rj.appendix_tables_publish(spark, f"{out_dir}/two", out_dir=out_dir)  # nothing changed, nothing written
    assert versions.current(spark, f"{out_dir}/appendix_tables/rows").parts == parts
