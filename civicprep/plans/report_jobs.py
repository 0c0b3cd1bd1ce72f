"""Report jobs: page words and layout text, duplicate texts, chunks, index and search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicprep.operators import answers, documents, keywords, pdf_tables, search, text_tables
from civicprep.operators.replies import Model, model_name
from civicprep.sources import loads, pdf_pages
from civicprep.sources.tables import materialise, output_path, read_table, save_table, source_tag

# Sample questions over the site clean-up reports; callers pass their own.
DEFAULT_QUESTIONS = (
    "Which sampling stations exceeded the radium limits?",
    "What groundwater results were measured near the haul road?",
    "How many cubic yards of soil were excavated and removed?",
)

KEYWORD_QUESTIONS = ("What are the contamination levels in the north county site?", "radium in creek sediment")


def report_page_words(spark: SparkSession, data_dir: str, pages: tuple[int, int] | None = (262, 502)) -> DataFrame:
    """Words and characters per report page in a half-open page range."""
    return documents.page_words(read_table(spark, data_dir, "pdf_words"), pages)


def report_layout_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layout-preserving text per report page rebuilt from positioned words."""
    return documents.layout_text(read_table(spark, data_dir, "pdf_words"))


def report_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report files whose extracted text exactly copies another file's."""
    return documents.duplicate_texts(read_table(spark, data_dir, "report_texts"))


def report_chunks(spark: SparkSession, data_dir: str, folder: str = "site_reports/", out_dir: str | None = None) -> DataFrame:
    """Overlapping chunks of at most 1,500 characters with content hashes; written whole."""
    chunks = documents.chunks(read_table(spark, data_dir, "report_texts"), folder)
    return save_table(chunks, "report_chunks", out_dir)


def chunk_index_build(spark: SparkSession, data_dir: str, embedder: search.Embedder = search.hashed_term_vectors,
                      folder: str = "", out_dir: str | None = None) -> DataFrame:
    """Embed every chunk and store vectors with the file name as a filterable column."""
    chunks = documents.chunks(read_table(spark, data_dir, "report_texts"), folder)
    return save_table(search.build_index(chunks, embedder), "chunk_index", out_dir)


def chunk_search(spark: SparkSession, data_dir: str, questions=DEFAULT_QUESTIONS, file_name: str | None = None,
                 embedder: search.Embedder = search.hashed_term_vectors, k: int = 5,
                 out_dir: str | None = None) -> DataFrame:
    """The five best chunks, with text and file name, for each question."""
    index = chunk_index_build(spark, data_dir, embedder, out_dir=out_dir)
    return search.search(index, search.questions_frame(spark, list(questions), file_name), embedder, k)


def keyword_index_build(spark: SparkSession, data_dir: str, folder: str = "site_reports/", out_dir: str | None = None) -> str:
    """Write the keyword index over the reports' sections and return its folder, for :func:`civicprep.operators.keywords.search`."""
    texts = read_table(spark, data_dir, "report_texts").filter(F.col("file_name").startswith(folder))
    path = output_path(spark, f"report_keywords_{source_tag(data_dir + folder)}", out_dir)
    keywords.build(keywords.sections(texts), path)
    return path


def report_keyword_search(spark: SparkSession, data_dir: str, questions=KEYWORD_QUESTIONS, folder: str = "site_reports/", k: int = 5,
                          out_dir: str | None = None) -> DataFrame:
    """The report sections that match the words of each question best.

    Builds the index first. To put more questions to the same reports, build it once with
    :func:`keyword_index_build` and search there.
    """
    return keywords.search(spark, keyword_index_build(spark, data_dir, folder, out_dir), questions, k).drop("section")


def report_question_answers(spark: SparkSession, data_dir: str, questions=KEYWORD_QUESTIONS, model: Model = answers.quoting_model,
                            embedder: search.Embedder = search.hashed_term_vectors, folder: str = "site_reports/", k: int = 5,
                            out_dir: str | None = None) -> DataFrame:
    """An answer to each question from the site reports, with the passages it cites.

    The passages are the report chunks that rank best by their words and by their vectors together.
    """
    index = chunk_index_build(spark, data_dir, embedder, folder, out_dir)
    chunks = index.select("file_name", F.col("chunk_index").alias("section"), F.col("chunk_text").alias("section_text"))
    path = output_path(spark, f"chunk_keywords_{source_tag(data_dir + folder)}", out_dir)
    keywords.build(chunks, path)
    # either ranking goes deeper than what is kept, so that passages both know can rise
    by_words = keywords.search(spark, path, questions, 4 * k).withColumnsRenamed({"section": "part", "section_text": "text"})
    by_vector = search.search(index, search.questions_frame(spark, list(dict.fromkeys(questions))), embedder, 4 * k)
    by_vector = by_vector.withColumnsRenamed({"chunk_index": "part", "chunk_text": "text"})
    kept = output_path(spark, f"model_replies/{model_name(model)}", out_dir)
    return answers.answer(answers.fused([by_words, by_vector], k), kept, model)


def _tables(words: DataFrame, pages: tuple[int, int] | None) -> tuple[DataFrame, DataFrame]:
    return pdf_tables.find_tables(pdf_tables.grid_cells(documents.page_range(words, pages)))


def report_page_tables(spark: SparkSession, data_dir: str, pages: tuple[int, int] | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Tables found from word alignment on the selected pages, as long cells, written by file."""
    tables, _ = _tables(read_table(spark, data_dir, "pdf_words"), pages)
    return save_table(tables, "report_page_tables", out_dir)


def report_table_headers(spark: SparkSession, data_dir: str, pages: tuple[int, int] | None = None) -> DataFrame:
    """Cleaned, unique column names per table from its merged header lines."""
    tables, _ = _tables(read_table(spark, data_dir, "pdf_words"), pages)
    # the header steps read the tables three times: compute them once
    return pdf_tables.headers(materialise(tables))


def report_stitched_tables(spark: SparkSession, data_dir: str, pages: tuple[int, int] | None = None) -> DataFrame:
    """Data cells of tables continued over consecutive pages with equal headers, numbered as one table."""
    tables, _ = _tables(read_table(spark, data_dir, "pdf_words"), pages)
    tables = materialise(tables)
    return pdf_tables.stitched(tables, materialise(pdf_tables.headers(tables)))


def _tables_and_errors(words: DataFrame, pages: tuple[int, int] | None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Tables, their column names and the failed tables, each page's grid being built once."""
    cells = materialise(pdf_tables.grid_cells(documents.page_range(words, pages)))
    tables, skipped = pdf_tables.find_tables(cells)
    tables = materialise(tables)
    names = materialise(pdf_tables.headers(tables))
    return tables, names, pdf_tables.extraction_errors(skipped, names)


def report_extraction_errors(spark: SparkSession, data_dir: str, pages: tuple[int, int] | None = None,
                             out_dir: str | None = None) -> DataFrame:
    """Tables whose extraction failed, with the reason; the rest carry on."""
    _, _, errors = _tables_and_errors(read_table(spark, data_dir, "pdf_words"), pages)
    return save_table(errors, "report_extraction_errors", out_dir)


def pdf_page_scan(spark: SparkSession, data_dir: str, pages: tuple[int, int] | None = None,
                  decoder: pdf_pages.Decoder = pdf_pages.text_words) -> DataFrame:
    """Positioned words of the landed report files, one error row per unreadable file."""
    files = read_table(spark, data_dir, "report_pdfs").withColumnRenamed("file_path", "file")
    return pdf_pages.scan(files, decoder, pages)


def _published(scanned: DataFrame) -> DataFrame:
    """Table rows and failures of scanned report files."""
    tables, names, errors = _tables_and_errors(scanned.filter("error IS NULL"), None)
    rows = pdf_tables.as_rows(pdf_tables.stitched(tables, names)).withColumn("error", F.lit(None).cast("string"))
    failed = errors.select("file", "page", F.col("table_index").alias("first_table_index"), F.col("reason").alias("error"))
    unread = scanned.filter("error IS NOT NULL").select("file", "error")
    return rows.unionByName(failed, allowMissingColumns=True).unionByName(unread, allowMissingColumns=True)


def appendix_tables_publish(spark: SparkSession, data_dir: str, pages: tuple[int, int] | None = None,
                            decoder: pdf_pages.Decoder = pdf_pages.text_words, out_dir: str | None = None) -> DataFrame:
    """Clean tables of the landed report files, stitched over pages, and what could not be extracted.

    One row per table row, with its ``cells`` by column name and ``error`` null; and one row per
    file or table that failed, with ``error`` saying why and no cells. The table ``appendix_tables`` is
    renewed for files whose content, or the way to read it, has changed; the others are not read again.
    """
    path = output_path(spark, "appendix_tables", out_dir)
    manner = f"{pages} {decoder.__module__}.{decoder.__qualname__}"
    landed = read_table(spark, data_dir, "report_pdfs").withColumnRenamed("file_path", "file")
    state = materialise(landed.select("file", F.sha2(F.concat(F.sha2("content", 256), F.lit(manner)), 256).alias("state")))
    known = loads.loaded_sources(spark, path, "file")
    changed = state if known is None else materialise(state.join(known.select("file", "state"), ["file", "state"], "left_anti"))
    if known is None or not changed.isEmpty():
        scanned = materialise(pdf_pages.scan(landed.join(changed, "file", "left_semi"), decoder, pages))
        loads.replace_sources(_published(scanned), changed, path, "file")
    return loads.read_loaded(spark, path, "file").join(state, "file", "left_semi")


def report_station_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements in the tables of report texts, summarised per sampling station."""
    return text_tables.station_levels(read_table(spark, data_dir, "report_texts"))


REPORT_PAGE_WORDS_SQL = """
SELECT file, page, COUNT(text) AS n_words, coalesce(SUM(length(text)), 0)::BIGINT AS n_chars
FROM pdf_words WHERE page >= 262 AND page < 502 GROUP BY file, page"""

REPORT_DUPLICATE_TEXTS_SQL = """
SELECT sha256(text) AS text_hash, COUNT(DISTINCT file_name) AS n_files, MIN(file_name) AS first_file,
       MAX(length(text))::BIGINT AS total_chars
FROM report_texts WHERE text IS NOT NULL GROUP BY text HAVING COUNT(DISTINCT file_name) >= 2"""

REPORT_STATION_LEVELS_SQL = r"""
WITH texts AS (SELECT row_number() OVER () AS doc, text FROM (SELECT DISTINCT text FROM report_texts)),
split AS (SELECT doc, unnest(string_split(text, chr(10))) AS raw, generate_subscripts(string_split(text, chr(10)), 1) AS i
          FROM texts),
lines AS (SELECT doc, i, regexp_replace(raw, '^\s+|\s+$', '', 'g') AS line FROM split),
barred AS (SELECT *, i - row_number() OVER (PARTITION BY doc ORDER BY i) AS run FROM lines
           WHERE length(line) >= 2 AND line LIKE '|%' AND line LIKE '%|'),
cells AS (SELECT doc, run, row_number() OVER (PARTITION BY doc, run ORDER BY i) AS n,
                 [regexp_replace(c, '^\s+|\s+$', '', 'g') FOR c IN string_split(line[2:-2], '|')] AS c FROM barred),
headers AS (SELECT h.doc, h.run, [lower(x) FOR x IN h.c] AS names FROM cells h JOIN cells r USING (doc, run)
            WHERE h.n = 1 AND r.n = 2 AND len([x FOR x IN r.c IF NOT regexp_full_match(x, ':?-+:?')]) = 0),
used AS (SELECT doc, run, list_position(names, 'station') AS s, list_position(names, 'result') AS r FROM headers
         WHERE len([x FOR x IN names IF x = 'station']) = 1 AND len([x FOR x IN names IF x = 'result']) = 1),
found AS (SELECT doc, c[s] AS station, c[r] AS result FROM cells JOIN used USING (doc, run) WHERE n > 2)
SELECT station, COUNT(DISTINCT doc) AS n_reports, COUNT(*) AS n_results, AVG(result::DOUBLE) AS mean_result,
       MAX(result::DOUBLE) AS max_result
FROM found WHERE station <> '' AND regexp_full_match(result, '[+-]?[0-9]+(\.[0-9]+)?') GROUP BY station"""
