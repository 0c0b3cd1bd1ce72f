import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from civicprep.functions.chunking import split_spans
from civicprep.operators import search, text_tables
from civicprep.plans import report_jobs as rj
from civicprep.sources.tables import saved_table
from tests.compare import assert_same_rows


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_page_words_and_duplicates_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(rj.report_page_words(spark, data_dir), data_dir, rj.REPORT_PAGE_WORDS_SQL)
    assert_same_rows(rj.report_duplicate_texts(spark, data_dir), data_dir, rj.REPORT_DUPLICATE_TEXTS_SQL)


def test_page_range_rules(spark, sf001):
    assert rj.report_page_words(spark, sf001, (300, 300)).count() == 0
    everything = rj.report_page_words(spark, sf001, None).count()
    assert everything >= rj.report_page_words(spark, sf001).count()


def _brute_layout(words):
    words = sorted((w for w in words if w.text is not None and w.top is not None and w.x0 is not None),
                   key=lambda w: (w.top, w.x0, w.text))
    lines = []
    for w in words:
        if lines and w.top - lines[-1][0].top <= 4:
            lines[-1].append(w)
        else:
            lines.append([w])
    return len(lines), "\n".join(" ".join(x.text for x in sorted(ln, key=lambda w: (w.x0, w.text))) for ln in lines)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_layout_text_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {(r.file, r.page): (r.n_lines, r.text) for r in rj.report_layout_text(spark, data_dir).collect()}
    words = spark.read.parquet(f"{data_dir}/pdf_words.parquet").collect()
    pages = {}
    for w in words:
        pages.setdefault((w.file, w.page), []).append(w)
    exp = {k: _brute_layout(v) for k, v in pages.items()}
    exp = {k: v for k, v in exp.items() if v[0] > 0}
    assert got == exp


def _check_spans(text, spans, size=1500, overlap=200):
    covered = set()
    prev = None
    for a, b in spans:
        c = text[a:b]
        assert 1 <= len(c) <= size and not c[0].isspace() and not c[-1].isspace()
        if prev is not None:
            assert a > prev[0] and prev[1] - a <= overlap
        prev = (a, b)
        covered.update(range(a, b))
    assert all(i in covered for i, ch in enumerate(text) if not ch.isspace())
    if text.strip() == "":
        assert spans == []
    elif len(text.strip()) <= size:
        assert [text[a:b] for a, b in spans] == [text.strip()]


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("ab #|\n\t.")), max_size=600),
       st.integers(min_value=5, max_value=80), st.integers(min_value=0, max_value=20))
def test_chunk_properties(text, size, overlap):
    _check_spans(text, split_spans(text, size, overlap), size, overlap)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_report_chunks_properties(spark, request, which, out_dir):
    data_dir = request.getfixturevalue(which)
    out = rj.report_chunks(spark, data_dir, out_dir=out_dir).collect()
    texts = {r.file_name: r.text for r in spark.read.parquet(f"{data_dir}/report_texts.parquet").collect()
             if r.file_name.startswith("site_reports/")}
    by_file = {}
    for r in out:
        assert r.chunk_id == hashlib.sha256(r.chunk_text.encode("utf-8")).hexdigest()
        by_file.setdefault(r.file_name, []).append(r)
    for name, text in texts.items():
        rows = sorted(by_file.get(name, []), key=lambda r: r.chunk_index)
        assert [r.chunk_index for r in rows] == list(range(len(rows)))
        spans = split_spans(text or "")
        assert [r.chunk_text for r in rows] == [text[a:b] for a, b in spans]
        _check_spans(text or "", spans)


def test_search_is_exact_and_filters(spark, sf001, out_dir):
    res = rj.chunk_search(spark, sf001, out_dir=out_dir).collect()
    index = saved_table(spark, "chunk_index", out_dir).collect()
    qs = search.hashed_term_vectors(list(rj.DEFAULT_QUESTIONS))
    for qi, q in enumerate(qs, start=1):
        scored = sorted(((-float(sum(a * b for a, b in zip(r.vector, q))), r.file_name, r.chunk_index) for r in index))
        exp = [(f, c) for _, f, c in scored[:5]]
        got = [(r.file_name, r.chunk_index) for r in sorted((r for r in res if r.question_id == qi), key=lambda r: r.rank)]
        assert got == exp
    one = index[0].file_name
    filtered = rj.chunk_search(spark, sf001, file_name=one, out_dir=out_dir).collect()
    assert filtered and all(r.file_name == one for r in filtered)


def test_search_keeps_ties_at_the_cut_exact(spark):
    # twenty chunks share one vector, so the five kept must follow file name, then chunk index;
    # each of the two partitions holds more ties than are kept
    rows = [(f"f{i % 3}", i, f"chunk {i}", [1.0, 0.0]) for i in range(20)]
    rows += [("f9", 100, "other", [0.0, 1.0]), ("f0", 50, "closer", [0.9, 0.1])]
    index = spark.createDataFrame(rows, "file_name string, chunk_index int, chunk_text string, vector array<float>")
    index = index.repartition(2)

    def embed(texts):
        return np.array([[1.0, 0.0] for _ in texts], dtype=np.float32)

    questions = search.questions_frame(spark, ["q"], None).unionByName(search.questions_frame(spark, ["q"], "f1")
                                                                        .withColumn("question_id", F.lit(2)))
    got = search.search(index, questions, embed, k=5).collect()
    ties = sorted((f, c) for f, c, _, _ in rows[:20])
    first = [(r.file_name, r.chunk_index) for r in sorted((r for r in got if r.question_id == 1), key=lambda r: r.rank)]
    assert first == ties[:5]
    only_f1 = [(r.file_name, r.chunk_index) for r in sorted((r for r in got if r.question_id == 2), key=lambda r: r.rank)]
    assert only_f1 == [t for t in ties if t[0] == "f1"][:5]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_station_levels_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(rj.report_station_levels(spark, data_dir), data_dir, rj.REPORT_STATION_LEVELS_SQL)


def test_station_levels_read_only_fitting_tables(spark):
    good = "| Result | Station |\n|:--|---|\n| 1.5 | A |\n|2|A|\n| <3 | A |\n| 4 |  |\n\ntext\n"
    twice = "|Station|Station|Result|\n|-|-|-|\n|B|B|1|"
    no_rule = "|station|result|\n|C|1|\n|C|2|"
    texts = spark.createDataFrame([(good,), (good,), (good + "| station | RESULT |\n  |-|-|\n|A|-7|",), (twice,), (no_rule,),
                                   ("",), (None,)], "text string")
    got = text_tables.station_levels(texts).collect()
    assert [tuple(r) for r in got] == [("A", 2, 5, 0.0, 2.0)]


def test_search_gives_the_same_answers_in_blocks(spark, monkeypatch):
    texts = [("a", i, f"lead in well {i} near creek {i % 3}", str(i)) for i in range(12)]
    index = search.build_index(spark.createDataFrame(
        texts, "file_name string, chunk_index int, chunk_text string, chunk_id string"))
    questions = search.questions_frame(spark, [f"well {i}" for i in range(7)])
    whole = sorted(search.search(index, questions, k=2).collect())
    monkeypatch.setattr(search, "BLOCK", 3)
    assert len(whole) == 14 and sorted(search.search(index, questions, k=2).collect()) == whole


def test_chunking_holds_few_texts_at_once(spark):
    from civicprep.operators import documents
    texts = spark.createDataFrame([("a", "one two"), ("b", None)], "file_name string, text string")
    chunks = documents.chunks(texts, None)
    assert [(r.file_name, r.chunk_text) for r in chunks.collect()] == [("a", "one two")]
    # Arrow batches hold thousands of texts, however long
    assert "ArrowEvalPython" not in chunks._jdf.queryExecution().executedPlan().toString()


def test_embedder_gets_few_texts_at_once(spark):
    def lengths(texts):
        assert len(texts) <= 1000
        return np.array([[len(t)] for t in texts])

    texts = spark.range(2500).selectExpr("id", "repeat('a', int(id % 9)) text").coalesce(1)
    got = search.embed(texts, "text", lengths).collect()
    assert sorted((r.id, r.vector[0]) for r in got) == [(i, i % 9) for i in range(2500)]
