import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from civicprep.functions.casefold import fold
from civicprep.operators import answers, geography, keywords
from civicprep.plans import report_jobs as rj


def _terms(text):
    return re.findall(r"[^\W_]+", text.casefold())


def _ranked(texts, questions, k):
    """The same ranking over all sections, one by one."""
    sections = [(name, i, part) for name, text in texts for i, part in enumerate(re.split(r"\n(?=#{1,6} )", text)) if _terms(part)]
    counts = [Counter(_terms(part)) for _, _, part in sections]
    mean = sum(c.total() for c in counts) / max(len(counts), 1)
    for q in dict.fromkeys(questions):
        scored = []
        for (name, i, part), c in zip(sections, counts):
            score = 0.0
            for term in set(_terms(q)) & c.keys():
                n = sum(term in other for other in counts)
                score += math.log(1 + (len(counts) - n + 0.5) / (n + 0.5)) * 2.2 * c[term] / (c[term] + 0.3 + 0.9 * c.total() / mean)
            if round(score, 6) > 0:
                scored.append((-round(score, 6), name, i, part.strip()))
        for rank, (score, name, _, part) in enumerate(sorted(scored)[:k], 1):
            yield q, rank, name, part, -score


def _assert_same(found, expected):
    found = sorted((r.question, r["rank"], r.file_name, r.section_text, r.score) for r in found.collect())
    expected = sorted(expected)
    assert [f[:4] for f in found] == [e[:4] for e in expected]
    assert all(abs(f[4] - e[4]) <= 2e-6 for f, e in zip(found, expected))


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_ranking_equals_a_scan_of_all_sections(spark, request, which, out_dir):
    data_dir = request.getfixturevalue(which)
    texts = spark.read.parquet(f"{data_dir}/report_texts.parquet").filter("file_name like 'site_reports/%'")
    texts = [(r.file_name, r.text or "") for r in texts.collect()]
    _assert_same(rj.report_keyword_search(spark, data_dir, out_dir=out_dir), _ranked(texts, rj.KEYWORD_QUESTIONS, 5))


def test_small_reports(spark, out_dir):
    # reports made up for the test: no heading, seven signs, ties, other letter case, nothing to find
    texts = [("b", "Creek creek\n# One CREEK\n####### not a heading\n## Zwei\nStraße 12"), ("a", "creek\n#x creek"), ("c", "# \n#\n"), ("d", "")]
    keywords.build(keywords.sections(spark.createDataFrame(texts, "file_name string, text string")), f"{out_dir}/index", 4)
    questions = ["Creek", "12 straße", "none", "", "Creek", "creek CREEK a"]
    _assert_same(keywords.search(spark, f"{out_dir}/index", questions, 2), _ranked(texts, questions, 2))


def test_index_of_no_reports(spark, out_dir):
    keywords.build(keywords.sections(spark.createDataFrame([], "file_name string, text string")), f"{out_dir}/index")
    assert keywords.search(spark, f"{out_dir}/index", ["creek"]).collect() == []


def test_a_question_reads_only_the_lists_of_its_terms(spark, out_dir):
    texts = [(f"f{i}", f"word{i} common") for i in range(50)]
    keywords.build(keywords.sections(spark.createDataFrame(texts, "file_name string, text string")), f"{out_dir}/index", 8)
    total = keywords.versions.read(spark, f"{out_dir}/index/totals").first()
    postings = keywords.versions.read(spark, f"{out_dir}/index/postings", [total.postings])
    one = postings.filter("term = 'word7'").first()
    read = postings.filter(F.col("bucket").isin({one.bucket}) & F.col("term").isin({"word7"}))
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan and "PushedFilters: [IsNotNull(term), EqualTo(term,word7)]" in plan


def test_names_are_found_whatever_their_letter_case(spark):
    names = ["Groſs Lake", "µ-town", "İstanbul", "STRASSE", "Straße", "ΑΣ", None, "50%_x"]
    places = spark.createDataFrame([(str(i), n, "County") for i, n in enumerate(names)], "geo_id string, geo_name string, level string")
    found = lambda q: [r.geo_name for r in geography.place_search(places, q).collect()]
    assert found("gross") == ["Groſs Lake"] and found("Μ-TOWN") == ["µ-town"] and found("STRAẞE") == ["Straße"]
    assert found("i") == [] and found("ας") == ["ΑΣ"] and found("%_") == ["50%_x"] and len(found("")) == 7
    assert spark.range(1).select(fold(F.lit("K"))).first()[0] == "k"


def test_answers_cite_passages_that_words_and_vectors_find(spark, sf001, out_dir):
    found = {r.question: r for r in rj.report_question_answers(spark, sf001, out_dir=out_dir).collect()}
    assert set(found) == set(rj.KEYWORD_QUESTIONS)
    for question, row in found.items():
        assert row.error is None and len(row.citations) == 1
        assert row.answer.rsplit(" [", 1)[0] in row.citations[0].text and set(_terms(question)) & set(_terms(row.answer))


def test_fused_ranking(spark):
    rank = lambda *names: spark.createDataFrame([("q", i, n, 0, n) for i, n in enumerate(names, 1)], "question string, rank int, file_name string, part int, text string")
    best = answers.fused([rank("a", "b", "c"), rank("d", "c", "b")], 3).orderBy("rank").collect()
    assert [r.file_name for r in best] == ["b", "c", "a"]
