"""Physical plan properties the jobs rely on to scale.

These read the planned (not yet run) physical plans, so they check what
Catalyst will do on a cluster: which filters reach the Parquet scan, which
columns are read, how many shuffles a job has, and how often an expensive
expression or Python function is evaluated.
"""

import os
import re

from pyspark.sql import functions as F

from civicprep.operators import documents, geography, pdf_tables, storm


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def _read(spark, sf_dir, name):
    return spark.read.parquet(os.path.join(sf_dir, f"{name}.parquet"))


def test_county_prefixes_reach_the_scan(spark, sf001):
    extract = geography.region_extract(_read(spark, sf001, "survey_facts"), "80001")
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", _physical(extract))
    assert any("StringStartsWith(geo_id,geoId/80001)" in p and "StringStartsWith(geo_id,censusBlockGroup/80001)" in p
               for p in pushed)


def test_table_finding_shuffles_words_once(spark, sf001):
    tables, skipped = pdf_tables.find_tables(pdf_tables.grid_cells(_read(spark, sf001, "pdf_words")))
    for df in (tables, skipped):
        exchanges = re.findall(r"Exchange (\w+)\(([^)]*)\)", _physical(df))
        assert len(exchanges) == 1
        kind, keys = exchanges[0]
        assert kind == "hashpartitioning"
        assert [k.split("#")[0].strip() for k in keys.split(",")[:2]] == ["file", "page"]


def test_line_building_runs_once_per_page(spark, sf001):
    rows = pdf_tables.word_rows(_read(spark, sf001, "pdf_words"))
    # one fold builds the lines from the words, one numbers the rows from the gaps between lines;
    # neither may be copied into a filter or a lambda
    plan = _optimized(rows)
    assert sorted(re.findall(r"aggregate\((\w+)#", plan)) == ["gaps", "words"]
    assert plan.count("aggregate(") == 2


def test_chunking_udf_runs_once(spark, sf001):
    chunks = documents.chunks(_read(spark, sf001, "report_texts"))
    assert re.findall(r"\w+EvalPython", _optimized(chunks)) == ["BatchEvalPython"]


def test_markup_parsing_has_no_shuffle(spark, sf001):
    files = _read(spark, sf001, "storm_files")
    feats = files.select(
        F.posexplode(F.try_variant_get(F.try_parse_json("body"), "$.features", "array<variant>")).alias("pos", "feature")
    ).withColumn("item_number", F.col("pos"))
    assert "Exchange" not in _physical(storm.with_markup(feats))
