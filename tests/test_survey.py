import pytest
from pyspark.sql import functions as F

from civicprep.plans import survey_jobs as sj
from tests.compare import assert_same_rows

CASES = [
    (sj.place_search, sj.PLACE_SEARCH_SQL),
    (sj.survey_series_filled, sj.SURVEY_SERIES_FILLED_SQL),
    (sj.employment_rate_by_year, sj.EMPLOYMENT_RATE_BY_YEAR_SQL),
    (sj.race_population_by_year, sj.RACE_POPULATION_BY_YEAR_SQL),
    (sj.survey_label_parts, sj.SURVEY_LABEL_PARTS_SQL),
    (sj.survey_fact_duplicates, sj.SURVEY_FACT_DUPLICATES_SQL),
    (sj.survey_year_over_year, sj.SURVEY_YEAR_OVER_YEAR_SQL),
    (sj.block_group_rollup_check, sj.BLOCK_GROUP_ROLLUP_CHECK_SQL),
    (sj.county_variable_coverage, sj.COUNTY_VARIABLE_COVERAGE_SQL),
    (sj.survey_unmatched_names, sj.SURVEY_UNMATCHED_NAMES_SQL),
    (sj.place_hierarchy, sj.PLACE_HIERARCHY_SQL),
    (sj.places_without_outline, sj.PLACES_WITHOUT_OUTLINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_region_extract_and_snapshot(spark, request, which, out_dir):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(sj.county_facts_extract(spark, data_dir, out_dir=out_dir), data_dir, sj.COUNTY_FACTS_EXTRACT_SQL)
    # a rerun replaces the copy instead of appending to it
    assert_same_rows(sj.geography_snapshot(spark, data_dir, out_dir=out_dir), data_dir, sj.GEOGRAPHY_SNAPSHOT_SQL)
    assert_same_rows(sj.geography_snapshot(spark, data_dir, out_dir=out_dir), data_dir, sj.GEOGRAPHY_SNAPSHOT_SQL)


def test_place_search_ignores_case_and_wildcards(spark):
    rows = [("a", "Ashford County", "County"), ("b", "ASHFORD city", "County"), ("c", "Ash_ford", "County"),
            ("d", None, "County")]
    df = spark.createDataFrame(rows, "geo_id string, geo_name string, level string")
    from civicprep.operators.geography import place_search
    assert {r.geo_id for r in place_search(df, "aShFoRd").collect()} == {"a", "b"}
    assert {r.geo_id for r in place_search(df, "h_f").collect()} == {"c"}
    assert {r.geo_id for r in place_search(df, "").collect()} == {"a", "b", "c"}


def test_label_parts_rebuild_name(spark, sf001):
    from civicprep.sources.tables import read_table
    out = sj.survey_label_parts(spark, sf001).join(
        read_table(spark, sf001, "survey_variables"), "variable"
    )
    rebuilt = F.concat_ws(
        ", ", F.array_join(F.concat(F.array("head"), F.col("levels")), " | "), F.col("estimate")
    )
    bad = out.filter(F.col("variable_name").isNotNull() & (rebuilt != F.col("variable_name")))
    assert bad.count() == 0


def test_distinct_geos_within_bounds(spark, sf001):
    got = {r.variable: r.approx_geos for r in sj.survey_distinct_geos_approx(spark, sf001).collect()}
    from civicprep.sources.tables import read_table
    exact = {
        r.variable: r.n
        for r in read_table(spark, sf001, "survey_facts").groupBy("variable")
        .agg(F.count_distinct("geo_id").alias("n")).collect()
    }
    assert set(got) == set(exact)
    for v, n in exact.items():
        if n < 100:
            assert got[v] == n
        else:
            assert abs(got[v] - n) <= 0.05 * n


def test_pivot_takes_any_number_of_variables(spark, out_dir):
    schema = "geo_id string, variable string, date date, value double"
    facts = spark.range(12).selectExpr("'g' geo_id", "concat('v', id + 10) variable", "date'2020-12-31' date", "double(id) value")
    facts.write.parquet(f"{out_dir}/many/survey_facts.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{out_dir}/none/survey_facts.parquet")
    spark.conf.set("spark.sql.pivotMaxValues", "5")
    try:
        wide = sj.survey_pivot_wide(spark, f"{out_dir}/many")
        assert wide.columns == ["geo_id", "date", *(f"v{i}" for i in range(10, 22))]
        assert wide.first()[2:] == tuple(float(i) for i in range(12))
        assert sj.survey_pivot_wide(spark, f"{out_dir}/none").columns == ["geo_id", "date"]
    finally:
        spark.conf.unset("spark.sql.pivotMaxValues")
