from pyspark.sql import functions as F

from civicprep.operators import features, storm
from civicprep.plans import hazard_jobs, landed_jobs


def test_counts_are_zero_only_with_an_outline(spark):
    profile = spark.createDataFrame(
        [(g, "n", 1.0, 2.0, 3.0) for g in "abc"],
        "geo_id string, geo_name string, population double, life_expectancy double, fp1_people double",
    )
    outlined = spark.createDataFrame([("a",), ("a",), ("b",)], "geo_id string")
    radon = spark.createDataFrame([("a", 4, 1.5)], "geo_id string, n_tests bigint, mean_result double")
    storms = spark.createDataFrame([("a", 2, "EF3")], "geo_id string, n_points bigint, max_rating string")
    got = {r.geo_id: tuple(r)[5:] for r in hazard_jobs.combine_hazards(profile, outlined, radon, storms).collect()}
    assert got == {"a": (4, 1.5, 2, "EF3"), "b": (0, None, 0, None), "c": (None, None, None, None)}


def test_no_tract_is_lost_or_repeated(spark, sf001):
    rows = hazard_jobs.tract_hazard_profile(spark, sf001).collect()
    tracts = [r.geo_id for r in landed_jobs.tract_profile(spark, sf001).collect()]
    assert sorted(r.geo_id for r in rows) == sorted(tracts)
    assert any(r.n_radon_tests for r in rows)


def test_documents_stored_together_are_parsed_by_several_tasks(spark):
    body = '{"features": [{"attributes": {}}]}'
    files = spark.range(40).selectExpr("'radon_tests' service", "concat('f', id) file_path", "id page_no", "timestamp'2024-01-01' fetched_at", f"'{body}' body").coalesce(1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so few bytes would be one task's again
    try:
        for rows in (features.feature_records(files), storm.feature_rows(files)):
            tasks = rows.groupBy(F.spark_partition_id().alias("task")).count().collect()
            assert len(tasks) > 1 and sum(r["count"] for r in tasks) == 40
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
