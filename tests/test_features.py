import pytest
from pyspark.sql import functions as F

from civicprep.operators import features as ft


def _pages(spark, bodies, service="radon_tests"):
    rows = [(service, f"p/{i}.json", i, f"2024-01-0{1 + i % 9} 00:00:00", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "service string, file_path string, page_no int, fetched_at string, body string") \
        .withColumn("fetched_at", F.to_timestamp("fetched_at").cast("timestamp_ntz"))


def test_types_are_checked_not_coerced(spark):
    # made-up feature-service replies for the test
    body = ('{"features":[{"attributes":{"OBJECTID":5,"City":12,"Zip":"00501","Final_Result":2,'
            '"Test_Year":"2020","objectid":9},"geometry":{"y":2,"x":1}},'
            '{"attributes":{"OBJECTID":1.5,"City":"Ashford "},"geometry":null}]}')
    recs = ft.feature_records(_pages(spark, [body, "not json", '{"features":{}}']))
    rows = ft.flatten(recs, ft.RADON_FIELDS).orderBy("zip_code").collect()
    assert len(rows) == 2
    a, b = sorted(rows, key=lambda r: r.city or "")
    assert (a.object_id, a.city, a.zip_code, a.final_result, a.test_year) == (5, None, "00501", 2.0, None)
    assert a.geometry_data == '{"x":1,"y":2}'
    assert (b.object_id, b.city, b.geometry_data) == (None, "Ashford ", None)


def test_decimal_overflow_is_nulled_and_counted(spark):
    # made-up damage reply for the test
    body = '{"features":[{"attributes":{"fid":1,"Shape__Area":1234567.5,"Shape__Length":1.00000050}}]}'
    recs = ft.feature_records(_pages(spark, [body], "building_damage"))
    row = ft.flatten(recs, ft.DAMAGE_FIELDS).collect()[0]
    assert row.shape_area is None
    assert str(row.shape_length) == "1.000001"
    counts = {r.column_name: r.n_nulled for r in ft.overflow_counts(recs, ft.DAMAGE_FIELDS).collect()}
    assert counts["shape_area"] == 1 and counts["shape_length"] == 0


def test_merge_is_order_independent(spark, tmp_path):
    from civicprep.sources import keyed_table
    # made-up records for the test
    rows = [(1, "a", "2024-01-01"), (1, "b", "2024-01-03"), (2, "c", "2024-01-02"), (2, "d", "2024-01-02"),
            (3, "e", "2024-01-01")]
    df = spark.createDataFrame(rows, "object_id bigint, city string, fetched_at string")
    one = str(tmp_path / "one")
    two = str(tmp_path / "two")
    keyed_table.merge_latest(df, one, "object_id")
    keyed_table.merge_latest(df.filter("city in ('b', 'd')"), two, "object_id")
    keyed_table.merge_latest(df.filter("city not in ('b', 'd')"), two, "object_id")
    keyed_table.merge_latest(df.filter("city = 'a'"), two, "object_id")
    a = sorted(tuple(r) for r in keyed_table.read_keyed(spark, one, "object_id").collect())
    b = sorted(tuple(r) for r in keyed_table.read_keyed(spark, two, "object_id").collect())
    assert a == b
    assert [r[1] for r in a] == ["b", "d", "e"]
