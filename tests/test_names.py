import pytest

from civicprep.operators import geography, names
from civicprep.plans import survey_jobs as sj


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_index_finds_what_a_scan_finds(spark, request, which, out_dir):
    data_dir = request.getfixturevalue(which)
    places = spark.read.parquet(f"{data_dir}/geo_places.parquet")
    path = sj.place_index_build(spark, data_dir, out_dir)
    for q in ("ashford", "A", "of", "TRACT 1", "county, ", "nowhere", "%", "1004.01"):
        assert sorted(names.search(spark, path, q).collect()) == sorted(geography.place_search(places, q).collect())
    with pytest.raises(ValueError):
        names.search(spark, path, "")


def test_names_shorter_than_a_group(spark, out_dir):
    rows = [("1", "", "State"), ("2", "Ö", "State"), ("3", "aÖ", "State"), ("4", None, "State"), ("5", "aaaa", "State")]
    names.build(spark.createDataFrame(rows, "geo_id string, geo_name string, level string"), out_dir)
    found = lambda q: sorted(r.geo_id for r in names.search(spark, out_dir, q).collect())
    assert (found("ö"), found("Aö"), found("aaa"), found("aaaaa"), found("b")) == (["2", "3"], ["3"], ["5"], [], [])
