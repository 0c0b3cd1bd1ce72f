"""Valid but unusual input: each case with the result worked out by hand."""

import datetime as dt
import json

from pyspark.sql import functions as F

from civicprep.functions import markup
from civicprep.operators import geography, geometry, harvest, scoring


def test_search_ignores_case_of_final_sigma(spark):
    places = spark.createDataFrame([("1", "ΟΔΟΣ", "County"), ("2", "οδος", "County"), ("3", "οδοσ", "County")], "geo_id string, geo_name string, level string")
    assert {geography.place_search(places, q).count() for q in ("ΟΔΟΣ", "οδος", "οδοσ")} == {3}


def test_malformed_link_is_null(spark):
    rows = spark.createDataFrame([("http://a.org/x/", "http://[bad/y"), ("http://a.org/x/", "../y.csv")], "base string, href string")
    assert [r[0] for r in rows.select(harvest.resolve_url("base", "href")).collect()] == [None, "http://a.org/y.csv"]


def test_empty_ring_encloses_nothing(spark):
    outline = json.dumps({"type": "Polygon", "coordinates": [[[0, 0], [2, 0], [2, 2], [0, 0]], []]})
    rings = spark.createDataFrame([(outline,)], "v string").select(geometry.outline_rings(F.col("v")).alias("r")).first().r
    assert len(rings) == 1


def test_nothing_may_follow_the_root_element():
    table = "<table><tr><td>a</td><td>b</td></tr></table>"
    assert markup.parse_table(table + " \n")[0] is True
    assert markup.parse_table(table + "<!-- end -->")[0] is False


def test_severity_per_description(spark, out_dir):
    # made-up descriptions; the model below answers with their last word
    said = ["roof 0.125", "roof 0.125", "Roof 0.125", "wall 1.004", "shed unknown", "barn 1", None, None]
    points = spark.createDataFrame([(s, str(i)) for i, s in enumerate(said)], "degree_of_damage string, comments string")
    found = scoring.score_descriptions(points, f"{out_dir}/replies", lambda prompts: [f" {p.split()[-1]} " for p in prompts]).collect()
    assert len(found) == 6
    assert {r.degree_of_damage: r.damage_estimate and str(r.damage_estimate) for r in found} == {
        "roof 0.125": "0.13", "Roof 0.125": "0.13", "wall 1.004": None, "shed unknown": None, "barn 1": "1.00", None: None,
    }
