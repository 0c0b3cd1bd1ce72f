import pytest

from civicprep.plans import landed_jobs as lj
from civicprep.sources import landed_csv as lc
from tests.compare import assert_same_rows

CASES = [
    (lj.floodplain_duplicate_keys, lj.FLOODPLAIN_DUPLICATE_KEYS_SQL),
    (lj.floodplain_measured, lj.FLOODPLAIN_MEASURED_SQL),
    (lj.county_floodplain_exposure, lj.COUNTY_FLOODPLAIN_EXPOSURE_SQL),
    (lj.life_expectancy_by_county, lj.LIFE_EXPECTANCY_BY_COUNTY_SQL),
    (lj.needs_totals_by_category, lj.NEEDS_TOTALS_BY_CATEGORY_SQL),
    (lj.landed_file_listing, lj.LANDED_FILE_LISTING_SQL),
    (lj.tract_life_expectancy, lj.TRACT_LIFE_EXPECTANCY_SQL),
    (lj.block_group_outlines, lj.BLOCK_GROUP_OUTLINES_SQL),
    (lj.tract_profile, lj.TRACT_PROFILE_SQL),
]

LOADS = [
    (lj.life_expectancy_load, lj.LIFE_EXPECTANCY_LOAD_SQL),
    (lj.life_table_load, lj.LIFE_TABLE_LOAD_SQL),
    (lj.floodplain_load, lj.FLOODPLAIN_LOAD_SQL),
    (lj.neighborhood_needs_load, lj.NEIGHBORHOOD_NEEDS_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("job,sql", LOADS, ids=[c[0].__name__ for c in LOADS])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_loads_match_sql(spark, request, which, job, sql, out_dir):
    data_dir = request.getfixturevalue(which)
    out = job(spark, data_dir, out_dir=out_dir)
    assert_same_rows(out, data_dir, sql)
    # column comments survive the write
    assert out.schema["line_no"].metadata.get("comment")


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_path string, line_no int, line string")


def test_csv_rules(spark):
    # made-up landed lines for the test
    rows = [
        ("x/1_A.CSV/d.csv", 1, "h1,h2,h3,h4,h5,h6,h7"),
        ("x/1_A.CSV/d.csv", 2, '"0100",01,002,000300,"74.5",NULL,2'),
        ("x/1_A.CSV/d.csv", 3, "   "),
        ("x/1_A.CSV/d.csv", 4, '0101,01,002,000301,"",1.5,'),
        ("x/2_A.CSV/d.csv", 1, "header"),
        ("x/2_A.CSV/d.csv", 2, "0200,02,001,000100,70.1,0.5,1"),
        ("x/2_A.CSV/d.csv", 3, "0201,02,001,000101,abc,0.5,1"),
        ("x/3_A.CSV/d.csv", 1, "header"),
        ("x/3_A.CSV/d.csv", 2, "0300,03,001,000100,70.1,0.5,1,extra"),
        ("x/3_a.csv/d.csv", 2, "not,picked"),
    ]
    res = lc.load(_lines(spark, rows), lc.LIFE_EXPECTANCY)
    got = sorted(tuple(r) for r in res.rows.collect())
    assert got == [
        ("x/1_A.CSV/d.csv", 2, "0100", "01", "002", "000300", 74.5, None, 2),
        ("x/1_A.CSV/d.csv", 4, "0101", "01", "002", "000301", None, 1.5, None),
    ]
    rejected = sorted(tuple(r) for r in res.rejected.collect())
    assert rejected == [("x/2_A.CSV/d.csv", 3), ("x/3_A.CSV/d.csv", 2)]


def test_quoted_commas_stay_in_one_field(spark):
    # made-up needs line for the test
    rows = [("n/Needs Summary by Neighborhood (May - Aug 2025) 1.csv", 1, "h"),
            ("n/Needs Summary by Neighborhood (May - Aug 2025) 1.csv", 2, '"Park, North",' + ",".join(["1"] * 16))]
    out = lc.load(_lines(spark, rows), lc.NEEDS).rows.collect()
    assert out[0]["nhd_name"] == "Park, North"
    assert out[0]["sf_supply_drop_needed_resident_cannot_pick_up"] == 1
