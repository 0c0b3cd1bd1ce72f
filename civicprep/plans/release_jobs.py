"""Releases: one region's rows of every dataset, as documented tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicprep.operators import flood_exposure, geography, geometry
from civicprep.plans import feature_jobs, landed_jobs, storm_jobs
from civicprep.sources import landed_csv as lc
from civicprep.sources.tables import read_table, save_table

#: The tables of a release, with their comments.
RELEASE_TABLES = {
    "survey_facts": "Survey estimates of the county, its tracts and its block groups.",
    "life_expectancy": "Life expectancy at birth per census tract of the county.",
    "life_tables": "Abridged life tables per census tract of the county.",
    "floodplain": "Floodplain exposure per block group of the county; -99997 not calculable, -99999 no floodplain or people.",
    "flood_zones": "Flood-hazard areas mapped for the county: geometry and raw attributes.",
    "radon_tests": "Residential radon tests inside the county's outline or on its edge.",
    "storm_points": "Surveyed storm damage points inside the county's outline or on its edge.",
    "building_damage": "Buildings with estimated damage that stand in the county's outline or touch it.",
}


def region_data_release(spark: SparkSession, data_dir: str, fips: str = "80001", out_dir: str | None = None) -> DataFrame:
    """Write one county's rows of eight datasets as the tables ``release_<fips>/<name>``, and return their sizes.

    ``fips`` is the county's five-character key. A table without rows is written too. Each table replaces that of
    an earlier release and has a comment (:func:`civicprep.sources.versions.describe`); loads keep their
    columns' comments. Without an outline of the county, nothing counts as inside it.
    """
    shapes = read_table(spark, data_dir, "geo_shapes")
    outlines = geometry.place_outlines(shapes, F.col("geo_id") == f"geoId/{fips}")
    loaded = lambda layout, key: landed_jobs.loaded_rows(spark, data_dir, layout).filter(F.col(key).startswith(fips))
    mapped = read_table(spark, data_dir, "flood_shapes").filter(F.col("attributes.DFIRM_ID").startswith(fips))
    x, y = geometry.point_xy(F.col("geometry_data"))
    radon = feature_jobs.radon_records(spark, data_dir).withColumns({"px": x, "py": y})
    tables = {
        "survey_facts": geography.region_extract(read_table(spark, data_dir, "survey_facts"), fips),
        "life_expectancy": loaded(lc.LIFE_EXPECTANCY, "tract_id"),
        "life_tables": loaded(lc.LIFE_TABLE, "tract_id"),
        "floodplain": loaded(lc.FLOODPLAIN, "bgrp"),
        "flood_zones": geometry.flood_zones(mapped),
        "radon_tests": geometry.rows_in_outlines(radon, "px", "py", outlines),
        "storm_points": geometry.rows_in_outlines(storm_jobs.located_points(spark, data_dir), "px", "py", outlines),
        "building_damage": flood_exposure.buildings_in_outlines(feature_jobs.damage_records(spark, data_dir), outlines),
    }
    written = {name: save_table(rows, f"release_{fips}/{name}", out_dir, RELEASE_TABLES[name]) for name, rows in tables.items()}
    sizes = [rows.agg(F.count("*").alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows") for name, rows in written.items()]
    return reduce(DataFrame.unionByName, sizes)
