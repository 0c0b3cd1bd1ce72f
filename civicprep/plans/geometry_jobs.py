"""Geometry jobs: outline conversion, flood zones, shape checks, points in tracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicprep.operators import flood_exposure, geometry
from civicprep.plans.feature_jobs import damage_records, radon_records
from civicprep.sources import shapefile
from civicprep.sources.tables import read_table, save_table


def geojson_outline_wkb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place outlines held as GeoJSON text converted to well-known binary."""
    return geometry.outline_wkb(read_table(spark, data_dir, "geo_shapes"))


def flood_zone_load(spark: SparkSession, data_dir: str, layer: str = "S_FLD_HAZ_AR",
                    out_dir: str | None = None) -> DataFrame:
    """Flood-hazard records of one layer as geometry plus raw metadata; written whole.

    A per-archive report of null and unparsable shapes is written beside it,
    so a damaged archive is visible without stopping the others.
    """
    records = read_table(spark, data_dir, "flood_shapes")
    save_table(geometry.archive_report(records), "flood_archive_report", out_dir)
    return save_table(geometry.flood_zones(records, layer), "flood_zones", out_dir)


def flood_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flood-hazard polygons counted by zone and zone subtype."""
    return geometry.zone_counts(read_table(spark, data_dir, "flood_shapes"))


def flood_shape_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, ring count, bounding box and coordinate check of each landed shape."""
    return geometry.shape_bounds(read_table(spark, data_dir, "flood_shapes"))


def radon_tests_by_tract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Radon tests and their mean result inside each tract outline."""
    return geometry.tests_by_tract(radon_records(spark, data_dir), read_table(spark, data_dir, "geo_shapes"))


def building_flood_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flood-hazard zones each surveyed building stands in, beside its estimated damage."""
    return flood_exposure.buildings_in_zones(damage_records(spark, data_dir), read_table(spark, data_dir, "flood_shapes"))


def tract_flood_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each tract's land that lies in a special flood-hazard area, and how many such areas touch it."""
    outlines = geometry.tract_outlines(read_table(spark, data_dir, "geo_shapes"))
    return flood_exposure.hazard_shares(outlines, read_table(spark, data_dir, "flood_shapes"))


def shapefile_layer_read(spark: SparkSession, data_dir: str, layer: str = "S_FLD_HAZ_AR") -> DataFrame:
    """Shapes and properties of one layer from every landed archive; an unreadable archive gives one error row."""
    archives = read_table(spark, data_dir, "shape_archives").withColumnRenamed("file_path", "archive")
    return shapefile.read_layer(archives, layer)


FLOOD_ZONE_LOAD_SQL = """
SELECT archive, record_no, shape AS geom,
       json_object('FLD_AR_ID', attributes.FLD_AR_ID, 'FLD_ZONE', attributes.FLD_ZONE,
                   'ZONE_SUBTY', attributes.ZONE_SUBTY, 'SFHA_TF', attributes.SFHA_TF,
                   'STATIC_BFE', attributes.STATIC_BFE, 'DFIRM_ID', attributes.DFIRM_ID)::VARCHAR AS raw_metadata
FROM flood_shapes WHERE layer = 'S_FLD_HAZ_AR' AND shape IS NOT NULL"""

FLOOD_ZONE_COUNTS_SQL = """
SELECT attributes.FLD_ZONE AS fld_zone, attributes.ZONE_SUBTY AS zone_subty, COUNT(*) AS row_count
FROM flood_shapes WHERE layer = 'S_FLD_HAZ_AR' AND shape IS NOT NULL
GROUP BY ALL"""
