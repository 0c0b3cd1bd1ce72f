"""Geography index operations: name search, region extracts, hierarchy, outlines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicprep.functions import geokeys
from civicprep.functions.casefold import fold

GEOJSON_OUTLINE = "coordinates_geojson"


def place_search(places: DataFrame, q: str) -> DataFrame:
    """Places whose name contains ``q``, ignoring letter case as Unicode simple case folding does.

    ``q`` is a plain substring: ``%`` and ``_`` are ordinary characters.
    """
    hit = fold(F.col("geo_name")).contains(fold(F.lit(q)))
    return places.filter(F.col("geo_name").isNotNull() & hit).select("geo_id", "geo_name", "level")


def region_extract(facts: DataFrame, fips: str) -> DataFrame:
    """One county's facts: the county, its tracts and its block groups, unchanged."""
    return facts.filter(geokeys.region_filter("geo_id", fips))


def place_hierarchy(places: DataFrame) -> DataFrame:
    """Each place with its parent key (from the key's digits) and the parent's name."""
    child = places.select("geo_id", "level", geokeys.parent_key("geo_id").alias("parent_geo_id"))
    parents = places.select(F.col("geo_id").alias("parent_geo_id"), F.col("geo_name").alias("parent_name"))
    return child.join(parents, "parent_geo_id", "left").select("geo_id", "level", "parent_geo_id", "parent_name")


def places_without_outline(places: DataFrame, shapes: DataFrame, outline_type: str = GEOJSON_OUTLINE) -> DataFrame:
    """Counties and tracts with no outline of ``outline_type``, and how many other types they have."""
    p = places.filter(F.col("geo_id").rlike(r"^geoId/([0-9]{5}|[0-9]{11})$")).select("geo_id", "level")
    outlined = shapes.filter(F.col("relationship_type") == outline_type).select("geo_id")
    missing = p.join(outlined, "geo_id", "left_anti")
    others = (
        shapes.filter(F.col("relationship_type") != outline_type)
        .groupBy("geo_id")
        .agg(F.count_distinct("relationship_type").alias("n_other_types"))
    )
    return missing.join(others, "geo_id", "left").select(
        "geo_id", "level", F.coalesce(F.col("n_other_types"), F.lit(0)).cast("bigint").alias("n_other_types")
    )


def shapes_of_type(shapes: DataFrame, relationship_type: str | None) -> DataFrame:
    """Characteristic rows, optionally restricted to one relationship type."""
    if relationship_type is None:
        return shapes
    return shapes.filter(F.col("relationship_type") == relationship_type)
