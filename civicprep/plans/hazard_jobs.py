"""Jobs that join several hazards per place, for preparedness analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicprep.operators import geometry, proximity
from civicprep.plans import feature_jobs, geometry_jobs, landed_jobs, storm_jobs
from civicprep.sources.tables import read_table


def combine_hazards(profile: DataFrame, outlined: DataFrame, radon: DataFrame, storms: DataFrame) -> DataFrame:
    """Every row of ``profile`` with its tract's radon tests and storm damage.

    A tract with an outline and nothing inside has counts of 0. Without an outline
    nothing can be said to be inside, so its counts are null.
    """
    known = outlined.select("geo_id").distinct().withColumn("outlined", F.lit(0).cast("bigint"))
    joined = profile.join(known, "geo_id", "left").join(radon, "geo_id", "left").join(storms, "geo_id", "left")
    return joined.select(
        "geo_id",
        "geo_name",
        "population",
        "life_expectancy",
        "fp1_people",
        F.coalesce("n_tests", "outlined").alias("n_radon_tests"),
        F.col("mean_result").alias("mean_radon"),
        F.coalesce("n_points", "outlined").alias("n_storm_points"),
        "max_rating",
    )


def tract_hazard_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population, life expectancy, people in the floodplain, radon tests and storm damage points per tract."""
    shapes = read_table(spark, data_dir, "geo_shapes")
    tests = geometry_jobs.radon_records(spark, data_dir).filter(F.col("object_id").isNotNull())
    return combine_hazards(
        landed_jobs.tract_profile(spark, data_dir),
        geometry.tract_outlines(shapes),
        geometry.tests_by_tract(tests, shapes),
        storm_jobs.storm_damage_by_tract(spark, data_dir).select("geo_id", "n_points", "max_rating"),
    )


def damage_estimate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each surveyed storm damage point beside the estimate for the building nearest to it, to judge the estimates."""
    points = storm_jobs.located_points(spark, data_dir).filter("location is not null").selectExpr(
        "item_number", "ef_rating", "degree_of_damage", "px as lon", "py as lat")
    buildings = proximity.building_positions(feature_jobs.damage_records(spark, data_dir))
    return proximity.nearest_buildings(points, buildings).drop("lon", "lat")


def damaged_building_areas(spark: SparkSession, data_dir: str, distance: float = 1000.0) -> DataFrame:
    """Groups of damaged buildings at most ``distance`` metres from one another, to find the hardest-hit pockets."""
    return proximity.damage_areas(proximity.building_positions(feature_jobs.damage_records(spark, data_dir)), distance)
