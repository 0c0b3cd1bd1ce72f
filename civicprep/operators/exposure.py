"""Analyses over loaded life-expectancy, floodplain and needs tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicprep.functions import geokeys

NOT_CALCULABLE = -99997
NO_FLOODPLAIN = -99999
SENTINELS = (NOT_CALCULABLE, NO_FLOODPLAIN)


def measured(c: str):
    """The column's value with nulls and sentinel codes set aside."""
    col = F.col(c)
    return F.when(~col.isin(*SENTINELS), col)


def measured_rows(rows: DataFrame, columns: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Rows with sentinel codes in ``columns`` replaced by null, and the reason kept.

    ``not_calculable`` and ``no_floodplain`` list, in column order, the columns
    that held -99997 and -99999. It is one projection per row, with no
    shuffle.
    """
    def holding(code: int):
        tagged = F.array(*[F.when(F.col(c) == code, F.lit(c)) for c in columns])
        return F.filter(tagged, lambda name: name.isNotNull())

    return rows.select(
        *keep,
        *[measured(c).alias(c) for c in columns],
        holding(NOT_CALCULABLE).alias("not_calculable"),
        holding(NO_FLOODPLAIN).alias("no_floodplain"),
    )


def first_row_per_key(rows: DataFrame, key: str, order: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per ``key``: the one that sorts first by ``order``.

    ``min_by`` over a struct is an ordinary aggregate, computed partially per
    partition, so a key held by a huge number of rows is still reduced before
    the shuffle.
    """
    picked = rows.groupBy(key).agg(
        F.min_by(F.struct(*[F.col(c) for c in keep]), F.struct(*[F.col(c) for c in order])).alias("_r")
    )
    return picked.select(key, *[F.col(f"_r.{c}").alias(c) for c in keep])


def county_floodplain_exposure(floodplain: DataFrame) -> DataFrame:
    """People in the 1% and 0.2% floodplains per county, sentinels set aside."""
    bg = first_row_per_key(floodplain, "bgrp", ["source_file", "line_no"], ["fp1_pop_c", "fp02_pop_c"])
    bg = bg.withColumn("county", F.substring("bgrp", 1, 5))
    return bg.groupBy("county").agg(
        F.count_distinct("bgrp").alias("n_block_groups"),
        F.sum(measured("fp1_pop_c")).alias("fp1_people"),
        F.sum(measured("fp02_pop_c")).alias("fp02_people"),
        F.count(F.when(F.col("fp1_pop_c") == NOT_CALCULABLE, 1)).alias("n_not_calculable"),
        F.count(F.when(F.col("fp1_pop_c") == NO_FLOODPLAIN, 1)).alias("n_no_floodplain"),
    )


def duplicate_keys(rows: DataFrame, key: str = "bgrp") -> DataFrame:
    """Keys held by two or more rows, with their row and file counts."""
    return (
        rows.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("source_file").alias("n_files"))
        .filter(F.col("n_rows") >= 2)
    )


def life_expectancy_by_county(life: DataFrame) -> DataFrame:
    """Spread of tract life expectancy within each county."""
    rows = life.filter(F.col("life_expectancy").isNotNull()).withColumn("county", F.substring("tract_id", 1, 5))
    return rows.groupBy("county").agg(
        F.count_distinct("tract_id").alias("n_tracts"),
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("life_expectancy").alias("mean_life_expectancy"),
        F.min("life_expectancy").alias("min_life_expectancy"),
        F.max("life_expectancy").alias("max_life_expectancy"),
    )


def needs_totals(needs: DataFrame, need_columns: Sequence[str]) -> DataFrame:
    """Totals per need column across neighbourhoods, with its category prefix.

    One global aggregate computes all columns at once (always one row, even
    over no input), then a ``stack`` turns it into one row per need.
    """
    aggs = []
    for c in need_columns:
        aggs += [
            F.sum(c).alias(f"{c}__total"),
            F.count(F.when(F.col(c) > 0, 1)).alias(f"{c}__reporting"),
            F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__missing"),
        ]
    wide = needs.agg(*aggs)
    stack_args = ", ".join(f"'{c}', `{c}__total`, `{c}__reporting`, `{c}__missing`" for c in need_columns)
    long = wide.selectExpr(f"stack({len(need_columns)}, {stack_args}) AS (need, total, n_reporting, n_missing)")
    return long.select(
        "need",
        F.substring_index("need", "_", 1).alias("category"),
        F.col("total").cast("bigint").alias("total"),
        F.col("n_reporting").cast("bigint").alias("n_reporting"),
        F.col("n_missing").cast("bigint").alias("n_missing"),
    )


def file_listing(lines: DataFrame, pattern: str = ".*") -> DataFrame:
    """Landed files whose whole path matches ``pattern``: line counts and header line."""
    f = lines.filter(F.col("file_path").rlike("^(?:" + pattern + ")$"))
    return f.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.coalesce(F.col("line"), F.lit("")).rlike(r"^\s*$"), 1)).alias("n_blank"),
        F.min_by("line", "line_no").alias("first_line"),
    )


def tract_life_with_geography(life: DataFrame, shapes: DataFrame, fips: str, relationship_type: str | None) -> DataFrame:
    """One county's tract life expectancy paired with each tract characteristic.

    The county prefix is applied to both sides, so it reaches both scans.
    """
    rows = life.filter(F.col("tract_id").startswith(fips))
    s = shapes.filter(F.col("geo_id").startswith(geokeys.GEO_PREFIX + fips))
    if relationship_type is not None:
        s = s.filter(F.col("relationship_type") == relationship_type)
    j = rows.join(s, geokeys.tract_key(rows["tract_id"]) == s["geo_id"], "inner")
    return j.select(*[rows[c] for c in rows.columns], s["geo_id"], s["relationship_type"], s["value"])


def block_group_outlines(floodplain: DataFrame, shapes: DataFrame, outline_type: str = "coordinates_geojson") -> DataFrame:
    """Each block group with its parent tract's outline, ordered by block group."""
    fp = floodplain.select(
        "source_file", "line_no", "bgrp", geokeys.parent_tract_key("bgrp").alias("tract_geo_id"), "fp1_pop_c", "fp02_pop_c"
    )
    s = shapes.filter(F.col("relationship_type") == outline_type).select(
        F.col("geo_id").alias("tract_geo_id"), F.col("value").alias("outline")
    )
    return fp.join(s, "tract_geo_id", "inner").select(
        "source_file", "line_no", "bgrp", "tract_geo_id", "fp1_pop_c", "fp02_pop_c", "outline"
    ).orderBy(F.col("bgrp").asc_nulls_last(), "source_file", "line_no")


def tract_profile(places: DataFrame, facts: DataFrame, life: DataFrame, floodplain: DataFrame,
                  population_code: str = "B01003_001E_1YR") -> DataFrame:
    """One row per tract: latest population, mean life expectancy, people in the 1% floodplain.

    Each source is reduced to one row per tract by an aggregate before the
    joins, so the joins are one-to-one and no source's skew reaches them.
    """
    tracts = places.filter(geokeys.is_tract("geo_id")).select(
        "geo_id", "geo_name", geokeys.key_digits("geo_id").alias("t")
    )
    pop = (
        facts.filter((F.col("variable") == population_code) & F.col("value").isNotNull())
        .groupBy("geo_id")
        .agg(F.max(F.struct("date", "value")).alias("latest"))
        .select("geo_id", F.col("latest.value").alias("population"), F.col("latest.date").alias("population_date"))
    )
    le = life.groupBy(F.col("tract_id").alias("t")).agg(F.avg("life_expectancy").alias("life_expectancy"))
    bg = first_row_per_key(floodplain.filter(F.length("bgrp") == 12), "bgrp", ["source_file", "line_no"], ["fp1_pop_c"])
    fp = bg.groupBy(F.substring("bgrp", 1, 11).alias("t")).agg(F.sum(measured("fp1_pop_c")).alias("fp1_people"))
    out = tracts.join(pop, "geo_id", "left").join(le, "t", "left").join(fp, "t", "left")
    return out.select("geo_id", "geo_name", "population", "population_date", "life_expectancy", "fp1_people")
