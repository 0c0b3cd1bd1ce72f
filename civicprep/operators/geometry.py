"""Geometry jobs: WKB conversion and checks, flood zones, and points in outlines."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicprep.functions import geokeys, polygons, wkb
from civicprep.operators.features import NUMBER_TYPES_RE
from civicprep.sources.tables import materialise

FLOOD_ATTRIBUTES = ("FLD_AR_ID", "FLD_ZONE", "ZONE_SUBTY", "SFHA_TF", "STATIC_BFE", "DFIRM_ID")


def outline_wkb(shapes: DataFrame, relationship_type: str = "coordinates_geojson") -> DataFrame:
    """GeoJSON outlines as ISO little-endian WKB with their position counts."""
    s = shapes.filter(F.col("relationship_type") == relationship_type)
    conv = s.select("geo_id", wkb.geojson_wkb_udf(F.col("value")).alias("w"))
    return conv.select(
        "geo_id", F.col("w.wkb").alias("wkb"), F.col("w.n_positions").alias("n_positions"),
        F.col("w.wkb").isNotNull().alias("valid"),
    )


def flood_zones(records: DataFrame, layer: str = "S_FLD_HAZ_AR") -> DataFrame:
    """Records of one layer with a shape: geometry bytes plus attributes as JSON text (nulls kept)."""
    r = records.filter((F.col("layer") == layer) & F.col("shape").isNotNull())
    meta = F.struct(*[F.col("attributes").getField(a).alias(a) for a in FLOOD_ATTRIBUTES])
    return r.select(
        "archive", "record_no", F.col("shape").alias("geom"),
        F.to_json(meta, {"ignoreNullFields": "false"}).alias("raw_metadata"),
    )


def zone_counts(records: DataFrame, layer: str = "S_FLD_HAZ_AR") -> DataFrame:
    """Records of one layer with a shape, counted by zone and subtype."""
    r = records.filter((F.col("layer") == layer) & F.col("shape").isNotNull())
    z = r.select(F.col("attributes.FLD_ZONE").alias("fld_zone"), F.col("attributes.ZONE_SUBTY").alias("zone_subty"))
    return z.groupBy("fld_zone", "zone_subty").agg(F.count(F.lit(1)).alias("row_count"))


def archive_report(records: DataFrame) -> DataFrame:
    """Per archive and layer: records, null shapes and shapes whose bytes do not parse."""
    b = records.select("archive", "layer", "shape", wkb.bounds_udf(F.col("shape")).alias("b"))
    return b.groupBy("archive", "layer").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(F.col("shape").isNull(), 1)).alias("n_null_shapes"),
        F.count(F.when(F.col("b.valid") == F.lit(False), 1)).alias("n_bad_shapes"),
    )


def shape_bounds(records: DataFrame) -> DataFrame:
    r = records.filter(F.col("shape").isNotNull())
    b = r.select("archive", "layer", "record_no", wkb.bounds_udf(F.col("shape")).alias("b"))
    return b.select("archive", "layer", "record_no", "b.*")


# --- points in outlines -------------------------------------------------------

def _num(v: Column) -> Column:
    return F.when(F.schema_of_variant(v).rlike(NUMBER_TYPES_RE), F.try_variant_get(v, "$", "double"))


def point_xy(geometry_json: Column):
    g = F.try_parse_json(geometry_json)
    return _num(F.variant_get(g, "$.x", "variant")), _num(F.variant_get(g, "$.y", "variant"))


def outline_rings(value: Column) -> Column:
    """All rings of a GeoJSON Polygon or MultiPolygon as ``array<array<array<double>>>``."""
    v = F.try_parse_json(value)
    kind = F.try_variant_get(v, "$.type", "string")
    poly = F.try_variant_get(v, "$.coordinates", "array<array<array<double>>>")
    multi = F.try_variant_get(v, "$.coordinates", "array<array<array<array<double>>>>")
    rings = F.when(kind == "Polygon", poly).when(kind == "MultiPolygon", F.flatten(multi))
    # every position needs two numeric coordinates
    ok = F.forall(rings, lambda r: F.forall(r, lambda p: (F.size(p) >= 2) & F.get(p, 0).isNotNull() & F.get(p, 1).isNotNull()))
    # a ring without positions encloses nothing
    return F.when(ok, F.filter(rings, lambda r: F.size(r) > 0))


# Every ring edge as its two end points: edge i joins position i to position
# i + 1 (wrapping), so open and closed rings both work.
EDGES_SQL = """
flatten(transform(rings, r -> transform(sequence(0, size(r) - 1), i -> named_struct(
  'x1', get(get(r, i), 0), 'y1', get(get(r, i), 1),
  'x2', get(get(r, (i + 1) % size(r)), 0), 'y2', get(get(r, (i + 1) % size(r)), 1)))))
"""

# Even-odd ray crossing over all edges, with edges taken as closed segments so
# that a point on an edge counts as inside.
_CROSSINGS = """
size(filter(_edges, e -> ((e.y1 > py) != (e.y2 > py))
  AND (px < (e.x2 - e.x1) * (py - e.y1) / (e.y2 - e.y1) + e.x1)))
"""
_ON_EDGE = """
exists(_edges, e -> (e.x2 - e.x1) * (py - e.y1) - (e.y2 - e.y1) * (px - e.x1) = 0
  AND px BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
  AND py BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2))
"""
INSIDE_SQL = f"(({_CROSSINGS}) % 2 = 1) OR ({_ON_EDGE})"


CELLS = T.ArrayType(T.StructType([
    T.StructField("level", T.IntegerType()), T.StructField("cx", T.LongType()), T.StructField("cy", T.LongType()),
    T.StructField("inner", T.BooleanType()),
]))


@F.pandas_udf(CELLS)
def _cover(rings: pd.Series) -> pd.Series:
    found = [polygons.cover([np.array([p[:2] for p in ring], dtype=float) for ring in r]) for r in rings]
    return pd.Series([[dict(zip(("level", "cx", "cy", "inner"), cell)) for cell in cells] for cells in found], dtype=object)


def points_in_outlines(points: DataFrame, outlines: DataFrame) -> DataFrame:
    """Pairs of points ``(px, py)`` and outlines ``(rings)`` with the point inside or on an edge, without the rings.

    Each outline is covered by squares of its own scale, small along its edges and large within. A point looks up
    the square it lies in on each level, an equi-join on narrow keys. In an inner square it is inside;
    only points in squares on the border are joined to the outline's edges for the exact
    even-odd test, which runs as a JVM higher-order expression.
    """
    o = materialise(outlines.withColumn("_shape", F.sha2(F.to_json("rings"), 256)))
    shapes = o.select("_shape", "rings").dropDuplicates(["_shape"])
    cells = materialise(shapes.select("_shape", F.explode(_cover("rings")).alias("c")).select("_shape", "c.*"))
    edges = materialise(shapes.select(F.col("_shape").alias("_edged"), F.expr(EDGES_SQL).alias("_edges")))
    # a few dozen levels at most: each halves the side of the squares
    levels = [r.level for r in cells.select("level").distinct().collect()]
    p = points.withColumn("level", F.explode(F.array(*map(F.lit, levels)).cast("array<int>")))
    scale = F.pow(F.lit(2.0), F.col("level"))
    p = p.withColumns({"cx": F.floor(F.col("px") * scale), "cy": F.floor(F.col("py") * scale)})
    near = p.join(cells, ["cx", "cy", "level"]).drop("cx", "cy", "level")
    near = near.join(edges, (F.col("_shape") == F.col("_edged")) & ~F.col("inner"), "left")
    inside = near.filter(F.col("inner") | F.expr(INSIDE_SQL)).drop("inner", "_edged", "_edges")
    return inside.join(o.drop("rings"), "_shape").drop("_shape")


def tests_by_tract(radon: DataFrame, shapes: DataFrame) -> DataFrame:
    """Radon tests and their mean result inside each tract outline."""
    x, y = point_xy(F.col("geometry_data"))
    pts = radon.select("object_id", "final_result", x.alias("px"), y.alias("py")).filter(
        F.col("px").isNotNull() & F.col("py").isNotNull()
    )
    inside = points_in_outlines(pts, tract_outlines(shapes)).select("geo_id", "object_id", "final_result").distinct()
    return inside.groupBy("geo_id").agg(
        F.count_distinct("object_id").alias("n_tests"), F.avg("final_result").alias("mean_result")
    )


def place_outlines(shapes: DataFrame, which: Column) -> DataFrame:
    """Outlines of some places as rings: ``coordinates_geojson`` rows that hold a Polygon or MultiPolygon."""
    return shapes.filter((F.col("relationship_type") == "coordinates_geojson") & which).select(
        "geo_id", outline_rings(F.col("value")).alias("rings")
    ).filter(F.col("rings").isNotNull())


def tract_outlines(shapes: DataFrame) -> DataFrame:
    """Outlines of all census tracts."""
    return place_outlines(shapes, geokeys.is_tract("geo_id"))


def rows_in_outlines(rows: DataFrame, x: str, y: str, outlines: DataFrame) -> DataFrame:
    """``rows`` whose point lies in an outline or on its edge, each once, without the columns ``x`` and ``y``."""
    points = rows.select(F.col(x).alias("px"), F.col(y).alias("py")).filter("px is not null and py is not null").distinct()
    inside = points_in_outlines(points, outlines).select(F.col("px").alias(x), F.col("py").alias(y)).distinct()
    return rows.join(inside, [x, y], "left_semi").drop(x, y)


def damage_by_tract(points: DataFrame, shapes: DataFrame) -> DataFrame:
    """Storm damage points inside each tract outline, with their events, casualties and strongest rating.

    ``points`` has ``item_number``, ``px``/``py`` (longitude and latitude),
    ``event_id``, ``ef_rating``, ``deaths`` and ``injuries``. A point inside
    several outlines of one tract counts once for it; a point inside two
    tracts counts for each. Ratings compare by their EF number.
    """
    pts = points.filter(F.col("px").isNotNull() & F.col("py").isNotNull())
    inside = points_in_outlines(pts, tract_outlines(shapes)).select(
        "geo_id", "item_number", "event_id", "ef_rating", "deaths", "injuries"
    ).dropDuplicates(["geo_id", "item_number"])
    rank = F.when(F.col("ef_rating").rlike("^EF[0-5]$"), F.substring("ef_rating", 3, 1).cast("int"))
    return inside.groupBy("geo_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count_distinct("event_id").alias("n_events"),
        F.sum("deaths").alias("deaths"),
        F.sum("injuries").alias("injuries"),
        F.max_by(F.col("ef_rating"), rank).alias("max_rating"),
    )
