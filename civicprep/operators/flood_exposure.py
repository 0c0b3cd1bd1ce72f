"""Flood-hazard areas that buildings stand in, and the share of each tract's land that they cover.

Shapes meet through an equi-join on grid cells that carries only bounding boxes. A
pair is tested in one cell alone, the lowest that both boxes touch, so nothing has to be
deduplicated, and the shapes themselves are joined to the pairs whose boxes overlap. Buildings
of equal geometry are tested once.

Covered land is measured in upright strips. A tract gets as many strips as it and its
hazard areas have edges for, so a large tract in fine-grained zones is spread over many tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicprep.functions import polygons, wkb
from civicprep.sources.tables import materialise

CELL = 0.05  # degrees
#: Edges that one strip of a place should have on average.
STRIP_EDGES = 5_000
NUMERIC_RINGS_RE = r"^ARRAY<ARRAY<ARRAY<(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\([0-9]+,[0-9]+\))>>>$"
BOX = ("min_x", "min_y", "max_x", "max_y")


def building_rings(geometry_json: Column) -> Column:
    """The rings of a building's geometry; null unless all its positions are numeric."""
    rings = F.variant_get(F.try_parse_json(geometry_json), "$.rings", "variant")
    typed = F.when(F.schema_of_variant(rings).rlike(NUMERIC_RINGS_RE),
                   F.try_variant_get(rings, "$", "array<array<array<double>>>"))
    positions = F.flatten(typed)
    whole = F.forall(positions, lambda p: (F.size(p) >= 2) & F.get(p, 0).isNotNull() & F.get(p, 1).isNotNull())
    return F.when(whole & (F.size(positions) > 0), typed)


@F.pandas_udf(T.BooleanType())
def _meet(rings: pd.Series, shapes: pd.Series) -> pd.Series:
    return pd.Series([
        polygons.areas_meet([np.array([p[:2] for p in ring], dtype=float).reshape(-1, 2) for ring in r],
                            wkb.wkb_parts(bytes(s))[2])
        for r, s in zip(rings, shapes)
    ], dtype=bool)


@F.pandas_udf(T.BooleanType())
def _rings_meet(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([polygons.areas_meet(*([np.array([p[:2] for p in ring], dtype=float).reshape(-1, 2) for ring in rings] for rings in pair))
                      for pair in zip(a, b)], dtype=bool)


def _in_cells(boxes: DataFrame, cell: float) -> DataFrame:
    """One row per grid cell a box touches, with the box's lowest cell as ``x0`` and ``y0``."""
    b = boxes.withColumns({"x0": F.floor(F.col("min_x") / cell), "y0": F.floor(F.col("min_y") / cell)})
    b = b.withColumn("cx", F.explode(F.sequence("x0", F.floor(F.col("max_x") / cell))))
    return b.withColumn("cy", F.explode(F.sequence("y0", F.floor(F.col("max_y") / cell))))


def near_boxes(a: DataFrame, b: DataFrame, cell: float = CELL) -> DataFrame:
    """``a, b``: the ids of boxes that touch. Both frames have ``id, min_x, min_y, max_x, max_y``, one row per box."""
    near = _in_cells(a, cell).alias("a").join(
        _in_cells(b, cell).alias("b"), (F.col("a.cx") == F.col("b.cx")) & (F.col("a.cy") == F.col("b.cy")))
    return near.filter(
        (F.col("b.cx") == F.greatest("a.x0", "b.x0")) & (F.col("b.cy") == F.greatest("a.y0", "b.y0"))
        & (F.col("a.min_x") <= F.col("b.max_x")) & (F.col("b.min_x") <= F.col("a.max_x"))
        & (F.col("a.min_y") <= F.col("b.max_y")) & (F.col("b.min_y") <= F.col("a.max_y"))
    ).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))


def box_of(rings: Column) -> list[Column]:
    """The extremes of all positions in ``rings``, named as in ``BOX``."""
    xs, ys = F.transform(F.flatten(rings), lambda p: F.get(p, 0)), F.transform(F.flatten(rings), lambda p: F.get(p, 1))
    return [F.array_min(xs).alias("min_x"), F.array_min(ys).alias("min_y"), F.array_max(xs).alias("max_x"), F.array_max(ys).alias("max_y")]


def hazard_areas(records: DataFrame, layer: str) -> DataFrame:
    """``id, shape, zone, hazard`` and the box of every polygon of a layer; equal shapes have equal ids."""
    zone, hazard = F.col("attributes.FLD_ZONE").alias("zone"), (F.col("attributes.SFHA_TF") == "T").alias("hazard")
    areas = records.filter((F.col("layer") == layer) & F.col("shape").isNotNull()).select(
        F.sha2("shape", 256).alias("id"), "shape", zone, hazard, wkb.bounds_udf("shape").alias("bounds"))
    areas = areas.filter(F.col("bounds.geometry_type").isin("Polygon", "MultiPolygon") & F.col("bounds.min_x").isNotNull())
    return areas.select("id", "shape", "zone", "hazard", *(f"bounds.{c}" for c in BOX))


def buildings_in_zones(buildings: DataFrame, records: DataFrame, layer: str = "S_FLD_HAZ_AR", cell: float = CELL) -> DataFrame:
    """Per building: the distinct zones of the areas it shares a point with, and whether one is a special hazard area.

    ``buildings`` has ``fid``, ``damaged``, ``damage_pct_0m`` and ``geometry_data``. Rows repeat
    as often as they come in. A building without a usable geometry has null in both columns.
    """
    b = materialise(buildings.select("fid", "damaged", "damage_pct_0m", F.sha2("geometry_data", 256).alias("building"),
                                     building_rings(F.col("geometry_data")).alias("rings")))
    shapes = b.filter(F.col("rings").isNotNull()).select("building", "rings").dropDuplicates(["building"])
    areas = materialise(hazard_areas(records, layer))
    near = near_boxes(shapes.select(F.col("building").alias("id"), *box_of(F.col("rings"))), areas.select("id", *BOX).dropDuplicates(["id"]), cell)
    pairs = near.select(F.col("a").alias("building"), F.col("b").alias("id")).join(shapes, "building")
    pairs = pairs.join(areas.select("id", "shape").dropDuplicates(["id"]), "id")
    met = pairs.filter(_meet("rings", "shape")).select("building", "id")
    found = met.join(areas.select("id", "zone", "hazard").distinct(), "id").groupBy("building").agg(
        F.array_sort(F.collect_set("zone")).alias("zones"), F.max(F.coalesce("hazard", F.lit(False))).alias("hazard"))
    usable = F.col("rings").isNotNull()
    return b.join(found, "building", "left").select(
        "fid", "damaged", "damage_pct_0m",
        F.when(usable, F.coalesce("zones", F.array().cast("array<string>"))).alias("zones"),
        F.when(usable, F.coalesce("hazard", F.lit(False))).alias("in_hazard_area"),
    )


def buildings_in_outlines(buildings: DataFrame, outlines: DataFrame, cell: float = CELL) -> DataFrame:
    """``buildings`` that share a point with one of the ``outlines`` (``rings``), each row once."""
    ids = F.sha2("geometry_data", 256)
    shapes = materialise(buildings.select(ids.alias("id"), building_rings(F.col("geometry_data")).alias("rings"))
                         .filter("rings is not null").dropDuplicates(["id"]))
    places = materialise(outlines.select(F.sha2(F.to_json("rings"), 256).alias("id"), "rings").dropDuplicates(["id"]))
    boxes = [f.select("id", *box_of(F.col("rings"))).filter("min_x is not null") for f in (shapes, places)]
    near = near_boxes(*boxes, cell).join(shapes.select(F.col("id").alias("a"), F.col("rings").alias("mine")), "a")
    near = near.join(places.select(F.col("id").alias("b"), "rings"), "b")
    met = near.filter(_rings_meet("mine", "rings")).select("a").distinct()
    return buildings.join(met, ids == F.col("a"), "left_semi")


@F.pandas_udf(T.BinaryType())
def _packed_outline(rings: pd.Series) -> pd.Series:
    """An outline's edges as packed numbers."""
    return pd.Series([polygons.edge_table([np.array([p[:2] for p in ring], dtype=float) for ring in r]).tobytes() for r in rings], dtype=object)


@F.pandas_udf(T.BinaryType())
def _packed_shape(shapes: pd.Series) -> pd.Series:
    return pd.Series([polygons.edge_table(wkb.wkb_parts(bytes(s))[2]).tobytes() for s in shapes], dtype=object)


@F.pandas_udf(T.BinaryType())
def _edges_between(edges: pd.Series, x_from: pd.Series, x_to: pd.Series) -> pd.Series:
    """Those of the packed edges that run between two values of x."""
    found = []
    for packed, a, b in zip(edges, x_from, x_to):
        e = np.frombuffer(packed).reshape(-1, 4)
        found.append(e[(e[:, 0] < b) & (e[:, 2] > a)].tobytes())
    return pd.Series(found, dtype=object)


def _measured(strip: pd.DataFrame) -> pd.DataFrame:
    edges = [np.frombuffer(e).reshape(-1, 4) for e in strip["edges"]]
    sizes = [len(e) for e in edges]
    land, covered = polygons.covered_area(
        np.concatenate(edges), np.repeat(np.arange(len(edges)), sizes), np.repeat(strip["cover"].to_numpy(bool), sizes),
        strip["x_from"].iloc[0], strip["x_to"].iloc[0])
    return pd.DataFrame({"geo_id": [strip["geo_id"].iloc[0]], "land": [land], "covered": [covered]})


def hazard_shares(outlines: DataFrame, records: DataFrame, layer: str = "S_FLD_HAZ_AR", cell: float = CELL,
                  strip_edges: int = STRIP_EDGES) -> DataFrame:
    """Per place: how many special flood-hazard areas share a point with it, and the share of its land that they cover.

    ``outlines`` has ``geo_id`` and ``rings``; several outlines of one place count as their union. Land
    under several hazard areas counts once. Places that enclose no land are left out.
    """
    outlines = materialise(outlines.withColumn("id", F.sha2(F.to_json("rings"), 256)).dropDuplicates(["geo_id", "id"])
                           .select("geo_id", "id", "rings", *box_of(F.col("rings"))).filter("min_x is not null"))
    areas = materialise(hazard_areas(records, layer).filter("hazard").groupBy("id").agg(
        F.count("*").alias("n"), *(F.any_value(c).alias(c) for c in ("shape", *BOX))))
    boxes = outlines.select("id", "rings", *BOX).dropDuplicates(["id"])
    near = near_boxes(boxes.select("id", *BOX), areas.select("id", *BOX), cell)
    pairs = near.join(boxes.select(F.col("id").alias("a"), "rings"), "a").join(areas.select(F.col("id").alias("b"), "shape"), "b")
    met = pairs.filter(_meet("rings", "shape")).select(F.col("a").alias("id"), F.col("b").alias("area"))
    met = materialise(outlines.select("geo_id", "id").join(met, "id").select("geo_id", "area").distinct())

    covers = met.join(areas.select(F.col("id").alias("area"), "n", "shape"), "area")
    edges = materialise(
        outlines.select("geo_id", F.lit(False).alias("cover"), F.lit(0).cast("long").alias("n"), _packed_outline("rings").alias("edges"))
        .union(covers.select("geo_id", F.lit(True), "n", _packed_shape("shape"))))
    places = outlines.groupBy("geo_id").agg(F.min("min_x").alias("least"), F.max("max_x").alias("most"))
    sizes = edges.groupBy("geo_id").agg(F.sum("n").alias("n_areas"), F.ceil(F.sum(F.octet_length("edges")) / (32 * strip_edges)).alias("n_strips"))
    strips = places.join(sizes, "geo_id").withColumn("width", (F.col("most") - F.col("least")) / F.greatest("n_strips", F.lit(1)))
    strips = strips.withColumn("strip", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest("n_strips", F.lit(1)) - 1)))
    x_to = F.when(F.col("strip") + 1 >= F.col("n_strips"), F.col("most")).otherwise(F.col("least") + (F.col("strip") + 1) * F.col("width"))
    strips = strips.select("geo_id", "strip", (F.col("least") + F.col("strip") * F.col("width")).alias("x_from"), x_to.alias("x_to"))
    parts = edges.drop("n").join(strips, "geo_id").withColumn("edges", _edges_between("edges", "x_from", "x_to"))
    land = parts.filter(F.octet_length("edges") > 0).groupBy("geo_id", "strip").applyInPandas(_measured, "geo_id string, land double, covered double")
    land = land.groupBy("geo_id").agg(F.sum("land").alias("land"), F.sum("covered").alias("covered")).filter("land > 0")
    return land.join(sizes, "geo_id").select("geo_id", "n_areas", F.least(F.col("covered") / F.col("land"), F.lit(1.0)).alias("hazard_share"))
