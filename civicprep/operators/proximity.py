"""Distances between buildings and survey points: the nearest building, and groups of close ones.

Positions are longitude and latitude in degrees. For the search they become points in space,
in metres from the earth's centre, so that cubes serve as cells everywhere alike, across the
date line and at the poles too. The straight line between two points grows with their distance on the ground.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civicprep.operators.components import connected_components
from civicprep.operators.flood_exposure import box_of, building_rings
from civicprep.sources.tables import materialise

EARTH_M = 6_371_000.0
AXES = ("x", "y", "z")
#: Sides of nested search cells in metres. One cell of the largest holds the earth, and each side is half of the one before.
SIDES = tuple(2.0**k for k in range(24, 4, -1))
#: Down to this level there are few search cells, even with buildings all over the earth.
COARSE = 7
#: Buildings in a search cell that are compared one by one; fuller cells are divided first.
FEW_SITES = 50
#: Pairs of positions in two cells that are compared one by one; fuller cells are divided first.
FEW_PAIRS = 1_000


def building_positions(buildings: DataFrame) -> DataFrame:
    """``fid, damaged, damage_pct_0m, lon, lat`` of the buildings with a usable geometry.

    The position is the centre of the box around all rings.
    """
    rows = buildings.select("fid", "damaged", "damage_pct_0m", building_rings(F.col("geometry_data")).alias("rings"))
    boxes = rows.filter("rings is not null").select("fid", "damaged", "damage_pct_0m", *box_of(F.col("rings")))
    return boxes.selectExpr("fid", "damaged", "damage_pct_0m", "(min_x + max_x) / 2 as lon", "(min_y + max_y) / 2 as lat")


def ground_distance(lon: Column, lat: Column, to_lon: Column, to_lat: Column) -> Column:
    """Great-circle distance in metres."""
    bend = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = bend(lat, to_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(to_lat)) * bend(lon, to_lon)
    return 2 * EARTH_M * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _in_space(rows: DataFrame) -> DataFrame:
    lon, lat = F.radians("lon"), F.radians("lat")
    return rows.withColumns({"x": EARTH_M * F.cos(lat) * F.cos(lon), "y": EARTH_M * F.cos(lat) * F.sin(lon), "z": EARTH_M * F.sin(lat)})


def _cell(side: float) -> Column:
    return F.struct(*(F.floor(F.col(c) / side).alias(c) for c in AXES))


def _boxes(positions: DataFrame, side: float) -> DataFrame:
    """``cell, n, low, high`` of every cell with positions: their number and the box around them."""
    corner = lambda f: F.struct(*(f(c).alias(c) for c in AXES))
    return positions.groupBy(_cell(side).alias("cell")).agg(F.count("*").alias("n"), corner(F.min).alias("low"), corner(F.max).alias("high"))


def _squares(*sides: Column) -> Column:
    return reduce(lambda a, b: a + b, (s * s for s in sides))


def _least_square(low: Column, high: Column, other_low: Column, other_high: Column) -> Column:
    """Square of the shortest line between two boxes."""
    return _squares(*(F.greatest(low[c] - other_high[c], other_low[c] - high[c], F.lit(0.0)) for c in AXES))


def _greatest_square(low: Column, high: Column, other_low: Column, other_high: Column) -> Column:
    """Square of a line that no two points of the boxes exceed."""
    return _squares(*(F.greatest(high[c] - other_low[c], other_high[c] - low[c]) for c in AXES))


def _search_cell(level: Column, side: Column, *corner: Column) -> Column:
    return F.struct(level.cast("int").alias("level"), *(F.floor((v + SIDES[1]) / side).cast("int").alias(c) for c, v in zip(AXES, corner)))


def _search_cells() -> Column:
    """The cells of every size in which a position lies."""
    return F.array(*(_search_cell(F.lit(i), F.lit(side), *map(F.col, AXES)) for i, side in enumerate(SIDES)))


def _in_cells(rows: DataFrame, cells: DataFrame) -> DataFrame:
    """``rows`` joined to their ``cell``. Many rows share a large cell, so the few large ones are sent to every task."""
    large = F.col("cell.level") <= COARSE
    return rows.filter(large).join(F.broadcast(cells.filter(large)), "cell").unionByName(rows.filter(~large).join(cells.filter(~large), "cell"))


def nearest_buildings(points: DataFrame, buildings: DataFrame) -> DataFrame:
    """``points`` with ``fid``, ``damage_pct_0m`` and ``distance_m`` of the nearest building, however far it is.

    ``points`` has ``lon`` and ``lat``, ``buildings`` is as :func:`building_positions` returns it. Of equally near
    buildings (to a micrometre) the lowest ``fid`` counts, then the lowest ``damage_pct_0m``, nulls last. Every
    point stays once; without a position or any building, the three columns are null.

    The smallest cell that a point shares with a building tells how far the nearest one can be. Only the few cells
    within that distance are searched. Those with many buildings are divided, and the parts that are too far are left out.
    """
    last = lambda c: (F.col(c).isNull().alias(f"no_{c}"), F.col(c))
    sites = buildings.groupBy("lon", "lat").agg(F.min(F.struct(*last("fid"), *last("damage_pct_0m"))).alias("building"))
    sites, points = materialise(_in_space(sites)), materialise(points)
    corner = lambda f: F.struct(*(f(c).alias(c) for c in AXES))
    placed = sites.withColumn("cell", F.explode(_search_cells()))
    cells = materialise(placed.groupBy("cell").agg(F.count("*").alias("n"), corner(F.min).alias("low"), corner(F.max).alias("high")))
    settled = (F.col("n") <= FEW_SITES) | (F.col("cell.level") == len(SIDES) - 1)

    spots = points.select("lon", "lat").filter("lon is not null and lat is not null").distinct()
    at, low, high = F.struct(*AXES), F.col("low"), F.col("high")
    # positions in space are worked out again after each shuffle, to move less
    shared = _in_space(_in_cells(_in_space(spots).select("lon", "lat", F.explode(_search_cells()).alias("cell")), cells))
    near = _in_space(shared.select("lon", "lat", _greatest_square(at, at, low, high).alias("bound")).groupBy("lon", "lat").agg(F.min("bound").alias("bound")))
    # the margin keeps buildings that are equally near but for rounding
    within = F.col("bound") * (1 + 1e-9) + 1e-3
    # at a side of twice the distance or more, at most two cells along each axis are within it
    near = near.withColumn("reach", F.sqrt(within)).withColumn(
        "level", F.greatest(F.lit(0), F.least(F.lit(len(SIDES) - 1), F.floor(F.log2(SIDES[1] / F.col("reach"))))))
    side = SIDES[0] / F.pow(F.lit(2.0), F.col("level"))
    ends = [_search_cell(F.col("level"), side, *(F.col(c) + sign * F.col("reach") for c in AXES)) for sign in (-1, 1)]
    open_ = near.select("lon", "lat", "bound", ends[0].alias("first"), ends[1].alias("last"))
    for c in AXES:
        open_ = open_.withColumn(f"c{c}", F.explode(F.sequence(f"first.{c}", f"last.{c}")))
    open_ = open_.select("lon", "lat", "bound", F.struct("first.level", *(F.col(f"c{c}").alias(c) for c in AXES)).alias("cell"))

    kept = []
    while True:
        met = _in_space(_in_cells(open_, cells)).withColumn("least", _least_square(at, at, low, high)).filter(F.col("least") <= within)
        met = met.select("lon", "lat", "bound", "cell", "n", "least", _greatest_square(at, at, low, high).alias("greatest"))
        met = met.withColumn("bound", F.least("bound", F.min("greatest").over(Window.partitionBy("lon", "lat"))))
        met = materialise(met.filter(F.col("least") <= within).select("lon", "lat", "bound", "cell", "n"))
        kept.append(met.filter(settled).select("lon", "lat", "cell"))
        many = met.filter(~settled)
        if many.isEmpty():
            break
        parts = (F.struct((F.col("cell.level") + 1).alias("level"), *((F.col("cell")[c] * 2 + i).alias(c) for c, i in zip(AXES, o))) for o in product((0, 1), repeat=3))
        open_ = many.select("lon", "lat", "bound", F.explode(F.array(*parts)).alias("cell"))

    there = _in_cells(placed.select("cell", F.col("lon").alias("to_lon"), F.col("lat").alias("to_lat"), "building"), cells.filter(settled).select("cell"))
    distance = ground_distance(F.col("lon"), F.col("lat"), F.col("to_lon"), F.col("to_lat"))
    found = reduce(DataFrame.union, kept).join(there, "cell").withColumn("distance_m", distance).groupBy("lon", "lat").agg(
        F.min(F.struct(F.round("distance_m", 6).alias("rank"), "building", "distance_m")).alias("best"))
    return points.join(found, ["lon", "lat"], "left").select(
        *(points[c] for c in points.columns if c not in ("lon", "lat")), "lon", "lat", "best.building.fid", "best.building.damage_pct_0m", "best.distance_m")


def _linked_cells(positions: DataFrame, side: float, reach: float) -> DataFrame:
    """``a, b``: pairs of different cells that hold two positions at most ``reach`` apart in a straight line.

    Boxes settle most pairs of cells. The rest are compared position by position if
    there are few, and otherwise divided into smaller cells, until one link is found or none can be.
    """
    ahead = [o for o in product(range(-2, 3), repeat=3) if o > (0, 0, 0)]
    cells = positions.select(_cell(side).alias("a")).distinct()
    offsets = F.array(*(F.struct(*((F.col("a")[c] + i).alias(c) for c, i in zip(AXES, o))) for o in ahead))
    open_ = cells.withColumn("b", F.explode(offsets)).join(cells.select(F.col("a").alias("b")), "b", "left_semi")
    open_ = open_.select("a", "b", F.col("a").alias("in_a"), F.col("b").alias("in_b"))
    links = []
    while True:
        one, other = (_boxes(positions, side).select(*(F.col(c).alias(f"{c}_{k}") for c in ("n", "low", "high")), F.col("cell").alias(f"in_{k}")) for k in "ab")
        corners = [F.col(c) for c in ("low_a", "high_a", "low_b", "high_b")]
        met = open_.join(one, "in_a").join(other, "in_b").filter(_least_square(*corners) <= reach**2)
        met = materialise(met.select("a", "b", "in_a", "in_b", (F.col("n_a") * F.col("n_b")).alias("pairs"), (_greatest_square(*corners) <= reach**2).alias("linked")))
        here, there = (positions.select(_cell(side).alias(f"in_{k}"), F.struct(*AXES).alias(f"at_{k}")) for k in "ab")
        few = met.filter(f"not linked and pairs <= {FEW_PAIRS}").join(here, "in_a").join(there, "in_b")
        few = few.filter(_squares(*(F.col("at_a")[c] - F.col("at_b")[c] for c in AXES)) <= reach**2)
        found = materialise(met.filter("linked").select("a", "b").union(few.select("a", "b")).distinct())
        links.append(found)
        many = met.filter(f"not linked and pairs > {FEW_PAIRS}").join(found, ["a", "b"], "left_anti")
        if many.isEmpty():
            return reduce(DataFrame.union, links).distinct()
        parts = positions.select(_cell(side).alias("cell"), _cell(side / 2).alias("part")).distinct()
        for k in "ab":
            many = many.join(parts.select(F.col("cell").alias(f"in_{k}"), F.col("part").alias(f"part_{k}")), f"in_{k}")
        open_ = many.select("a", "b", F.col("part_a").alias("in_a"), F.col("part_b").alias("in_b"))
        side /= 2


def damage_areas(buildings: DataFrame, distance: float = 1000.0) -> DataFrame:
    """Groups of damaged buildings in which each is at most ``distance`` metres from another one of the group.

    ``buildings`` is as :func:`building_positions` returns it; those without a ``fid`` are left out. Rows with the same
    ``fid`` are one building, wherever they are. Returns the lowest ``fid``, the number of buildings, their mean
    damage and the extremes of their positions. Repeated rows change nothing.

    All buildings of a cell are close enough to be linked, so the links are between cells, and no pairs are
    listed inside a crowded one.
    """
    if distance <= 0:
        raise ValueError("distance must be greater than 0")
    reach = 2 * EARTH_M * math.sin(min(distance / EARTH_M, math.pi) / 2)
    side = reach / math.sqrt(3) * (1 - 1e-9)
    rows = _in_space(buildings.filter("damaged = 1 and fid is not null and lon is not null and lat is not null"))
    rows = materialise(rows.withColumn("cell", _cell(side)))
    places = rows.select("fid", "cell").distinct()
    same = places.join(places.groupBy("fid").agg(F.min("cell").alias("first")), "fid").select(F.col("cell").alias("a"), F.col("first").alias("b"))
    near = _linked_cells(materialise(rows.select(*AXES).distinct()), side, reach)
    areas = connected_components(same.union(near).distinct())
    extremes = [f(c).alias(c) for c, f in (("min_lon", F.min), ("min_lat", F.min), ("max_lon", F.max), ("max_lat", F.max))]
    once = rows.selectExpr("fid", "cell", "damage_pct_0m", "lon as min_lon", "lat as min_lat", "lon as max_lon", "lat as max_lat")
    once = once.groupBy("fid", "damage_pct_0m").agg(F.min("cell").alias("cell"), *extremes)
    single = once.groupBy("fid").agg(F.min("cell").alias("cell"), F.sum("damage_pct_0m").alias("damage"), F.count("damage_pct_0m").alias("n_damage"), *extremes)
    sums = [F.min("fid").alias("fid"), F.sum("n").alias("n"), F.sum("damage").alias("damage"), F.sum("n_damage").alias("n_damage"), *extremes]
    cells = single.withColumn("n", F.lit(1)).groupBy("cell").agg(*sums)
    found = cells.join(areas, F.col("cell") == F.col("node")).groupBy("component").agg(*sums)
    mean = F.when(F.col("n_damage") > 0, F.col("damage").cast("double") / F.col("n_damage"))
    return found.select(F.col("fid").alias("first_fid"), F.col("n").alias("n_buildings"), mean.alias("mean_damage_pct"), "min_lon", "min_lat", "max_lon", "max_lat")
