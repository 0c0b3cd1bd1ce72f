import math
import random
from decimal import Decimal

import pytest

from civicprep.operators import proximity

BUILDINGS = "fid long, damaged int, damage_pct_0m decimal(12,6), lon double, lat double"


def _metres(a, b):
    (lon, lat), (to_lon, to_lat) = (map(math.radians, p) for p in (a, b))
    h = math.sin((to_lat - lat) / 2) ** 2 + math.cos(lat) * math.cos(to_lat) * math.sin((to_lon - lon) / 2) ** 2
    return 2 * 6371000 * math.asin(min(1, math.sqrt(h)))


def _nearest(point, buildings):
    last = lambda v: (v is None, v or 0)
    if None in point or not buildings:
        return None, None, None
    d, *_, b = min((round(_metres(point, b[3:]), 6), last(b[0]), last(b[2]), i, b) for i, b in enumerate(buildings))
    return b[0], b[2], pytest.approx(d, abs=1e-5)


def _areas(buildings, distance):
    rows = sorted({b for b in buildings if b[1] == 1 and b[0] is not None}, key=repr)
    group = list(range(len(rows)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(rows):
        for j, b in enumerate(rows[:i]):
            if a[0] == b[0] or _metres(a[3:], b[3:]) <= distance:
                group[top(i)] = top(j)
    areas = {}
    for i, r in enumerate(rows):
        areas.setdefault(top(i), []).append(r)
    found = []
    for area in areas.values():
        damage = [float(p) for _, p in {(r[0], r[2]) for r in area} if p is not None]
        lon, lat = [r[3] for r in area], [r[4] for r in area]
        mean = pytest.approx(sum(damage) / len(damage)) if damage else None
        found.append((min(r[0] for r in area), len({r[0] for r in area}), mean, min(lon), min(lat), max(lon), max(lat)))
    return sorted(found, key=lambda r: r[0])


def _made_up(seed, n, spread):
    r = random.Random(seed)
    centres = [(-104.9, 39.7), (179.9999, -16.5), (-179.9999, -16.5), (20.0, 89.9999), (2.3, 48.8)]
    rows = []
    for i in range(n):
        x, y = r.choice(centres)
        rows.append((r.choice([i, i, i, i - 1, None]), r.choice([1, 1, 1, 0, None]), r.choice([None, Decimal(r.randrange(99)).quantize(Decimal("1.000000"))]),
                     x + r.gauss(0, spread), min(y + r.gauss(0, spread), 90.0)))
    return rows + rows[: n // 5]


@pytest.mark.parametrize("few_pairs, spread, distance", [(1000, 0.05, 1000.0), (3, 0.01, 400.0)])
def test_areas_equal_links_between_all_pairs(spark, monkeypatch, few_pairs, spread, distance):
    monkeypatch.setattr(proximity, "FEW_PAIRS", few_pairs)  # 3: crowded cells are divided
    rows = _made_up(1, 250, spread)
    got = proximity.damage_areas(spark.createDataFrame(rows, BUILDINGS), distance).collect()
    assert sorted(map(tuple, got), key=lambda r: r[0]) == _areas(rows, distance)
    assert len(got) > 5


def test_nearest_equals_a_search_of_all_buildings(spark):
    rows = _made_up(2, 200, 0.05) + [(7, 1, None, 10.01, 45.0), (6, 0, None, 9.99, 45.0), (6, 0, Decimal("2.000000"), 9.99, 45.0)]
    r = random.Random(3)
    points = [(b[3] + r.gauss(0, 0.01), b[4]) for b in rows[:60]] + [(r.uniform(-180, 180), r.uniform(-90, 90)) for _ in range(60)]
    points += [(10.0, 45.0), (10.0, 45.0), (None, 1.0)]
    frame = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "item long, lon double, lat double")
    got = proximity.nearest_buildings(frame, spark.createDataFrame(rows, BUILDINGS))
    found = {x.item: (x.fid, x.damage_pct_0m, x.distance_m) for x in got.collect()}
    assert found == {i: _nearest(p, rows) for i, p in enumerate(points)}
    assert found[len(points) - 2][:2] == (6, Decimal("2.000000"))


def test_no_buildings(spark):
    none = spark.createDataFrame([], BUILDINGS)
    points = spark.createDataFrame([(1, 2.0, 3.0)], "item long, lon double, lat double")
    assert [(r.item, r.fid, r.distance_m) for r in proximity.nearest_buildings(points, none).collect()] == [(1, None, None)]
    assert proximity.damage_areas(none).isEmpty()


def _rows_made(plan):
    """The most rows that any step of a finished plan put out."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return _rows_made(plan.executedPlan())
    below = [plan.plan()] if kind.endswith("QueryStageExec") else [plan.children().apply(i) for i in range(plan.children().size())]
    made = plan.metrics().get("numOutputRows")
    return max([made.get().value() if made.isDefined() else 0, *map(_rows_made, below)])


def test_search_among_dense_buildings_meets_few_of_them(spark, monkeypatch):
    monkeypatch.setattr(proximity, "materialise", lambda df: df)  # keeps all steps in one plan
    r = random.Random(4)
    buildings = [(i, 1, None, r.uniform(10, 10.1), r.uniform(45, 45.1)) for i in range(20_000)]
    points = [(r.uniform(10, 10.1), r.uniform(45, 45.1)) for _ in range(1000)]
    found = proximity.nearest_buildings(spark.createDataFrame(points, "lon double, lat double"), spark.createDataFrame(buildings, BUILDINGS))
    plan = found._jdf.queryExecution().executedPlan()
    found._jdf.queryExecution().toRdd().count()
    assert _rows_made(plan) <= len(proximity.SIDES) * (len(points) + len(buildings))
