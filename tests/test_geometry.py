import json
import struct

import pytest
from civicprep.plans import geometry_jobs as gj
from tests.compare import assert_same_rows


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_flood_zones_match_sql(spark, request, which, out_dir):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(gj.flood_zone_load(spark, data_dir, out_dir=out_dir), data_dir, gj.FLOOD_ZONE_LOAD_SQL)
    assert_same_rows(gj.flood_zone_counts(spark, data_dir), data_dir, gj.FLOOD_ZONE_COUNTS_SQL)


def _brute_wkb(g):
    # independent encoder for the test
    def ring(r):
        return struct.pack("<I", len(r)) + b"".join(struct.pack("<dd", float(p[0]), float(p[1])) for p in r)

    def poly(rs):
        return struct.pack("<BII", 1, 3, len(rs)) + b"".join(ring(r) for r in rs)

    if g.get("type") == "Point":
        return struct.pack("<BIdd", 1, 1, *map(float, g["coordinates"][:2]))
    if g.get("type") == "Polygon":
        return poly(g["coordinates"])
    if g.get("type") == "MultiPolygon":
        return struct.pack("<BII", 1, 6, len(g["coordinates"])) + b"".join(poly(p) for p in g["coordinates"])
    return None


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_outline_wkb_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = sorted((r.geo_id, bytes(r.wkb) if r.wkb else None, r.n_positions, r.valid)
                 for r in gj.geojson_outline_wkb(spark, data_dir).collect())
    shapes = spark.read.parquet(f"{data_dir}/geo_shapes.parquet").filter("relationship_type = 'coordinates_geojson'").collect()
    exp = []
    for s in shapes:
        try:
            g = json.loads(s.value)
            b = _brute_wkb(g)
        except (ValueError, KeyError, TypeError):
            b = None
        n = 0
        if b is not None:
            n = 1 if g["type"] == "Point" else sum(len(r) for r in g["coordinates"]) if g["type"] == "Polygon" else \
                sum(len(r) for p in g["coordinates"] for r in p)
        exp.append((s.geo_id, b, n, b is not None))
    assert got == sorted(exp)


def test_flood_bounds_cover_rows(spark, sf001):
    out = gj.flood_shape_bounds(spark, sf001)
    n = spark.read.parquet(f"{sf001}/flood_shapes.parquet").filter("shape is not null").count()
    rows = out.collect()
    assert len(rows) == n
    assert all(r.valid for r in rows)
    assert {r.geometry_type for r in rows} <= {"Polygon", "MultiPolygon", "LineString"}


def _inside(px, py, rings):
    crossings = 0
    for r in rings:
        n = len(r)
        for i in range(n):
            (x1, y1), (x2, y2) = r[i][:2], r[(i + 1) % n][:2]
            if (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1) == 0 and min(x1, x2) <= px <= max(x1, x2) \
                    and min(y1, y2) <= py <= max(y1, y2):
                return True
            if (y1 > py) != (y2 > py) and px < (x2 - x1) * (py - y1) / (y2 - y1) + x1:
                crossings += 1
    return crossings % 2 == 1


def test_storm_damage_by_tract_brute_force(spark, request):
    import re
    from civicprep.plans import storm_jobs
    for which in ("sf001", "odd_dir"):
        data_dir = request.getfixturevalue(which)
        got = {r.geo_id: r.asDict() for r in storm_jobs.storm_damage_by_tract(spark, data_dir).collect()}
        points = [p for p in storm_jobs.storm_points(spark, data_dir).collect() if p.location is not None]
        shapes = spark.read.parquet(f"{data_dir}/geo_shapes.parquet").filter(
            "relationship_type = 'coordinates_geojson'").collect()
        hits = {}
        for s in shapes:
            if not re.fullmatch(r"geoId/[0-9]{11}", s.geo_id):
                continue
            g = json.loads(s.value)
            if g.get("type") not in ("Polygon", "MultiPolygon"):
                continue
            rings = g["coordinates"] if g["type"] == "Polygon" else [r for p in g["coordinates"] for r in p]
            for p in points:
                x, y = struct.unpack_from("<dd", bytes(p.location), 5)
                if _inside(x, y, rings):
                    hits.setdefault(s.geo_id, {})[p.item_number] = p
        assert set(got) == set(hits)

        def total(vals):
            vals = [v for v in vals if v is not None]
            return sum(vals) if vals else None

        def strongest(ps):
            rated = [(int(p.ef_rating[2]), p.ef_rating) for p in ps if p.ef_rating and re.fullmatch(r"EF[0-5]", p.ef_rating)]
            return max(rated)[1] if rated else None

        for geo_id, by_item in hits.items():
            ps = list(by_item.values())
            assert got[geo_id] == {
                "geo_id": geo_id, "n_points": len(ps), "n_events": len({p.event_id for p in ps if p.event_id is not None}),
                "deaths": total(p.deaths for p in ps), "injuries": total(p.injuries for p in ps),
                "max_rating": strongest(ps),
            }
