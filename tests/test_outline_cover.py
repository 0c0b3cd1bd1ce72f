import numpy as np
import pytest
from pyspark.sql import functions as F

from civicprep.functions import polygons
from civicprep.operators import geometry


def _star(rng, x, y, size, n):
    """A made-up outline with ``n`` corners around a place."""
    angle = np.sort(rng.uniform(0, 2 * np.pi, n))
    reach = rng.uniform(0.2, 1, n) * size
    return np.column_stack([x + reach * np.cos(angle), y + reach * np.sin(angle)])


def test_cover_holds_every_point_inside_once():
    rng = np.random.default_rng(2)
    for size in (1e-4, 0.03, 1.0, 9.0):
        rings = [_star(rng, 7, -3, size, 40), _star(rng, 7, -3, size / 5, 9)]
        cells = polygons.cover(rings)
        squares = {c[:3]: c[3] for c in cells}
        assert len(squares) == len(cells) < 1500 and any(squares.values())
        for p in rng.uniform([7 - size, -3 - size], [7 + size, -3 + size], (400, 2)):
            hit = [inner for (level, x, y), inner in squares.items() if tuple(np.floor(p * 2.0**level)) == (x, y)]
            inside = polygons._inside(p, polygons._edges(rings))
            assert hit in ([True], [False]) if inside else hit in ([], [False])
    assert polygons.cover([]) == [] and polygons.cover([np.array([[1.0, 2.0]])])


@pytest.mark.parametrize("n_outlines", [0, 30])
def test_points_in_outlines_equal_a_test_of_all_pairs(spark, n_outlines):
    rng = np.random.default_rng(3)
    rings = [[_star(rng, *rng.uniform(-2, 2, 2), rng.choice([0.01, 0.3, 2.0]), 12).tolist()] for _ in range(n_outlines)]
    corners = [tuple(r[0][0]) for r in rings]  # on an edge counts as inside
    points = [tuple(p) for p in rng.uniform(-2, 2, (500, 2)).tolist()] + corners
    p = spark.createDataFrame([(i, *xy) for i, xy in enumerate(points)], "id int, px double, py double")
    o = spark.createDataFrame([(str(i), r) for i, r in enumerate(rings)], "name string, rings array<array<array<double>>>")
    got = sorted((r.id, int(r.name)) for r in geometry.points_in_outlines(p, o).select("id", F.col("name")).collect())
    one = lambda xy, r: polygons.areas_meet([np.array([xy])], [np.array(r[0])])
    assert got == [(i, j) for i, xy in enumerate(points) for j, r in enumerate(rings) if one(xy, r)]
