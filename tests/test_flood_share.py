import json
import random

import numpy as np
import pytest

from civicprep.functions import polygons
from civicprep.operators import flood_exposure, geometry

RECORDS = "archive string, layer string, record_no long, shape binary, attributes struct<FLD_ZONE string, SFHA_TF string>"
OUTLINES = "geo_id string, relationship_type string, value string"


def _box(x, y, w, h):
    return [[x, y], [x + w, y], [x + w, y + h], [x, y + h], [x, y]]


def _outline(tract, *polygons_):
    value = {"type": "MultiPolygon", "coordinates": polygons_}
    return f"geoId/{tract:011d}", "coordinates_geojson", json.dumps(value)


def _shares(spark, outlines, areas, **kw):
    tracts = geometry.tract_outlines(spark.createDataFrame(outlines, OUTLINES))
    found = flood_exposure.hazard_shares(tracts, spark.createDataFrame(areas, RECORDS), **kw).collect()
    return {int(r.geo_id[6:]): (r.n_areas, round(r.hazard_share, 9)) for r in found}


@pytest.mark.parametrize("turn", [0.0, 0.3])
def test_covered_area_equals_a_count_of_grid_squares(turn):
    r = random.Random(4)
    rotation = np.array([[np.cos(turn), np.sin(turn)], [-np.sin(turn), np.cos(turn)]])
    for _ in range(60):
        grid = {False: np.zeros((12, 12), bool), True: np.zeros((12, 12), bool)}
        edges, shape, cover = [], [], []
        for i in range(8):
            is_cover, filled = i % 2 == 1, np.zeros((12, 12), int)
            rings = []
            for _ in range(r.randrange(1, 4)):
                x, y = r.randrange(11), r.randrange(11)
                w, h = r.randrange(1, 12 - x), r.randrange(1, 12 - y)
                filled[x : x + w, y : y + h] += 1
                rings.append(np.array(_box(x, y, w, h), float)[:: r.choice([1, -1])])
            grid[is_cover] |= filled % 2 == 1
            e = polygons.edge_table([ring @ rotation for ring in rings])
            edges.append(e), shape.append(np.full(len(e), i)), cover.append(np.full(len(e), is_cover))
        land, covered = polygons.covered_area(np.concatenate(edges), np.concatenate(shape), np.concatenate(cover), -20, 20)
        assert (round(land, 6), round(covered, 6)) == (grid[False].sum(), (grid[False] & grid[True]).sum())
