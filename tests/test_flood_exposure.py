import json

import numpy as np
import pytest

from civicprep.functions import polygons


def _square(x, y, size):
    return [[x, y], [x, y + size], [x + size, y + size], [x + size, y], [x, y]]


@pytest.mark.parametrize("other, meets", [
    ([_square(9, 9, 2)], True),  # edges cross
    ([_square(10, 0, 1)], True),  # one edge in common
    ([_square(10, 10, 1)], True),  # one corner in common
    ([_square(1, 1, 1)], True),  # wholly inside
    ([_square(-5, -5, 30)], True),  # wholly around
    ([_square(5, 5, 1)], False),  # in the hole
    ([_square(4, 4, 3)], True),  # fills the hole up to its edge
    ([_square(-5, -5, 30), _square(-1, -1, 12)], False),  # around, with a hole of its own
    ([_square(11, 0, 1)], False),
])
def test_areas_meet(other, meets):
    area = [np.array(r, float) for r in (_square(0, 0, 10), _square(4, 4, 3))]
    other = [np.array(r, float) for r in other]
    for a, b in ((area, other), (other, area)):
        assert polygons.areas_meet(a, b) == meets
        assert polygons.areas_meet([r[::-1] for r in a], [np.roll(r[:-1], 2, axis=0) for r in b]) == meets
