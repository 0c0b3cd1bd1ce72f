"""Areas of the plane, each given by its rings: whether two meet, and how much of some lies in others.

An area is filled by the even-odd rule over all its rings, so holes are outside
and neither the order nor the direction of rings matters. Edges belong to it.
"""

from __future__ import annotations

import numpy as np

Rings = list[np.ndarray]  # one (n, 2) array of positions each


def _edges(rings: Rings) -> tuple[np.ndarray, np.ndarray]:
    """Start and end points of all edges; a ring that does not repeat its first position is closed."""
    return np.concatenate(rings), np.concatenate([np.roll(r, -1, axis=0) for r in rings])


def _side(a: np.ndarray, b: np.ndarray, p: np.ndarray) -> np.ndarray:
    """On which side of the line from ``a`` to ``b`` each ``p`` lies: 1, -1, or 0 on it."""
    return np.sign((b[..., 0] - a[..., 0]) * (p[..., 1] - a[..., 1]) - (b[..., 1] - a[..., 1]) * (p[..., 0] - a[..., 0]))


def _edges_meet(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> bool:
    b1, b2 = b
    low, high = np.minimum(b1, b2), np.maximum(b1, b2)
    for p, q in zip(*a):
        # segments meet when their boxes do and neither lies wholly on one side of the other
        near = np.all((low <= np.maximum(p, q)) & (high >= np.minimum(p, q)), axis=1)
        if near.any():
            c, d = b1[near], b2[near]
            crossed = (_side(p, q, c) * _side(p, q, d) <= 0) & (_side(c, d, p) * _side(c, d, q) <= 0)
            if crossed.any():
                return True
    return False


def _inside(point: np.ndarray, edges: tuple[np.ndarray, np.ndarray]) -> bool:
    """Even-odd rule: a ray to the right crosses the edges an odd number of times."""
    (x, y), (a, b) = point, edges
    a, b = a[(a[:, 1] > y) != (b[:, 1] > y)], b[(a[:, 1] > y) != (b[:, 1] > y)]
    at = a[:, 0] + (y - a[:, 1]) * (b[:, 0] - a[:, 0]) / (b[:, 1] - a[:, 1])
    return int((x < at).sum()) % 2 == 1


def areas_meet(a: Rings, b: Rings) -> bool:
    """Whether the areas share at least one point."""
    a, b = [r for r in a if len(r)], [r for r in b if len(r)]
    if not a or not b:
        return False
    ea, eb = _edges(a), _edges(b)
    # without a meeting of edges, every ring lies wholly inside or outside the other area
    return (_edges_meet(ea, eb) if len(ea[0]) <= len(eb[0]) else _edges_meet(eb, ea)) or any(
        _inside(r[0], eb) for r in a) or any(_inside(r[0], ea) for r in b)


def _touched(low: np.ndarray, size: float, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which squares, given by their lower left corners, an edge from ``a`` to ``b`` touches or very nearly so."""
    low = low[:, None, :]
    near = np.all((np.minimum(a, b) <= low + size) & (np.maximum(a, b) >= low), axis=2)
    run = b - a
    side = [run[:, 0] * (low[..., 1] + dy - a[:, 1]) - run[:, 1] * (low[..., 0] + dx - a[:, 0]) for dx in (0, size) for dy in (0, size)]
    close = 1e-12 * size * (np.abs(run).max(axis=1) + size)
    apart = np.all([s > close for s in side], axis=0) | np.all([s < -close for s in side], axis=0)
    return np.any(near & ~apart, axis=1)


def cover(rings: Rings, depth: int = 4) -> list[tuple[int, int, int, bool]]:
    """Squares that cover an area: ``(level, column, row, inner)``, with sides of ``2 ** -level``.

    Starting with squares as large as the area, those that its edges touch are divided into four, up to ``depth``
    times. Inner squares lie wholly in the area. No two squares overlap.
    """
    rings = [r for r in rings if len(r)]
    if not rings:
        return []
    a, b = edges = _edges(rings)
    extent = float((a.max(axis=0) - a.min(axis=0)).max())
    level = int(np.clip(np.floor(-np.log2(extent)), -8, 40)) if extent else 40 - depth
    first, last = (np.floor(c * 2.0**level).astype(int) for c in (a.min(axis=0), a.max(axis=0)))
    cells = np.array([(x, y) for x in range(first[0], last[0] + 1) for y in range(first[1], last[1] + 1)])
    found = []
    for at in range(level, level + depth + 1):
        size = 2.0**-at
        border = _touched(cells * size, size, a, b)
        found += [(at, int(x), int(y), True) for x, y in cells[~border] if _inside((np.array([x, y]) + 0.5) * size, edges)]
        cells = cells[border]
        if at < level + depth:
            cells = (2 * cells[:, None, :] + np.array([(0, 0), (0, 1), (1, 0), (1, 1)])).reshape(-1, 2)
    return found + [(level + depth, int(x), int(y), False) for x, y in cells]


def edge_table(rings: Rings) -> np.ndarray:
    """All edges as rows ``x1, y1, x2, y2`` with ``x1 <= x2``; upright edges enclose nothing and are left out."""
    rings = [r for r in rings if len(r)]
    if not rings:
        return np.empty((0, 4))
    edges = np.hstack(_edges(rings)).astype(float)
    edges = edges[edges[:, 0] != edges[:, 2]]
    swap = edges[:, 0] > edges[:, 2]
    edges[swap] = edges[swap][:, [2, 3, 0, 1]]
    return edges


def _heights(edges: np.ndarray, x: np.ndarray) -> np.ndarray:
    x1, y1, x2, y2 = edges.T
    return y1 + (x - x1) * (y2 - y1) / (x2 - x1)


def _active(edges: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (slab, edge) for every edge that runs through a slab between two neighbouring cuts."""
    low, high = np.searchsorted(cuts, np.clip(edges[:, [0, 2]], cuts[0], cuts[-1])).T
    spans = high - low
    edge = np.repeat(np.arange(len(edges)), spans)
    slab = np.arange(spans.sum()) - np.repeat(np.cumsum(spans) - spans, spans) + np.repeat(low, spans)
    return slab, edge


def _crossings(edges: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Where edges cross each other between two neighbouring cuts."""
    slab, edge = _active(edges, cuts)
    left, right = _heights(edges[edge], cuts[slab]), _heights(edges[edge], cuts[slab + 1])
    order = np.lexsort((right, left, slab))
    slab, left, right = slab[order], left[order], right[order]
    # edges of a slab that stand in the same order on both sides don't cross
    mixed = np.unique(slab[1:][(slab[1:] == slab[:-1]) & (right[1:] < right[:-1])])
    found = [np.empty(0)]
    for s, a, b in zip(mixed, np.searchsorted(slab, mixed), np.searchsorted(slab, mixed, "right")):
        gap_left, gap_right = np.subtract.outer(left[a:b], left[a:b]), np.subtract.outer(right[a:b], right[a:b])
        cross = (gap_left < 0) & (gap_right > 0)
        part = gap_left[cross] / (gap_left[cross] - gap_right[cross])
        found.append(cuts[s] + part * (cuts[s + 1] - cuts[s]))
    return np.concatenate(found)


def covered_area(edges: np.ndarray, shape: np.ndarray, cover: np.ndarray, x_from: float, x_to: float) -> tuple[float, float]:
    """Area of the union of some shapes between two values of x, and how much of it lies in the union of others.

    ``edges`` holds the edges of all shapes (:func:`edge_table`), ``shape`` the shape's number for each and
    ``cover`` whether that shape belongs to the others. The strip is cut at every corner and every crossing.
    Between two cuts the edges keep their order and the length covered on an upright line
    changes evenly, so the line in the middle gives the exact area.
    """
    inside = (edges[:, 0] < x_to) & (edges[:, 2] > x_from)
    edges, shape, cover = edges[inside], shape[inside], cover[inside]
    if not len(edges) or x_from >= x_to:
        return 0.0, 0.0
    cuts = np.unique(np.clip(np.r_[edges[:, 0], edges[:, 2], x_from, x_to], x_from, x_to))
    cuts = np.unique(np.r_[cuts, np.clip(_crossings(edges, cuts), x_from, x_to)])
    slab, edge = _active(edges, cuts)
    height = _heights(edges[edge], (cuts[slab] + cuts[slab + 1]) / 2)
    # from below, the edges of one shape lead into it and out of it by turns
    order = np.lexsort((height, shape[edge], slab))
    slab, edge, height = slab[order], edge[order], height[order]
    first = np.flatnonzero(np.r_[True, (slab[1:] != slab[:-1]) | (shape[edge][1:] != shape[edge][:-1])])
    place = np.arange(len(slab)) - np.repeat(first, np.diff(np.r_[first, len(slab)]))
    step = np.where(place % 2 == 0, 1, -1)
    order = np.lexsort((height, slab))
    slab, height, step, cover = slab[order], height[order], step[order], cover[edge][order]
    within, covered = np.cumsum(np.where(cover, 0, step))[:-1] > 0, np.cumsum(np.where(cover, step, 0))[:-1] > 0
    piece = np.diff(height) * (cuts[slab + 1] - cuts[slab])[:-1] * (slab[1:] == slab[:-1])
    return float(piece[within].sum()), float(piece[within & covered].sum())
