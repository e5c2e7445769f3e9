"""Plain-Python computations that check jobs SQL cannot state easily."""

from __future__ import annotations

import json
import math


def polygons_of(geometry_text):
    if geometry_text is None:
        return []
    g = json.loads(geometry_text)
    if g.get("type") == "Polygon":
        return [g["coordinates"]]
    if g.get("type") == "MultiPolygon":
        return g["coordinates"]
    return []


def ring_area(ring):
    n = len(ring)
    s = 0.0
    for i in range(n):
        x1, y1 = ring[i][0], ring[i][1]
        x2, y2 = ring[(i + 1) % n][0], ring[(i + 1) % n][1]
        s += x1 * y2 - x2 * y1
    return abs(s) / 2 if n >= 3 else 0.0


def on_segment(px, py, x1, y1, x2, y2, tol=1e-12):
    cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
    return (abs(cross) <= tol and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2))


def in_ring(px, py, ring):
    inside = False
    for i in range(len(ring) - 1):
        x1, y1 = ring[i][0], ring[i][1]
        x2, y2 = ring[i + 1][0], ring[i + 1][1]
        if (y1 > py) != (y2 > py):
            xc = x1 + (py - y1) * (x2 - x1) / (y2 - y1)
            if px < xc:
                inside = not inside
    return inside


def polygon_holds(px, py, poly):
    for ring in poly:
        for i in range(len(ring) - 1):
            if on_segment(px, py, ring[i][0], ring[i][1], ring[i + 1][0], ring[i + 1][1]):
                return True
    if not poly or not in_ring(px, py, poly[0]):
        return False
    return not any(in_ring(px, py, h) for h in poly[1:])


def haversine(lat1, lon1, lat2, lon2, r=6371008.8):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dphi, dl = p2 - p1, math.radians(lon2 - lon1)
    a = math.sin(dphi / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * r * math.asin(math.sqrt(min(1.0, max(0.0, a))))


def components(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for node, key in pairs:
        if key is None:
            continue
        if key in by_key:
            a, b = find(node), find(by_key[key])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_key[key] = node
    out = {}
    for n in nodes:
        out[n] = find(n)
    # label = smallest member
    smallest = {}
    for n, root in out.items():
        smallest[root] = min(smallest.get(root, n), n)
    return {n: smallest[out[n]] for n in nodes}
