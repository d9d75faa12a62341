"""Nearest neighbours on the multi-level grid against a brute force over
every pair, with a dense cluster, many points at one exact coordinate,
points across the antimeridian and near a pole."""

import math
import random

from caregrid.functions.columns import EARTH_RADIUS_KM
from caregrid.operators import directory as D
from caregrid.operators.common import checkpointed


def km(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dlat, dlng = p2 - p1, math.radians(b[1]) - math.radians(a[1])
    h = math.sin(dlat / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dlng / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(1.0, max(0.0, h))))


def brute(points, probes, k):
    out = {}
    for pid in probes:
        here = points[pid]
        ranked = sorted((km(here, xy), cid) for cid, xy in points.items() if cid != pid)
        out[pid] = [(r + 1, cid, round(d, 6)) for r, (d, cid) in enumerate(ranked[:k])]
    return out


def test_nearest_matches_brute_force_on_clustered_points(spark):
    rnd = random.Random(7)
    points = {}
    for i in range(300):  # dense cluster inside one one-degree cell
        points[f"c{i:04d}"] = (40.1 + rnd.random() * 0.05, -74.1 + rnd.random() * 0.05)
    for i in range(30):  # one exact coordinate shared by many points
        points[f"d{i:04d}"] = (40.12, -74.08)
    for i in range(40):  # sparse points elsewhere, across the antimeridian and near the pole
        points[f"s{i:04d}"] = (rnd.uniform(-60, 60), rnd.uniform(-180, 180))
    points["e0001"], points["e0002"] = (10.0, 179.95), (10.0, -179.97)
    points["p0001"], points["p0002"] = (89.9, 10.0), (89.95, -170.0)
    probe_ids = ["c0000", "c0150", "d0000", "d0017", "s0003", "s0021", "e0001", "p0001"]
    pts = spark.createDataFrame([(i, la, lo) for i, (la, lo) in points.items()], "id string, lat double, lng double")
    probes = pts.filter(pts.id.isin(probe_ids))
    got = {}
    for r in D.nearest_neighbors(probes, pts, k=5).collect():
        got.setdefault(r.probe_id, []).append((r.rank, r.neighbor_id, round(r.distance_km, 6)))
    assert {p: sorted(v) for p, v in got.items()} == brute(points, probe_ids, 5)


def test_no_round_sends_points_through_the_driver(spark, monkeypatch):
    plans = []

    def kept(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpointed(df)

    monkeypatch.setattr(D, "checkpointed", kept)
    pts = spark.createDataFrame([(f"p{i}", i * 0.5, i * 1.0) for i in range(40)], "id string, lat double, lng double")
    assert D.nearest_neighbors(pts, pts, k=2).count() == 80
    assert plans and not any("Broadcast" in plan for plan in plans)


def test_candidates_are_paired_once_a_round(spark, monkeypatch):
    plans = []

    def kept(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return checkpointed(df)

    monkeypatch.setattr(D, "checkpointed", kept)
    # Made-up points: one without an id, one listed twice, and two at one place.
    pts = spark.createDataFrame([(None, 1.0, 1.0), ("a", 1.0, 1.1), ("a", 1.0, 1.1), ("b", 1.0, 1.3), ("c", 1.0, 1.3), ("d", 2.0, 2.0)],
                                "id string, lat double, lng double")
    found = D.nearest_neighbors(pts.where("id in ('b', 'd')"), pts, k=2).collect()
    assert sorted((r.probe_id, r.rank, r.neighbor_id) for r in found) == [("b", 1, "c"), ("b", 2, "a"), ("d", 1, "b"), ("d", 2, "c")]
    paired = ["row_number" in plan and "ASIN" in plan for plan in plans]
    assert any(paired) and not any(pairs and "_final" in plan for pairs, plan in zip(paired, plans))
