"""Distances between schools and lasting speed changes, on small made-up tables."""

import datetime as dt
import math
import random

import pytest

from conftest import table
from schoolpulse.plans import proximity, shifts


def km(a, b):
    """Distance by the angle between two points in space."""
    point = lambda lat, lon: (math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat))
    p, q = (point(*map(math.radians, x)) for x in (a, b))
    return 2 * 6371 * math.asin(min(1, math.dist(p, q) / 2))


def master(spark, places):
    return table(spark, "school_master", [{"school_id_global": i, "latitude": lat, "longitude": lon, "connectivity": c} for i, lat, lon, c in places])


def test_distances_equal_all_pairs(spark):
    rng = random.Random(4)
    places = [(0.0, 180.0), (0.0, -180.0), (0.01, -179.995), (90.0, 12.0), (90.0, -50.0), (89.99, 100.0), (-90.0, 0.0), (0.0, 0.0), (-0.0, 0.0)]
    places += [(rng.gauss(-1.3, 0.03), rng.gauss(36.8, 0.03)) for _ in range(150)] + [(-1.3, 36.8)] * 60
    places += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(80)]
    rows = [(f"s{n:03}", *place, rng.choice([" YES ", "yes", "no", None, "no", "no"])) for n, place in enumerate(places)]
    missing = [("null", None, 1.0, "yes"), ("nan", float("nan"), 1.0, "yes"), ("far", 0.0, 180.5, "yes"), ("low", -91.0, 0.0, "yes")]
    found = {r.school_id_global: tuple(r)[1:] for r in proximity.school_proximity(master(spark, rows + missing)).collect()}
    assert len(found) == len(rows) + 4 and all(found[m[0]] == (None,) * 5 for m in missing)
    for i, lat, lon, _ in rows:
        others = [(km((lat, lon), (a, b)), j, c) for j, a, b, c in rows if j != i]
        assert found[i][:3] == tuple(sum(d <= r for d, _, _ in others) for r in (1, 2, 3)), i
        distance, nearest = min((round(d, 6), j) for d, j, c in others if c and c.strip().lower() == "yes")
        assert found[i][3] == nearest and found[i][4] == pytest.approx(distance, abs=1e-5), i


def test_the_only_connected_school_has_no_nearest(spark):
    found = {r.school_id_global: tuple(r)[1:] for r in proximity.school_proximity(master(spark, [("a", 10.0, 10.0, "yes"), ("b", -10.0, -170.0, "no")])).collect()}
    assert found["a"] == (0, 0, 0, None, None)
    assert found["b"][3] == "a" and found["b"][4] == pytest.approx(math.pi * 6371)
    assert [tuple(r)[1:] for r in proximity.school_proximity(master(spark, [("a", 1.0, 1.0, None)])).collect()] == [(0, 0, 0, None, None)]
    assert proximity.school_proximity(master(spark, [])).isEmpty()


def daily(spark, schools):
    rows = [(s, dt.date(2024, 1, 1) + dt.timedelta(days=3 * n), v) for s, speeds in schools.items() for n, v in enumerate(speeds)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "school_id_global string, date date, avg_download_mbps double")


def test_shifts_by_hand(spark):
    schools = {
        "faster": [10.0] * 6 + [30.0] * 7, "slower": [None, 9.0, 11.0, 9.0, 11.0, 10.0, 1.0, 3.0, 2.0, None, 1.0, 3.0], "same": [10.1] * 20,
        "few": [1.0] * 5 + [9.0] * 4, "early": [50.0] * 2 + [1.0] * 10, "tie": [0.1, 0.7, 0.7, 0.7, 0.7, 0.7, 0.7, 0.7, 0.7, 0.7, 0.1]}
    found = {r.school_id_global: tuple(r)[1:] for r in shifts.speed_shifts(daily(spark, schools)).collect()}
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=3 * n)
    assert set(found) == {"faster", "slower", "early", "tie"}
    assert found["faster"] == (day(6), 6, 7, pytest.approx(10.0), pytest.approx(30.0), pytest.approx(1.0))
    assert found["slower"] == (day(6), 5, 5, pytest.approx(10.0), pytest.approx(2.0), pytest.approx(1 - 8 / 168))
    assert found["early"][:3] == (day(5), 5, 7) and found["tie"][:3] == (day(5), 5, 6)


def test_shifts_equal_a_trial_of_all_splits(spark):
    rng = random.Random(2)
    schools = {f"s{n}": [rng.gauss(20, 5) + 8 * (d > 12) for d in range(rng.randrange(8, 40))] for n in range(60)}
    found = {r.school_id_global: r for r in shifts.speed_shifts(daily(spark, schools)).collect()}
    apart = lambda values: sum((v - sum(values) / len(values)) ** 2 for v in values)
    assert set(found) == {s for s, speeds in schools.items() if len(speeds) >= 10}
    for s, row in found.items():
        speeds = schools[s]
        least, at = min((apart(speeds[:n]) + apart(speeds[n:]), n) for n in range(5, len(speeds) - 4))
        assert row.days_before == at and row.share_explained == pytest.approx(1 - least / apart(speeds))


def test_no_task_holds_all_places_to_count_those_close_by(spark, capsys):
    places = spark.range(3).selectExpr("id / 100 lat", "0D lon", "1L schools").withColumn("cell", proximity._cell())
    near = proximity._close_by(places)
    near.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert sorted(tuple(r)[2:] for r in near.collect()) == [(1, 2, 3), (1, 2, 3), (1, 3, 3)]
