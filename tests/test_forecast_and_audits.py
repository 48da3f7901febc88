"""Medians, drop-off forecast, registry audit and programme tracking on small made-up tables."""

import datetime as dt
import random
import statistics
from collections import defaultdict

from conftest import table, utc
from schoolpulse.operators.medians import exact_medians
from schoolpulse.plans import forecast, qos, registry


def test_medians_are_exact(spark):
    rng = random.Random(6)
    rows = [(rng.choice(["a", "b", None]), rng.choice([1, 2]), rng.choice([None, 0.0, -3.5, rng.gauss(50, 40), 1e9, 7.25]), rng.randrange(4)) for _ in range(3000)]
    rows += [("one", 1, 4.0, 1), ("none", 1, None, 2), ("two", 1, 1.0, 1), ("two", 1, 2.0, 4)]
    found = exact_medians(spark.createDataFrame(rows, "k string, `_value` int, x double, n int"), ["k", "_value"], ["x", "n"])
    groups = defaultdict(lambda: ([], []))
    for k, v, x, n in rows:
        groups[k, v][0].extend([] if x is None else [x])
        groups[k, v][1].append(n)
    want = {key: tuple(statistics.median(v) if v else None for v in both) for key, both in groups.items()}
    assert {(r.k, r["_value"]): (r.x, r.n) for r in found.collect()} == want


def school_tests(rng, schools, end):
    """Made-up tests: schools test on most days until their last one; those that test ever more rarely are the ones that stop."""
    rows, n = [], 0
    for s in range(schools):
        day, stop = dt.datetime(2024, 1, 1, 9), dt.datetime(2024, 3, 1) + dt.timedelta(days=rng.randrange(700))
        while day < min(stop, end):
            n += 1
            rows.append({"id": n, "global_school_id": f"s{s}", "source": "DesktopApp", "created_at": day})
            day += dt.timedelta(days=1 if stop - day > dt.timedelta(days=45) else rng.randrange(4, 15), minutes=rng.randrange(60))
    return rows


def test_risk_is_learned_from_before_the_cutoff(spark):
    cutoff = "2025-01-15 00:00:00"
    rows = school_tests(random.Random(1), 220, dt.datetime(2025, 5, 1))
    rows += [{"id": 900_001, "global_school_id": "edge-in", "source": "DesktopApp", "created_at": utc(2024, 12, 24, 0, 0, 1)},
             {"id": 900_002, "global_school_id": "edge-in", "source": "DesktopApp", "created_at": utc(2025, 2, 15)},
             {"id": 900_003, "global_school_id": "edge-out", "source": "DesktopApp", "created_at": utc(2024, 12, 24)},
             {"id": 900_004, "global_school_id": "stays", "source": "DesktopApp", "created_at": utc(2025, 1, 14, 23)},
             {"id": 900_005, "global_school_id": "stays", "source": "DesktopApp", "created_at": utc(2025, 1, 15)},
             {"id": 900_006, "global_school_id": "other", "source": "desktopapp", "created_at": utc(2025, 1, 14)}]
    found = {r.school_id_global: r for r in forecast.dropoff_forecast(table(spark, "speed_tests", rows), cutoff).collect()}
    assert found["edge-in"].dropped and "edge-out" not in found and not found["stays"].dropped and "other" not in found
    gone, stayed = ([r.drop_risk for r in found.values() if r.dropped is d] for d in (True, False))
    assert sum(g > s for g in gone for s in stayed) / (len(gone) * len(stayed)) > 0.8
    past = [r for r in rows if r["created_at"] < dt.datetime(2025, 1, 15)]
    alone = forecast.dropoff_forecast(table(spark, "speed_tests", past + past[:500]), cutoff).collect()
    assert {r.school_id_global: r.drop_risk for r in alone} == {s: r.drop_risk for s, r in found.items()} and all(r.dropped for r in alone)


def test_forecast_without_a_past(spark):
    one = table(spark, "speed_tests", [{"id": 1, "global_school_id": "s", "source": "DesktopApp", "created_at": utc(2025, 3, 30)}])
    assert [tuple(r) for r in forecast.dropoff_forecast(one).collect()] == [("s", 0.5, True)]
    assert forecast.dropoff_forecast(one.limit(0)).isEmpty()


def test_registry_audit_by_hand(spark):
    gone = {"deleted": utc(2024, 1, 1)}
    countries = [{"id": 1, "iso3_format": "KEN"}, {"id": 2, "iso3_format": "uga"}]
    row = registry.school_registry_audit(
        table(spark, "school_master", [{"school_id_global": "a", "country": "ken", "school_id_govt": " 7 "}]),
        table(spark, "schools", [{"id": 1, "global_school_id": "a", "external_id": "7", "country_id": 1}, {"id": 2, "global_school_id": "a", "external_id": "8", "country_id": 2} | gone,
                                 {"id": 3, "global_school_id": "b", "external_id": " ", "country_id": 9}]),
        table(spark, "map_schools", [{"id": 1, "global_school_id": "a", "country_id": 2}, {"id": 2, "global_school_id": None, "country_id": 2}]),
        table(spark, "countries", countries),
        table(spark, "registrations", [{"id": n, "global_school_id": "a", "user_id": u} for n, u in enumerate(["x", "x", "y"])]),
        table(spark, "speed_tests", [{"id": 1, "global_school_id": "A"}, {"id": 1, "global_school_id": "A"}, {"id": 2}]),
        table(spark, "pings", [{"id": n // 2, "global_school_id": "a"} for n in range(6)]))
    assert {tuple(r) for r in row.collect()} == {
        ("a", True, 1, 1, 1, 0, 2, 1, 2, 0, 3), ("b", False, 1, 0, 0, 0, 0, 0, 0, 0, 0), ("A", False, 0, 0, 0, 0, 0, 0, 0, 1, 0)}


def test_programme_schools_by_hand(spark):
    programme = table(spark, "programme_schools", [
        {"school_id_govt": "1 ", "tax_exempt": "true ", "install": None}, {"school_id_govt": "1", "tax_exempt": "FALSE", "install": "FALSE"}, {"school_id_govt": "9", "install": "TRUE"}])
    master = table(spark, "school_master", [
        {"school_id_global": "a", "school_id_govt": " 1", "country": "BRA", "admin1": "SP"}, {"school_id_global": "b", "school_id_govt": "2", "country": "BRA", "admin1": "SP"},
        {"school_id_global": "c", "school_id_govt": "9", "country": "KEN", "admin1": "X"}])
    day = lambda govt, d, speed: {"country": "BRA", "school_id_govt": govt, "date": dt.date(2025, 1, d), "provider": "p", "speed_download_mean": speed}
    feed = table(spark, "qos_daily", [day("1", 1, 60.0), day("1 ", 2, 10.0), day("1", 3, 50.0), day("77", 1, 60.0)])
    found = qos.programme_tracking(programme, master, qos.feed_daily_benchmark(master, feed, "BRA"))
    assert {tuple(r) for r in found.collect()} == {
        ("SP", True, True, False, 1, 1, 3, 2, 66.67), ("SP", False, False, False, 1, 0, 0, 0, None), (None, True, False, True, 1, 0, 0, 0, None)}
