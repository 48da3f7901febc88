"""Monitoring coverage, pilot retention and recovered schools on small made-up tables."""

import datetime as dt

from conftest import table, utc
from schoolpulse.plans import monitoring


def test_schools_fall_silent_after_31_days(spark):
    on = {"rt_registered": True, "country_id": 1}
    schools = [{"id": 1, "rt_registration_date": utc(2025, 1, 1, 23)} | on, {"id": 2, "rt_registration_date": utc(2025, 1, 10)} | on,
               {"id": 3, "rt_registration_date": utc(2025, 1, 1), "deleted": utc(2025, 1, 2)} | on, {"id": 4, "rt_registration_date": utc(2025, 9, 1)} | on | {"country_id": 2}]
    reports = [(1, 5), (1, 5), (1, 7), (2, 3), (3, 1), (9, 1)]
    status = table(spark, "daily_status", [{"id": n, "school_id": s, "created": utc(2025, 1, d, n)} for n, (s, d) in enumerate(reports)])
    found = {r.date: (r.enrolled, r.reporting, r.silent) for r in monitoring.monitoring_coverage(table(spark, "map_schools", schools), status, "2025-03-01").collect()}
    day = lambda month, d: dt.date(2025, month, d)
    assert min(found) == day(1, 1) and max(found) == day(2, 28) and len(found) == 59
    assert found[day(1, 4)] == (1, 0, 1) and found[day(1, 5)] == (1, 1, 0) and found[day(1, 10)] == (2, 0, 0)
    assert found[day(2, 2)] == (2, 0, 0) and found[day(2, 3)] == (2, 0, 1)      # the second school's report of 3 January ends
    assert found[day(2, 6)] == (2, 0, 1) and found[day(2, 7)] == (2, 0, 2)


def test_retention_names_months_without_tests(spark):
    tests = [("a", dt.date(2025, 1, 31)), ("a", dt.date(2025, 3, 1)), ("b", dt.date(2025, 1, 1)), ("c", dt.date(2025, 4, 2)), ("c", dt.date(2025, 5, 1))]
    app = spark.createDataFrame([(s, None, d) for s, d in tests], "school_id_global string, iso3_code string, date date")
    credit = table(spark, "credit_schools", [{"school_id_global": "c", "status": "waiting"}, {"school_id_global": "a", "status": None}])
    columns = ["credit_status", "cohort_month", "months_since", "schools", "active", "pct_active"]
    found = {tuple(r) for r in monitoring.pilot_retention(app, credit, "2025-05-01").select(*columns).collect()}
    january, april = dt.date(2025, 1, 1), dt.date(2025, 4, 1)
    assert found == {("not included", january, 0, 2, 2, 100.0), ("not included", january, 1, 2, 0, 0.0), ("not included", january, 2, 2, 1, 50.0),
                     ("not included", january, 3, 2, 0, 0.0), ("waiting", april, 0, 1, 1, 100.0)}


def test_schools_come_from_the_registration_in_force(spark):
    registered = [{"id": n, "user_id": "d", "global_school_id": f"s{n}", "created_at": utc(2025, 1, day)} for n, day in ((1, 5), (2, 10), (3, 10))]
    pings = [{"id": n, "browser_id": b, "timestamp": utc(2025, 1, day)} for n, (b, day) in enumerate([("d", 4), ("d", 5), ("d", 10), ("x", 9), (None, 9)])]
    tests = [{"id": 0, "browser_id": "d", "source": "DesktopApp", "created_at": utc(2025, 1, 9)}, {"id": 1, "browser_id": "d", "source": "MLab", "created_at": utc(2025, 1, 9)}]
    found = monitoring.recover_school_ids(table(spark, "pings", pings + pings[:1] + [{"id": 9, "global_school_id": "s", "timestamp": utc(2025, 1, 9)}]),
                                          table(spark, "speed_tests", tests), table(spark, "registrations", registered + registered[:1]))
    assert {(r.kind, r.id, r.registration_id, r.school_id_global) for r in found.collect()} == {
        ("ping", 0, None, None), ("ping", 1, 1, "s1"), ("ping", 2, 3, "s3"), ("ping", 3, None, None), ("ping", 4, None, None), ("test", 0, 1, "s1")}
    assert found.count() == 6
