"""Hand-computed boundary cases for the report rules, on small tables built here.

All ids, names and payloads below are made up for the tests.
"""

import datetime as dt
import json
import random

from conftest import table, utc
from schoolpulse.functions import labels, timefns
from schoolpulse.plans import devices as dev
from schoolpulse.plans import lookup as lk
from schoolpulse.plans import measurements as meas
from schoolpulse.plans import qos
from schoolpulse.plans import quality

COUNTRIES = [
    {"id": 496, "code": "MN", "iso3_format": "MNG", "name": "Mongolia"},
    {"id": 524, "code": "NP", "iso3_format": "NPL", "name": "Nepal"},
    {"id": 76, "code": "BR", "iso3_format": "BRA", "name": "Brazil"},
    {"id": 1, "code": "XA", "iso3_format": "XAA", "name": "Nowhere"},
]
ZONES = [
    {"iso3": "MNG", "country": "Mongolia", "timezone": "Asia/Ulaanbaatar"},
    {"iso3": None, "country": " nepal ", "timezone": "Asia/Kathmandu"},
    {"iso3": "BRA", "country": "Brazil", "timezone": "America/Sao_Paulo"},
]
SCHOOLS = [
    {"id": 1, "global_school_id": "s-mng", "external_id": " 100 ", "country_id": 496},
    {"id": 2, "global_school_id": "s-npl", "external_id": "100", "country_id": 524},
    {"id": 3, "global_school_id": "s-utc", "external_id": "300", "country_id": 1},
    {"id": 4, "global_school_id": "s-gone", "external_id": "400", "country_id": 1,
     "deleted": utc(2024, 1, 1)},
]


def lookup(spark):
    return lk.school_lookup(table(spark, "schools", SCHOOLS), table(spark, "countries", COUNTRIES),
                            table(spark, "country_zones", ZONES))


def ndt(dl=(20000, 10.0), ul=(20000, 10.0), nested=False):
    """A results payload with (bytes acked, elapsed seconds) per direction; None drops the snapshot."""
    def one(d):
        if d is None:
            return {"LastClientMeasurement": {"ElapsedTime": 10.0}}
        b, s = d
        return {"LastClientMeasurement": {"ElapsedTime": s},
                "LastServerMeasurement": {"TCPInfo": {"BytesAcked": b, "BytesSent": b}}}
    if nested:
        return json.dumps({"NDTResult": {"S2C": one(dl), "C2S": one(ul)}})
    return json.dumps({"NDTResult.S2C": one(dl), "NDTResult.C2S": one(ul)})


def test_zone_resolution(spark):
    rows = {r.school_id_global: r for r in lookup(spark).collect()}
    assert rows["s-mng"].timezone == "Asia/Ulaanbaatar"
    assert rows["s-mng"].school_id_govt == "100"
    assert rows["s-npl"].timezone == "Asia/Kathmandu"      # matched by name only
    assert rows["s-utc"].timezone == "UTC"                  # no zone row at all
    assert "s-gone" not in rows                             # deleted-only school


def test_local_time_features(spark):
    tests = table(spark, "speed_tests", [
        {"id": 1, "global_school_id": "s-mng", "source": "DesktopApp", "created_at": utc(2024, 1, 7, 23, 30)},
        {"id": 2, "global_school_id": "s-utc", "source": "DesktopApp", "created_at": utc(2024, 1, 8, 7, 59)},
        {"id": 3, "global_school_id": "s-utc", "source": "DesktopApp", "created_at": utc(2024, 1, 8, 8, 0)},
        {"id": 4, "global_school_id": "s-utc", "source": "DesktopApp", "created_at": utc(2024, 1, 8, 16, 59)},
        {"id": 5, "global_school_id": "s-utc", "source": "DesktopApp", "created_at": utc(2024, 1, 8, 17, 0)},
        {"id": 6, "global_school_id": "unknown", "source": "DesktopApp", "created_at": utc(2024, 1, 8, 10, 0)},
        {"id": 6, "global_school_id": "unknown", "source": "DesktopApp", "created_at": utc(2024, 1, 8, 10, 0)},
        {"id": 7, "global_school_id": "s-mng", "source": "desktopapp", "created_at": utc(2024, 1, 8, 10, 0)},
    ])
    rows = {r.id: r for r in meas.app_measurements(tests, lookup(spark)).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6]
    r1 = rows[1]
    assert r1.local_ts == dt.datetime(2024, 1, 8, 7, 30) and r1.day_name == "Monday"
    assert r1.is_weekday and r1.time_window == timefns.OUTSIDE_HOURS and r1.date == dt.date(2024, 1, 7)
    assert [rows[i].time_window for i in (2, 3, 4, 5)] == [
        timefns.OUTSIDE_HOURS, timefns.WITHIN_HOURS, timefns.WITHIN_HOURS, timefns.OUTSIDE_HOURS]
    assert rows[6].local_ts is None and rows[6].is_weekday is False
    assert rows[6].time_window == timefns.OUTSIDE_HOURS


def test_mlab_matches_within_country_only(spark):
    def info(cc):
        return json.dumps({"Country": cc, "ISP": "AS64512 Veloz Net"})

    tests = table(spark, "speed_tests", [
        {"id": 10, "school_id": "100", "source": "MLab", "created_at": utc(2024, 3, 1, 5), "client_info": info(" mn")},
        {"id": 11, "school_id": " 100", "source": "MLab", "created_at": utc(2024, 3, 1, 5), "client_info": info("NP")},
        {"id": 12, "school_id": "100", "source": "MLab", "created_at": utc(2024, 3, 1, 5), "client_info": info("BR")},
    ])
    rows = {r.id: r for r in meas.mlab_measurements(tests, lookup(spark)).collect()}
    assert rows[10].school_id_global == "s-mng" and rows[11].school_id_global == "s-npl"
    assert rows[12].school_id_global is None and rows[12].app_version == "mlab"
    fact = meas.measurement_data(meas.app_measurements(tests, lookup(spark)), meas.mlab_measurements(
        tests, lookup(spark)), table(spark, "school_master", []))
    assert {r.isp_name for r in fact.collect()} == {"Veloz Net"}


def test_ndt_rules(spark):
    tests = table(spark, "speed_tests", [
        {"id": 1, "source": "DesktopApp", "results": ndt(dl=(8191, 10.0))},
        {"id": 2, "source": "DesktopApp", "results": ndt(dl=(8192, 10.0))},
        {"id": 3, "source": "DesktopApp", "results": ndt(dl=(9000, 8.999))},
        {"id": 4, "source": "DesktopApp", "results": ndt(dl=(9000, 9.0), ul=(9000, 60.0))},
        {"id": 5, "source": "MLab", "results": ndt(dl=(9000, 60.001), nested=True)},
        {"id": 6, "source": "MLab", "results": ndt(dl=(None, None), ul=(None, None))},
        {"id": 7, "source": "MLab", "results": ndt(dl=(9000, 5.0), ul=(100, 5.0))},
        {"id": 8, "source": "MLab", "results": '{"NDTResult.S2C": {"LastCl'},
        {"id": 9, "source": "MLab", "results": ndt(ul=None)},
        {"id": 10, "source": "Other", "results": ndt()},
    ])
    rows = {r.id: r for r in quality.valid_test_checker(tests).collect()}
    assert 10 not in rows
    assert rows[1].dl_insufficient and rows[1].test_status == "fail"
    assert rows[2].test_status == "pass" and rows[2].reasons is None
    assert rows[3].dl_short and rows[3].dl_reasons == "test too short (<9s)"
    assert rows[4].test_status == "pass"
    assert rows[5].dl_long and rows[5].reasons == "test too long (download)"
    assert rows[6].test_status == "pass" and rows[6].dl_reasons is None
    assert rows[7].reasons == "insufficient data (upload), test too short (download & upload)"
    assert rows[8].reasons == "test incomplete (download & upload)"
    assert rows[9].ul_incomplete and rows[9].ul_reasons == "test incomplete" and not rows[9].dl_incomplete


def test_install_status_edges(spark):
    df = spark.createDataFrame([(21,), (22,), (30,), (31,), (None,)], "d int")
    got = [r.s for r in df.select(labels.install_status("d").alias("s")).collect()]
    assert got == ["live", "at-risk", "at-risk", "drop-off", "Unknown"]
    df2 = spark.createDataFrame([(utc(2025, 6, 9, 10),), (utc(2025, 6, 9, 0),)], "t timestamp")
    days = [r.d for r in df2.select(timefns.whole_days_between("t", timefns.ts_lit("2025-07-01")).alias("d")).collect()]
    assert days == [21, 22]


def _school_time_tests(spark, days, per_day=4, school="s-utc"):
    rows, i = [], 0
    for d in days:
        for k in range(per_day):
            i += 1
            rows.append({"id": i, "global_school_id": school, "source": "DesktopApp",
                         "created_at": dt.datetime(d.year, d.month, d.day, 9 + k), "notes": "daily"})
    return table(spark, "speed_tests", rows)


def test_weekday_count_matches_enumeration(spark):
    rnd = random.Random(7)
    cases = []
    for _ in range(300):
        a = dt.date(2023, 11, 1) + dt.timedelta(days=rnd.randint(0, 500))
        b = a + dt.timedelta(days=rnd.randint(-3, 40))
        cases.append((a, b))
    df = spark.createDataFrame(cases, "a date, b date")
    got = [r.n for r in df.select(timefns.weekdays_in_range("a", "b").alias("n")).collect()]
    want = [sum(1 for k in range((b - a).days + 1) if (a + dt.timedelta(days=k)).weekday() < 5)
            if b >= a else 0 for a, b in cases]
    assert got == want


def test_benchmark_statuses(spark):
    master = table(spark, "school_master", [{"school_id_global": "g1", "country": "BRA", "school_id_govt": " 7 ",
                                             "num_students": 100, "download_speed_benchmark": None}])
    speeds = [50.0, 25.0, 1.0, 0.5, None]
    feed = table(spark, "qos_daily", [
        {"country": "BRA", "school_id_govt": "7", "date": dt.date(2024, 1, 1 + i), "provider": "p",
         "speed_download_mean": s} for i, s in enumerate(speeds)])
    rows = sorted(qos.feed_daily_benchmark(master, feed).collect(), key=lambda r: r.date)
    assert [r.status for r in rows] == ["1 - good", "2 - moderate", "unknown", "3 - bad", "unknown"]
    assert rows[0].benchmark == 50.0 and rows[0].ratio == 1.0 and rows[0].size_band == "1-100"
    assert rows[4].per_student_check == "pass" and rows[4].benchmark_check == "fail"


def test_week_over_week_relative_change(spark):
    rows = []
    weeks = [dt.date(2024, 1, 1), dt.date(2024, 1, 8), dt.date(2024, 1, 15)]
    good_counts = [4, 5, 5]
    for w, n in zip(weeks, good_counts):
        for k in range(n):
            rows.append((f"g{k}", w, 60.0, 50.0, 2.0))
    daily = spark.createDataFrame(rows, "school_id_govt string, date date, speed double, benchmark double, "
                                        "mbps_per_student double")
    out = {r.week: r for r in qos.weekly_benchmark_changes(daily).collect()}
    assert out[weeks[1]].good_rel == 0.25 and out[weeks[1]].good_change == 1
    assert out[weeks[0]].good_rel is None and out[weeks[1]].bad_rel is None


def test_version_orders(spark):
    tests = table(spark, "speed_tests", [
        {"id": 1, "global_school_id": "s-utc", "source": "DesktopApp", "browser_id": "b",
         "created_at": utc(2024, 2, 1), "app_version": "1.1.0"},
        {"id": 2, "global_school_id": "s-utc", "source": "DesktopApp", "browser_id": "b",
         "created_at": utc(2024, 2, 2), "app_version": "1.0.9"},
    ])
    regs = table(spark, "registrations", [{"id": 1, "global_school_id": "s-utc", "user_id": "b",
                                           "created": "2024-01-31 10:00:00.000000+00",
                                           "created_at": utc(2024, 1, 31)}])
    app = meas.app_measurements(tests, lookup(spark))
    funnel = dev.appversion_funnel(app, regs).collect()[0]
    assert funnel.current_version == "1.0.9" and funnel.initial_version == "1.1.0"
    assert funnel.registration_date == dt.date(2024, 1, 31) and funnel.current_label == "1.0.9 (current)"
    master = table(spark, "school_master", [{"school_id_global": "s-utc", "country": "XAA"}])
    fact = meas.measurement_data(app, meas.mlab_measurements(tests, lookup(spark)), master)
    reg = dev.registered_schools(master, fact, regs).collect()[0]
    assert reg.highest_version == "1.1.0"
    versions = table(spark, "speed_tests", [{"id": i, "app_version": v} for i, v in
                                            enumerate(["1.10.1", "1.2.0", "2.0.1-beta", "", "1.1.0", "1.0.9"])])
    parsed = {r.app_version: r for r in dev.parse_version(versions, table(spark, "registrations", [])).collect()}
    assert parsed["2.0.1-beta"].patch is None and parsed[""].major is None
    assert parsed["1.10.1"].version_rank < parsed["1.2.0"].version_rank
    assert parsed["1.1.0"].version_rank < parsed["1.0.9"].version_rank
    assert parsed["2.0.1-beta"].label == "2.0.1-beta (current)"


def test_keyless_rows_skip_the_join_but_are_kept(spark):
    from schoolpulse.operators.core import join_keyed

    left = spark.createDataFrame([(1, "a"), (2, None), (3, "b"), (4, None), (5, "zz")], "id long, k string")
    right = spark.createDataFrame([("a", 10), ("b", 20), ("b", 21)], "rk string, v int")
    got = sorted((r.id, r.v) for r in join_keyed(left, right, [("k", "rk")]).collect())
    assert got == [(1, 10), (2, None), (3, 20), (3, 21), (4, None), (5, None)]


def test_reading_tables_pins_the_session_to_utc(spark, data_root):
    from schoolpulse.sources.tables import SourceTables

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    tests = SourceTables(spark, f"{data_root}/odd").speed_tests()
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert tests.count() > 0


def test_unusable_zone_rows_fall_back(spark):
    zones = ZONES + [{"iso3": "XAA", "country": "Nowhere", "timezone": "Mars/Olympus"}]  # made-up bad zone id
    lk_ = lk.school_lookup(table(spark, "schools", SCHOOLS), table(spark, "countries", COUNTRIES),
                           table(spark, "country_zones", zones))
    rows = {r.school_id_global: r.timezone for r in lk_.collect()}
    assert rows["s-utc"] == "UTC" and rows["s-mng"] == "Asia/Ulaanbaatar"


def test_local_calendar_history_stays_within_bounds(spark, data_root):
    from schoolpulse import jobs

    rows = jobs.consistency_history_frame(spark, f"{data_root}/odd", local_dates=True).collect()
    assert rows and all(r.active_weekdays <= r.school_weekdays_in_period for r in rows)
    assert all(r.coverage_rate_pct <= 100 for r in rows)


def test_schools_reconcile_by_id_whatever_the_app_country(spark):
    app = spark.createDataFrame([("a", None), ("b", "KEN"), ("c", "BRA"), ("c", "BRA"), (None, "BRA")], "school_id_global string, iso3_code string")
    feed = table(spark, "qos_daily", [{"country": "BRA", "school_id_global": s, "school_id_govt": g}
                                      for s, g in (("a", "1"), ("b", "2"), ("d", "3"), (None, "4"), (None, " 4"), (None, "5"))])
    found = qos.source_reconciliation(app, feed).collect()
    assert [(r.country, r.both, r.app_only, r.feed_only, r.feed_unmatched) for r in found] == [("BRA", 2, 1, 1, 2)]


def june(day):
    return dt.date(2025, 6, day)


def test_feed_coverage_gaps_and_registration(spark):
    rows = [("p1", "1", 1), ("p1", " 1", 2), ("p1", "1", 5), ("p1", "1", 5), ("p1", "1", 9), ("p2", "9", 3)]
    feed = table(spark, "qos_daily", [{"country": "BRA", "provider": p, "school_id_govt": g, "date": june(d)} for p, g, d in rows])
    covered = {(r.country, r.provider, r.schools, r.first_date, r.last_date) for r in qos.provider_coverage(feed).collect()}
    assert covered == {("BRA", "p1", 1, june(1), june(9)), ("BRA", "p2", 1, june(3), june(3)), ("BRA", "all", 2, june(1), june(9))}
    gaps = {r.provider: (r.active_days, r.gap_days, r.longest_gap) for r in qos.provider_feed_gaps(feed).collect()}
    assert gaps == {"p1": (4, 5, 3), "p2": (1, 0, 0)}
    master = table(spark, "school_master", [
        {"country": "BRA", "school_id_global": "a", "school_id_govt": "1 ", "download_speed_benchmark": 20.0},
        {"country": "BRA", "school_id_global": "b", "school_id_govt": "2"}, {"country": "KEN", "school_id_global": "c", "school_id_govt": "1"}])
    found = {(r.school_id_global, r.benchmark, r.last_date, r.active_days, r.days_since_last, r.provider_registered)
             for r in qos.feed_registered(master, feed).collect()}
    assert found == {("a", 20.0, june(9), 4, 22, "Yes"), ("b", 50.0, None, None, None, "No")}


def test_registered_devices_that_test(spark):
    at, later = utc(2025, 6, 20, 9), utc(2025, 6, 29, 9)
    fact = spark.createDataFrame(
        [("s", "b1", at, at, "app"), ("s", "b1", at, at, "app"), ("s", "b1", later, later, "Mlab"), ("s", "b2", at, at, "app"), ("s", None, at, at, "app")],
        "school_id_global string, device_id string, local_ts timestamp_ntz, created_at timestamp, source_type string")
    regs = table(spark, "registrations", [
        {"id": n, "global_school_id": s, "user_id": u, "created_at": utc(2025, 1, d), "device_hardware_id": h}
        for n, s, u, d, h in ((1, "s", "b1", 1, "old"), (2, "s", "b1", 5, "new"), (2, "s", "b1", 5, "new"), (3, "other", "b2", 1, "x"), (4, "s", None, 1, "y"))])
    found = [(r.device_id, r.device_hardware_id, r.num_measurements, r.num_tests, r.days_since_last)
             for r in dev.registered_devices(fact, regs).collect()]
    assert found == [("b1", "new", 1, 2, 10)]


def test_router_feed_beside_the_app(spark):
    samples = table(spark, "router_samples", [
        {"school_id_global": s, "device_id": "r1", "date": june(d), "speed_download": v}
        for s, d, v in (("a", 1, 5.0), ("a", 1, 5.0), ("a", 3, 7.0), ("a", 9, None), (None, 2, 1.0))])
    registered = spark.createDataFrame(
        [("a", "MNG", "Yes", utc(2025, 6, 20)), ("b", "MNG", "Yes", None), ("c", "MNG", "No", None), ("d", "BRA", "Yes", None)],
        "school_id_global string, country string, is_registered string, last_measurement_at timestamp")
    found = {(r.school_id_global, r.source, r.router_last_date, r.router_days)
             for r in qos.router_vs_app_registered(samples, registered, table(spark, "school_master", [])).collect()}
    assert found == {("a", "both", june(3), 2), ("b", "app", None, None)}
    feed = table(spark, "qos_daily", [
        {"country": c, "school_id_global": s, "date": june(1), "speed_download_mean": v, "count": 2}
        for c, s, v in (("MNG", "a", 4.0), ("MNG", "a", 4.0), ("MNG", "a", 8.0), ("MNG", "b", 1.0), ("BRA", "c", 1.0), ("MNG", None, 1.0))])
    app = spark.createDataFrame(
        [(1, "a", "MNG", june(1), 3.0, 1.0, 9.0), (2, "a", "MNG", june(2), 5.0, 1.0, 9.0), (3, "c", "BRA", june(1), 5.0, 1.0, 9.0)],
        "id long, school_id_global string, iso3_code string, date date, download_mbps double, upload_mbps double, latency_ms double")
    daily = {(r.school_id_global, r.date.day, r.router_download_mean, r.router_samples, r.app_download_mean, r.source)
             for r in qos.router_vs_app_daily(feed, app).collect()}
    assert daily == {("a", 1, 6.0, 4, 3.0, "both"), ("b", 1, 1.0, 2, None, "router"), ("a", 2, None, None, 5.0, "app")}
