"""Stored-table jobs: batch splits, reruns and restarts give the same table as one load.

Each test writes under a fresh temporary folder of its own.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import table, utc
from schoolpulse import jobs
from schoolpulse.plans import ingest
from schoolpulse.plans import measurements as meas
from schoolpulse.sources import sinks
from schoolpulse.sources.tables import read_tagged
from test_rules import lookup


def rows(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


@pytest.fixture()
def folder(tmp_path):
    return str(tmp_path)


def _pings(spark):
    base = utc(2025, 3, 1, 8)
    data = []
    for i in range(40):
        ts = base + dt.timedelta(hours=5 * i)
        arrival = ts + (dt.timedelta(days=6) if i % 9 == 0 else dt.timedelta(seconds=3))
        data.append({"id": i, "timestamp": ts, "created_at": arrival, "is_connected": i % 4 != 0,
                     "global_school_id": None if i % 11 == 0 else "s-utc", "browser_id": "b"})
    data += [dict(data[5]), dict(data[9])]           # exact repeats
    return table(spark, "pings", data)


def test_ping_upsert_is_independent_of_batching(spark, folder):
    pings = _pings(spark)
    once = ingest.ingest_pings(pings, f"{folder}/once")
    once_rows = rows(once, ["id"])
    ordered = pings.orderBy("created_at")
    first = ordered.where(F.col("created_at") < utc(2025, 3, 5))
    second = ordered.where(F.col("created_at") >= utc(2025, 3, 5))
    ingest.ingest_pings(second, f"{folder}/split")
    ingest.ingest_pings(first, f"{folder}/split")
    split = ingest.ingest_pings(first, f"{folder}/split")        # rerun of a batch
    assert rows(split, ["id"]) == once_rows
    assert once.count() == 40
    late = [r for r in once.collect() if r.id == 9][0]
    assert late.event_date == dt.date(2025, 3, 3) and late.created_at.date() == dt.date(2025, 3, 9)


def test_ping_upsert_touches_only_affected_partitions(spark, folder):
    pings = _pings(spark)
    path = f"{folder}/pings"
    ingest.ingest_pings(pings, path)
    before = {r.event_date: r.n for r in sinks.read_table(spark, path).groupBy("event_date")
              .agg(F.max("_metadata.file_path").alias("n")).collect()}
    late = table(spark, "pings", [{"id": 500, "timestamp": utc(2025, 3, 2, 9), "created_at": utc(2025, 3, 12),
                                   "is_connected": True, "global_school_id": "s-utc", "browser_id": "b"}])
    ingest.ingest_pings(late, path)
    after = {r.event_date: r.n for r in sinks.read_table(spark, path).groupBy("event_date")
             .agg(F.max("_metadata.file_path").alias("n")).collect()}
    changed = {d for d in before if before[d] != after.get(d)}
    assert changed == {dt.date(2025, 3, 2)}


def _registrations(spark):
    return table(spark, "registrations", [
        {"id": 1, "global_school_id": "g", "user_id": "u", "created": "2024-01-02 10:00:00.0+00",
         "created_at": utc(2024, 1, 2, 10), "device_hardware_id": "hw1"},
        {"id": 2, "global_school_id": "g", "user_id": "u", "created": "2024-03-05 10:00:00.0+00",
         "created_at": utc(2024, 3, 5, 10), "device_hardware_id": "hw2"},
        {"id": 2, "global_school_id": "g", "user_id": "u", "created": "2024-03-05 10:00:00.0+00",
         "created_at": utc(2024, 3, 5, 10), "device_hardware_id": "hw2"},
        {"id": 3, "global_school_id": "g", "user_id": "U ", "created": "2024-02-01 00:00:00.0+00",
         "created_at": utc(2024, 2, 1)},
        {"id": 4, "global_school_id": "h", "user_id": "u", "created": "2024-02-01 00:00:00.0+00",
         "created_at": utc(2024, 3, 5, 10)},
        {"id": 5, "global_school_id": "h", "user_id": "u", "created": "2024-02-02 00:00:00.0+00",
         "created_at": utc(2024, 3, 5, 10)},
    ])


def test_device_merge_order_does_not_matter(spark, folder):
    regs = _registrations(spark)
    once = ingest.upsert_registrations(regs, f"{folder}/once", buckets=4)
    late, early = regs.where(F.col("id") >= 3), regs.where(F.col("id") < 3)
    ingest.upsert_registrations(late, f"{folder}/split", buckets=4)
    ingest.upsert_registrations(early, f"{folder}/split", buckets=4)
    split = ingest.upsert_registrations(early, f"{folder}/split", buckets=4)
    assert rows(split, ["global_school_id", "user_id"]) == rows(once, ["global_school_id", "user_id"])
    got = {(r.global_school_id, r.user_id): r for r in once.collect()}
    assert len(got) == 3
    gu = got[("g", "u")]
    assert (gu.id, gu.device_hardware_id, gu.registration_count) == (2, "hw2", 2)
    assert gu.first_registered_at == utc(2024, 1, 2, 10) and gu.registration_date == dt.date(2024, 3, 5)
    assert got[("h", "u")].id == 5                    # equal created_at: greatest id wins


def test_speed_test_ingest_splits_clean_and_quarantine(spark, folder):
    raw = table(spark, "speed_tests", [
        {"id": 1, "source": "DesktopApp", "global_school_id": "g", "created_at": utc(2024, 1, 1, 23)},
        {"id": 1, "source": "DesktopApp", "global_school_id": "g", "created_at": utc(2024, 1, 1, 23)},
        {"id": 2, "source": "MLab", "school_id": " 12", "created_at": utc(2024, 1, 2), "results": "{bad"},
        {"id": 3, "source": "MLab", "school_id": "  ", "created_at": utc(2024, 1, 2)},
        {"id": 4, "source": "desktopapp", "global_school_id": "g", "created_at": utc(2024, 1, 2)},
        {"id": 5, "source": None, "global_school_id": "g", "created_at": utc(2024, 1, 2)},
    ])
    clean = rows(ingest.ingest_speed_tests(raw, f"{folder}/clean", f"{folder}/q"), ["id"])
    again = rows(ingest.ingest_speed_tests(raw, f"{folder}/clean", f"{folder}/q"), ["id"])
    assert [r[0] for r in clean] == [1, 2] and again == clean
    assert [r[-1] for r in clean] == [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]
    reasons = {r.id: r.reason for r in spark.read.parquet(f"{folder}/q").collect()}
    assert reasons == {3: "no school reference", 4: "unknown source", 5: "missing source"}


def test_measurement_refresh_equals_full_build(spark, folder):
    tests = table(spark, "speed_tests", [
        {"id": i, "global_school_id": "s-utc", "source": "DesktopApp", "download": 1000.0 * i,
         "created_at": utc(2024, 1, 1 + i % 5, 10)} for i in range(1, 21)])
    master = table(spark, "school_master", [{"school_id_global": "s-utc", "country": "XAA", "admin1": "A"}])
    lk_ = lookup(spark)
    full = meas.measurement_data(meas.app_measurements(tests, lk_), meas.mlab_measurements(tests, lk_), master)
    path = f"{folder}/fact"
    ingest.refresh_measurement_data(tests.where("id <= 12"), lk_, master, path)
    ingest.refresh_measurement_data(tests.where("id >= 8"), lk_, master, path)
    stored = ingest.refresh_measurement_data(tests.where("id >= 8"), lk_, master, path)   # rerun
    cols = meas.FACT_COLUMNS
    assert rows(stored.select(*cols), ["id"]) == rows(full.select(*cols), ["id"])


def test_write_new_refuses_existing_table(spark, folder):
    df = spark.range(3)
    sinks.write_new(df, f"{folder}/t")
    with pytest.raises(Exception):
        sinks.write_new(df, f"{folder}/t")


def test_speed_tests_of_earlier_batches_stay(spark, folder):
    raw = table(spark, "speed_tests", [
        {"id": n, "source": "DesktopApp" if n % 3 else "other", "global_school_id": "g", "created_at": utc(2024, 1, 1 + n % 2, n)} for n in range(1, 10)])
    ingest.ingest_speed_tests(raw.where("id > 4"), f"{folder}/c", f"{folder}/q")
    clean = ingest.ingest_speed_tests(raw.where("id < 6"), f"{folder}/c", f"{folder}/q")
    assert [r[0] for r in rows(clean.select("id"), ["id"])] == [1, 2, 4, 5, 7, 8]
    assert [r[0] for r in rows(spark.read.parquet(f"{folder}/q").select("id"), ["id"])] == [3, 6, 9]


def test_refresh_replaces_a_test_that_finds_its_school_later(spark, folder):
    tests = table(spark, "speed_tests", [
        {"id": n, "global_school_id": "s-utc", "source": "DesktopApp", "created_at": utc(2024, 1, 1, n)} for n in (1, 2)])
    master = table(spark, "school_master", [{"school_id_global": "s-utc", "country": "XAA", "admin1": "A"}])
    found = lookup(spark)
    first = ingest.refresh_measurement_data(tests, found.limit(0), master, f"{folder}/late")
    assert first.count() in (0, 2)
    stored = ingest.refresh_measurement_data(tests.where("id = 2"), found, master, f"{folder}/late")
    assert stored.where("id = 2").count() == 1 and stored.where("id = 2").first().iso3_code is not None


def test_jobs_find_their_table_again(spark, data_root, tmp_path):
    source, root = f"{data_root}/sf0.001", str(tmp_path / "tables")
    versions = rows(jobs.country_versions(spark, source, table_root=root), ["country_code"])
    assert rows(jobs.country_versions(spark, source, table_root=root), ["country_code"]) == versions
    jobs.consistency_history(spark, source, table_root=root)
    with pytest.raises(sinks.AnalysisException):
        jobs.consistency_history(spark, source, table_root=root)
    weekly = jobs.consistency_append(spark, source, table_root=root).count()
    assert jobs.consistency_append(spark, source, table_root=root).count() == weekly
    verdicts = jobs.stream_valid_tests(spark, source, table_root=root).count()
    assert jobs.stream_valid_tests(spark, source, table_root=root).count() == verdicts > 0


def test_tagged_tables_in_folders_with_blanks(spark, tmp_path):
    paths = {tag: str(tmp_path / f"list of {tag}+%") for tag in ("BRA", "KEN")}
    for tag, path in paths.items():
        spark.createDataFrame([(tag,)], "name string").write.parquet(path)
    found = read_tagged(spark, paths, spark.createDataFrame([], "name string").schema)
    assert rows(found, ["name"]) == [("BRA", "BRA"), ("KEN", "KEN")]


def test_empty_first_batches_give_empty_tables(spark, folder):
    tests, pings, devices = (table(spark, name, []) for name in ("speed_tests", "pings", "registrations"))
    assert ingest.ingest_speed_tests(tests, f"{folder}/c", f"{folder}/q").isEmpty()
    assert ingest.ingest_pings(pings, f"{folder}/p").columns == ingest.PING_COLUMNS
    assert ingest.upsert_registrations(devices, f"{folder}/d").isEmpty()
    later = table(spark, "pings", [{"id": 1, "timestamp": utc(2024, 1, 1), "created_at": utc(2024, 1, 2)}])
    assert ingest.ingest_pings(later, f"{folder}/p").count() == 1
    assert ingest.ingest_pings(pings, f"{folder}/p").count() == 1


def test_nightly_run_stores_every_table(spark, data_root, tmp_path):
    source, root = f"{data_root}/odd", str(tmp_path / "night")
    first = {r.table_name: (r.rows, r.action) for r in jobs.scheduled_refresh(spark, source, root, as_of="2025-06-10").collect()}
    assert set(first) == {*jobs.NIGHTLY, "consistency_history"} and {a for _, a in first.values()} == {"created"}
    for name, frame in {"registered_schools": jobs.registered_schools(spark, source, "2025-06-10"), "funnel_summary": jobs.funnel_summary(spark, source),
                        "ping_daily": jobs.ping_daily(spark, source, as_of="2025-06-10"), "mng_registered": jobs.mng_registered(spark, source, "2025-06-10"),
                        "consistency_history": jobs.consistency_history_frame(spark, source, "2025-06-10")}.items():
        stored = sinks.read_table(spark, f"{root}/{name}").select(*frame.columns)
        as_text = lambda df: sorted(map(str, df.collect()))
        assert as_text(stored) == as_text(frame), name
    again = {r.table_name: (r.rows, r.action) for r in jobs.scheduled_refresh(spark, source, root, as_of="2025-06-10").collect()}
    assert again == {name: (n, "kept" if name == "consistency_history" else "replaced") for name, (n, _) in first.items()}
    later = {r.table_name: (r.rows, r.action) for r in jobs.scheduled_refresh(spark, source, root).collect()}
    whole = jobs.consistency_history_frame(spark, source)
    assert later["consistency_history"] == (whole.count(), "extended")
