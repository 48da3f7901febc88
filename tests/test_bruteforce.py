"""Reports without reference SQL, checked against plain-Python recomputation over the same rows."""

import collections

from schoolpulse import jobs


def _school_time_rows(spark, folder):
    return jobs.measurement_data(spark, folder).where(
        "is_weekday and local_hour between 8 and 16 and school_id_global is not null").collect()


def _top(counter, k=5):
    return sorted(counter.items(), key=lambda kv: (-kv[1], kv[0]))[:k]


def test_top_providers_exact(spark, data_root):
    folder = f"{data_root}/odd"
    got = {r.school_id_global: r for r in jobs.top_providers(spark, folder).collect()}
    by_school = collections.defaultdict(list)
    for r in _school_time_rows(spark, folder):
        by_school[r.school_id_global].append(r)
    assert set(got) == set(by_school)
    for school, rows in by_school.items():
        for col, out in [("isp_name", "top_isps"), ("isp_asn", "top_asns"), ("detected_server", "top_servers")]:
            counter = collections.Counter(getattr(r, col) for r in rows if getattr(r, col) is not None)
            assert dict(getattr(got[school], out)) == dict(_top(counter))
        ranked = _top(collections.Counter(r.isp_name for r in rows if r.isp_name is not None), 2)
        assert got[school].primary_isp == (ranked[0][0] if ranked else None)
        assert got[school].secondary_isp == (ranked[1][0] if len(ranked) > 1 else None)


def test_top_providers_sketch_within_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    sketch = {r.school_id_global: dict(r.top_isps) for r in jobs.top_providers_approx(spark, folder).collect()}
    by_school = collections.defaultdict(collections.Counter)
    totals = collections.Counter()
    for r in _school_time_rows(spark, folder):
        totals[r.school_id_global] += 1
        if r.isp_name is not None:
            by_school[r.school_id_global][r.isp_name] += 1
    for school, n in totals.items():
        reported = sketch[school]
        true = by_school[school]
        assert len(reported) <= 5
        for value, count in reported.items():
            assert true[value] <= count <= true[value] + n / 1000
        for value, count in true.items():
            if count > n / 5:
                assert value in reported


def test_scorecard_has_one_row_per_master_school(spark, data_root):
    folder = f"{data_root}/odd"
    card = jobs.school_scorecard(spark, folder)
    master = spark.read.parquet(f"{folder}/school_master.parquet")
    assert card.count() == master.count() == card.select("school_id_global").distinct().count()


def test_full_report_agrees_with_its_parts(spark, data_root):
    folder = f"{data_root}/sf0.01"
    full = {(r.snapshot_date, r.school_id_global): r for r in jobs.consistency_full_report(spark, folder).collect()}
    hist = {(r.snapshot_date, r.school_id_global): r for r in jobs.consistency_history_frame(spark, folder).collect()}
    alerts = {(r.snapshot_date, r.school_id_global): r for r in jobs.deterioration_alerts(spark, folder).collect()}
    board = {(r.snapshot_date, r.school_id_global): r for r in jobs.country_leaderboard(spark, folder).collect()}
    movers = {(r.snapshot_date, r.school_id_global, r.direction) for r in jobs.biggest_movers(spark, folder).collect()}
    assert set(full) == set(hist)
    for key, row in full.items():
        assert row.consistency_score == hist[key].consistency_score
        assert row.deterioration_flag == alerts[key].deterioration_flag
        assert row.score_delta == alerts[key].score_delta
        assert row.country_rank == board[key].country_rank
        assert row.is_biggest_weekly_gainer == ((key[0], key[1], "gainer") in movers)
        assert row.is_biggest_weekly_decliner == ((key[0], key[1], "decliner") in movers)


def test_approx_daily_devices_within_five_percent(spark, data_root):
    from pyspark.sql import functions as F

    folder = f"{data_root}/sf0.1"
    approx = {(r.iso3_code, r.date): (r.devices, r.pings) for r in jobs.approx_daily_devices(spark, folder).collect()}
    lookup = jobs.school_lookup(spark, folder).select(F.col("school_id_global").alias("g"), "iso3_code")
    pings = spark.read.parquet(f"{folder}/pings.parquet").dropDuplicates(["id"])
    exact = (pings.join(lookup, pings.global_school_id == lookup.g, "left")
                  .groupBy("iso3_code", F.to_date("timestamp").alias("date"))
                  .agg(F.countDistinct("browser_id").alias("devices"), F.count("*").alias("pings")).collect())
    assert len(exact) == len(approx)
    for r in exact:
        devices, count = approx[(r.iso3_code, r.date)]
        assert count == r.pings
        assert abs(devices - r.devices) <= 0.05 * r.devices
