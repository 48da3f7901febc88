"""Descriptive summaries of the measurement fact: speeds, ISPs, servers, Wi-Fi, testing hours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolpulse.functions import labels, timefns
from schoolpulse.operators.medians import exact_medians
from schoolpulse.sources.sinks import cut_lineage


def school_daily_speeds(fact: DataFrame) -> DataFrame:
    """Per school and UTC day: tests by source and speed averages over both sources."""
    rows = fact.where(F.col("school_id_global").isNotNull())
    return (rows.groupBy("school_id_global", "date")
                .agg(F.count(F.lit(1)).alias("tests"),
                     F.count_if(F.col("source_type") == "app").alias("app_tests"),
                     F.count_if(F.col("source_type") == "Mlab").alias("mlab_tests"),
                     F.avg("download_mbps").alias("avg_download_mbps"),
                     F.avg("upload_mbps").alias("avg_upload_mbps"),
                     F.avg("latency_ms").alias("avg_latency_ms"),
                     F.max("download_mbps").alias("max_download_mbps"),
                     F.count_distinct("device_id").alias("devices")))


def isp_speed_summary(fact: DataFrame) -> DataFrame:
    """Per country and cleaned ISP name: tests, schools served and mean speeds."""
    rows = fact.where(F.col("isp_name").isNotNull() & F.col("iso3_code").isNotNull())
    return (rows.groupBy("iso3_code", "isp_name")
                .agg(F.count_distinct("id").alias("tests"),
                     F.count_distinct("school_id_global").alias("schools"),
                     F.avg("download_mbps").alias("avg_download_mbps"),
                     F.avg("upload_mbps").alias("avg_upload_mbps"),
                     F.avg("latency_ms").alias("avg_latency_ms")))


def school_hour_profile(app: DataFrame) -> DataFrame:
    """When schools test: per country, local weekday name and local hour."""
    rows = app.where(F.col("local_ts").isNotNull())
    return (rows.groupBy("iso3_code", "day_name", "local_hour")
                .agg(F.count(F.lit(1)).alias("tests"),
                     F.count_distinct("school_id_global").alias("schools"))
                .withColumn("within_hours", F.col("local_hour").between(8, 16))
                .select("iso3_code", "day_name", "local_hour", "tests", "schools", "within_hours"))


def wifi_signal_summary(app: DataFrame) -> DataFrame:
    """Per country and Wi-Fi adapter model: tests, mean quality and signal, mean download.

    Expects app tests, one row per id, that carry their Wi-Fi fields.
    """
    return (app.where(F.col("wifi_model").isNotNull())
               .groupBy("iso3_code", F.col("wifi_model").alias("model"))
               .agg(F.count(F.lit(1)).alias("tests"),
                     F.avg("wifi_quality").alias("avg_quality"),
                     F.avg("wifi_signal").alias("avg_signal"),
                     F.avg("download_mbps").alias("avg_download_mbps")))


def server_city_summary(fact: DataFrame) -> DataFrame:
    """Which test servers each country's tests reach, with volume, latency and share."""
    agg = (fact.groupBy("iso3_code", "detected_server")
               .agg(F.count_distinct("id").alias("tests"),
                    F.count_distinct("school_id_global").alias("schools"),
                    F.avg("latency_ms").alias("avg_latency_ms")))
    totals = (fact.groupBy(F.col("iso3_code").alias("_c"))
                  .agg(F.count_distinct("id").alias("_t")))
    return (agg.join(totals, F.col("iso3_code").eqNullSafe(F.col("_c")))
               .withColumn("share_pct", labels.pct("tests", "_t"))
               .select("iso3_code", "detected_server", "tests", "schools", "avg_latency_ms", "share_pct"))


def school_scorecard(master: DataFrame, latest_consistency: DataFrame, uptime: DataFrame,
                     benchmark: DataFrame, registered: DataFrame, monitored: DataFrame) -> DataFrame:
    """One row per master school joining its latest score, uptime, benchmark and funnel stage.

    Every input is already one row per school, so the joins are one-to-one
    on the school key.
    """
    out = (master.select("school_id_global", "country", "school_name")
                 .join(latest_consistency, "school_id_global", "left")
                 .join(uptime, "school_id_global", "left")
                 .join(benchmark, "school_id_global", "left")
                 .join(registered, "school_id_global", "left")
                 .join(monitored, "school_id_global", "left"))
    stage = (F.when(F.col("install_status") == "live", F.lit("5 - actively testing"))
              .when(F.col("num_tests") > 0, F.lit("4 - tested"))
              .when(F.col("is_registered") == "Yes", F.lit("3 - registered"))
              .when(F.coalesce("is_monitored", F.lit(False)), F.lit("2 - provider monitored"))
              .otherwise(F.lit("1 - mapped only")))
    return out.withColumn("funnel_stage", stage).select(
        "school_id_global", "country", "school_name", "latest_snapshot_date", "consistency_score",
        "consistency_classification", "pings", "ping_uptime", "latest_feed_date", "feed_speed",
        "benchmark_status", "is_registered", "install_status", "days_since_last", "num_tests",
        F.coalesce("is_monitored", F.lit(False)).alias("is_monitored"), "funnel_stage")


def latest_consistency(history: DataFrame) -> DataFrame:
    """Each school's newest consistency row."""
    pick = F.max_by(F.struct("snapshot_date", "consistency_score", "consistency_classification"),
                    "snapshot_date")
    return (history.groupBy("school_id_global").agg(pick.alias("_p"))
                   .select("school_id_global", F.col("_p.snapshot_date").alias("latest_snapshot_date"),
                           "_p.consistency_score", "_p.consistency_classification"))


def school_ping_uptime(pings: DataFrame) -> DataFrame:
    """Lifetime ping volume and connected share of decided pings per school."""
    p = pings.where(F.col("global_school_id").isNotNull()).dropDuplicates(["id"])
    return (p.groupBy(F.col("global_school_id").alias("school_id_global"))
             .agg(F.count(F.lit(1)).alias("pings"),
                  F.count_if(F.col("is_connected")).alias("_c"),
                  F.count_if(~F.col("is_connected")).alias("_d"))
             .withColumn("ping_uptime", labels.ratio("_c", F.col("_c") + F.col("_d"), 4))
             .select("school_id_global", "pings", "ping_uptime"))


def latest_feed_status(qos: DataFrame, master: DataFrame, default_benchmark: float = 50.0) -> DataFrame:
    """Benchmark status of each school's latest provider-feed day."""
    days = (qos.where(F.col("school_id_global").isNotNull()).distinct()
               .groupBy("school_id_global", "date").agg(F.avg("speed_download_mean").alias("speed")))
    latest = (days.groupBy("school_id_global")
                  .agg(F.max_by(F.struct("date", "speed"), "date").alias("_p"))
                  .select("school_id_global", F.col("_p.date").alias("latest_feed_date"),
                          F.col("_p.speed").alias("feed_speed")))
    bench = master.select(F.col("school_id_global").alias("_b"), "download_speed_benchmark")
    return (latest.join(bench, F.col("school_id_global") == F.col("_b"), "left")
                  .withColumn("benchmark_status", labels.daily_benchmark_status(
                      "feed_speed", F.coalesce("download_speed_benchmark", F.lit(default_benchmark))))
                  .select("school_id_global", "latest_feed_date", "feed_speed", "benchmark_status"))


def monitored_schools(map_schools: DataFrame) -> DataFrame:
    """Global ids of live map schools enrolled in real-time monitoring."""
    return (map_schools.where(F.col("deleted").isNull() & F.col("rt_registered"))
                       .select(F.col("global_school_id").alias("school_id_global"))
                       .distinct().withColumn("is_monitored", F.lit(True)))


__all__ = ["school_daily_speeds", "isp_speed_summary", "school_hour_profile", "wifi_signal_summary",
           "server_city_summary", "school_scorecard", "latest_consistency", "school_ping_uptime",
           "latest_feed_status", "monitored_schools"]


def country_speed_report(fact: DataFrame, checks: DataFrame) -> DataFrame:
    """Speeds of a typical school per country and month, from tests that pass the quality rules.

    Medians of the schools' own medians, so that a school with many tests weighs
    no more than one with few. A test that two schools share counts for both,
    and once in `tests`. Schools without a country share a row.
    """
    measures = {"download_mbps": "download_median", "upload_mbps": "upload_median", "latency_ms": "latency_median"}
    passed = checks.where(F.col("test_status") == "pass").select("id")
    valid = cut_lineage(fact.where(F.col("school_id_global").isNotNull()).join(passed, "id", "left_semi")
                        .select("id", "iso3_code", "school_id_global", timefns.month_start("date").alias("month"), *measures))
    group = ["iso3_code", "month"]
    per_school = cut_lineage(exact_medians(valid, ["school_id_global", *group], list(measures)))
    typical = exact_medians(per_school, group, list(measures))
    schools = per_school.groupBy(*group).agg(F.count(F.lit(1)).alias("schools"))
    tests = valid.groupBy(*group).agg(F.count_distinct("id").alias("tests"))
    rows = typical.unionByName(schools, allowMissingColumns=True).unionByName(tests, allowMissingColumns=True)
    return rows.groupBy(*group).agg(F.max("schools").alias("schools"), F.max("tests").alias("tests"), *[F.max(m).alias(name) for m, name in measures.items()])
