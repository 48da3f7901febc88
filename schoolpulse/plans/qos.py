"""Provider quality-of-service feeds: roll-ups, coverage, benchmark reports, reconciliation.

Providers deliver daily summaries per school (count, min/mean/max speeds,
latency, loss, traffic) and, in some countries, raw router samples.  Rows can
repeat exactly; every report removes exact repeats before aggregating.
Summaries are re-aggregated as the feed defines them: minimum of minima,
unweighted mean of means, maximum of maxima, sum of counts.

Country-specific reports (Brazil's benchmark reports, Mongolia's router/app
comparison) are the general operators below configured with a country code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from schoolpulse.functions import labels, timefns
from schoolpulse.operators.core import reconcile_sources

DEFAULT_BENCHMARK_MBPS = 50.0


def _govt() -> F.Column:
    return F.trim(F.col("school_id_govt"))


def provider_coverage(qos: DataFrame) -> DataFrame:
    """Schools and date range per (country, provider), plus one 'all' row per country."""
    rows = qos.select("country", "provider", _govt().alias("_g"), "date")
    per_provider = rows.groupBy("country", "provider").agg(
        F.count_distinct("_g").alias("schools"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date"))
    per_country = rows.groupBy("country").agg(
        F.count_distinct("_g").alias("schools"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date")).withColumn("provider", F.lit("all"))
    return per_provider.unionByName(per_country).select("country", "provider", "schools",
                                                         "first_date", "last_date")


ROLLUP_COLUMNS = ["country", "school_id_govt", "date", "provider", "school_id_global", "rows", "samples",
                  "download_min", "download_mean", "download_max", "upload_min", "upload_mean",
                  "upload_max", "rtt_mean", "loss_mean", "inbound", "outbound"]


def qos_school_daily_rollup(qos: DataFrame) -> DataFrame:
    """One row per (country, school, date, provider) from distinct summary rows."""
    return (qos.distinct()
               .groupBy("country", _govt().alias("school_id_govt"), "date", "provider")
               .agg(F.max("school_id_global").alias("school_id_global"),
                    F.count(F.lit(1)).alias("rows"),
                    F.sum("count").alias("samples"),
                    F.min("speed_download_min").alias("download_min"),
                    F.avg("speed_download_mean").alias("download_mean"),
                    F.max("speed_download_max").alias("download_max"),
                    F.min("speed_upload_min").alias("upload_min"),
                    F.avg("speed_upload_mean").alias("upload_mean"),
                    F.max("speed_upload_max").alias("upload_max"),
                    F.avg("roundtrip_time_mean").alias("rtt_mean"),
                    F.avg("rtt_packet_loss_pct_mean").alias("loss_mean"),
                    F.sum("inbound_traffic_sum").alias("inbound"),
                    F.sum("outbound_traffic_sum").alias("outbound"))
               .select(*ROLLUP_COLUMNS))


def qos_activity_span(qos: DataFrame) -> DataFrame:
    """First/last feed day, active days, span and samples per (country, school, provider)."""
    days = (qos.distinct()
               .groupBy("country", _govt().alias("school_id_govt"), "provider", "date")
               .agg(F.sum("count").alias("_samples")))
    return (days.groupBy("country", "school_id_govt", "provider")
                .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                     F.count(F.lit(1)).alias("active_days"), F.sum("_samples").alias("total_samples"))
                .withColumn("span_days", F.datediff("last_date", "first_date"))
                .withColumn("is_one_shot", F.col("active_days") == 1)
                .select("country", "school_id_govt", "provider", "first_date", "last_date",
                        "active_days", "span_days", "is_one_shot", "total_samples"))


def qos_speed_dispersion(rollup: DataFrame) -> DataFrame:
    """Spread of daily download means per (country, school, provider)."""
    return (rollup.groupBy("country", "school_id_govt", "provider")
                  .agg(F.count("download_mean").alias("days"),
                       F.avg("download_mean").alias("mean_download"),
                       F.stddev_samp("download_mean").alias("_sd"),
                       F.min("download_mean").alias("min_download"),
                       F.max("download_mean").alias("max_download"))
                  .withColumn("stddev_download", F.when(F.col("days") >= 2, F.col("_sd")))
                  .select("country", "school_id_govt", "provider", "days", "mean_download",
                          "stddev_download", "min_download", "max_download"))


def router_daily_speeds(samples: DataFrame) -> DataFrame:
    """Per router and day: samples, measured samples and download statistics."""
    return (samples.distinct()
                   .groupBy("device_id", "date")
                   .agg(F.max("school_id_global").alias("school_id_global"),
                        F.max("school_id_govt").alias("school_id_govt"),
                        F.count(F.lit(1)).alias("samples"),
                        F.count("speed_download").alias("measured"),
                        F.min("speed_download").alias("min_download"),
                        F.avg("speed_download").alias("avg_download"),
                        F.max("speed_download").alias("max_download")))


def school_day_speed(qos: DataFrame) -> DataFrame:
    """Provider download mean per (country, trimmed government id, date), repeats once."""
    return (qos.distinct()
               .groupBy("country", _govt().alias("school_id_govt"), "date")
               .agg(F.avg("speed_download_mean").alias("speed")))


def _master_by_govt(master: DataFrame, country: str | None = None) -> DataFrame:
    m = master if country is None else master.where(F.col("country") == country)
    return m.select(F.col("country").alias("_m_country"), _govt().alias("_m_govt"),
                    F.col("school_id_global").alias("_m_sid"), F.col("school_name").alias("_m_name"),
                    F.col("num_students").alias("_m_students"),
                    F.col("download_speed_benchmark").alias("_m_bench"))


def benchmark_compliance_by_country(qos: DataFrame, master: DataFrame,
                                    default_benchmark: float = DEFAULT_BENCHMARK_MBPS) -> DataFrame:
    """Monthly share of school-days meeting the school's download benchmark, per country."""
    days = school_day_speed(qos)
    m = _master_by_govt(master)
    j = days.join(m, (F.col("country") == F.col("_m_country")) & (F.col("school_id_govt") == F.col("_m_govt")),
                  "left")
    status = labels.daily_benchmark_status("speed", F.coalesce("_m_bench", F.lit(default_benchmark)))
    agg = (j.withColumn("_status", status)
            .groupBy("country", timefns.month_start("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("school_days"),
                 F.count_if(F.col("_status") == "1 - good").alias("good_days"),
                 F.count_if(F.col("_status") == "2 - moderate").alias("moderate_days"),
                 F.count_if(F.col("_status") == "3 - bad").alias("bad_days"),
                 F.count_if(F.col("_status") == "unknown").alias("unknown_days")))
    return agg.withColumn("pct_good", labels.pct("good_days", "school_days"))


def source_reconciliation(app: DataFrame, qos: DataFrame) -> DataFrame:
    """Per feed country: schools seen by the app only, the feeds only, or both.

    Schools match by id; one that a feed knows counts for the feed's country.
    """
    app_set = (app.where(F.col("school_id_global").isNotNull())
                  .groupBy("school_id_global").agg(F.min("iso3_code").alias("_app_country")))
    feed_set = (qos.where(F.col("school_id_global").isNotNull())
                   .select("country", "school_id_global").distinct())
    both = (reconcile_sources(app_set, feed_set, ["school_id_global"], ("both", "app_only", "feed_only"))
            .withColumn("country", F.coalesce("country", "_app_country")))
    counts = (both.groupBy("country")
                  .agg(F.count_if(F.col("source") == "both").alias("both"),
                       F.count_if(F.col("source") == "app_only").alias("app_only"),
                       F.count_if(F.col("source") == "feed_only").alias("feed_only")))
    feed_countries = feed_set.select(F.col("country").alias("_fc")).distinct()
    unmatched = (qos.where(F.col("school_id_global").isNull())
                    .groupBy(F.col("country").alias("_uc"))
                    .agg(F.count_distinct(_govt()).alias("feed_unmatched")))
    return (counts.join(feed_countries, F.col("country") == F.col("_fc"), "inner")
                  .join(unmatched, F.col("country") == F.col("_uc"), "left")
                  .select("country", "both", "app_only", "feed_only",
                          F.coalesce("feed_unmatched", F.lit(0)).cast("bigint").alias("feed_unmatched")))


def qos_vs_app_speed_gap(qos: DataFrame, app: DataFrame) -> DataFrame:
    """Provider download mean next to the app's measured download, per school-day with both."""
    provider = (qos.where(F.col("school_id_global").isNotNull()).distinct()
                   .groupBy("school_id_global", "date")
                   .agg(F.avg("speed_download_mean").alias("provider_mean"),
                        F.max("country").alias("country")))
    measured = (app.where(F.col("school_id_global").isNotNull())
                   .groupBy("school_id_global", "date")
                   .agg(F.avg("download_mbps").alias("app_mean"),
                        F.count_distinct("id").alias("app_tests")))
    return (provider.join(measured, ["school_id_global", "date"], "inner")
                    .withColumn("ratio", labels.ratio("app_mean", "provider_mean", 4))
                    .select("school_id_global", "date", "country", "provider_mean", "app_mean",
                            "app_tests", "ratio"))


# --- benchmark reports for one country (Brazil by default) ---------------------

def feed_registered(master: DataFrame, qos: DataFrame, country: str = "BRA", as_of: str = "2025-07-01",
                    default_benchmark: float = DEFAULT_BENCHMARK_MBPS) -> DataFrame:
    """Each master school of `country` with its feed activity span and provider flag.

    Feed-only schools (no master row) are dropped, as the report is about
    master schools.
    """
    span = (qos.where(F.col("country") == country)
               .groupBy(_govt().alias("_f_govt"))
               .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                    F.count_distinct("date").alias("active_days")))
    m = master.where(F.col("country") == country)
    return (m.join(span, _govt() == F.col("_f_govt"), "left")
             .select(_govt().alias("school_id_govt"), "school_id_global", "school_name",
                     labels.size_band("num_students").alias("size_band"),
                     F.coalesce("download_speed_benchmark", F.lit(default_benchmark)).alias("benchmark"),
                     "first_date", "last_date", "active_days",
                     F.datediff(timefns.date_lit(as_of), F.col("last_date")).alias("days_since_last"),
                     F.when(F.col("_f_govt").isNotNull(), "Yes").otherwise("No").alias("provider_registered")))


DAILY_BENCHMARK_COLUMNS = ["school_id_govt", "date", "school_id_global", "size_band", "speed", "upload",
                           "rtt", "loss", "benchmark", "status", "benchmark_check", "mbps_per_student",
                           "per_student_check", "gap", "ratio"]


def feed_daily_benchmark(master: DataFrame, qos: DataFrame, country: str = "BRA",
                         default_benchmark: float = DEFAULT_BENCHMARK_MBPS,
                         per_student_mbps: float = 1.0) -> DataFrame:
    """Daily provider speed per school against its benchmark, with per-student checks."""
    daily = (qos.where(F.col("country") == country).distinct()
                .groupBy(_govt().alias("school_id_govt"), "date")
                .agg(F.avg("speed_download_mean").alias("speed"),
                     F.avg("speed_upload_mean").alias("upload"),
                     F.avg("roundtrip_time_mean").alias("rtt"),
                     F.avg("rtt_packet_loss_pct_mean").alias("loss")))
    m = _master_by_govt(master, country)
    j = daily.join(m, F.col("school_id_govt") == F.col("_m_govt"), "left")
    bench = F.coalesce(F.col("_m_bench"), F.lit(default_benchmark))
    students = F.col("_m_students")
    speed = F.col("speed")
    return (j.withColumn("school_id_global", F.col("_m_sid"))
             .withColumn("size_band", labels.size_band(students))
             .withColumn("benchmark", bench)
             .withColumn("status", labels.daily_benchmark_status(speed, F.col("benchmark")))
             .withColumn("benchmark_check", F.when(speed >= F.col("benchmark"), "pass").otherwise("fail"))
             .withColumn("mbps_per_student", F.try_divide(speed, F.when(students != 0, students)))
             .withColumn("per_student_check",
                         F.when(speed < students * F.lit(per_student_mbps), "fail").otherwise("pass"))
             .withColumn("gap", speed - F.col("benchmark"))
             .withColumn("ratio", labels.ratio(speed, F.col("benchmark"), 5))
             .select(*DAILY_BENCHMARK_COLUMNS))


def weekly_benchmark_changes(daily: DataFrame) -> DataFrame:
    """Weekly school counts by benchmark status and their week-over-week changes.

    The LAG runs over one row per week (a few hundred rows at most), so the
    single-partition window is bounded by the calendar, not by the data.
    """
    per_school = (daily.groupBy("school_id_govt", timefns.week_start("date").alias("week"))
                       .agg(F.avg("speed").alias("_ws"), F.avg("benchmark").alias("_wb"),
                            F.avg("mbps_per_student").alias("_wmps")))
    per_school = per_school.withColumn("_st", labels.weekly_benchmark_status("_ws", "_wb"))
    weekly = (per_school.groupBy("week")
                        .agg(F.count(F.lit(1)).alias("total"),
                             F.count_if(F.col("_st") == "good").alias("good"),
                             F.count_if(F.col("_st") == "moderate").alias("moderate"),
                             F.count_if(F.col("_st") == "bad").alias("bad"),
                             F.count_if(F.col("_st") == "unknown").alias("unknown"),
                             F.count_if(F.col("_wmps") >= 1).alias("per_student_ok"),
                             F.avg("_wmps").alias("avg_mbps_per_student")))
    w = Window.orderBy("week")
    out = weekly
    for s in ("good", "moderate", "bad"):
        prev = F.lag(s).over(w)
        out = (out.withColumn(f"_{s}_prev", prev)
                  .withColumn(f"{s}_change", F.col(s) - F.col(f"_{s}_prev"))
                  .withColumn(f"{s}_rel", F.try_divide((F.col(s) - F.col(f"_{s}_prev")).cast("double"),
                                                       F.when(F.col(f"_{s}_prev") != 0, F.col(f"_{s}_prev")))))
    return out.select("week", "total", "good", "moderate", "bad", "unknown", "per_student_ok",
                      "avg_mbps_per_student", "good_change", "moderate_change", "bad_change",
                      "good_rel", "moderate_rel", "bad_rel")


def enrolment_band_status(daily: DataFrame) -> DataFrame:
    """School-days per enrolment band and benchmark status."""
    return (daily.groupBy("size_band", "status")
                 .agg(F.count(F.lit(1)).alias("school_days"),
                      F.count_distinct("school_id_govt").alias("schools"),
                      F.avg("speed").alias("avg_speed"),
                      F.avg("mbps_per_student").alias("avg_mbps_per_student")))


# --- router feed against app, one country (Mongolia by default) ---------------

def router_vs_app_registered(router_samples: DataFrame, registered: DataFrame, master: DataFrame,
                             country: str = "MNG", as_of: str = "2025-07-01") -> DataFrame:
    """Which systems monitor each school: router feed, app, or both; one row per router."""
    routers = (router_samples.where(F.col("speed_download").isNotNull() &
                                    F.col("school_id_global").isNotNull())
                             .groupBy("school_id_global", "device_id")
                             .agg(F.min("date").alias("router_first_date"),
                                  F.max("date").alias("router_last_date"),
                                  F.count_distinct("date").alias("router_days")))
    app_side = (registered.where((F.col("country") == country) & (F.col("is_registered") == "Yes"))
                          .select("school_id_global",
                                  F.col("last_measurement_at").alias("app_last_measurement_at")))
    both = reconcile_sources(routers, app_side, ["school_id_global"], ("both", "router", "app"))
    epoch = F.lit("1970-01-01").cast("date")
    latest = F.greatest(F.coalesce("router_last_date", epoch),
                        F.coalesce(F.to_date("app_last_measurement_at"), epoch))
    names = master.select(F.col("school_id_global").alias("_n_sid"), "school_name")
    return (both.join(names, F.col("school_id_global") == F.col("_n_sid"), "left")
                .withColumn("days_since_last", F.datediff(timefns.date_lit(as_of), latest))
                .select("school_id_global", "device_id", "school_name", "router_first_date",
                        "router_last_date", "router_days", "app_last_measurement_at", "source",
                        "days_since_last"))


def router_vs_app_daily(qos: DataFrame, app: DataFrame, country: str = "MNG") -> DataFrame:
    """Router-feed and app metrics side by side per school and day."""
    router = (qos.where((F.col("country") == country) & F.col("school_id_global").isNotNull())
                 .distinct()
                 .groupBy("school_id_global", "date")
                 .agg(F.max("provider").alias("provider"),
                      F.min("speed_download_min").alias("router_download_min"),
                      F.avg("speed_download_mean").alias("router_download_mean"),
                      F.max("speed_download_max").alias("router_download_max"),
                      F.sum("count").alias("router_samples"),
                      F.sum(F.col("inbound_traffic_sum") / 1024).alias("inbound_kb")))
    measured = (app.where((F.col("iso3_code") == country) & F.col("school_id_global").isNotNull())
                   .groupBy("school_id_global", "date")
                   .agg(F.count_distinct("id").alias("app_tests"),
                        F.avg("download_mbps").alias("app_download_mean"),
                        F.avg("upload_mbps").alias("app_upload_mean"),
                        F.avg("latency_ms").alias("app_latency_mean")))
    return (reconcile_sources(router, measured, ["school_id_global", "date"], ("both", "router", "app"))
            .select("school_id_global", "date", "provider", "router_download_min", "router_download_mean",
                    "router_download_max", "router_samples", "inbound_kb", "app_tests",
                    "app_download_mean", "app_upload_mean", "app_latency_mean", "source"))


def provider_feed_gaps(qos: DataFrame) -> DataFrame:
    """Per (country, school, provider): days without feed data inside the feed's span.

    gap_days counts the calendar days between the first and last feed day that
    have no row; longest_gap is the longest run of such days.  The LAG runs
    over one school-provider's distinct feed days, a set bounded by the
    calendar.
    """
    days = qos.select("country", _govt().alias("school_id_govt"), "provider", "date").distinct()
    w = Window.partitionBy("country", "school_id_govt", "provider").orderBy("date")
    gaps = days.withColumn("_gap", F.datediff("date", F.lag("date").over(w)) - 1)
    return (gaps.groupBy("country", "school_id_govt", "provider")
                .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                     F.count(F.lit(1)).alias("active_days"),
                     F.coalesce(F.max("_gap"), F.lit(0)).alias("longest_gap"))
                .withColumn("gap_days", F.datediff("last_date", "first_date") + 1 - F.col("active_days"))
                .select("country", "school_id_govt", "provider", "first_date", "last_date", "active_days",
                        F.col("gap_days").cast("bigint").alias("gap_days"),
                        F.col("longest_gap").cast("bigint").alias("longest_gap")))


def provider_outage_days(reports: DataFrame, tests: DataFrame) -> DataFrame:
    """Days on which a provider reports nothing for a school while the app still tests there.

    A day is an outage if its reports hold no samples at all, or if their best
    download mean is exactly 0; partly silent days are none. Tests are reduced
    to one row per school and day before the join.
    """
    school = ["country", "school_id_govt"]
    rows = reports.distinct().withColumn("school_id_govt", _govt())
    ids = rows.groupBy(*school).agg(F.max("school_id_global").alias("school_id_global")).where("school_id_global is not null")
    days = (rows.groupBy(*school, "provider", "date")
                .agg(F.count(F.lit(1)).alias("reports"), F.sum(F.coalesce("count", F.lit(0))).alias("samples"),
                     F.max("speed_download_mean").alias("_download"))
                .where("samples = 0 or _download = 0")
                .withColumn("reason", F.when(F.col("samples") == 0, "no samples").otherwise("no download")))
    tested = (tests.where((F.col("source") == "DesktopApp") & F.col("global_school_id").isNotNull())
                   .select("id", "global_school_id", "created_at", "download").dropDuplicates(["id"])
                   .groupBy(F.col("global_school_id").alias("school_id_global"), F.to_date("created_at").alias("date"))
                   .agg(F.count(F.lit(1)).alias("app_tests"), (F.avg("download") / 1000).alias("app_download_mbps")))
    return (days.join(ids, school).join(tested, ["school_id_global", "date"])
                .select(*school, "provider", "date", "school_id_global", "reports", "samples", "reason", "app_tests", "app_download_mbps"))


# --- funding programme ------------------------------------------------------------

PROGRAMME_GROUP = ["admin1", "listed", "tax_exempt", "install"]


def programme_tracking(programme: DataFrame, master: DataFrame, daily: DataFrame, country: str = "BRA") -> DataFrame:
    """Monitoring and benchmark results per state, of schools in the funding programme and outside it.

    A school is a trimmed government id of the programme's list or of the
    country's master list. Repeated rows of either are merged: a flag is set if
    any of them sets it. `daily` holds the country's provider speeds against the
    benchmark (`feed_daily_benchmark`); schools that only the feed knows are left out.
    """
    says = lambda flag: F.coalesce(F.max(F.upper(F.trim(flag)) == "TRUE"), F.lit(False)).alias(flag)
    listed = programme.groupBy(_govt().alias("_g")).agg(F.lit(True).alias("listed"), says("tax_exempt"), says("install"))
    known = master.where(F.col("country") == country).groupBy(_govt().alias("_g")).agg(F.max("admin1").alias("admin1"))
    days = daily.groupBy("school_id_govt", "date").agg(F.max(F.col("benchmark_check") == "pass").alias("_good"))
    monitored = days.groupBy(F.col("school_id_govt").alias("_g")).agg(F.count(F.lit(1)).alias("_days"), F.count_if("_good").alias("_good_days"))
    schools = listed.join(known, "_g", "full").fillna(False, ["listed", "tax_exempt", "install"]).join(monitored, "_g", "left")
    return (schools.groupBy(*PROGRAMME_GROUP)
            .agg(F.count(F.lit(1)).alias("schools"), F.count("_days").alias("monitored"),
                 F.coalesce(F.sum("_days"), F.lit(0)).alias("school_days"), F.coalesce(F.sum("_good_days"), F.lit(0)).alias("good_days"))
            .withColumn("pct_good", labels.pct("good_days", "school_days")))


MASTER_ATTRIBUTES = ["school_id_govt", "school_name", "admin1", "admin2", "connectivity", "connectivity_type_govt",
                     "education_level", "electricity_availability", "fiber_node_distance"]


def router_vs_tests_daily(qos: DataFrame, fact: DataFrame, master: DataFrame, country: str = "MNG") -> DataFrame:
    """All router and speed-test metrics of a school and day side by side, with the school's master attributes."""
    day = ["school_id_global", "date"]
    feed = qos.where((F.col("country") == country) & F.col("school_id_global").isNotNull()).distinct()
    router = feed.groupBy(*day).agg(
        F.sum("count").alias("router_samples"),
        *[agg(f"speed_{way}_{kind}").alias(f"router_{way}_{kind}") for way in ("download", "upload") for kind, agg in (("mean", F.avg), ("max", F.max))],
        *[(F.sum(f"{way}_traffic_sum") / 1024).alias(f"{way}_kb") for way in ("inbound", "outbound")])
    measured = fact.where((F.col("iso3_code") == country) & F.col("school_id_global").isNotNull())
    tests = measured.groupBy(*day).agg(
        F.count_distinct("id").alias("tests"), F.count_distinct("device_id").alias("devices"), F.avg("download_mbps").alias("download_mean"),
        F.avg("upload_mbps").alias("upload_mean"), F.avg("latency_ms").alias("latency_mean"), F.max("isp_name").alias("isp"),
        F.max("detected_server").alias("server"), F.max("app_version").alias("app_version"))
    both = reconcile_sources(router, tests, day, ("both", "router", "app"))
    return both.join(master.select("school_id_global", *MASTER_ATTRIBUTES), "school_id_global", "left").select(
        *day, "source", *[c for c in router.columns if c not in day], *[c for c in tests.columns if c not in day], *MASTER_ATTRIBUTES)
