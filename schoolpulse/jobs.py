"""Runnable jobs: each takes a session and the folder holding the raw tables.

A job reads the raw tables it needs (`<source_dir>/<table>.parquet`), builds
the report with the library's DataFrame functions and returns the result as
a lazy DataFrame.  Jobs that maintain stored tables keep them in
`<table_root>/<name>`, where the next run finds them, and return the stored
table; without a `table_root` each run has a fresh folder under the shared
storage root (`spark.checkpoint.dir`).  The
reporting date `as_of` and the other parameters default to the values the
reports are defined with; pass your own to rebuild a report for another day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolpulse.functions import timefns

from schoolpulse.plans import consistency as cons
from schoolpulse.plans import devices as dev
from schoolpulse.plans import episodes
from schoolpulse.plans import forecast
from schoolpulse.plans import ingest
from schoolpulse.plans import lookup as lookup_plan
from schoolpulse.plans import mapreg
from schoolpulse.plans import master as master_plan
from schoolpulse.plans import measurements as meas
from schoolpulse.plans import monitoring
from schoolpulse.plans import pings as pings_plan
from schoolpulse.plans import proximity
from schoolpulse.plans import qos as qos_plan
from schoolpulse.plans import quality
from schoolpulse.plans import registry
from schoolpulse.plans import shifts
from schoolpulse.plans import summaries as summ
from schoolpulse.session import storage_root
from schoolpulse.sources import sinks
from schoolpulse.sources.tables import SourceTables
from schoolpulse.streaming import ping_hourly as ping_stream
from schoolpulse.streaming import ping_sessions as session_stream
from schoolpulse.streaming import valid_tests as valid_stream

DEFAULT_AS_OF = "2025-07-01"


class Inputs:
    """Raw tables of one folder plus the derived dimensions most jobs share."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.t = SourceTables(spark, source_dir)
        self.spark = spark

    def lookup(self) -> DataFrame:
        return lookup_plan.school_lookup(self.t.schools(), self.t.countries(), self.t.country_zones())

    def daily_lookup(self) -> DataFrame:
        """Schools with their zone by country code, deleted ones too, as the daily device reports need them."""
        return lookup_plan.school_lookup(self.t.schools(), self.t.countries(), self.t.country_zones(), live_only=False, zone_by_name=False)

    def app(self) -> DataFrame:
        return meas.app_measurements(self.t.speed_tests(), self.lookup())

    def mlab(self) -> DataFrame:
        return meas.mlab_measurements(self.t.speed_tests(), self.lookup())

    def measurements(self) -> DataFrame:
        return meas.all_measurements(self.app(), self.mlab())

    def fact(self) -> DataFrame:
        return meas.measurement_data(self.app(), self.mlab(), self.t.school_master())

    def checks(self) -> DataFrame:
        return quality.valid_test_checker(self.t.speed_tests())


# --- measurements and quality ---------------------------------------------

def school_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live app schools with country codes and the time zone used for local time."""
    return Inputs(spark, source_dir).lookup()


def _folder(spark: SparkSession, name: str, table_root: str | None) -> str:
    """Where a job keeps its table: `<table_root>/<name>`, or a fresh folder under the storage root."""
    root = storage_root(spark)
    return f"{table_root.rstrip('/')}/{name}" if table_root else sinks.run_folder(root, name)


def _stored(spark: SparkSession, df: DataFrame, name: str, table_root: str | None,
            partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write a report unless its table exists, and read the stored table."""
    path = _folder(spark, name, table_root)
    return sinks.write_if_absent(df, path, partition_by).select(*df.columns)


def app_measurements(spark: SparkSession, source_dir: str, table_root: str | None = None) -> DataFrame:
    """App speed tests, one per id, with school, local time features, Mbps/GB units and payload fields.

    Stored once (write if absent); `Inputs.app()` gives the same rows lazily.
    """
    return _stored(spark, Inputs(spark, source_dir).app(), "app_measurements", table_root)


def mlab_measurements(spark: SparkSession, source_dir: str, table_root: str | None = None) -> DataFrame:
    """M-Lab speed tests matched to schools by client country and government id, normalized like app tests.

    Stored once (write if absent); `Inputs.mlab()` gives the same rows lazily.
    """
    return _stored(spark, Inputs(spark, source_dir).mlab(), "mlab_measurements", table_root)


def measurement_data(spark: SparkSession, source_dir: str, table_root: str | None = None) -> DataFrame:
    """Consolidated test fact: app and M-Lab tests with admin areas and cleaned ISP names.

    Stored partitioned by UTC date, so date-bounded readers prune partitions;
    `measurement_data_frame` gives the same rows lazily.
    """
    return _stored(spark, Inputs(spark, source_dir).fact(), "measurement_data", table_root, ("date",))


def measurement_data_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """The consolidated test fact as a lazy DataFrame (no write)."""
    return Inputs(spark, source_dir).fact()


def payload_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed TCP and Wi-Fi fields per test, read from either result shape."""
    return meas.payload_fields(SourceTables(spark, source_dir).speed_tests())


def valid_test_checker(spark: SparkSession, source_dir: str, table_root: str | None = None) -> DataFrame:
    """NDT quality flags, verdicts and ordered failure reasons per test, stored once (write if absent)."""
    return _stored(spark, Inputs(spark, source_dir).checks(), "valid_test_checker", table_root)


def valid_test_checker_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """The test verdicts as a lazy DataFrame (no write)."""
    return Inputs(spark, source_dir).checks()


def valid_share_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each country's tests that pass the quality rules, per source."""
    i = Inputs(spark, source_dir)
    return quality.valid_share_by_country(i.measurements(), i.checks())


def failure_reason_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each combined failure reason occurs among failing tests, per source."""
    return quality.failure_reason_counts(Inputs(spark, source_dir).checks())


def measurement_match_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of tests matched to a known live school, per client country and source."""
    i = Inputs(spark, source_dir)
    return quality.measurement_match_rate(i.app(), i.mlab())


# --- master and versions ----------------------------------------------------

def country_versions(spark: SparkSession, source_dir: str, table_root: str | None = None) -> DataFrame:
    """Latest master version per country, stored once (write if absent) and read back."""
    result = master_plan.country_versions(SourceTables(spark, source_dir).table_commits())
    path = _folder(spark, "country_versions", table_root)
    return sinks.write_if_absent(result, path).select(*master_plan.VERSION_COLUMNS)


def school_master_build(spark: SparkSession, source_dir: str, table_root: str | None = None) -> DataFrame:
    """School dimension, written once for reuse by later jobs."""
    t = SourceTables(spark, source_dir)
    dim = master_plan.school_master_build(t.school_master(), t.countries(),
                                          master_plan.country_versions(t.table_commits()))
    path = _folder(spark, "school_master", table_root)
    return sinks.write_if_absent(dim, path).select(*master_plan.MASTER_COLUMNS)


# --- pings --------------------------------------------------------------------

def ping_hourly(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Hourly uptime, availability and latency per school, device and local hour (90-day lookback)."""
    i = Inputs(spark, source_dir)
    return pings_plan.ping_hourly(i.t.pings(), i.lookup(), as_of)


def ping_daily(spark: SparkSession, source_dir: str, start: str = "2025-05-01",
               as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Daily device report: ping uptime in and out of school hours beside the day's test averages."""
    i = Inputs(spark, source_dir)
    recent = i.t.speed_tests().where(F.col("created_at") > timefns.ts_lit(start))  # copies of a test share their time
    return pings_plan.ping_daily(i.t.pings(), meas.app_measurements(recent, i.lookup()), i.daily_lookup(), start, as_of)


def country_daily_uptime(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ping volume, connected share, schools and devices per country and local day."""
    i = Inputs(spark, source_dir)
    return pings_plan.country_daily_uptime(i.t.pings(), i.lookup())


def hourly_uptime_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected share of pings per country and local hour of day over the whole period."""
    i = Inputs(spark, source_dir)
    return pings_plan.hourly_uptime_profile(i.t.pings(), i.lookup())


def ping_error_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failed pings per country, month and normalized error message."""
    i = Inputs(spark, source_dir)
    return pings_plan.ping_error_summary(i.t.pings(), i.lookup())


def approx_daily_devices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct pinging devices per country and UTC day (HyperLogLog++)."""
    i = Inputs(spark, source_dir)
    return pings_plan.approx_daily_devices(i.t.pings(), i.lookup())


def ping_arrival_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pings per arrival day and delay band, to size the lateness a stream must accept."""
    return pings_plan.ping_arrival_lag(SourceTables(spark, source_dir).pings())


def first_seen_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """New schools per country and day by first app test and by first ping."""
    i = Inputs(spark, source_dir)
    return pings_plan.first_seen_counts(i.app(), i.t.pings(), i.lookup())


def since_first_ping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily test counts per school from the school's first ping day on."""
    i = Inputs(spark, source_dir)
    return pings_plan.since_first_ping(i.app(), i.t.pings())


# --- consistency --------------------------------------------------------------

def consistency_history(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF,
                        table_root: str | None = None) -> DataFrame:
    """Backfill of the weekly score table, created fresh (fails if the table exists)."""
    hist = cons.consistency_history(Inputs(spark, source_dir).app(), as_of)
    path = _folder(spark, "consistency_history", table_root)
    return sinks.write_new(hist, path, ["snapshot_date"]).select(*cons.HISTORY_COLUMNS)


def consistency_history_frame(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF,
                              local_dates: bool = False) -> DataFrame:
    """The weekly consistency score table as a lazy DataFrame (no write).

    `local_dates=True` counts active days on each school's local calendar
    instead of the UTC calendar.
    """
    app = Inputs(spark, source_dir).app()
    return cons.consistency_history(cons.with_local_dates(app) if local_dates else app, as_of)


def rolling_window_assignment(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each school-time test day assigned to every weekly 31-day window holding it."""
    return cons.rolling_window_assignment(Inputs(spark, source_dir).app(), as_of)


def weekday_denominator(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Weekdays a school could have tested in each weekly window, from its first test on."""
    return cons.weekday_denominator(Inputs(spark, source_dir).app(), as_of)


def daily_test_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """School-time tests per school and day by type, with capped quality against the target."""
    return cons.daily_test_quality(Inputs(spark, source_dir).app())


def school_activity_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime test activity per school: first/last date, active days, one-shot flag."""
    return cons.school_activity_span(Inputs(spark, source_dir).app())


def country_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Schools ranked by consistency score within each country and snapshot."""
    return cons.country_leaderboard(consistency_history_frame(spark, source_dir))


def deterioration_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Schools whose score dropped by ten points or whose band fell since their previous snapshot."""
    return cons.deterioration_alerts(consistency_history_frame(spark, source_dir))


def biggest_movers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Largest weekly score gain and loss per country and snapshot, ties kept."""
    return cons.biggest_movers(consistency_history_frame(spark, source_dir))


def consistency_band_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Schools per consistency band, country and snapshot, with shares."""
    return cons.consistency_band_distribution(consistency_history_frame(spark, source_dir))


def consistency_full_report(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every consistency measure, rank, previous value, alert and mover flag in one row."""
    i = Inputs(spark, source_dir)
    return cons.consistency_full_report(i.app(), i.t.school_master(), as_of)


# --- provider feeds -------------------------------------------------------------

def provider_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Schools and date range the provider feeds report, per country and provider."""
    return qos_plan.provider_coverage(SourceTables(spark, source_dir).qos_daily())


def qos_school_daily_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Provider summary rows re-aggregated to one row per school, day and provider."""
    return qos_plan.qos_school_daily_rollup(SourceTables(spark, source_dir).qos_daily())


def qos_activity_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """First/last feed day, active days and one-shot flag per school and provider."""
    return qos_plan.qos_activity_span(SourceTables(spark, source_dir).qos_daily())


def qos_speed_dispersion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spread of daily provider download means per school and provider."""
    rollup = qos_plan.qos_school_daily_rollup(SourceTables(spark, source_dir).qos_daily())
    return qos_plan.qos_speed_dispersion(rollup)


def router_daily_speeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sample counts and download statistics per router and day."""
    return qos_plan.router_daily_speeds(SourceTables(spark, source_dir).router_samples())


def benchmark_compliance_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly share of school-days meeting the school's download benchmark, per country."""
    t = SourceTables(spark, source_dir)
    return qos_plan.benchmark_compliance_by_country(t.qos_daily(), t.school_master())


def source_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed country: schools seen by the app only, by the feeds only, or by both."""
    i = Inputs(spark, source_dir)
    return qos_plan.source_reconciliation(i.app(), i.t.qos_daily())


def qos_vs_app_speed_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Provider download mean beside the app's measured download per school-day."""
    i = Inputs(spark, source_dir)
    return qos_plan.qos_vs_app_speed_gap(i.t.qos_daily(), i.app())


def bra_registered(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Brazil: each master school's provider-feed span, enrolment band, benchmark and provider flag."""
    t = SourceTables(spark, source_dir)
    return qos_plan.feed_registered(t.school_master(), t.qos_daily(), "BRA", as_of)


def bra_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Brazil: daily provider speed per school against its benchmark, with per-student checks."""
    t = SourceTables(spark, source_dir)
    return qos_plan.feed_daily_benchmark(t.school_master(), t.qos_daily(), "BRA")


def bra_benchmark_wow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Brazil: weekly school counts by benchmark status and week-over-week changes."""
    return qos_plan.weekly_benchmark_changes(bra_daily(spark, source_dir))


def enrolment_band_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Brazil: school-days by enrolment band and benchmark status."""
    return qos_plan.enrolment_band_status(bra_daily(spark, source_dir))


def mng_registered(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Mongolia: which systems (router feed, app, both) monitor each school, with spans."""
    i = Inputs(spark, source_dir)
    schools = i.t.school_master().where(F.col("country") == "MNG")
    tests = i.measurements().join(schools.select("school_id_global"), "school_id_global", "left_semi")
    registered = dev.registered_schools(schools, tests, i.t.registrations(), as_of)
    return qos_plan.router_vs_app_registered(i.t.router_samples(), registered, i.t.school_master(), "MNG", as_of)


def mng_measurements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mongolia: router-feed and app speeds side by side per school and day."""
    i = Inputs(spark, source_dir)
    return qos_plan.router_vs_app_daily(i.t.qos_daily(), i.app(), "MNG")


# --- map registry ---------------------------------------------------------------

def realtime_connectivity(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Daily additions of mapped, connected and monitored schools per country."""
    return mapreg.realtime_connectivity(SourceTables(spark, source_dir).map_schools(), as_of)


def registered_by_cutoff(spark: SparkSession, source_dir: str,
                         cutoff: str = "2025-06-29 00:00:00") -> DataFrame:
    """Live map schools enrolled in real-time monitoring by the cutoff."""
    return mapreg.registered_by_cutoff(SourceTables(spark, source_dir).map_schools(), cutoff)


def latest_weekly_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each live map school with the weekly status row its pointer names."""
    t = SourceTables(spark, source_dir)
    return mapreg.latest_weekly_status(t.map_schools(), t.weekly_status())


def connectivity_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shares of live map schools per current connectivity status, per country."""
    t = SourceTables(spark, source_dir)
    return mapreg.connectivity_shares(t.map_schools(), t.countries())


def weekly_connectivity_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per country and ISO week: schools reported connected, not connected, unknown."""
    t = SourceTables(spark, source_dir)
    return mapreg.weekly_connectivity_trend(t.map_schools(), t.weekly_status(), t.countries())


def funnel_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per country adoption funnel: mapped, connected, registered, testing and fed schools."""
    i = Inputs(spark, source_dir)
    t = i.t
    return mapreg.funnel_summary(t.map_schools(), t.weekly_status(), t.countries(), t.registrations(),
                                 t.school_master(), i.app(), i.mlab(), t.qos_daily())


# --- devices and versions ---------------------------------------------------------

def parse_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct app version split into numeric parts with a rank and display label."""
    t = SourceTables(spark, source_dir)
    return dev.parse_version(t.speed_tests(), t.registrations())


def highest_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per school: highest app version used, its first use and devices on it."""
    return dev.highest_version(SourceTables(spark, source_dir).speed_tests())


def version_upgrades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per device: first and last use of each version, upgrade step and the highest."""
    return dev.version_upgrades(SourceTables(spark, source_dir).speed_tests())


def appversion_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per registered device: registration, first and last test, initial and highest version."""
    i = Inputs(spark, source_dir)
    return dev.appversion_funnel(i.app(), i.t.registrations())


def registered_schools(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per master school: registration, school-time activity, version, install status."""
    i = Inputs(spark, source_dir)
    return dev.registered_schools(i.t.school_master(), i.measurements(), i.t.registrations(), as_of)


def registered_devices(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per registered device that has tested: volume and install status."""
    i = Inputs(spark, source_dir)
    return dev.registered_devices(i.measurements(), i.t.registrations(), as_of)


def registration_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Devices registered more than once and rows delivered more than once."""
    return dev.registration_duplicates(SourceTables(spark, source_dir).registrations())


def install_status_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Master schools per country by install status."""
    return dev.install_status_by_country(registered_schools(spark, source_dir))


def silent_devices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registered devices that never sent a speed test or a ping."""
    t = SourceTables(spark, source_dir)
    return dev.silent_devices(t.registrations(), t.speed_tests(), t.pings())


def device_activity_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per testing device: first/last test, active days, schools and hardware ids."""
    return dev.device_activity_span(SourceTables(spark, source_dir).speed_tests())


def app_version_adoption(spark: SparkSession, source_dir: str) -> DataFrame:
    """Devices per country, month and app version, with shares."""
    return dev.app_version_adoption(Inputs(spark, source_dir).app())


def top_providers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per school: the five most frequent ISPs, ASNs and test servers in school-time tests."""
    return dev.top_providers(Inputs(spark, source_dir).measurements())


def top_providers_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per school: approximate five most frequent ISPs from a frequent-items sketch."""
    return dev.top_providers_approx(Inputs(spark, source_dir).measurements())


# --- summaries ---------------------------------------------------------------------

def school_daily_speeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per school and day: tests by source and average speeds over both sources."""
    return summ.school_daily_speeds(Inputs(spark, source_dir).measurements())


def isp_speed_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per country and ISP: tests, schools served and mean speeds."""
    return summ.isp_speed_summary(Inputs(spark, source_dir).measurements())


def school_hour_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """When schools test: counts per country, local weekday and local hour."""
    return summ.school_hour_profile(Inputs(spark, source_dir).app())


def wifi_signal_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per country and Wi-Fi adapter model: tests, signal quality and download speed."""
    i = Inputs(spark, source_dir)
    return summ.wifi_signal_summary(meas.app_measurements(i.t.speed_tests(), i.lookup(), include_wifi=True))


def server_city_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which test servers each country's tests reach, with volume, latency and share."""
    return summ.server_city_summary(Inputs(spark, source_dir).measurements())


def school_scorecard(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per master school: latest score, ping uptime, feed benchmark status, install status, funnel stage."""
    i = Inputs(spark, source_dir)
    t = i.t
    app = i.app()
    registered = dev.registered_schools(t.school_master(), i.measurements(), t.registrations(), as_of) \
        .select("school_id_global", "is_registered", "install_status", "days_since_last", "num_tests")
    return summ.school_scorecard(
        t.school_master(),
        summ.latest_consistency(cons.consistency_history(app, as_of)),
        summ.school_ping_uptime(t.pings()),
        summ.latest_feed_status(t.qos_daily(), t.school_master()),
        registered,
        summ.monitored_schools(t.map_schools()))


# --- stored tables: loading, merging, refreshing -------------------------------------

def ingest_speed_tests(spark: SparkSession, source_dir: str, table_root: str | None = None) -> DataFrame:
    """Clean, date-partitioned test table plus a quarantine of unusable rows."""
    folder = _folder(spark, "speed_tests", table_root)
    return ingest.ingest_speed_tests(SourceTables(spark, source_dir).speed_tests(),
                                     f"{folder}/clean", f"{folder}/quarantine")


def ingest_pings(spark: SparkSession, source_dir: str, table_root: str | None = None) -> DataFrame:
    """Ping table partitioned by event date, built by upsert on id."""
    folder = _folder(spark, "pings", table_root)
    return ingest.ingest_pings(SourceTables(spark, source_dir).pings(), folder)


def upsert_registrations(spark: SparkSession, source_dir: str, table_root: str | None = None) -> DataFrame:
    """Current device table merged from the registrations."""
    folder = _folder(spark, "devices", table_root)
    return ingest.upsert_registrations(SourceTables(spark, source_dir).registrations(), folder)


def refresh_measurement_data(spark: SparkSession, source_dir: str, table_root: str | None = None) -> DataFrame:
    """The stored measurement fact refreshed with the tests in `source_dir`."""
    i = Inputs(spark, source_dir)
    folder = _folder(spark, "measurement_data_refreshed", table_root)
    stored = ingest.refresh_measurement_data(i.t.speed_tests(), i.lookup(), i.t.school_master(), folder)
    return stored.select("id", "school_id_global", "date", "created_at", "download_mbps", "source_type")


def consistency_append(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF,
                        table_root: str | None = None) -> DataFrame:
    """Append the last Monday to the stored weekly history, after all Mondays missing before it."""
    app = Inputs(spark, source_dir).app()
    last = timefns.as_date(as_of) - _dt.timedelta(days=timefns.as_date(as_of).weekday())
    folder = _folder(spark, "consistency_weekly", table_root)
    cons.append_through(app, folder, (last - _dt.timedelta(days=7)).isoformat())
    return cons.consistency_append(app, folder, last.isoformat())


# --- nightly run -----------------------------------------------------------------------

class Refresh(Inputs):
    """One nightly run: raw tables, and the tables this run has stored before."""

    def __init__(self, spark: SparkSession, source_dir: str, table_root: str, as_of: str):
        super().__init__(spark, source_dir)
        self.root, self.as_of = table_root.rstrip("/"), as_of

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def stored(self, name: str) -> DataFrame:
        return sinks.read_table(self.spark, self.path(name))


# Tables that every run builds anew, each after those it reads.
NIGHTLY = {
    "country_versions": lambda r: master_plan.country_versions(r.t.table_commits()),
    "school_master_build": lambda r: master_plan.school_master_build(r.t.school_master(), r.t.countries(), r.stored("country_versions")),
    "app_measurements": lambda r: r.app(),
    "mlab_measurements": lambda r: r.mlab(),
    "measurement_data": lambda r: meas.measurement_data(r.stored("app_measurements"), r.stored("mlab_measurements"), r.t.school_master()),
    "valid_test_checker": lambda r: r.checks(),
    "ping_hourly": lambda r: pings_plan.ping_hourly(r.t.pings(), r.lookup(), r.as_of),
    "ping_daily": lambda r: pings_plan.ping_daily(r.t.pings(), r.stored("app_measurements"), r.daily_lookup(), as_of=r.as_of),
    "realtime_connectivity": lambda r: mapreg.realtime_connectivity(r.t.map_schools(), r.as_of),
    "appversion_funnel": lambda r: dev.appversion_funnel(r.stored("app_measurements"), r.t.registrations()),
    "registered_schools": lambda r: dev.registered_schools(r.t.school_master(), r.stored("measurement_data"), r.t.registrations(), r.as_of),
    "registered_devices": lambda r: dev.registered_devices(r.stored("measurement_data"), r.t.registrations(), r.as_of),
    "funnel_summary": lambda r: mapreg.funnel_summary(
        r.t.map_schools(), r.t.weekly_status(), r.t.countries(), r.t.registrations(), r.t.school_master(),
        r.stored("app_measurements"), r.stored("mlab_measurements"), r.t.qos_daily()),
    "bra_registered": lambda r: qos_plan.feed_registered(r.t.school_master(), r.t.qos_daily(), "BRA", r.as_of),
    "bra_daily": lambda r: qos_plan.feed_daily_benchmark(r.t.school_master(), r.t.qos_daily(), "BRA"),
    "bra_benchmark_wow": lambda r: qos_plan.weekly_benchmark_changes(r.stored("bra_daily")),
    "mng_registered": lambda r: qos_plan.router_vs_app_registered(
        r.t.router_samples(), r.stored("registered_schools"), r.t.school_master(), "MNG", r.as_of),
    "mng_measurements": lambda r: qos_plan.router_vs_app_daily(r.t.qos_daily(), r.stored("app_measurements"), "MNG"),
}


def scheduled_refresh(spark: SparkSession, source_dir: str, table_root: str | None = None, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Nightly run: build every report table in order of dependency, each stored under its own name in `table_root`.

    Reports read the tables this run has already stored, so tests are localized
    and parsed once. Recurring tables are replaced; the consistency history only
    grows by the Mondays it lacks. Returns what was done: table_name, rows and
    action (created, replaced, extended or kept). A run that stopped half-way is
    repaired by running it again.
    """
    run = Refresh(spark, source_dir, table_root or _folder(spark, "nightly", None), as_of)
    done = []
    for name, build in NIGHTLY.items():
        action = "replaced" if sinks.table_exists(spark, run.path(name)) else "created"
        build(run).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(run.path(name))
        done.append((name, run.stored(name).count(), action))
    history = run.path("consistency_history")
    known = sinks.table_exists(spark, history)
    added = cons.extend_history(run.stored("app_measurements"), history, as_of)
    rows = run.stored("consistency_history").count() if known or added else 0
    done.append(("consistency_history", rows, ("extended" if added else "kept") if known else "created"))
    return spark.createDataFrame(done, "table_name string, rows long, action string")


# --- streaming -------------------------------------------------------------------------

def stream_valid_tests(spark: SparkSession, source_dir: str, table_root: str | None = None) -> DataFrame:
    """Streaming test checker: judge each arriving test once and append its verdict."""
    folder = _folder(spark, "stream_valid_tests", table_root)
    return valid_stream.run_valid_tests_stream(spark, f"{source_dir}/speed_tests.parquet", f"{folder}/table",
                                               f"{folder}/checkpoint")


def stream_ping_hourly(spark: SparkSession, source_dir: str, table_root: str | None = None) -> DataFrame:
    """Streaming hourly ping uptime absorbing late and repeated pings."""
    folder = _folder(spark, "stream_ping_hourly", table_root)
    lookup = Inputs(spark, source_dir).lookup()
    return ping_stream.run_ping_hourly_stream(spark, f"{source_dir}/pings.parquet", lookup, f"{folder}/slices",
                                              f"{folder}/checkpoint")


def ping_sessions(spark: SparkSession, source_dir: str, table_root: str | None = None) -> DataFrame:
    """Periods in which each device pinged without a long pause, kept up to date from a stream."""
    folder = _folder(spark, "ping_sessions", table_root)
    return session_stream.run_ping_sessions_stream(spark, f"{source_dir}/pings.parquet", f"{folder}/table", f"{folder}/checkpoint")


def ping_sessions_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """The same periods from the whole table at once (no write)."""
    return episodes.ping_sessions(SourceTables(spark, source_dir).pings())


# --- further reports ---------------------------------------------------------------

def school_uptime_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per school and week: school-hours ping uptime against the expected ping count."""
    i = Inputs(spark, source_dir)
    return pings_plan.school_uptime_weekly(i.t.pings(), i.lookup())


def provider_feed_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per school and provider: days without feed data inside the feed's span."""
    return qos_plan.provider_feed_gaps(SourceTables(spark, source_dir).qos_daily())


def provider_outage_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which a provider's feed is silent for a school that still tests with the app."""
    t = SourceTables(spark, source_dir)
    return qos_plan.provider_outage_days(t.qos_reports(), t.speed_tests())


def outage_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every unbroken run of failed pings of a device, with start, recovery, length and main error."""
    return episodes.outage_episodes(SourceTables(spark, source_dir).pings())


def country_speed_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The speed a typical school gets per country and month, every school weighing the same."""
    i = Inputs(spark, source_dir)
    return summ.country_speed_report(i.measurements(), i.checks())


def school_registry_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every school id across master list, app registry and public map, with conflicts and activity."""
    t = SourceTables(spark, source_dir)
    return registry.school_registry_audit(t.school_master(), t.schools(), t.map_schools(), t.countries(), t.registrations(),
                                          t.speed_tests(), t.pings())


def bra_programme_tracking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Brazil: monitoring and benchmark results of schools in the funding programme and outside it, per state."""
    t = SourceTables(spark, source_dir)
    return qos_plan.programme_tracking(t.programme_schools(), t.school_master(), bra_daily(spark, source_dir), "BRA")


def dropoff_forecast(spark: SparkSession, source_dir: str, cutoff: str = "2025-04-01 00:00:00") -> DataFrame:
    """Risk of each live school to stop testing after the cutoff, learned from the months before it."""
    return forecast.dropoff_forecast(SourceTables(spark, source_dir).speed_tests(), cutoff)


def device_daily_report(spark: SparkSession, source_dir: str, start: str = "2025-05-01", as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The daily device report in full, with tests by type, data volumes and app version."""
    i = Inputs(spark, source_dir)
    app = meas.app_measurements(i.t.speed_tests(), i.lookup(), include_volumes=True)
    return pings_plan.device_daily_report(i.t.pings(), app, dev.appversion_funnel(app, i.t.registrations()), i.daily_lookup(), start, as_of)


def country_funnel_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The country adoption funnel with regions, first registration, connectivity shares and providers."""
    t = SourceTables(spark, source_dir)
    return mapreg.country_funnel_report(t.map_schools(), t.weekly_status(), t.countries(), t.registrations(), t.school_master(), t.qos_daily())


def mng_school_daily_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mongolia: all router and speed-test metrics of a school and day, with the school's master attributes."""
    i = Inputs(spark, source_dir)
    return qos_plan.router_vs_tests_daily(i.t.qos_daily(), i.measurements(), i.t.school_master(), "MNG")


def monitoring_coverage(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per country and day: schools enrolled in real-time monitoring, reporting, and fallen silent."""
    t = SourceTables(spark, source_dir)
    return monitoring.monitoring_coverage(t.map_schools(), t.daily_status(), as_of)


def credit_pilot_retention(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Share of schools still testing in each month after their first test, by status in the data-credit pilot."""
    i = Inputs(spark, source_dir)
    return monitoring.pilot_retention(i.app(), i.t.credit_schools(), as_of)


def recover_school_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """The school of pings and tests that arrived without one, from their device's registration at that time."""
    t = SourceTables(spark, source_dir)
    return monitoring.recover_school_ids(t.pings(), t.speed_tests(), t.registrations())


def school_proximity(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every school, how many others stand close by, and the nearest connected one."""
    return proximity.school_proximity(SourceTables(spark, source_dir).school_master())


def speed_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each school's connection got lastingly faster or slower, and by how much."""
    return shifts.speed_shifts(school_daily_speeds(spark, source_dir))
