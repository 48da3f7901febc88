"""Devices, registrations and app versions: funnels, install status, activity.

A device is a browser id (`browser_id` in tests and pings, `user_id` in
registrations) at a school.  Registrations may repeat: a device registers
again later (new id) and rows can be delivered twice (same id, exact copy).

Per-key "pick one row" steps use `max_by`/`min_by` over struct keys, which
aggregate map-side; the only window sorts run over already-aggregated rows
(the versions of one device), never over a school's raw tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from schoolpulse.functions import labels, timefns, versions
from schoolpulse.operators.core import distinct_by_id, latest_per_key, top_k_maps
from schoolpulse.plans.measurements import APP_SOURCE


def registration_date(created: str = "created") -> F.Column:
    """Date from the first ten characters of the text timestamp; NULL if malformed."""
    return F.try_to_date(F.substring(F.col(created), 1, 10), "yyyy-MM-dd")


def parse_version(speed_tests: DataFrame, registrations: DataFrame) -> DataFrame:
    """Every distinct version string with numeric parts, a dense rank and a display label.

    The rank window runs over distinct version strings only (one row per app
    release), a set bounded by the release history rather than by the data.
    """
    values = (speed_tests.select("app_version").unionByName(registrations.select("app_version"))
                         .where(F.col("app_version").isNotNull()).distinct())
    parts = versions.with_version_parts(values)
    w = Window.orderBy(*versions.three_part_order())
    ranked = parts.withColumn("version_rank", F.dense_rank().over(w).cast("int"))
    return ranked.withColumn(
        "label", F.when(F.col("version_rank") == 1, F.concat(F.col("app_version"), F.lit(" (current)")))
                  .otherwise(F.col("app_version"))
    ).select("app_version", "major", "minor", "patch", "version_rank", "label")


def _app_tests(speed_tests: DataFrame) -> DataFrame:
    return distinct_by_id(speed_tests.where(F.col("source") == APP_SOURCE))


def highest_version(speed_tests: DataFrame) -> DataFrame:
    """Per school: highest version in three-part order (text breaks ties), its first use and devices."""
    tests = _app_tests(speed_tests).where(F.col("global_school_id").isNotNull() &
                                          F.col("app_version").isNotNull())
    per_version = (tests.groupBy("global_school_id", "app_version")
                        .agg(F.min("created_at").alias("first_used_at"),
                             F.count_distinct("browser_id").alias("devices_on_it")))
    pick = F.max_by(F.struct("app_version", "first_used_at", "devices_on_it"),
                    versions.three_part_key("app_version"))
    return (per_version.groupBy("global_school_id").agg(pick.alias("_p"))
                       .select("global_school_id", F.col("_p.app_version").alias("highest_version"),
                               "_p.first_used_at", "_p.devices_on_it"))


def version_upgrades(speed_tests: DataFrame) -> DataFrame:
    """Per device: each version's first and last use, its step in the upgrade path, the highest."""
    tests = _app_tests(speed_tests).where(F.col("browser_id").isNotNull() & F.col("app_version").isNotNull())
    per_version = (tests.groupBy("global_school_id", "browser_id", "app_version")
                        .agg(F.min("created_at").alias("first_used_at"),
                             F.max("created_at").alias("last_used_at"),
                             F.count(F.lit(1)).alias("tests")))
    device = ["global_school_id", "browser_id"]
    by_first = Window.partitionBy(*device).orderBy("first_used_at")
    by_rank = Window.partitionBy(*device).orderBy(
        versions.version_part("app_version", 1).desc_nulls_last(),
        versions.version_part("app_version", 3).desc_nulls_last(),
        F.col("first_used_at").asc(), F.col("app_version").asc())
    return (per_version.withColumn("step", F.rank().over(by_first).cast("int"))
                       .withColumn("is_highest", F.row_number().over(by_rank) == 1)
                       .select("global_school_id", "browser_id", "app_version", "first_used_at",
                               "last_used_at", "tests", "step", "is_highest"))


FUNNEL_COLUMNS = ["school_id_global", "device_id", "registration_date", "first_measurement_at",
                  "last_measurement_at", "initial_version", "current_version", "current_version_first_at",
                  "initial_label", "current_label"]


def appversion_funnel(app: DataFrame, registrations: DataFrame, include_silent: bool = False,
                      three_part_order: bool = False) -> DataFrame:
    """Registration, first and last test, initial version and first use of the highest version.

    The highest version orders by (major, patch) only, missing parts lowest,
    and among equals takes the one used first.  Two aggregation levels
    (device-version, then device) replace window sorts over raw tests.
    By default only registered devices that have tested appear;
    `include_silent=True` keeps registered devices without tests too, with
    empty test columns, so the funnel's "registered, never tested" stage is
    visible.  `three_part_order=True` ranks versions by (major, minor, patch)
    instead, as the other version reports do.
    """
    tests = app.where(F.col("school_id_global").isNotNull() & F.col("device_id").isNotNull())
    per_version = (tests.groupBy("school_id_global", "device_id", "app_version")
                        .agg(F.min("created_at").alias("_v_first"),
                             F.max("created_at").alias("_v_last"),
                             F.min(F.struct("created_at", "id")).alias("_v_earliest")))
    parts = [versions.version_part("app_version", n) for n in ((1, 2, 3) if three_part_order else (1, 3))]
    highest_key = F.struct(*[p.alias(f"p{i}") for i, p in enumerate(parts)],
                           (-F.unix_micros("_v_first")).alias("first_use"))
    per_device = (per_version.groupBy("school_id_global", "device_id")
                             .agg(F.min("_v_first").alias("first_measurement_at"),
                                  F.max("_v_last").alias("last_measurement_at"),
                                  F.min_by("app_version", "_v_earliest").alias("initial_version"),
                                  F.max_by(F.struct(F.col("app_version").alias("v"),
                                                    F.col("_v_first").alias("t")), highest_key).alias("_cur")))
    regs = (registrations.select(F.col("global_school_id").alias("_r_sid"), F.col("user_id").alias("_r_uid"),
                                 registration_date().alias("registration_date")).distinct())
    cond = (F.col("school_id_global") == F.col("_r_sid")) & (F.col("device_id") == F.col("_r_uid"))
    if include_silent:
        joined = (regs.join(per_device, cond, "left")
                      .withColumn("school_id_global", F.coalesce("school_id_global", "_r_sid"))
                      .withColumn("device_id", F.coalesce("device_id", "_r_uid")))
    else:
        joined = per_device.join(regs, cond, "inner")
    return (joined.withColumn("current_version", F.col("_cur.v"))
                  .withColumn("current_version_first_at", F.col("_cur.t"))
                  .withColumn("initial_label", versions.display_label("initial_version", "initial"))
                  .withColumn("current_label", versions.display_label("current_version", "current"))
                  .select(*FUNNEL_COLUMNS))


REGISTERED_SCHOOL_COLUMNS = ["school_id_global", "country", "devices_registered", "devices_logged_in",
                             "is_registered", "last_measurement_at", "first_measurement_local",
                             "num_devices", "num_tests", "highest_version", "days_since_last",
                             "install_status"]


def registered_schools(master: DataFrame, fact: DataFrame, registrations: DataFrame,
                       as_of: str = "2025-07-01", hours: tuple[int, int] = (8, 16)) -> DataFrame:
    """One row per master school: registration, school-time activity, version, install status."""
    regs = (registrations.groupBy(F.col("global_school_id").alias("_r_sid"))
                         .agg(F.count_distinct("user_id").alias("devices_registered"),
                              F.count_distinct(F.when(F.coalesce("is_active", F.lit(True)), F.col("id")))
                               .alias("devices_logged_in")))
    # One pass over the tests, first per device, so that devices are counted without a distinct count.
    in_hours = F.col("is_weekday") & F.col("local_hour").between(*hours)
    versioned = (F.col("source_type") == "app") & F.col("app_version").isNotNull()
    per_device = (fact.where(F.col("school_id_global").isNotNull()).groupBy("school_id_global", "device_id")
                      .agg(F.max(F.when(in_hours, F.col("created_at"))).alias("_last"),
                           F.min(F.when(in_hours, F.col("local_ts"))).alias("_first"),
                           F.count_if(in_hours).alias("_tests"),
                           F.max(F.when(versioned, F.struct(versions.three_part_key("app_version").alias("key"), "app_version"))).alias("_version")))
    activity = (per_device.groupBy(F.col("school_id_global").alias("_a_sid"))
                          .agg(F.max("_last").alias("last_measurement_at"), F.min("_first").alias("first_measurement_local"),
                               F.count_if((F.col("_tests") > 0) & F.col("device_id").isNotNull()).alias("num_devices"),
                               F.sum("_tests").alias("num_tests"), F.max("_version")["app_version"].alias("highest_version")))
    zero = F.lit(0).cast("bigint")
    out = (master.select("school_id_global", "country")
                 .join(regs, F.col("school_id_global") == F.col("_r_sid"), "left")
                 .join(activity, F.col("school_id_global") == F.col("_a_sid"), "left")
                 .withColumn("devices_registered", F.coalesce("devices_registered", zero))
                 .withColumn("devices_logged_in", F.coalesce("devices_logged_in", zero))
                 .withColumn("num_devices", F.coalesce("num_devices", zero))
                 .withColumn("num_tests", F.coalesce("num_tests", zero)))
    days = timefns.whole_days_between("last_measurement_at", timefns.ts_lit(as_of))
    return (out.withColumn("is_registered", F.when(F.col("devices_registered") > 0, "Yes").otherwise("No"))
               .withColumn("days_since_last", days)
               .withColumn("install_status", labels.install_status("days_since_last"))
               .select(*REGISTERED_SCHOOL_COLUMNS))


def registered_devices(fact: DataFrame, registrations: DataFrame, as_of: str = "2025-07-01") -> DataFrame:
    """One row per registered device that has tested, with volume and install status."""
    tests = fact.where(F.col("source_type") == "app")
    activity = (tests.groupBy("school_id_global", "device_id")
                     .agg(F.count_distinct("local_ts").alias("num_measurements"),
                          F.count(F.lit(1)).alias("num_tests"),
                          F.max("local_ts").alias("last_measurement_local"),
                          F.max("created_at").alias("last_measurement_at")))
    latest = latest_per_key(registrations, ["global_school_id", "user_id"], ["created_at", "id"],
                            ["device_hardware_id"])
    j = activity.join(latest, (F.col("school_id_global") == F.col("global_school_id")) &
                      (F.col("device_id") == F.col("user_id")), "inner")
    days = timefns.whole_days_between("last_measurement_at", timefns.ts_lit(as_of))
    return (j.withColumn("days_since_last", days)
             .withColumn("install_status", labels.install_status("days_since_last"))
             .select("school_id_global", "device_id", "device_hardware_id", "num_measurements", "num_tests",
                     "last_measurement_local", "last_measurement_at", "days_since_last", "install_status"))


def registration_duplicates(registrations: DataFrame) -> DataFrame:
    """Devices registered more than once, and rows delivered more than once."""
    per_id = (registrations.groupBy("global_school_id", "user_id", "id")
                           .agg(F.count(F.lit(1)).alias("_rows"), F.min("created_at").alias("_c"),
                                F.max("device_hardware_id").alias("_hw")))
    return (per_id.groupBy("global_school_id", "user_id")
                  .agg(F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("distinct_ids"),
                       F.min("_c").alias("first_created_at"), F.max("_c").alias("last_created_at"),
                       F.count_distinct("_hw").alias("hardware_ids"))
                  .where(F.col("rows") > 1)
                  .withColumn("exact_repeats", F.col("rows") - F.col("distinct_ids"))
                  .select("global_school_id", "user_id", "rows", "distinct_ids", "exact_repeats",
                          "first_created_at", "last_created_at", "hardware_ids"))


def install_status_by_country(registered: DataFrame) -> DataFrame:
    """Master schools per country and install status, with shares of the country."""
    agg = (registered.groupBy("country", "install_status")
                     .agg(F.count(F.lit(1)).alias("schools"),
                          F.count_if(F.col("is_registered") == "Yes").alias("registered")))
    totals = registered.groupBy(F.col("country").alias("_c")).agg(F.count(F.lit(1)).alias("_t"))
    return (agg.join(totals, F.col("country").eqNullSafe(F.col("_c")))
               .withColumn("share_pct", labels.pct("schools", "_t"))
               .select("country", "install_status", "schools", "registered", "share_pct"))


def silent_devices(registrations: DataFrame, speed_tests: DataFrame, pings: DataFrame) -> DataFrame:
    """Registered devices with no speed test and no ping from the same school and browser.

    The test and ping sides are reduced to distinct (school, browser) pairs
    (map-side), so the anti joins move one row per device, not per ping.
    """
    devices = (registrations.groupBy("global_school_id", "user_id")
                            .agg(F.min("created_at").alias("first_registered_at"),
                                 F.count_distinct("id").alias("registrations")))
    seen_tests = speed_tests.select(F.col("global_school_id").alias("_s"), F.col("browser_id").alias("_b")) \
                            .where(F.col("_s").isNotNull() & F.col("_b").isNotNull()).distinct()
    seen_pings = pings.select(F.col("global_school_id").alias("_s"), F.col("browser_id").alias("_b")) \
                      .where(F.col("_s").isNotNull() & F.col("_b").isNotNull()).distinct()

    def cond(seen: DataFrame) -> F.Column:
        return (F.col("global_school_id") == seen["_s"]) & (F.col("user_id") == seen["_b"])

    return (devices.join(seen_tests, cond(seen_tests), "left_anti")
                   .join(seen_pings, cond(seen_pings), "left_anti")
                   .select("global_school_id", "user_id", "first_registered_at", "registrations"))


def device_activity_span(speed_tests: DataFrame) -> DataFrame:
    """Per testing device: first and last test, active days, schools and hardware ids."""
    tests = _app_tests(speed_tests).where(F.col("browser_id").isNotNull())
    return (tests.groupBy("browser_id")
                 .agg(F.min("created_at").alias("first_test_at"), F.max("created_at").alias("last_test_at"),
                      F.count_distinct(F.to_date("created_at")).alias("active_days"),
                      F.count(F.lit(1)).alias("tests"),
                      F.count_distinct("global_school_id").alias("schools"),
                      F.count_distinct("device_hardware_id").alias("hardware_ids"))
                 .withColumn("is_one_shot", F.col("active_days") == 1)
                 .select("browser_id", "first_test_at", "last_test_at", "active_days", "is_one_shot",
                         "tests", "schools", "hardware_ids"))


def app_version_adoption(app: DataFrame) -> DataFrame:
    """Devices and tests per country, month and version, with the share of the month's devices."""
    rows = app.where(F.col("device_id").isNotNull()).withColumn("month", timefns.month_start("date"))
    per_version = (rows.groupBy("iso3_code", "month", "app_version")
                       .agg(F.count_distinct("device_id").alias("devices"), F.count(F.lit(1)).alias("tests")))
    totals = (rows.groupBy(F.col("iso3_code").alias("_c"), F.col("month").alias("_m"))
                  .agg(F.count_distinct("device_id").alias("_t")))
    return (per_version.join(totals, F.col("iso3_code").eqNullSafe(F.col("_c")) & (F.col("month") == F.col("_m")))
                       .withColumn("pct_devices", labels.pct("devices", "_t"))
                       .select("iso3_code", "month", "app_version", "devices", "tests", "pct_devices"))


def top_providers(fact: DataFrame, k: int = 5, hours: tuple[int, int] = (8, 16)) -> DataFrame:
    """Per school: the k most frequent ISPs, ASNs and servers in school-time tests, as maps."""
    st = fact.where(F.col("is_weekday") & F.col("local_hour").between(*hours) &
                    F.col("school_id_global").isNotNull())
    maps = top_k_maps(st, ["school_id_global"], ["isp_name", "isp_asn", "detected_server"], k)
    return maps.select("school_id_global", F.col("isp_name_top").alias("top_isps"),
                       F.col("isp_asn_top").alias("top_asns"), F.col("detected_server_top").alias("top_servers"),
                       F.col("isp_name_first").alias("primary_isp"), F.col("isp_name_second").alias("secondary_isp"))


def top_providers_approx(fact: DataFrame, k: int = 5, max_items_tracked: int = 10000,
                         hours: tuple[int, int] = (8, 16)) -> DataFrame:
    """Per school: approximate top-k ISPs from a mergeable frequent-items sketch.

    The sketch is built map-side and merged, so a school with billions of tests
    costs a fixed-size sketch per partition.  NULL values are removed first
    (the sketch would count them).
    """
    st = fact.where(F.col("is_weekday") & F.col("local_hour").between(*hours) &
                    F.col("school_id_global").isNotNull())
    counted = st.select("school_id_global", F.col("isp_name").alias("_v"))
    schools = counted.select("school_id_global").distinct()
    sketch = (counted.where(F.col("_v").isNotNull())
                     .groupBy("school_id_global")
                     .agg(F.expr(f"approx_top_k(_v, {int(k)}, {int(max_items_tracked)})").alias("_top")))
    entries = F.transform("_top", lambda e: F.struct(e["item"], e["count"].cast("bigint")))
    empty = F.create_map().cast("map<string,bigint>")
    return (schools.join(sketch, "school_id_global", "left")
                   .select("school_id_global",
                           F.coalesce(F.map_from_entries(entries), empty).alias("top_isps")))
