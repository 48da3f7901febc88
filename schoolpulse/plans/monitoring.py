"""Who keeps reporting and testing, and whose rows arrived without a school."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from schoolpulse.functions import timefns
from schoolpulse.operators.core import distinct_by_id
from schoolpulse.plans.measurements import APP_SOURCE

SILENT_AFTER_DAYS = 31


def monitoring_coverage(map_schools: DataFrame, daily_status: DataFrame, as_of: str = "2025-07-01") -> DataFrame:
    """Per country and day: schools enrolled in real-time monitoring, those that report, and those silent for 31 days.

    Every school adds one on the day it enrols, and is heard from the day of a
    report until the next one or 30 days later. These changes are summed per
    country and day and then added up along the calendar, so that no report is
    repeated for the days it covers.
    """
    last = timefns.as_date(as_of) - _dt.timedelta(days=1)
    enrolled = (map_schools.where(F.col("deleted").isNull() & F.col("rt_registered") & F.col("rt_registration_date").isNotNull())
                .select(F.col("id").alias("school_id"), "country_id", F.to_date("rt_registration_date").alias("_since")))
    days = daily_status.select("school_id", F.to_date("created").alias("date")).distinct()
    following = F.lead("date").over(Window.partitionBy("school_id").orderBy("date"))
    heard = (days.withColumn("_until", F.least(F.coalesce(following, F.date_add("date", SILENT_AFTER_DAYS)), F.date_add("date", SILENT_AFTER_DAYS)))
             .join(enrolled, "school_id").withColumn("_from", F.greatest("date", "_since")))
    change = lambda df, day, **n: df.select("country_id", F.col(day).alias("date"), *[F.lit(n.get(c, 0)).alias(c) for c in ("_enrolled", "_heard", "reporting")])
    in_time = heard.where("_from < _until")
    calendar = (enrolled.groupBy("country_id").agg(F.min("_since").alias("_first")).where(F.col("_first") <= timefns.date_lit(last))
                .select("country_id", F.explode(F.sequence("_first", timefns.date_lit(last))).alias("date")))
    changes = (change(enrolled, "_since", _enrolled=1).unionByName(change(in_time, "_from", _heard=1)).unionByName(change(in_time, "_until", _heard=-1))
               .unionByName(change(heard.where("date >= _since"), "date", reporting=1)).unionByName(change(calendar, "date")))
    so_far = Window.partitionBy("country_id").orderBy("date")
    return (changes.where(F.col("date") <= timefns.date_lit(last)).groupBy("country_id", "date")
            .agg(*[F.sum(c).alias(c) for c in ("_enrolled", "_heard", "reporting")])
            .withColumn("enrolled", F.sum("_enrolled").over(so_far)).withColumn("silent", F.col("enrolled") - F.sum("_heard").over(so_far))
            .select("country_id", "date", "enrolled", "reporting", "silent", (F.col("reporting") * 100 / F.col("enrolled")).alias("pct_reporting")))


def pilot_retention(app: DataFrame, credit: DataFrame, as_of: str = "2025-07-01") -> DataFrame:
    """Share of schools that still test in each month after their first test, by country, credit status and first month."""
    end = timefns.month_start(F.date_sub(timefns.date_lit(as_of), 1))
    months = (app.where(F.col("school_id_global").isNotNull() & (F.col("date") < timefns.date_lit(as_of)))
              .groupBy("school_id_global", timefns.month_start("date").alias("_month")).agg(F.max("iso3_code").alias("iso3_code")))
    school = Window.partitionBy("school_id_global")
    status = credit.select("school_id_global", F.col("status").alias("credit_status"))
    known = (months.withColumn("cohort_month", F.min("_month").over(school)).join(status, "school_id_global", "left")
             .withColumn("credit_status", F.coalesce("credit_status", F.lit("not included"))))
    between = lambda first, then: (F.months_between(then, first)).cast("int")
    cohort = ["iso3_code", "credit_status", "cohort_month"]
    active = known.groupBy(*cohort, between("cohort_month", "_month").alias("months_since")).agg(F.count(F.lit(1)).alias("active"))
    # The first month holds all schools of a cohort; it also gives the months in which nobody tested.
    every = (active.where("months_since = 0").select(*cohort, F.col("active").alias("schools"), F.lit(0).alias("active"),
                                                     F.explode(F.sequence(F.lit(0), between("cohort_month", end))).alias("months_since")))
    return (every.unionByName(active, allowMissingColumns=True).groupBy(*cohort, "months_since")
            .agg(F.max("schools").alias("schools"), F.sum("active").alias("active"))
            .withColumn("pct_active", F.col("active") * 100 / F.col("schools")))


def recover_school_ids(pings: DataFrame, tests: DataFrame, registrations: DataFrame) -> DataFrame:
    """Pings and app tests without a school, with the school at which their device was registered at that time.

    A registration holds from its creation to that of the device's next one, so
    every row meets at most one: an equi-join by device with a bound on time.
    """
    orphans = distinct_by_id(pings.where(F.col("global_school_id").isNull()).select("id", "browser_id", "timestamp")).select(
        F.lit("ping").alias("kind"), "id", F.col("browser_id").alias("device_id"), F.col("timestamp").alias("happened_at"))
    silent = tests.where((F.col("source") == APP_SOURCE) & F.col("global_school_id").isNull())
    orphans = orphans.unionByName(distinct_by_id(silent.select("id", "browser_id", "created_at")).select(
        F.lit("test").alias("kind"), "id", F.col("browser_id").alias("device_id"), F.col("created_at").alias("happened_at")))
    by_device = Window.partitionBy("user_id").orderBy("created_at", "id")
    periods = (distinct_by_id(registrations.select("id", "user_id", "created_at", "global_school_id"))
               .select("user_id", F.col("id").alias("registration_id"), F.col("global_school_id").alias("school_id_global"),
                       F.col("created_at").alias("_from"), F.lead("created_at").over(by_device).alias("_to")))
    # Rows without a device match nothing and spread out by their own id.
    orphans = orphans.withColumn("_device", F.coalesce(F.concat(F.lit("="), "device_id"), F.concat("kind", "id")))
    held = (F.col("_device") == F.concat(F.lit("="), "user_id")) & (F.col("happened_at") >= F.col("_from")) \
        & (F.col("_to").isNull() | (F.col("happened_at") < F.col("_to")))
    return orphans.join(periods, held, "left").select("kind", "id", "device_id", "happened_at", "registration_id", "school_id_global")
