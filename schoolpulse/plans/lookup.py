"""School lookup: one row per live app school with country codes and time zone.

Tests and pings carry only the school's global id and UTC instants.  This
dimension attaches the country and the IANA zone used to derive local time.
Zone resolution: the zone row for the country's ISO3 code; else the row whose
lower-cased, trimmed country name equals the country's name; else 'UTC'.
Where several zone rows match at one level the lexically smallest wins, so the
result never depends on row order.  Zone rows whose id cannot be converted
with are ignored, so one bad row cannot fail every job of its country.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolpulse.functions import timefns
from schoolpulse.operators.core import country_dim, latest_per_key

LOOKUP_COLUMNS = ["school_id_global", "school_id_govt", "school_name", "country_id",
                  "iso2_code", "iso3_code", "country_name", "admin_1_name", "admin_2_name",
                  "timezone"]


def _usable(zones: DataFrame) -> DataFrame:
    """Zone rows whose zone id can be converted with; others are ignored."""
    return zones.where(timefns.is_valid_zone("timezone"))


def zones_by_iso3(zones: DataFrame) -> DataFrame:
    """One zone per ISO3 code (lexically smallest of usable rows)."""
    return (_usable(zones).where(F.col("iso3").isNotNull())
                 .groupBy(F.col("iso3").alias("_z_iso3"))
                 .agg(F.min("timezone").alias("_tz_iso3")))


def zones_by_name(zones: DataFrame) -> DataFrame:
    """One zone per lower-cased, trimmed country name (lexically smallest of usable rows)."""
    return (_usable(zones).where(F.col("country").isNotNull())
                 .groupBy(F.lower(F.trim("country")).alias("_z_name"))
                 .agg(F.min("timezone").alias("_tz_name")))


def attach_country_zone(df: DataFrame, countries: DataFrame, zones: DataFrame,
                        by_name: bool = True, default_zone: str = "UTC") -> DataFrame:
    """Add iso2_code, iso3_code, country_name and timezone by `country_id`."""
    cty = countries.select(F.col("id").alias("_cid"), F.col("code").alias("iso2_code"),
                           F.col("iso3_format").alias("iso3_code"),
                           F.col("name").alias("country_name"))
    out = df.join(country_dim(cty), F.col("country_id") == F.col("_cid"), "left").drop("_cid")
    out = out.join(country_dim(zones_by_iso3(zones)), F.col("iso3_code") == F.col("_z_iso3"), "left")
    tz = F.col("_tz_iso3")
    if by_name:
        out = out.join(country_dim(zones_by_name(zones)),
                       F.lower(F.trim(F.col("country_name"))) == F.col("_z_name"), "left")
        tz = F.coalesce(tz, F.col("_tz_name"))
        out = out.drop("_z_name")
    out = out.withColumn("timezone", F.coalesce(tz, F.lit(default_zone)))
    return out.drop("_z_iso3", "_tz_iso3", "_tz_name")


def school_lookup(schools: DataFrame, countries: DataFrame, zones: DataFrame,
                  live_only: bool = True, zone_by_name: bool = True) -> DataFrame:
    """One row per global school id: the live row with the greatest id.

    `live_only=False` keeps soft-deleted rows too (the daily ping report joins
    schools regardless of deletion) and `zone_by_name=False` resolves zones by
    ISO3 only.
    """
    src = schools.where(F.col("deleted").isNull()) if live_only else schools
    picked = latest_per_key(
        src.where(F.col("global_school_id").isNotNull()), ["global_school_id"], ["id"],
        ["external_id", "name", "country_id", "admin_1_name", "admin_2_name"])
    base = picked.select(
        F.col("global_school_id").alias("school_id_global"),
        F.trim("external_id").alias("school_id_govt"),
        F.col("name").alias("school_name"),
        "country_id", "admin_1_name", "admin_2_name")
    return attach_country_zone(base, countries, zones, by_name=zone_by_name).select(*LOOKUP_COLUMNS)
