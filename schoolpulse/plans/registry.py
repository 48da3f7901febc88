"""Audit of school ids across the master list, the app registry, the public map and the activity data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolpulse.operators.core import country_dim

COUNTS = ["app_live", "app_deleted", "map_live", "map_deleted", "devices", "tests", "pings"]
AUDIT_COLUMNS = ["school_id_global", "in_master", "app_live", "app_deleted", "map_live", "map_deleted", "countries", "govt_ids",
                 "devices", "tests", "pings"]


def _found(df: DataFrame, school: str, **columns: Column) -> DataFrame:
    """Rows of one source in the common layout: what it doesn't say is 0 or NULL."""
    given = {"in_master": F.lit(False), "_iso3": F.lit(None).cast("string"), "_govt": F.lit(None).cast("string"),
             **{c: F.lit(0) for c in COUNTS}} | columns
    return df.where(F.col(school).isNotNull()).select(F.col(school).alias("school_id_global"), *[
        c.cast("bigint").alias(name) if name in COUNTS else c.alias(name) for name, c in given.items()])


def _distinct_counts(df: DataFrame, school: str, what: str) -> DataFrame:
    """Distinct values of `what` per school; copies go before the school is looked at, so a busy school is no burden."""
    return df.select(school, what).distinct().groupBy(school).agg(F.count(what).alias("_n"))


def school_registry_audit(master: DataFrame, schools: DataFrame, map_schools: DataFrame, countries: DataFrame,
                          registrations: DataFrame, speed_tests: DataFrame, pings: DataFrame) -> DataFrame:
    """One row per school id found anywhere: which lists hold it, live or deleted, and what hangs on it.

    More than one country or government id among its live records marks a
    conflict. All six sources are brought into one layout, activity already
    counted, and folded in one aggregation by id: no chain of outer joins.
    """
    live = F.col("deleted").isNull()
    iso3 = countries.select(F.col("id").alias("_cid"), F.upper("iso3_format").alias("_code"))
    in_country = lambda df: df.join(country_dim(iso3), F.col("country_id") == F.col("_cid"), "left")
    sources = [
        _found(master, "school_id_global", in_master=F.lit(True), _iso3=F.upper("country"), _govt=F.trim("school_id_govt")),
        _found(in_country(schools), "global_school_id", app_live=live.cast("int"), app_deleted=(~live).cast("int"),
               _iso3=F.when(live, F.col("_code")), _govt=F.when(live, F.trim("external_id"))),
        _found(in_country(map_schools), "global_school_id", map_live=live.cast("int"), map_deleted=(~live).cast("int"),
               _iso3=F.when(live, F.col("_code"))),
        _found(_distinct_counts(registrations, "global_school_id", "user_id"), "global_school_id", devices=F.col("_n")),
        _found(_distinct_counts(speed_tests, "global_school_id", "id"), "global_school_id", tests=F.col("_n")),
        _found(_distinct_counts(pings, "global_school_id", "id"), "global_school_id", pings=F.col("_n"))]
    rows = sources[0]
    for source in sources[1:]:
        rows = rows.unionByName(source)
    distinct = lambda column: F.size(F.collect_set(F.nullif(F.col(column), F.lit("")))).cast("bigint")
    return (rows.groupBy("school_id_global")
            .agg(F.max("in_master").alias("in_master"), *[F.sum(c).alias(c) for c in COUNTS],
                 distinct("_iso3").alias("countries"), distinct("_govt").alias("govt_ids"))
            .select(*AUDIT_COLUMNS))
