"""Readers for the raw monitoring tables.

A `SourceTables` names one folder that holds one Parquet dataset per table
(`<base>/<name>.parquet`).  Every read declares its schema, so the scan carries
a fixed `ReadSchema` and Catalyst can prune columns and push filters into the
Parquet reader.  Nothing here collects or caches: each accessor returns a lazy
DataFrame.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schoolpulse.session import require_utc
from schoolpulse.sources import schemas


@dataclass(frozen=True)
class SourceTables:
    spark: SparkSession
    base_dir: str

    def __post_init__(self) -> None:
        require_utc(self.spark)

    def path(self, name: str) -> str:
        return f"{self.base_dir.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.TABLES[name]).parquet(self.path(name))

    def countries(self) -> DataFrame:
        return self.read("countries")

    def country_zones(self) -> DataFrame:
        return self.read("country_zones")

    def table_commits(self) -> DataFrame:
        return self.read("table_commits")

    def school_master(self) -> DataFrame:
        return self.read("school_master")

    def schools(self) -> DataFrame:
        return self.read("schools")

    def map_schools(self) -> DataFrame:
        return self.read("map_schools")

    def weekly_status(self) -> DataFrame:
        return self.read("weekly_status")

    def registrations(self) -> DataFrame:
        return self.read("registrations")

    def pings(self) -> DataFrame:
        return self.read("pings")

    def speed_tests(self) -> DataFrame:
        return self.read("speed_tests")

    def qos_daily(self) -> DataFrame:
        return self.read("qos_daily")

    def router_samples(self) -> DataFrame:
        return self.read("router_samples")

    def qos_reports(self) -> DataFrame:
        return self.read("qos_reports")

    def programme_schools(self) -> DataFrame:
        return self.read("programme_schools")

    def daily_status(self) -> DataFrame:
        return self.read("daily_status")

    def credit_schools(self) -> DataFrame:
        return self.read("credit_schools")


def tables(spark: SparkSession, base_dir: str) -> SourceTables:
    """Readers for the raw tables in one folder."""
    return SourceTables(spark, base_dir)


def one_table(path: str) -> str:
    """A pattern that matches just `path`.

    A file stream takes a plain path for a folder; a pattern may also name a
    table stored as a single file.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_tagged(spark: SparkSession, paths_by_tag: Mapping[str, str], schema: T.StructType,
                tag_column: str = "country_code") -> DataFrame:
    """Read one Parquet dataset per tag (e.g. one per country) as a single tagged input.

    All paths go into one scan, so a few hundred per-country tables cost one
    job rather than a few hundred unioned scans; each row's tag comes from the
    path of the file it was read from.
    """
    items = [(p.rstrip("/"), tag) for tag, p in paths_by_tag.items()]
    src = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))  # the column is URI-encoded
    tag = F.lit(None).cast("string")
    for path, name in items:
        tag = F.when(src.contains(path + "/") | src.endswith(path), F.lit(name)).otherwise(tag)
    df = spark.read.schema(schema).parquet(*[p for p, _ in items])
    return df.select(tag.alias(tag_column), *schema.fieldNames())


def read_database_table(spark: SparkSession, url: str, table: str, properties: Mapping[str, str],
                        partition_column: str | None = None, lower_bound: int | None = None,
                        upper_bound: int | None = None, num_partitions: int = 64) -> DataFrame:
    """Read an application-database table over JDBC, split into parallel range reads.

    With a numeric `partition_column` (such as the row id) the read is cut
    into `num_partitions` ranges read by separate tasks; filters applied to
    the result are pushed into each range query by Spark.
    """
    reader = spark.read.options(**dict(properties))
    if partition_column is None:
        return reader.jdbc(url, table)
    return reader.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                       upperBound=upper_bound, numPartitions=num_partitions)
