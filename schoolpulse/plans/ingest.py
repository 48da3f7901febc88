"""Loading and maintaining stored tables: clean tests, pings, the device table, the fact.

Every job here is safe to rerun.  Writes replace whole partitions with
dynamic partition overwrite, and a merge first reads only the partitions the
new rows touch, so a rerun of the same input rewrites the same partitions
with the same rows, and a job stopped half-way is repaired by running it
again.  Merged results are cut from their lineage with `checkpoint()` (in the
shared checkpoint folder) before they replace the files they were read from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolpulse.plans import measurements as meas
from schoolpulse.plans.devices import registration_date
from schoolpulse.sources import schemas, sinks

KNOWN_SOURCES = (meas.APP_SOURCE, meas.MLAB_SOURCE)


def quarantine_reason() -> F.Column:
    """Why a raw test cannot be used; NULL for a usable test."""
    src = F.col("source")
    no_school = F.col("global_school_id").isNull() & \
        (F.col("school_id").isNull() | (F.trim(F.col("school_id")) == ""))
    return (F.when(src.isNull(), F.lit("missing source"))
             .when(~src.isin(*KNOWN_SOURCES), F.lit("unknown source"))
             .when(no_school, F.lit("no school reference")))


PERSONAL_COLUMNS = ("installed_path", "windows_username", "wifi_connections")


def ingest_speed_tests(raw: DataFrame, clean_path: str, quarantine_path: str,
                       drop_personal: bool = False) -> DataFrame:
    """Merge raw tests into a clean table and a quarantine, both partitioned by UTC date.

    Tests of earlier batches stay. One row per distinct id; every id lands in exactly one of the two tables.
    JSON payloads are kept as text.  `drop_personal=True` blanks the install
    path, the OS user name and the Wi-Fi network list before anything is
    stored.  Returns the stored clean table.
    """
    tests = raw.select(*schemas.SPEED_TESTS.fieldNames(), quarantine_reason().alias("reason"),
                       F.to_date("created_at").alias("date"))
    if drop_personal:
        for name in PERSONAL_COLUMNS:
            tests = tests.withColumn(name, F.lit(None).cast("string"))
    clean = sinks.upsert_by_key(tests.where(F.col("reason").isNull()).drop("reason"), clean_path, ["id"], ["date"])
    sinks.upsert_by_key(tests.where(F.col("reason").isNotNull()), quarantine_path, ["id"], ["date"])
    return clean


PING_COLUMNS = schemas.PINGS.fieldNames() + ["event_date"]


def ingest_pings(batch: DataFrame, table_path: str) -> DataFrame:
    """Upsert a batch of pings into the stored ping table, partitioned by event date.

    Late rows land in the partition of their event date; only partitions that
    receive rows are rewritten.  Ids are exact copies, so the result does not
    depend on how the input was split into batches or in which order they came.
    """
    rows = batch.select(*schemas.PINGS.fieldNames()).withColumn("event_date", F.to_date("timestamp"))
    return sinks.upsert_by_key(rows, table_path, ["id"], ["event_date"]).select(*PING_COLUMNS)


DEVICE_COLUMNS = ["global_school_id", "user_id", "id", "device_hardware_id", "mac_address", "created_at",
                  "first_registered_at", "registration_date", "app_version", "is_active",
                  "registration_count"]


def _device_bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64("global_school_id", "user_id"), F.lit(buckets)).cast("int")


def current_devices(seen: DataFrame) -> DataFrame:
    """One row per (school, browser): the newest registration, first date and count."""
    keys = ["global_school_id", "user_id"]
    newest = F.max_by(F.struct("id", "device_hardware_id", "mac_address", "created_at", "created",
                               "app_version", "is_active"), F.struct("created_at", "id")).alias("_n")
    return (seen.groupBy(*keys, "bucket")
                .agg(newest, F.min("created_at").alias("first_registered_at"),
                     F.count(F.lit(1)).alias("registration_count"))
                .select(*keys, "bucket", "_n.id", "_n.device_hardware_id", "_n.mac_address", "_n.created_at",
                        "first_registered_at", registration_date("_n.created").alias("registration_date"),
                        "_n.app_version", "_n.is_active", "registration_count"))


def upsert_registrations(batch: DataFrame, table_root: str, buckets: int = 16) -> DataFrame:
    """Merge registrations into the current device table, keyed by (school, browser).

    Two stored tables, both partitioned by a hash bucket of the device key:
    the registrations seen so far (one row per id) and the current device
    table derived from them.  A merge rewrites only the buckets its rows
    hash to, so batches merged in any order, or twice, give the same table.
    """
    spark = batch.sparkSession
    seen_path, current_path = f"{table_root}/seen", f"{table_root}/current"
    rows = batch.select(*schemas.REGISTRATIONS.fieldNames()).withColumn("bucket", _device_bucket(buckets))
    seen = sinks.upsert_by_key(rows, seen_path, ["id"], ["bucket"])
    touched = rows.select("bucket").distinct()
    fresh = sinks.cut_lineage(current_devices(seen.join(touched, "bucket", "left_semi")))
    sinks.overwrite_partitions(fresh, current_path, ["bucket"])
    return sinks.read_table(spark, current_path, fresh.schema).select(*DEVICE_COLUMNS)


def refresh_measurement_data(batch: DataFrame, lookup: DataFrame, master: DataFrame,
                             table_path: str) -> DataFrame:
    """Fold a batch of raw tests into the stored measurement fact (partitioned by the UTC date of the test).

    The batch is normalized exactly as the full build does. Its rows replace
    all stored rows of the same ids, so a test that finds its school only later
    does not stay in the table without one. Only dates with tests in the batch
    are read and rewritten.
    """
    spark = batch.sparkSession
    fact = (meas.measurement_data(meas.app_measurements(batch, lookup), meas.mlab_measurements(batch, lookup), master)
            .withColumn("created_date", F.to_date("created_at")))
    if sinks.table_exists(spark, table_path):
        fact = sinks.cut_lineage(fact)
        stored = sinks.read_table(spark, table_path).select(*fact.columns)
        kept = (stored.join(fact.select("created_date").distinct(), "created_date", "left_semi")
                      .join(fact.select("id").distinct(), "id", "left_anti").select(*fact.columns))
        fact = sinks.cut_lineage(fact.unionByName(kept))
    sinks.overwrite_partitions(fact, table_path, ["created_date"])
    return sinks.read_table(spark, table_path, fact.schema).select(*meas.FACT_COLUMNS)
