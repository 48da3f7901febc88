"""Speed-test normalization: app tests, M-Lab tests and the consolidated fact.

Raw tests carry UTC instants, kbps speeds, byte counts and JSON payloads.  The
normalized tables attach the school and its country, derive local-time
features in the school's zone, convert units, and pull the ISP, ASN, client
country and server city out of the payloads.  Each test keeps its row whether
or not its school is known.

Scale notes: the lookup join is an equi-join on the school id; AQE turns it
into a broadcast join when the lookup's measured size allows and otherwise
splits a hot school's partition (one school may hold a large share of tests).
Tests without a school key skip the join instead of piling into the one
partition NULL keys hash to.  Payloads are parsed before the deduplication by
id, which therefore shuffles a few typed fields and no JSON text, by a key that
is uniformly spread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolpulse.functions import payloads, timefns
from schoolpulse.operators.core import distinct_by_id, join_keyed

APP_SOURCE = "DesktopApp"
MLAB_SOURCE = "MLab"

APP_COLUMNS = ["id", "school_id_global", "school_id_govt", "iso3_code", "date", "created_at",
               "local_ts", "local_hour", "day_name", "is_weekday", "time_window",
               "download_mbps", "upload_mbps", "latency_ms", "data_downloaded_gb",
               "detected_isp_raw", "detected_isp_asn", "client_country", "server_location",
               "app_version", "notes", "device_id", "device_hardware_id", "source_type"]
MLAB_COLUMNS = [c for c in APP_COLUMNS if c != "device_hardware_id"]
WIFI_COLUMNS = ["wifi_model", "wifi_quality", "wifi_signal"]
VOLUME_COLUMNS = ["data_uploaded_gb", "data_usage_gb"]

FACT_COLUMNS = ["id", "school_id_global", "school_id_govt", "iso3_code", "admin1", "admin2",
                "date", "created_at", "local_ts", "local_hour", "is_weekday", "time_window",
                "download_mbps", "upload_mbps", "latency_ms", "isp_name", "isp_asn",
                "detected_server", "app_version", "notes", "device_id", "device_hardware_id",
                "source_type"]
ADMIN_COLUMNS = ["admin1", "admin2"]

TEST_COLUMNS = ["id", "global_school_id", "school_id", "created_at", "download", "upload", "latency",
                "data_downloaded", "data_uploaded", "data_usage", "app_version", "notes", "browser_id",
                "device_hardware_id"]


def _tests(speed_tests: DataFrame, source: str) -> DataFrame:
    """Tests of one source, one row per id, with the typed fields of their payloads."""
    parsed = speed_tests.where(F.col("source") == source).select(
        *TEST_COLUMNS, payloads.client_info("client_info").alias("_client"),
        payloads.server_info("server_info").getField("City").alias("server_location"),
        payloads.first_wifi("wifi_connections").alias("_wifi"))
    return distinct_by_id(parsed.select(
        *TEST_COLUMNS, F.col("_client.ISP").alias("detected_isp_raw"), F.col("_client.ASN").alias("detected_isp_asn"),
        F.col("_client.Country").alias("client_country"), "server_location", F.col("_wifi.model").alias("wifi_model"),
        F.col("_wifi.quality").alias("wifi_quality"), F.col("_wifi.signalLevel").alias("wifi_signal")))


def gigabytes(size: str) -> F.Column:
    """Bytes in GB, by way of kilobytes of two decimals."""
    return F.round(F.col(size) / 1000, 2) / 1048576


def _normalized(df: DataFrame, school_hours: tuple[int, int] = (8, 16)) -> DataFrame:
    """Local time and units; expects `timezone` from the lookup."""
    local = timefns.local_ts("created_at", "timezone")
    return (df
            .withColumn("date", timefns.utc_date("created_at"))
            .withColumn("local_ts", local)
            .withColumn("local_hour", F.hour("local_ts"))
            .withColumn("day_name", F.date_format("local_ts", "EEEE"))
            .withColumn("is_weekday", F.coalesce(timefns.is_weekday("local_ts"), F.lit(False)))
            .withColumn("time_window", timefns.time_window_label("local_ts", *school_hours))
            .withColumn("download_mbps", F.round(F.col("download") / 1000, 2))
            .withColumn("upload_mbps", F.round(F.col("upload") / 1000, 2))
            .withColumn("latency_ms", F.col("latency"))
            .withColumn("data_downloaded_gb", gigabytes("data_downloaded"))
            .withColumn("data_uploaded_gb", gigabytes("data_uploaded"))
            .withColumn("data_usage_gb", gigabytes("data_usage"))
            .withColumn("device_id", F.col("browser_id")))


def app_measurements(speed_tests: DataFrame, lookup: DataFrame, include_wifi: bool = False,
                     include_volumes: bool = False) -> DataFrame:
    """App tests (source exactly 'DesktopApp'), one row per test id, school attached by global id.

    `include_wifi` adds model, quality and signal of the first Wi-Fi adapter,
    `include_volumes` the data sent and the data used in all.
    """
    tests = _tests(speed_tests, APP_SOURCE)
    schools = lookup.select(F.col("school_id_global").alias("_sid"), "school_id_govt",
                            "iso3_code", "timezone")
    joined = (join_keyed(tests, schools, [("global_school_id", "_sid")])
              .withColumn("school_id_global", F.col("global_school_id")))
    return (_normalized(joined)
            .withColumn("source_type", F.lit("app"))
            .select(*APP_COLUMNS, *(WIFI_COLUMNS if include_wifi else []), *(VOLUME_COLUMNS if include_volumes else [])))


def mlab_measurements(speed_tests: DataFrame, lookup: DataFrame) -> DataFrame:
    """M-Lab tests matched by client country (ISO2) and trimmed government id.

    A government id only matches within its own country.  Several matching
    schools give one row each; unmatched tests keep one row with NULL school.
    """
    tests = (_tests(speed_tests, MLAB_SOURCE)
             .withColumn("_govt", F.trim("school_id"))
             .withColumn("_cc", F.upper(F.trim("client_country"))))
    schools = lookup.where(F.col("school_id_govt").isNotNull() & F.col("iso2_code").isNotNull()) \
                    .select("school_id_global", F.col("school_id_govt").alias("_l_govt"),
                            F.col("iso2_code").alias("_l_cc"), "iso3_code", "timezone")
    joined = join_keyed(tests, schools, [("_govt", "_l_govt"), ("_cc", "_l_cc")])
    return (_normalized(joined.withColumn("school_id_govt", F.col("_l_govt")))
            .withColumn("app_version", F.coalesce("app_version", F.lit("mlab")))
            .withColumn("source_type", F.lit("Mlab"))
            .select(*MLAB_COLUMNS))


def all_measurements(app: DataFrame, mlab: DataFrame) -> DataFrame:
    """Both sources in one table with a cleaned ISP name: the fact without its admin areas.

    For reports that need no admin area, and so no join with the master.
    """
    return (app.unionByName(mlab, allowMissingColumns=True)
               .withColumn("isp_name", payloads.strip_asn_prefix("detected_isp_raw"))
               .withColumn("isp_asn", F.col("detected_isp_asn"))
               .withColumn("detected_server", F.col("server_location"))
               .select(*[c for c in FACT_COLUMNS if c not in ADMIN_COLUMNS]))


def measurement_data(app: DataFrame, mlab: DataFrame, school_master: DataFrame) -> DataFrame:
    """Both sources in one fact, with admin areas and a cleaned ISP name.

    Row count is the sum of the inputs': the master is unique per global id,
    so the admin-area left join never multiplies rows.
    """
    admin = school_master.select(F.col("school_id_global").alias("_m_sid"), *ADMIN_COLUMNS)
    return join_keyed(all_measurements(app, mlab), admin, [("school_id_global", "_m_sid")]).select(*FACT_COLUMNS)


def payload_fields(speed_tests: DataFrame) -> DataFrame:
    """Typed TCP and Wi-Fi fields per distinct test id, reading both result shapes."""
    res = payloads.ndt_results("results")
    dl = payloads.direction_fields(res, "S2C")
    ul = payloads.direction_fields(res, "C2S")
    wifi = payloads.first_wifi("wifi_connections")
    return distinct_by_id(speed_tests.select(
        "id",
        dl["elapsed_s"].alias("dl_elapsed_s"),
        dl["bytes_acked"].alias("dl_bytes_acked"),
        dl["bytes_sent"].alias("dl_bytes_sent"),
        dl["bytes_retrans"].alias("dl_bytes_retrans"),
        dl["lost"].alias("dl_lost"),
        ul["elapsed_s"].alias("ul_elapsed_s"),
        ul["bytes_acked"].alias("ul_bytes_acked"),
        F.try_divide(dl["bytes_retrans"].cast("double"),
                     F.when(dl["bytes_sent"] != 0, dl["bytes_sent"])).alias("retrans_ratio_dl"),
        wifi.getField("ssid").alias("wifi_ssid"),
        wifi.getField("quality").alias("wifi_quality"),
        wifi.getField("signalLevel").alias("wifi_signal"),
        wifi.getField("txRate").alias("wifi_tx_rate"),
        wifi.getField("channel").alias("wifi_channel"),
        wifi.getField("frequency").alias("wifi_frequency"),
    ))
