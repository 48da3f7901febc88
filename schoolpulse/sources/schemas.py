"""Declared schemas of the raw inputs and of the JSON payloads inside them.

Every raw table is read with its schema stated here, never inferred, so a
drifting upstream file fails loudly at the scan instead of silently changing
the meaning of a column further down.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
B, TS, DT = T.BooleanType(), T.TimestampType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


COUNTRIES = _struct(
    ("id", I), ("code", S), ("iso3_format", S), ("name", S),
    ("programme_region", S), ("itu_region", S), ("continent", S),
)

COUNTRY_ZONES = _struct(("iso3", S), ("country", S), ("timezone", S))

TABLE_COMMITS = _struct(("country_code", S), ("version", L), ("timestamp", TS))

SCHOOL_MASTER = _struct(
    ("school_id_global", S), ("country", S), ("school_id_govt", S), ("school_name", S),
    ("admin1", S), ("admin2", S), ("latitude", D), ("longitude", D),
    ("education_level", S), ("school_area_type", S), ("school_funding_type", S),
    ("connectivity", S), ("connectivity_type_govt", S), ("electricity_availability", S),
    ("fiber_node_distance", D), ("num_students", I), ("num_computers", I),
    ("download_speed_benchmark", D),
)

SCHOOLS = _struct(
    ("id", L), ("global_school_id", S), ("external_id", S), ("name", S),
    ("country_id", I), ("country_code", S), ("admin_1_name", S), ("admin_2_name", S),
    ("deleted", TS),
)

MAP_SCHOOLS = _struct(
    ("id", L), ("global_school_id", S), ("name", S), ("country_id", I),
    ("created", TS), ("deleted", TS), ("connectivity_status", S),
    ("last_weekly_status_id", L), ("rt_registered", B), ("rt_registration_date", TS),
    ("first_daily_status", TS),
)

WEEKLY_STATUS = _struct(
    ("id", L), ("school_id", L), ("year", I), ("week", I), ("connectivity", B), ("deleted", TS),
)

REGISTRATIONS = _struct(
    ("id", L), ("global_school_id", S), ("user_id", S), ("device_hardware_id", S),
    ("mac_address", S), ("created", S), ("created_at", TS), ("app_version", S),
    ("is_active", B), ("installed_path", S), ("windows_username", S), ("wifi_connections", S),
)

PINGS = _struct(
    ("id", L), ("timestamp", TS), ("created_at", TS), ("is_connected", B),
    ("error_message", S), ("global_school_id", S), ("app_local_uuid", S),
    ("browser_id", S), ("latency", D),
)

SPEED_TESTS = _struct(
    ("id", L), ("global_school_id", S), ("school_id", S), ("created_at", TS), ("source", S),
    ("download", D), ("upload", D), ("latency", D),
    ("data_downloaded", L), ("data_uploaded", L), ("data_usage", L),
    ("results", S), ("client_info", S), ("server_info", S), ("wifi_connections", S),
    ("app_version", S), ("notes", S), ("browser_id", S), ("device_hardware_id", S),
    ("installed_path", S), ("windows_username", S),
)

QOS_DAILY = _struct(
    ("country", S), ("school_id_global", S), ("school_id_govt", S), ("date", DT),
    ("timestamp", TS), ("provider", S), ("count", L),
    ("speed_download_min", D), ("speed_download_mean", D), ("speed_download_max", D),
    ("speed_upload_min", D), ("speed_upload_mean", D), ("speed_upload_max", D),
    ("roundtrip_time_mean", D), ("rtt_packet_loss_pct_mean", D),
    ("inbound_traffic_sum", D), ("outbound_traffic_sum", D),
)

ROUTER_SAMPLES = _struct(
    ("country_id", I), ("school_id_global", S), ("school_id_govt", S), ("device_id", S),
    ("date", DT), ("timestamp", TS), ("speed_download", D),
)

QOS_REPORTS = _struct(
    ("country", S), ("school_id_global", S), ("school_id_govt", S), ("provider", S),
    ("date", DT), ("timestamp", TS), ("count", L), ("speed_download_mean", D),
)

PROGRAMME_SCHOOLS = _struct(
    ("school_id_govt", S), ("school_id_global", S), ("school_name", S), ("tax_exempt", S), ("install", S),
)

DAILY_STATUS = _struct(("id", L), ("school_id", L), ("created", TS))

CREDIT_SCHOOLS = _struct(("school_id_global", S), ("status", S))

TABLES: dict[str, T.StructType] = {
    "countries": COUNTRIES,
    "country_zones": COUNTRY_ZONES,
    "table_commits": TABLE_COMMITS,
    "school_master": SCHOOL_MASTER,
    "schools": SCHOOLS,
    "map_schools": MAP_SCHOOLS,
    "weekly_status": WEEKLY_STATUS,
    "registrations": REGISTRATIONS,
    "pings": PINGS,
    "speed_tests": SPEED_TESTS,
    "qos_daily": QOS_DAILY,
    "router_samples": ROUTER_SAMPLES,
    "qos_reports": QOS_REPORTS,
    "programme_schools": PROGRAMME_SCHOOLS,
    "daily_status": DAILY_STATUS,
    "credit_schools": CREDIT_SCHOOLS,
}

# --- JSON payloads -------------------------------------------------------

CLIENT_INFO = _struct(("ISP", S), ("ASN", S), ("IP", S), ("Country", S))
SERVER_INFO = _struct(("City", S), ("FQDN", S))

WIFI_CONNECTIONS = T.ArrayType(_struct(
    ("ssid", S), ("model", S), ("quality", I), ("signalLevel", D),
    ("txRate", I), ("channel", I), ("frequency", I),
))

TCP_INFO = _struct(
    ("BytesAcked", L), ("BytesSent", L), ("BytesRetrans", L), ("Lost", L), ("RTT", L),
)

# One direction of an NDT run: the client's last timing sample and the
# server's last TCP snapshot.
NDT_DIRECTION = T.StructType([
    T.StructField("LastClientMeasurement", _struct(("ElapsedTime", D)), True),
    T.StructField("LastServerMeasurement", T.StructType([
        T.StructField("TCPInfo", TCP_INFO, True),
    ]), True),
])

# Results arrive in two shapes: dotted top-level keys ("NDTResult.S2C") or a
# nested NDTResult object holding S2C and C2S.
NDT_RESULTS = T.StructType([
    T.StructField("NDTResult.S2C", NDT_DIRECTION, True),
    T.StructField("NDTResult.C2S", NDT_DIRECTION, True),
    T.StructField("NDTResult", _struct(("S2C", NDT_DIRECTION), ("C2S", NDT_DIRECTION)), True),
])
