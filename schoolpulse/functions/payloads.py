"""Typed fields from the JSON payload columns of speed tests.

Each payload is parsed once with `from_json` against a declared schema, so
Catalyst prunes the struct to the fields a query actually reads.  Malformed,
empty or JSON-null payloads yield NULL fields, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from schoolpulse.sources import schemas

_PERMISSIVE = {"mode": "PERMISSIVE"}


def client_info(c: str | Column = "client_info") -> Column:
    """Parsed client payload: ISP, ASN, IP and ISO2 country."""
    return F.from_json(F.col(c) if isinstance(c, str) else c, schemas.CLIENT_INFO, _PERMISSIVE)


def server_info(c: str | Column = "server_info") -> Column:
    """Parsed server payload: city and host name."""
    return F.from_json(F.col(c) if isinstance(c, str) else c, schemas.SERVER_INFO, _PERMISSIVE)


def first_wifi(c: str | Column = "wifi_connections") -> Column:
    """First adapter object of the Wi-Fi array; NULL for `[]`, NULL or invalid JSON."""
    arr = F.from_json(F.col(c) if isinstance(c, str) else c, schemas.WIFI_CONNECTIONS, _PERMISSIVE)
    return F.try_element_at(arr, F.lit(1))


def ndt_results(c: str | Column = "results") -> Column:
    """Parsed NDT results payload holding both result shapes."""
    return F.from_json(F.col(c) if isinstance(c, str) else c, schemas.NDT_RESULTS, _PERMISSIVE)


def ndt_direction(results: Column, direction: str) -> Column:
    """One direction ('S2C' download, 'C2S' upload), dotted-key shape first, else nested."""
    return F.coalesce(results.getField(f"NDTResult.{direction}"),
                      results.getField("NDTResult").getField(direction))


def direction_fields(results: Column, direction: str) -> dict[str, Column]:
    """Snapshot presence, elapsed time and TCP counters of one direction."""
    d = ndt_direction(results, direction)
    server = d.getField("LastServerMeasurement")
    tcp = server.getField("TCPInfo")
    return {
        "snapshot_missing": server.isNull(),
        "elapsed_s": d.getField("LastClientMeasurement").getField("ElapsedTime"),
        "bytes_acked": tcp.getField("BytesAcked"),
        "bytes_sent": tcp.getField("BytesSent"),
        "bytes_retrans": tcp.getField("BytesRetrans"),
        "lost": tcp.getField("Lost"),
    }


def strip_asn_prefix(isp: str | Column) -> Column:
    """ISP name without a leading 'AS<digits> ' token ('AS64512 Veloz Net' -> 'Veloz Net')."""
    return F.regexp_replace(F.col(isp) if isinstance(isp, str) else isp, r"^AS[0-9]+ ", "")
