"""Column expressions for local time, weekdays and calendar arithmetic.

Stored instants are UTC `TIMESTAMP`s.  A school's wall clock is obtained with
`convert_timezone` into `TIMESTAMP_NTZ`, which keeps the per-row zone inside
whole-stage code generation (no Python).  All helpers return `Column`s.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the school-hours window of the measurement tables.
WITHIN_HOURS = "8am-4pm(within school hrs)"
OUTSIDE_HOURS = "5pm-7am(outside school hrs)"

# A Monday, used as the origin of week arithmetic.
_MONDAY_ORIGIN = "1970-01-05"


def col(c: str | Column) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def local_ts(ts: str | Column, zone: str | Column) -> Column:
    """Wall-clock time of a UTC instant in a per-row IANA zone; NULL zone gives NULL."""
    return F.convert_timezone(F.lit("UTC"), col(zone), col(ts))


def is_weekday(d: str | Column) -> Column:
    """Monday..Friday; `weekday` counts Monday as 0."""
    return F.weekday(col(d)) < 5


def hour_between(ts: str | Column, first: int, last: int) -> Column:
    """Hour of the timestamp within first..last (inclusive)."""
    h = F.hour(col(ts))
    return (h >= first) & (h <= last)


def time_window_label(local: str | Column, first: int = 8, last: int = 16) -> Column:
    """Within-hours label for local hours first..last, else (also for NULL) outside."""
    return F.when(hour_between(local, first, last), F.lit(WITHIN_HOURS)).otherwise(F.lit(OUTSIDE_HOURS))


def week_start(d: str | Column) -> Column:
    """Monday of the week containing a date."""
    return F.trunc(col(d), "week")


def month_start(d: str | Column) -> Column:
    """First day of the month containing a date."""
    return F.trunc(col(d), "month")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a UTC instant."""
    return F.to_date(col(ts))


def whole_days_between(start_ts: str | Column, end_ts: str | Column) -> Column:
    """Whole 24-hour periods from start to end (a timestamp difference, not a date difference)."""
    return F.timestamp_diff("DAY", col(start_ts), col(end_ts))


def weekdays_before(d: str | Column) -> Column:
    """Number of Monday..Friday dates strictly before `d`, counted from a fixed Monday.

    With m days since that Monday, every full week contributes five weekdays
    and the partial week contributes min(m mod 7, 5).  The count of weekdays in
    a closed range [a, b] is weekdays_before(b + 1) - weekdays_before(a); this is
    arithmetic per row and avoids exploding each range into its dates.
    """
    m = F.datediff(col(d), F.lit(_MONDAY_ORIGIN).cast("date"))
    return F.floor(m / 7) * 5 + F.least(F.pmod(m, F.lit(7)), F.lit(5))


def weekdays_in_range(start: str | Column, end: str | Column) -> Column:
    """Monday..Friday dates d with start <= d <= end (0 when start > end)."""
    n = weekdays_before(F.date_add(col(end), 1)) - weekdays_before(col(start))
    return F.greatest(n, F.lit(0)).cast("bigint")


def sunday_before_week_of(as_of: _dt.date) -> _dt.date:
    """The Sunday that ends the week (Monday-based) before the one holding as_of."""
    return as_of - _dt.timedelta(days=as_of.weekday() + 1)


def first_monday_on_or_after(d: _dt.date) -> _dt.date:
    """The first Monday on or after a date."""
    return d + _dt.timedelta(days=(7 - d.weekday()) % 7)


def as_date(value: str | _dt.date) -> _dt.date:
    """A date from a date or an ISO text."""
    return value if isinstance(value, _dt.date) and not isinstance(value, _dt.datetime) \
        else _dt.date.fromisoformat(str(value)[:10])


def as_timestamp(value: str | _dt.datetime | _dt.date) -> _dt.datetime:
    """A naive UTC datetime (the session zone is UTC)."""
    if isinstance(value, _dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else \
            value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    return _dt.datetime.fromisoformat(str(value).replace("Z", "")).replace(tzinfo=None)


def ts_lit(value: str | _dt.datetime | _dt.date) -> Column:
    """A TIMESTAMP literal read in the (UTC) session zone, independent of the host's zone."""
    return F.lit(as_timestamp(value).isoformat(sep=" ")).cast("timestamp")


def date_lit(value: str | _dt.date) -> Column:
    """A DATE literal."""
    return F.lit(as_date(value).isoformat()).cast("date")


def is_valid_zone(zone: str | Column) -> Column:
    """True when `zone` is a time-zone id Spark can convert with (parsing it never fails the job).

    A malformed zone name would make `convert_timezone` raise for every row
    of its country; checking it with a tolerant parse lets the lookup fall
    back to the next zone source instead.
    """
    probe = F.concat(F.lit("2000-01-01 00:00 "), col(zone))
    return F.try_to_timestamp(probe, F.lit("yyyy-MM-dd HH:mm VV")).isNotNull()
