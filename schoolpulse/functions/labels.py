"""Classification rules shared by several reports: install status, bands, benchmark status."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def c(x: str | Column) -> Column:
    """A column from a name or a column."""
    return F.col(x) if isinstance(x, str) else x


def install_status(days_since_last: str | Column, live_max: int = 21, at_risk_max: int = 30) -> Column:
    """'live' up to 21 whole days since the last test, 'at-risk' to 30, then 'drop-off'."""
    d = c(days_since_last)
    return (F.when(d.isNull(), F.lit("Unknown"))
             .when(d <= live_max, F.lit("live"))
             .when(d <= at_risk_max, F.lit("at-risk"))
             .otherwise(F.lit("drop-off")))


def size_band(num_students: str | Column) -> Column:
    """Enrolment band of a school."""
    n = c(num_students)
    return (F.when((n >= 1) & (n <= 100), F.lit("1-100"))
             .when((n >= 101) & (n <= 200), F.lit("101-200"))
             .when((n >= 201) & (n <= 300), F.lit("201-300"))
             .when(n > 300, F.lit("300+"))
             .otherwise(F.lit("Unknown")))


def daily_benchmark_status(speed: str | Column, benchmark: str | Column, floor_mbps: float = 1.0) -> Column:
    """Daily status: at/above the benchmark good, above the floor moderate, below it bad.

    A speed exactly on the floor (and below the benchmark) is 'unknown', as is a
    NULL speed.
    """
    s, b = c(speed), c(benchmark)
    return (F.when(s >= b, F.lit("1 - good"))
             .when((s < b) & (s > floor_mbps), F.lit("2 - moderate"))
             .when(s < floor_mbps, F.lit("3 - bad"))
             .otherwise(F.lit("unknown")))


def weekly_benchmark_status(speed: str | Column, benchmark: str | Column, floor_mbps: float = 1.0) -> Column:
    """Weekly status: here a speed exactly on the floor counts as 'moderate'."""
    s, b = c(speed), c(benchmark)
    return (F.when(s.isNull(), F.lit("unknown"))
             .when(s >= b, F.lit("good"))
             .when(s >= floor_mbps, F.lit("moderate"))
             .when(s < floor_mbps, F.lit("bad"))
             .otherwise(F.lit("unknown")))


# Consistency bands: lower edge of the raw score, label and rank, best first.
CONSISTENCY_BANDS = [(80.0, "Excellent", 5), (60.0, "Good", 4), (40.0, "Moderate", 3),
                     (20.0, "Low", 2)]
LOWEST_BAND = ("Minimal", 1)


def consistency_band(raw: str | Column, sufficient: str | Column) -> tuple[Column, Column]:
    """(classification, rank) from the unrounded score; insufficient data gives (NULL, 0)."""
    r, ok = c(raw), c(sufficient)
    label = F.when(~ok, F.lit(None).cast("string"))
    rank = F.when(~ok, F.lit(0))
    for edge, name, value in CONSISTENCY_BANDS:
        label = label.when(r >= edge, F.lit(name))
        rank = rank.when(r >= edge, F.lit(value))
    label = label.otherwise(F.lit(LOWEST_BAND[0]))
    rank = rank.otherwise(F.lit(LOWEST_BAND[1])).cast("int")
    return label, rank


def manual_engagement(manual_tests: str | Column) -> Column:
    """Engagement level from manual tests: > 10 High, >= 3 Moderate, >= 1 Low, else None."""
    m = c(manual_tests)
    return (F.when(m > 10, F.lit("High")).when(m >= 3, F.lit("Moderate"))
             .when(m >= 1, F.lit("Low")).otherwise(F.lit("None")))


def _exact(x: str | Column) -> Column:
    return c(x).cast("decimal(38,10)")


def pct(part: str | Column, whole: str | Column, places: int = 2) -> Column:
    """round(part x 100 / whole, places), halves away from zero; NULL when whole is 0 or NULL.

    The division runs in DECIMAL, so a share that is exactly a half at the
    rounding digit rounds up instead of depending on binary floating point.
    """
    w = _exact(whole)
    return F.round(F.try_divide(_exact(part) * F.lit(100), F.when(w != 0, w)), places).cast("double")


def ratio(num: str | Column, den: str | Column, places: int) -> Column:
    """round(num / den, places) in DECIMAL; NULL when den is 0 or NULL."""
    d = _exact(den)
    return F.round(F.try_divide(_exact(num), F.when(d != 0, d)), places).cast("double")
