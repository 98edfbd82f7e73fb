"""Scalar column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none needs Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Storage type of a rain amount: numeric(6,2), at most 9999.99 in magnitude.
AMOUNT_TYPE = "decimal(6,2)"
AMOUNT_LIMIT = 9999.99

# Veltkamp's splitter for IEEE doubles (2**27 + 1): splits a double into two
# halves whose products with small integers are exact.
_SPLITTER = 134217729.0


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_start(ts: Column | str) -> Column:
    """Start of the UTC clock hour an instant falls in."""
    return F.date_trunc("hour", col_(ts))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of an instant (the session time zone is UTC)."""
    return F.to_date(col_(ts))


def partition_of(ts: Column | str, grain: str = "month") -> Column:
    """Storage partition of an instant or date: its UTC day or the first day of its month."""
    d = F.to_date(col_(ts))
    return d if grain == "day" else F.trunc(d, grain)


def instant(value) -> Column:
    """A time parameter as a timestamp literal.

    Text such as ``"2026-12-30 12:00:00"`` is read in the session time zone
    (UTC); a ``datetime`` -- for example one collected from a table -- is
    passed as it is, so it keeps its instant.
    """
    import datetime as _dt

    if isinstance(value, _dt.datetime):
        return F.lit(value)
    return F.to_timestamp(F.lit(str(value)))


def day_start(day: Column | str) -> Column:
    """Midnight UTC at the start of a date, as a timestamp."""
    return F.to_timestamp(col_(day))


def round2_exact_binary(x: Column | str) -> Column:
    """Round a double to 2 places the way Python's ``round(x, 2)`` does.

    The decision follows the double's exact binary value, and only exact
    ties go to the even hundredth: 2.675 -> 2.67, 0.125 -> 0.12,
    0.005 -> 0.01.  ``round``/``bround`` work on the shortest decimal text
    instead and disagree on values such as 2.675.

    ``p = x * 100`` is rounded once; the exact rounding error ``e`` of that
    product is recovered with Dekker's splitting (100 is exact in 7 bits, so
    each partial product is exact).  When ``p`` lands exactly on a half, the
    sign of ``e`` says on which side the true product lies; otherwise the
    nearest integer to ``p`` is already right.
    """
    x = col_(x).cast("double")
    p = x * F.lit(100.0)
    c = x * F.lit(_SPLITTER)
    hi = c - (c - x)
    lo = x - hi
    err = (hi * F.lit(100.0) - p) + lo * F.lit(100.0)
    on_half = (p - F.floor(p)) == F.lit(0.5)
    rounded = (
        F.when(on_half & (err > 0), F.ceil(p).cast("double"))
        .when(on_half & (err < 0), F.floor(p).cast("double"))
        .otherwise(F.rint(p))
    )
    return rounded / F.lit(100.0)


def round2_half_away(x: Column | str) -> Column:
    """Round a double to 2 places, halves away from zero, as a double.

    This is what storing a float into a ``numeric(6,2)`` column does: the
    value's shortest decimal text is rounded half away from zero.  Spark's
    ``round`` on doubles works on that same text with HALF_UP.
    """
    return F.round(col_(x).cast("double"), 2)


def fits_amount(x: Column | str) -> Column:
    """True when a double rounded to 2 places fits ``decimal(6,2)``."""
    return F.abs(round2_half_away(x)) <= F.lit(AMOUNT_LIMIT)


def to_amount(x: Column | str) -> Column:
    """Round half away from zero to 2 places and store as ``decimal(6,2)``.

    Callers check :func:`fits_amount` first; an out-of-range value becomes
    null rather than wrapping.
    """
    return F.when(fits_amount(x), round2_half_away(x).cast(AMOUNT_TYPE))


def checked_amount(total: Column | str, what: str) -> Column:
    """Cast a sum to ``decimal(6,2)``, failing the job when it overflows.

    The failure does not depend on ANSI mode: a total beyond 9999.99 in
    magnitude raises instead of wrapping, rounding or becoming null.
    """
    t = col_(total)
    return F.when(
        F.abs(t) > F.lit(AMOUNT_LIMIT),
        F.raise_error(F.concat(F.lit(f"{what} overflows {AMOUNT_TYPE}: "), t.cast("string"))),
    ).otherwise(t.cast(AMOUNT_TYPE))


def amount_text(x: Column | str) -> Column:
    """Two decimals and no thousands separator ("0.00", "-1.25", "2500.00")."""
    return col_(x).cast("decimal(38,2)").cast("string")


def chart_ceiling(peak: Column | str) -> Column:
    """Upper bound of a chart axis: 1.1 x peak, with a zero peak counted as 1."""
    p = col_(peak).cast("double")
    return F.when(p == 0, F.lit(1.0)).otherwise(p) * F.lit(1.1)


def interval_end_hour(hour_ts: Column | str) -> Column:
    """Hour of day (0-23) at which an hourly value's interval ends."""
    return F.hour(col_(hour_ts))


def interval_start_hour(hour_ts: Column | str) -> Column:
    """Hour of day at which the interval starts; midnight wraps to 23."""
    return F.pmod(F.hour(col_(hour_ts)) - 1, F.lit(24))


def iso_z(ts: Column | str) -> Column:
    """ISO-8601 UTC text with a ``Z`` suffix: 2026-12-25T09:40:00Z."""
    return F.date_format(col_(ts), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def offset_text(ts: Column | str) -> Column:
    """Text with an explicit UTC offset: 2026-12-20 10:05:31+00:00."""
    return F.date_format(col_(ts), "yyyy-MM-dd HH:mm:ssxxx")


def run_name(as_of: Column | str) -> Column:
    """Name of a validation run: ``rainfall_run_`` + the run date."""
    return F.concat(F.lit("rainfall_run_"), F.date_format(col_(as_of), "yyyyMMdd"))


def display_name(city: Column | str) -> Column:
    """Station display name: the key's text before its first comma."""
    return F.substring_index(col_(city), ",", 1)


def cycle_start(ts: Column | str, minutes: int = 10) -> Column:
    """Floor an instant to the start of its landing cycle."""
    seconds = minutes * 60
    return F.timestamp_seconds(F.floor(F.unix_seconds(col_(ts)) / seconds) * seconds)


def calendar(start: Column, end: Column) -> Column:
    """Every date from ``start`` to ``end``, both included; empty if reversed."""
    return F.when(
        start <= end, F.sequence(start, end, F.expr("INTERVAL 1 DAY"))
    ).otherwise(F.array().cast("array<date>"))
