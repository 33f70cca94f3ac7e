"""Column expressions shared by the queries.

Sums and means of measurements are taken as decimals and converted to double at the end.  A double sum
depends on the order in which partitions are combined, so the same query could round differently from run
to run; the decimal sum is exact, so results do not depend on partitioning.  Rounding is half away from
zero, as Spark's ``round`` does on decimals.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact type for measurements: a few decimals, and room for readings up to 10**30 from a broken sensor.
EXACT = "decimal(38,8)"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(c: str | Column) -> Column:
    """The value as an exact decimal."""
    return col(c).cast(EXACT)


def exact_sum(c: str | Column) -> Column:
    """Sum of the non-null values as a double, computed exactly; null when every value is null."""
    return F.sum(exact(c)).cast("double")


def exact_avg(c: str | Column) -> Column:
    """Mean of the non-null values as a double, computed exactly; null when every value is null."""
    return F.avg(exact(c)).cast("double")


def rounded(c: str | Column, digits: int) -> Column:
    """Round half away from zero on the decimal value, then return a double."""
    return F.round(exact(c), digits).cast("double")


def rounded_sum(c: str | Column, digits: int) -> Column:
    return F.round(F.sum(exact(c)), digits).cast("double")


def rounded_avg(c: str | Column, digits: int) -> Column:
    return F.round(F.avg(exact(c)), digits).cast("double")


def safe_divide(a: str | Column, b: str | Column, alt: float | None = 0.0) -> Column:
    """``a / b``, or ``alt`` when ``b`` is 0 or null; null when ``a`` is null and ``b`` is usable."""
    a, b = col(a), col(b)
    alt_col = F.lit(alt).cast("double") if alt is not None else F.lit(None).cast("double")
    return F.when(b.isNull() | (b == 0), alt_col).otherwise(a.cast("double") / b.cast("double"))


def try_ratio(a: str | Column, b: str | Column) -> Column:
    """``a / b`` as a double, null when ``b`` is 0 or null."""
    return safe_divide(a, b, None)


def classify(value: str | Column, bands: Iterable[tuple[Column, object]], default: object = None) -> Column:
    """The label of the first band whose predicate holds, else ``default``."""
    expr = None
    for predicate, label in bands:
        expr = F.when(predicate, F.lit(label)) if expr is None else expr.when(predicate, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def in_exact(c: str | Column, values: Iterable[str]) -> Column:
    """Exact, case-sensitive set membership; null text is not a member."""
    return F.coalesce(col(c).isin(list(values)), F.lit(False))


def not_equal_exact(c: str | Column, value: str) -> Column:
    """True unless the text equals ``value`` exactly; a null counts as different."""
    return ~col(c).eqNullSafe(F.lit(value))


def equals_exact(c: str | Column, value: str) -> Column:
    return col(c).eqNullSafe(F.lit(value))


# ---- time: all in UTC, independent of the session time zone ----

def micros(ts: str | Column) -> Column:
    return F.unix_micros(col(ts))


def floor_time(ts: str | Column, seconds: int) -> Column:
    """Floor a timestamp to a multiple of ``seconds`` since the epoch (whole minutes, hours, days in UTC)."""
    unit = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(F.floor(micros(ts) / F.lit(unit)).cast("long") * F.lit(unit))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def date_key_of_date(d: str | Column) -> Column:
    d = col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_key(ts: str | Column) -> Column:
    """Integer ``yyyyMMdd`` of a timestamp's UTC date."""
    return date_key_of_date(utc_date(ts))


def minutes_between(start: str | Column, end: str | Column) -> Column:
    return (micros(end) - micros(start)).cast("double") / F.lit(float(MICROS_PER_MINUTE))


def hours_between(start: str | Column, end: str | Column) -> Column:
    return (micros(end) - micros(start)).cast("double") / F.lit(float(MICROS_PER_HOUR))


def boundaries_crossed(unit: str, start: str | Column, end: str | Column) -> Column:
    """Unit boundaries crossed from ``start`` to ``end`` (10:59 to 11:01 crosses one hour); negative backwards."""
    size = {"minute": MICROS_PER_MINUTE, "hour": MICROS_PER_HOUR, "day": MICROS_PER_DAY}[unit]
    return (
        F.floor(micros(end) / F.lit(size)).cast("long") - F.floor(micros(start) / F.lit(size)).cast("long")
    )


def shift_of(ts: str | Column, tz: str = "UTC") -> tuple[Column, Column]:
    """Work shift of a timestamp: shift 1 is local 06:00 to 18:00, shift 2 the rest.

    A night shift belongs to the date it began, so 02:00 belongs to the previous date's shift 2.
    Returns ``(shift_date, shift)``.
    """
    local = F.from_utc_timestamp(col(ts), tz) if tz.upper() != "UTC" else col(ts)
    local_micros = F.unix_micros(local)
    hour = F.floor((local_micros % F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")
    shift = F.when((hour >= 6) & (hour < 18), F.lit(1)).otherwise(F.lit(2))
    shifted = local_micros - F.lit(6 * MICROS_PER_HOUR)
    shift_date = F.date_from_unix_date(F.floor(shifted / F.lit(MICROS_PER_DAY)).cast("int"))
    return shift_date, shift
