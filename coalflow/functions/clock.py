"""Time windows relative to an explicit ``as_of``.

Queries never read the wall clock: the caller passes the time at which the question is asked, so a replay
over stored events gives the same answer as the live run did.  Rows after ``as_of`` are invisible.  When a
table carries the ``date_key`` partition column, the day bounds are added to the filter so that a lake
partitioned by day reads only the days in range.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UTC = timezone.utc


def instant(t: datetime | str) -> datetime:
    """A timezone-aware UTC datetime from a datetime (naive means UTC) or ``'YYYY-MM-DD HH:MM:SS'`` text."""
    if isinstance(t, str):
        t = datetime.fromisoformat(t.replace("Z", "+00:00"))
    if t.tzinfo is None:
        t = t.replace(tzinfo=UTC)
    return t.astimezone(UTC)


def ts_lit(t: datetime | str) -> Column:
    return F.lit(instant(t))


def midnight(t: datetime | str) -> datetime:
    t = instant(t)
    return datetime.combine(t.date(), time(0), tzinfo=UTC)


def day_key(d: date | datetime) -> int:
    if isinstance(d, datetime):
        d = instant(d).date()
    return d.year * 10000 + d.month * 100 + d.day


def _with_day_bounds(df: DataFrame, cond: Column, first: datetime | None, last: datetime | None) -> Column:
    if "date_key" in df.columns:
        if first is not None:
            cond = cond & (F.col("date_key") >= F.lit(day_key(first)))
        if last is not None:
            cond = cond & (F.col("date_key") <= F.lit(day_key(last)))
    return cond


def upto(df: DataFrame, as_of: datetime | str, ts: str = "timestamp") -> DataFrame:
    """Rows with ``timestamp <= as_of``."""
    as_of = instant(as_of)
    return df.where(_with_day_bounds(df, F.col(ts) <= ts_lit(as_of), None, as_of))


def lookback(df: DataFrame, as_of: datetime | str, span: timedelta, ts: str = "timestamp") -> DataFrame:
    """Rows with ``as_of - span < timestamp <= as_of``."""
    as_of = instant(as_of)
    start = as_of - span
    cond = (F.col(ts) > ts_lit(start)) & (F.col(ts) <= ts_lit(as_of))
    return df.where(_with_day_bounds(df, cond, start, as_of))


def today(df: DataFrame, as_of: datetime | str, ts: str = "timestamp") -> DataFrame:
    """Rows of ``as_of``'s UTC date up to ``as_of``."""
    as_of = instant(as_of)
    start = midnight(as_of)
    cond = (F.col(ts) >= ts_lit(start)) & (F.col(ts) <= ts_lit(as_of))
    return df.where(_with_day_bounds(df, cond, start, as_of))


def hours_since_midnight(as_of: datetime | str) -> float:
    as_of = instant(as_of)
    return (as_of - midnight(as_of)).total_seconds() / 3600.0


def date_range_keys(df: DataFrame, first_date: date | None, last_date: date | None) -> DataFrame:
    """Rows whose ``date_key`` lies in the inclusive range; an open end means no bound."""
    cond = F.lit(True)
    if first_date is not None:
        cond = cond & (F.col("date_key") >= F.lit(day_key(first_date)))
    if last_date is not None:
        cond = cond & (F.col("date_key") <= F.lit(day_key(last_date)))
    return df.where(cond)


DAY = timedelta(days=1)
HOUR = timedelta(hours=1)
