"""Small column helpers: pinned clocks, exact integer division, null ordering."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, functions as F

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def as_utc(moment: datetime | str) -> datetime:
    """Parse an ISO time; a time without a zone is taken as UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return moment


def instant(moment: datetime | str) -> Column:
    """A timestamp literal for a UTC instant, independent of the session zone."""
    micros = (as_utc(moment) - _EPOCH) // timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def clock(now: datetime | str | None) -> Column:
    """The clock of a query: pinned when given, else the wall clock."""
    return F.current_timestamp() if now is None else instant(now)


def div(a: Column, b: Column) -> Column:
    """Integral division truncated toward zero (SQL ``div``); null when b is 0."""
    return F.when(b != 0, F.call_function("div", a, b))


def whole_minutes(start: Column, end: Column) -> Column:
    """Minutes from ``start`` to ``end``, truncated toward zero, the same in every session time zone."""
    return div(F.unix_micros(end) - F.unix_micros(start), F.lit(60_000_000)).cast("long")


def exact_sum(c: Column) -> Column:
    """A sum that cannot overflow: accumulate as decimal(38,0)."""
    return F.sum(c.cast("decimal(38,0)"))


def truncated_mean(total: Column, count: Column) -> Column:
    """``total div count`` as BIGINT, null for an empty group."""
    return div(total, count).cast("long")


def ratio_percent(part: Column, whole: Column) -> Column:
    """``part * 100 / whole`` as DOUBLE, null when whole is 0."""
    return F.when(whole != 0, part.cast("double") * F.lit(100.0) / whole.cast("double"))


def asc_nulls_last(*names: str) -> list[Column]:
    return [F.col(n).asc_nulls_last() for n in names]


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_hour_label(ts: Column) -> Column:
    """``yyyy-MM-dd HH:00:00`` of an instant in UTC, whatever the session time zone."""
    hour = F.floor(F.pmod(F.unix_seconds(ts), F.lit(86400)) / F.lit(3600)).cast("int")
    return F.when(ts.isNotNull(), F.concat(utc_day(ts).cast("string"), F.lit(" "),
                                          F.lpad(hour.cast("string"), 2, "0"), F.lit(":00:00")))
