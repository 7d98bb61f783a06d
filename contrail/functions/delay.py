"""The delay and status rules of the flight jobs, as column expressions.

Two rules coexist on purpose.  The status board never reports a negative
delay and only calls a ``DEPARTED`` flight late; the delay flags keep the
signed delay of every departed row.  In both, late means more than 15 whole
minutes, so 15 minutes 59 seconds is still on time.  Status comparisons are
exact: ``'cancelled'`` is not ``'CANCELLED'``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, SparkSession, functions as F

from contrail.functions.columns import clock, div, whole_minutes

LATE_THRESHOLD_MINUTES = 15

# Status categories shown on the board.
CANCELLED, SCHEDULED, DELAYED, ON_TIME = "CANCELLED", "SCHEDULED", "DELAYED", "ON TIME"


def is_cancelled(status: Column) -> Column:
    return status == F.lit("CANCELLED")


def signed_delay_minutes(status: Column, scheduled: Column, actual: Column,
                         now: datetime | str | None = None) -> Column:
    """Whole epoch seconds of actual minus planned departure, over 60, truncated.

    0 for a cancelled or undeparted row; ``now`` replaces a missing schedule.
    """
    seconds = F.unix_seconds(actual) - F.unix_seconds(F.coalesce(scheduled, clock(now)))
    return (F.when(is_cancelled(status) | actual.isNull(), F.lit(0).cast("long"))
            .otherwise(div(seconds, F.lit(60)).cast("long")))


def on_time_flag(status: Column, actual: Column, delay_minutes: Column,
                 threshold: int = LATE_THRESHOLD_MINUTES) -> Column:
    """1 for a departed, uncancelled row at most ``threshold`` minutes late, else 0."""
    return (F.when(is_cancelled(status) | actual.isNull(), F.lit(0))
            .when(delay_minutes <= threshold, F.lit(1)).otherwise(F.lit(0)))


def _late_departure(status: Column, scheduled: Column, actual: Column) -> Column:
    return (status == F.lit("DEPARTED")) & (actual > scheduled)


def board_delay_minutes(status: Column, scheduled: Column, actual: Column) -> Column:
    """Truncated whole minutes late of a late ``DEPARTED`` row, else 0; never negative."""
    minutes = whole_minutes(scheduled, actual)
    return (F.when(is_cancelled(status) | actual.isNull(), F.lit(0).cast("long"))
            .when(_late_departure(status, scheduled, actual), minutes.cast("long"))
            .otherwise(F.lit(0).cast("long")))


def status_category(status: Column, scheduled: Column, actual: Column,
                    threshold: int = LATE_THRESHOLD_MINUTES) -> Column:
    """First match of CANCELLED, SCHEDULED (no real departure), DELAYED, else ON TIME."""
    minutes = whole_minutes(scheduled, actual)
    return (F.when(is_cancelled(status), F.lit(CANCELLED))
            .when(actual.isNull(), F.lit(SCHEDULED))
            .when(_late_departure(status, scheduled, actual) & (minutes > threshold),
                  F.lit(DELAYED))
            .otherwise(F.lit(ON_TIME)))


def is_board_delayed(status: Column, scheduled: Column, actual: Column,
                     threshold: int = LATE_THRESHOLD_MINUTES) -> Column:
    """True when the board classifies the row DELAYED (null-safe: never null)."""
    minutes = whole_minutes(scheduled, actual)
    return F.coalesce(_late_departure(status, scheduled, actual) & (minutes > threshold),
                      F.lit(False))


# SQL bodies of the same rules, so users can call them from their own SQL.
# Parameters are (status, scheduled departure, actual departure[, now]).
_SQL_FUNCTIONS = {
    "status_category": (
        "status STRING, scheduled TIMESTAMP, actual TIMESTAMP", "STRING",
        "CASE WHEN status = 'CANCELLED' THEN 'CANCELLED' "
        "WHEN actual IS NULL THEN 'SCHEDULED' "
        "WHEN status = 'DEPARTED' AND actual > scheduled "
        "AND (unix_micros(actual) - unix_micros(scheduled)) div 60000000 > 15 THEN 'DELAYED' "
        "ELSE 'ON TIME' END"),
    "board_delay_minutes": (
        "status STRING, scheduled TIMESTAMP, actual TIMESTAMP", "BIGINT",
        "CASE WHEN status = 'CANCELLED' OR actual IS NULL THEN 0 "
        "WHEN status = 'DEPARTED' AND actual > scheduled "
        "THEN CAST((unix_micros(actual) - unix_micros(scheduled)) div 60000000 AS BIGINT) ELSE 0 END"),
    "signed_delay_minutes": (
        "status STRING, scheduled TIMESTAMP, actual TIMESTAMP, now TIMESTAMP", "BIGINT",
        "CASE WHEN status = 'CANCELLED' OR actual IS NULL THEN 0 "
        "ELSE CAST((unix_seconds(actual) - unix_seconds(coalesce(scheduled, now))) div 60 "
        "AS BIGINT) END"),
    "is_on_time": (
        "status STRING, scheduled TIMESTAMP, actual TIMESTAMP, now TIMESTAMP", "INT",
        "CASE WHEN status = 'CANCELLED' OR actual IS NULL THEN 0 "
        "WHEN (unix_seconds(actual) - unix_seconds(coalesce(scheduled, now))) div 60 <= 15 "
        "THEN 1 ELSE 0 END"),
}


def register_delay_functions(spark: SparkSession) -> list[str]:
    """Register the rules as temporary SQL functions and return their names.

    They are SQL-bodied functions, so Catalyst inlines them into the plan and
    no Python runs per row.
    """
    for name, (params, returns, body) in _SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) "
                  f"RETURNS {returns} RETURN {body}")
    return list(_SQL_FUNCTIONS)
