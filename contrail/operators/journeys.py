"""Journeys over a timetable: the earliest arrival between every two airports, with changes of plane.

A timetable first shrinks to the departures worth taking: on one route, a flight
that leaves no later and lands no earlier than another is never needed.  What is left
depends on the number of different departure times, not on the number of flights.

The search then works in rounds.  Round ``n`` knows, for every pair of airports, the
earliest arrival with at most ``n`` flights, and tries one more flight from every airport
that was reached earlier than before.  It ends when no arrival improves.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window, functions as F

from contrail.functions.columns import clock
from contrail.operators.dashboard import latest_reports
from contrail.session import enable_checkpoints

CONNECTION_MINUTES = 45


def planned_flights(report: DataFrame) -> DataFrame:
    """The latest record of every flight that has both airports and times in order and isn't cancelled."""
    known = [F.col(c).isNotNull() for c in ("origin", "destination", "departureTime")]
    cancelled = F.coalesce(F.upper("status") == "CANCELLED", F.lit(False))
    return latest_reports(report).where(
        known[0] & known[1] & known[2] & (F.col("arrivalTime") > F.col("departureTime")) & ~cancelled)


def useful_departures(flights: DataFrame) -> DataFrame:
    """``origin, destination, departs, arrives``, in microseconds, without flights that a later one beats.

    Flights that leave at the same moment become one row before any route is
    looked at as a whole, so a busy route is no larger than its number of departure times.
    """
    times = (flights.groupBy("origin", "destination", F.unix_micros("departureTime").alias("departs"))
             .agg(F.min(F.unix_micros("arrivalTime")).alias("arrives")))
    later = (Window.partitionBy("origin", "destination").orderBy(F.desc("departs"))
             .rowsBetween(Window.unboundedPreceding, -1))
    return (times.withColumn("_later", F.min("arrives").over(later))
            .where(F.col("_later").isNull() | (F.col("arrives") < F.col("_later"))).drop("_later"))


def next_arrivals(ready: DataFrame, timetable: DataFrame) -> DataFrame:
    """``start, airport, arrives``: where one more flight leads from every place in ``ready``.

    ``ready`` holds ``start, airport, ready``: when travellers from ``start`` can leave ``airport``.  They are
    sorted in between the departures of each route and take the next one.
    """
    routes = timetable.select(F.col("origin").alias("airport"), "destination").distinct()
    waiting = ready.join(routes, "airport").select(
        F.col("airport").alias("origin"), "destination", F.col("ready").alias("at"), "start",
        F.lit(None).cast("long").alias("arrives"))
    leaving = timetable.select("origin", "destination", F.col("departs").alias("at"),
                               F.lit(None).cast("string").alias("start"), "arrives")
    # From the latest time backwards, the last departure seen is the next one; it may leave at once.
    backwards = (Window.partitionBy("origin", "destination").orderBy(F.desc("at"), F.col("start").asc_nulls_first())
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (waiting.unionByName(leaving).withColumn("next", F.last("arrives", ignorenulls=True).over(backwards))
            .where(F.col("start").isNotNull() & F.col("next").isNotNull() & (F.col("start") != F.col("destination")))
            .groupBy("start", F.col("destination").alias("airport")).agg(F.min("next").alias("arrives")))


def quickest_journeys(report: DataFrame, now: datetime | str | None = None,
                      connection_minutes: int = CONNECTION_MINUTES) -> DataFrame:
    """For every ordered pair of airports that a journey joins, its earliest arrival and the flights it takes.

    A journey starts at or after ``now`` and changes planes in no less than ``connection_minutes``.
    ``legs`` is the smallest number of flights with which that arrival can be reached.
    """
    enable_checkpoints(report.sparkSession)
    ahead = planned_flights(report).where(F.col("departureTime") >= clock(now))
    timetable = useful_departures(ahead).checkpoint()
    best = (timetable.where("origin <> destination")
            .groupBy(F.col("origin").alias("start"), F.col("destination").alias("airport"))
            .agg(F.min("arrives").alias("arrives")).withColumn("legs", F.lit(1)).checkpoint())
    changed, legs = best, 1
    while not changed.isEmpty():
        legs += 1
        ready = changed.select("start", "airport", (F.col("arrives") + connection_minutes * 60_000_000).alias("ready"))
        found = next_arrivals(ready, timetable).withColumnRenamed("arrives", "_arrives")
        merged = best.join(found, ["start", "airport"], "full_outer")
        sooner = F.col("_arrives").isNotNull() & (F.col("arrives").isNull() | (F.col("_arrives") < F.col("arrives")))
        best = merged.select(
            "start", "airport", F.when(sooner, F.col("_arrives")).otherwise(F.col("arrives")).alias("arrives"),
            F.when(sooner, F.lit(legs)).otherwise(F.col("legs")).alias("legs")).checkpoint()
        changed = best.where(F.col("legs") == legs)
    return best.select(F.col("start").alias("origin"), F.col("airport").alias("destination"),
                       F.timestamp_micros("arrives").alias("earliest_arrival"), "legs")


def missed_connections(report: DataFrame, connection_minutes: int = CONNECTION_MINUTES,
                       longest_minutes: int = 240) -> DataFrame:
    """Per arriving flight, its planned connections and those that delays break.

    A connection leaves the airport of arrival ``connection_minutes`` to ``longest_minutes`` after the planned
    arrival and doesn't fly back.  It is missed when less than ``connection_minutes`` remain between the
    expected times, which are the planned ones plus the reported delay.

    Flights with the same airports and times are counted together before anything is joined, so what is
    compared grows with the number of different times, not with the number of flights.
    """
    minute, hour = 60_000_000, 3600 * 1_000_000
    flights = planned_flights(report).withColumns({
        "lands": F.unix_micros("arrivalTime"), "leaves": F.unix_micros("departureTime"),
        "delay": F.coalesce(F.col("delayMinutes"), F.lit(0)).cast("long") * minute})
    leaving = (flights.groupBy(F.col("origin").alias("airport"), F.col("destination").alias("to"), "leaves",
                               (F.col("leaves") + F.col("delay")).alias("leaves_expected"))
               .agg(F.count(F.lit(1)).alias("flights"))
               .withColumn("hour", F.floor(F.col("leaves") / F.lit(hour))))

    alike = ["airport", "from", "lands", "delay"]
    arriving = flights.select("flightId", "flightNumber", F.col("destination").alias("airport"),
                              F.col("origin").alias("from"), "lands", "delay")
    earliest, latest = F.col("lands") + connection_minutes * minute, F.col("lands") + longest_minutes * minute
    hours = F.sequence(F.floor(earliest / F.lit(hour)), F.floor(latest / F.lit(hour)))
    pairs = (arriving.select(*alike).distinct().withColumn("hour", F.explode(hours)).join(leaving, ["airport", "hour"])
             .where(F.col("leaves").between(earliest, latest) & (F.col("to") != F.col("from"))))
    left = F.col("leaves_expected") - F.col("lands") - F.col("delay")
    counts = (pairs.groupBy(*alike).agg(
        F.sum("flights").alias("connections"),
        F.sum(F.when(left < connection_minutes * minute, F.col("flights"))).alias("missed_connections"))
        .where(F.col("missed_connections") > 0))
    return arriving.join(counts, alike).select("flightId", "flightNumber", "airport", "connections",
                                               "missed_connections")
