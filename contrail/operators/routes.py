"""Route popularity and the route network.

Counting carriers per route is one aggregate with an exact distinct count;
Spark plans it as an aggregate on (route, carrier) followed by one on the
route, so no group ever has to hold a set of carriers in memory at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from contrail.functions.columns import truncated_mean
from contrail.session import enable_checkpoints

STEPS = 4  # flights that the search for important airports follows between two checkpoints


def route_popularity(flights: DataFrame) -> DataFrame:
    """Every directed route with its event count and exact number of carriers.

    Routes with a missing end are left out; codes are compared as stored.
    """
    return (flights
            .where(F.col("origin").isNotNull() & F.col("destination").isNotNull())
            .groupBy("origin", "destination")
            .agg(F.count("flight_id").alias("flight_count"),
                 F.count_distinct("airline_code").alias("airline_count")))


def top_routes(flights: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest routes, ties broken by origin then destination.

    ``orderBy`` followed by ``limit`` plans as a take-ordered: each task keeps
    its own top ``k`` and only those rows reach the final merge.
    """
    return top_k_routes(route_popularity(flights), k)


def route_popularity_streaming(flights: DataFrame) -> DataFrame:
    """``route_popularity`` for streams, which reject distinct aggregates.

    The carrier set per route is bounded by the number of carriers, so the
    state per route stays small.
    """
    return (flights
            .where(F.col("origin").isNotNull() & F.col("destination").isNotNull())
            .groupBy("origin", "destination")
            .agg(F.count("flight_id").alias("flight_count"),
                 F.size(F.collect_set("airline_code")).cast("long").alias("airline_count")))


def top_k_routes(popularity: DataFrame, k: int = 10) -> DataFrame:
    return (popularity.orderBy(F.col("flight_count").desc(), F.col("origin").asc(),
                               F.col("destination").asc()).limit(k))


def route_analytics_table(report: DataFrame) -> DataFrame:
    """Per directed route of report records: record count and truncated mean delay.

    A missing end is a group value like any other.
    """
    return (report.groupBy("origin", "destination")
            .agg(F.count(F.lit(1)).alias("totalFlights"),
                 F.sum(F.col("delayMinutes").cast("long")).alias("_delay"),
                 F.count("delayMinutes").alias("_n"))
            .select("origin", "destination", "totalFlights",
                    truncated_mean(F.col("_delay"), F.col("_n")).cast("double").alias("averageDelay")))


def route_edges(flights: DataFrame) -> DataFrame:
    """Distinct directed (origin, destination) pairs with both ends known."""
    return (flights.where(F.col("origin").isNotNull() & F.col("destination").isNotNull())
            .select("origin", "destination").distinct())


def busiest_hub(flights: DataFrame) -> DataFrame:
    """One row: the origin with the most rows, ties to the smallest code."""
    return (flights.where(F.col("origin").isNotNull())
            .groupBy("origin").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("origin").asc())
            .limit(1).select(F.col("origin").alias("airport")))


def min_legs_from(edges: DataFrame, start: DataFrame, max_hops: int | None = None) -> DataFrame:
    """Breadth-first search over ``edges`` from the airports in ``start``.

    Each round joins the current frontier to the edges and keeps airports not
    reached before; it stops when a round reaches nothing new.  The reached
    set is checkpointed every round, so the plan stays short however deep the
    network is and a lost executor only repeats the current round.
    """
    spark = edges.sparkSession
    enable_checkpoints(spark)
    edges = edges.select(F.col("origin").alias("src"), F.col("destination").alias("dst")).checkpoint()
    reached = start.select("airport", F.lit(0).alias("legs")).distinct().checkpoint()
    frontier = reached
    legs = 0
    while max_hops is None or legs < max_hops:
        legs += 1
        step = (frontier.join(edges, frontier.airport == edges.src)
                .select(F.col("dst").alias("airport")).distinct()
                .join(reached, "airport", "left_anti")
                .select("airport", F.lit(legs).alias("legs"))
                .checkpoint())
        if step.isEmpty():
            break
        reached = reached.unionByName(step).checkpoint()
        frontier = step
    return reached


def hub_min_legs(flights: DataFrame) -> DataFrame:
    """Fewest legs from the busiest hub to every airport reachable from it."""
    return min_legs_from(route_edges(flights), busiest_hub(flights))


def airport_importance(flights: DataFrame, follow: float = 0.85, precision: float = 0.001) -> DataFrame:
    """How much traffic reaches each airport through the whole network: ``airport, importance, arrivals``.

    Travellers take one of the flights from where they are, each equally likely, with
    probability ``follow``; otherwise, or where nothing departs, they start again at any
    airport.  ``importance`` is the share of them at each airport in the long run, within
    ``precision`` of its exact value.  A flight counts once however often it was reported;
    flights with a missing end, or equal ends, do not count.

    The events are read once and reduced to one row per route; the search works on those.
    It follows ``STEPS`` flights at a time and then cuts the lineage.
    """
    enable_checkpoints(flights.sparkSession)
    network = (flights.where("origin <> destination").select("flight_id", "origin", "destination").distinct()
               .groupBy("origin", "destination").agg(F.count(F.lit(1)).alias("flights")).checkpoint())
    departing = network.groupBy("origin").agg(F.sum("flights").alias("departures"))
    shares = network.join(departing, "origin").select(
        "origin", "destination", (follow * F.col("flights") / F.col("departures")).alias("share")).checkpoint()
    airports = (network.select(F.explode(F.array(
        F.struct(F.col("destination").alias("airport"), F.col("flights").alias("arrivals")),
        F.struct(F.col("origin").alias("airport"), F.lit(0).cast("long").alias("arrivals")))).alias("end"))
        .groupBy("end.airport").agg(F.sum("end.arrivals").alias("arrivals")).checkpoint())
    n = airports.count()
    # One traveller starts at every airport; the division by the total accounts for those who start again.
    starting = airports.select("airport", F.lit(1.0).alias("visits"))

    def one_flight_on(visits: DataFrame) -> DataFrame:
        arriving = visits.join(shares, F.col("airport") == F.col("origin")).select(
            F.col("destination").alias("airport"), (F.col("visits") * F.col("share")).alias("visits"))
        return arriving.unionByName(starting).groupBy("airport").agg(F.sum("visits").alias("visits"))

    visits, total, settled = starting, 1.0, n == 0
    while not settled:
        for _ in range(STEPS - 1):
            visits = one_flight_on(visits)
        latest = one_flight_on(visits).join(visits.withColumnRenamed("visits", "before"), "airport").checkpoint()
        total, earlier, change, least = latest.agg(
            F.sum("visits"), F.sum("before"), F.sum(F.abs(F.col("visits") - F.col("before"))), F.min("visits")).first()
        # All later changes together are at most the last one times follow / (1 - follow).
        settled = change * follow / (1 - follow) <= precision / 2 * least
        # As many travellers must stop as start, which gives the final total before its parts are known.
        scale = 1.0 if settled else n / (earlier + n - total)
        visits = latest.select("airport", (1 + scale * (F.col("visits") - 1)).alias("visits"))
    return (visits.join(airports, "airport")
            .select("airport", (F.col("visits") / total).alias("importance"), "arrivals"))


# The same results stated as DuckDB SQL over a view named flight_events;
# the tests compare the jobs with it.
_ROUTES = """
SELECT origin, destination, count(flight_id)::BIGINT AS flight_count,
  count(DISTINCT airline_code)::BIGINT AS airline_count
FROM flight_events WHERE origin IS NOT NULL AND destination IS NOT NULL
GROUP BY origin, destination
"""

ROUTE_POPULARITY_SQL = _ROUTES

TOP_ROUTES_REPORT_SQL = f"""
SELECT * FROM ({_ROUTES}) ORDER BY flight_count DESC, origin, destination LIMIT 10
"""

ROUTE_ANALYTICS_TABLE_SQL = """
SELECT origin, destination, count(*)::BIGINT AS totalFlights,
  (sum(delayMinutes) // count(delayMinutes))::DOUBLE AS averageDelay
FROM flight_reports GROUP BY origin, destination
"""

HUB_MIN_LEGS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT origin AS src, destination AS dst FROM flight_events
  WHERE origin IS NOT NULL AND destination IS NOT NULL),
hub AS (
  SELECT origin FROM flight_events WHERE origin IS NOT NULL
  GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1),
walk(airport, legs) AS (
  SELECT origin, 0 FROM hub
  UNION
  SELECT e.dst, walk.legs + 1 FROM walk JOIN e ON e.src = walk.airport
  WHERE walk.legs < (SELECT count(DISTINCT src) FROM e))
SELECT airport, min(legs)::INT AS legs FROM walk GROUP BY airport
"""
