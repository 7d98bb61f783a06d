"""Publish inputs and results under configurable view names.

Lets a team mix SQL and DataFrame steps: a job's result becomes a view that
the next SQL statement reads.  Views are session-scoped temporary views.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# Default view names of the published inputs and results.
DEFAULT_VIEW_NAMES = {
    "flight_events": "flights",
    "flight_reports": "flight_reports",
    "airline_delays": "airline_delays",
    "route_popularity": "route_popularity",
}


def publish_views(spark: SparkSession, frames: Mapping[str, DataFrame],
                  names: Mapping[str, str] | None = None) -> dict[str, str]:
    """Create or replace one temporary view per frame; returns logical name -> view name."""
    chosen = {**DEFAULT_VIEW_NAMES, **(names or {})}
    published = {}
    for logical, frame in frames.items():
        view = chosen.get(logical, logical)
        frame.createOrReplaceTempView(view)
        published[logical] = view
    return published


def drop_views(spark: SparkSession, views: Mapping[str, str] | list[str]) -> None:
    """Drop the views if they exist (no error for a missing one)."""
    for view in (views.values() if isinstance(views, Mapping) else views):
        spark.sql(f"DROP VIEW IF EXISTS {view}")
