"""User behaviour on the catalog and nested application events."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def filtered_item_counts(actions: DataFrame, behavior: str = "purchase",
                         category: str = "electronics") -> DataFrame:
    """Actions per item that match both the behaviour and the category exactly.

    A hot item is reduced inside every task before the shuffle on
    ``item_id``, because ``count`` aggregates partially.
    """
    return (actions.where((F.col("behavior") == behavior) & (F.col("category") == category))
            .groupBy("item_id").agg(F.count(F.lit(1)).alias("purchase_count")))


def user_event_counts(events: DataFrame) -> DataFrame:
    """Events per (user, event type) after lifting both out of the nested payload."""
    return (events.select(F.col("payload.userId").alias("user_id"),
                          F.col("payload.eventType").alias("event_type"))
            .groupBy("user_id", "event_type").agg(F.count(F.lit(1)).alias("event_count")))


# The same results stated as DuckDB SQL; the tests compare the jobs with it.
PURCHASE_COUNTS_BY_ITEM_SQL = """
SELECT item_id, count(*)::BIGINT AS purchase_count FROM user_behavior
WHERE behavior = 'purchase' AND category = 'electronics' GROUP BY item_id
"""

USER_EVENT_COUNTS_SQL = """
SELECT payload.userId AS user_id, payload.eventType AS event_type, count(*)::BIGINT AS event_count
FROM user_events GROUP BY 1, 2
"""
