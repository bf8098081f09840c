"""Sessionization: group events into sessions separated by more than a given inactivity gap.

Events are pre-aggregated into tumbling windows the length of the gap, since a session cannot break
within one. Each key then has at most one partial session per window regardless of event volume,
and only those partial sessions are shuffled and merged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from saleslens.functions.calendar import add_minutes


def build_partial_sessions(
    events: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    gap_minutes: int,
    *aggregates: Column,
) -> DataFrame:
    """Aggregate batch or streaming events into one partial session per key and window (``slot``).

    ``session_start`` is the first event's time; ``session_end`` is the last event's plus the gap.
    """
    return (
        events.groupBy(*keys, F.window(timestamp_col, f"{gap_minutes} minutes"))
        .agg(
            F.min(timestamp_col).alias("session_start"),
            add_minutes(F.max(timestamp_col), gap_minutes).alias("session_end"),
            *aggregates,
        )
        .withColumn("slot", col("window.start"))
        .drop("window")
    )


def merge_partial_sessions(
    partial_sessions: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Merge each key's overlapping or adjacent partial sessions and compute ``aggregates``."""
    window = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "_after_pause", col("session_start") > max_previous_end
        )
        .withColumn("_session", count_if("_after_pause").over(window))
        .groupBy(*keys, "_session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *aggregates,
        )
        .drop("_session")
    )
