"""Selecting and narrowing tracking events."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recruitflow.functions.timeparts import utc_date, utc_hour
from recruitflow.schemas import COUNTED_ACTIONS, EVENT_IDS


def of_actions(df: DataFrame, actions: Iterable[str] = COUNTED_ACTIONS) -> DataFrame:
    """Keeps events whose action equals one of `actions` exactly (null never matches)."""
    return df.where(F.col("custom_track").isin(list(actions)))


def timed(df: DataFrame) -> DataFrame:
    """Keeps events with an event time."""
    return df.where(F.col("ts").isNotNull())


def one_per_event(df: DataFrame) -> DataFrame:
    """One row per create_time.

    Rows sharing a create_time are copies of one event (equal in every column),
    so distinct rows of a projection that keeps create_time are one per event.
    `distinct` runs as a hash aggregate with a map-side partial step, so a hot
    group of copies collapses before the shuffle. Use `one_per_key` for
    projections holding map columns, which cannot be compared.
    """
    return df.distinct()


def one_per_key(df: DataFrame, key: str = "create_time") -> DataFrame:
    """One row per `key` for rows that are copies of each other, map columns included.

    Maps cannot be compared, so each map is turned into its sorted entries for
    the hash-based `distinct` and rebuilt afterwards.
    """
    maps = [f.name for f in df.schema.fields if isinstance(f.dataType, T.MapType)]
    if not maps:
        return df.distinct()
    flat = df.select(*[F.array_sort(F.map_entries(c)).alias(c) if c in maps else F.col(c) for c in df.columns])
    return flat.distinct().select(*[F.map_from_entries(c).alias(c) if c in maps else F.col(c) for c in df.columns])


def zero_if_null(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c)


def with_grain(df: DataFrame, extra: Iterable[str] = ()) -> DataFrame:
    """Narrows events to the hourly grain: UTC date and hour, ids with null as 0, bid with null as 0."""
    return df.select(
        "create_time",
        "custom_track",
        zero_if_null("job_id"),
        utc_date("ts").alias("dates"),
        utc_hour("ts").alias("hours"),
        zero_if_null("publisher_id"),
        zero_if_null("campaign_id"),
        zero_if_null("group_id"),
        F.coalesce(F.col("bid"), F.lit(0)).alias("bid"),
        *extra,
    )


def counted_events(tracking: DataFrame, actions: Iterable[str] = COUNTED_ACTIONS,
                   dedup: bool = True, columns: Iterable[str] | None = None) -> DataFrame:
    """Timed events of the counted actions, one per create_time.

    Projects to `columns` (by default the fields the fact needs) before the
    deduplicating shuffle, so only narrow rows cross the network.
    """
    cols = list(columns) if columns is not None else ["create_time", "ts", "custom_track", "bid", *EVENT_IDS]
    out = of_actions(timed(tracking), actions).select(*cols)
    return one_per_event(out) if dedup else out


def grain_events(tracking: DataFrame, actions: Iterable[str] = COUNTED_ACTIONS) -> DataFrame:
    """Every stored counted row (repeats kept) narrowed to the hourly grain and bid."""
    return with_grain(of_actions(timed(tracking), actions))
