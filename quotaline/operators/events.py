"""The order-event feed: routed orders released to routing, as published to the dispatch table.

An event qualifies when it is at the release stage, its order has at least one routing row
(matched on the raw order-number text), and it falls in the run's window. The feed row
carries the order number without thousands commas, a reference code cut from the operator
note, status ``N`` and a dotted day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotaline.config import DEFAULT_RULES, ReportRules
from quotaline.functions.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small
from quotaline.functions.text import code, cut, dotted_day, strip_whitespace, without_commas


def feed_rows(events: DataFrame, rules: ReportRules = DEFAULT_RULES, keep: tuple[str, ...] = ()) -> DataFrame:
    """Feed columns of qualifying event rows (not yet de-duplicated), then any ``keep`` columns."""
    return events.select(
        without_commas("order_id").alias("order_id"),
        cut("note", rules.ref_start, rules.ref_length).alias("ref_code"),
        F.lit("N").alias("status"),
        dotted_day("event_on").alias("event_day"),
        *keep,
    )


def routed(
    events: DataFrame, routes: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """The events whose raw order number has at least one routing row, each event row once.

    An order can have many routing rows, so routes are first reduced to distinct order
    numbers (combined map-side before any shuffle); no join emits one row per routing row.
    When the events fit the broadcast limit, the routing table streams past their order
    numbers once and only the matching numbers are shuffled; otherwise the events are
    semi-joined to all distinct routed numbers. The events are checkpointed first, so that the
    event log is read once.
    """
    events = events.checkpoint()
    ids = events.select("order_id")
    small = broadcast_if_small(ids, broadcast_rows)
    route_ids = routes.select("order_id")
    if small is not ids:
        # A semi join emits each routing row at most once, whatever the repeats on its build side.
        matched = route_ids.join(small, "order_id", "left_semi").distinct()
        # At most one row per checked event row, so the matched set is broadcast too.
        return events.join(F.broadcast(matched), "order_id", "left_semi")
    return events.join(route_ids.distinct(), "order_id", "left_semi")


def release_events(events: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Events at the release stage; the prefix test reaches the scan, which the trimmed code cannot."""
    return events.where(F.col("stage").startswith(rules.release_stage) & (code("stage") == rules.release_stage))


def order_event_feed(
    events: DataFrame,
    routes: DataFrame,
    as_of: dt.date,
    rules: ReportRules = DEFAULT_RULES,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Distinct feed rows of release events dated the day before ``as_of`` or ``as_of`` itself."""
    window = release_events(events, rules).where(
        F.col("event_on").between(F.lit(as_of - dt.timedelta(days=1)), F.lit(as_of))
    )
    return feed_rows(routed(window, routes, broadcast_rows), rules).distinct()


def feed_over_range(
    events: DataFrame,
    routes: DataFrame,
    first: dt.date,
    last: dt.date,
    rules: ReportRules = DEFAULT_RULES,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Distinct feed rows, with their event date, of routed release events from ``first`` to ``last``.

    A back-fill prepares its whole range with this once instead of re-reading the routing
    table for every day it runs.
    """
    window = release_events(events, rules).where(F.col("event_on").between(F.lit(first), F.lit(last)))
    hits = routed(window, routes, broadcast_rows)
    return feed_rows(hits, rules, keep=("event_on",)).distinct()


def feed_preview(feed: DataFrame, n: int = 6) -> DataFrame:
    """The first ``n`` feed rows by order number, reference code (nulls first) and day."""
    return feed.orderBy(
        F.col("order_id").asc(), F.col("ref_code").asc_nulls_first(), F.col("event_day").asc()
    ).limit(n)


def missed_late_events(
    events: DataFrame, routes: DataFrame, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Per event day, routed release events that reached the log too late for any daily run.

    A daily run on day D sees events dated D−1 and D, so an event recorded more than one day
    after its event date is never published.
    """
    late: Column = F.to_date("recorded_at") > F.date_add("event_on", 1)
    # Lateness is a property of the row, so it is tested before the de-duplication shuffle.
    distinct_late = release_events(events, rules).where(late).distinct()
    hits = routed(distinct_late, routes)
    return (
        hits.groupBy("event_on")
        .agg(
            F.count("*").alias("missed"),
            F.count_distinct(without_commas("order_id")).alias("orders"),
        )
    )


def undelivered_orders(events: DataFrame, routes: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Orders released to routing of which no daily run could ever deliver an event, and why.

    An event reaches a run if its order number, as written, has a routing row and it was recorded by
    the day after it happened. One such event is enough for an order, however its number is written elsewhere. Without
    any, the reason is ``NO_ROUTE`` if none of the order's events is routed, else ``LATE``. Events are
    reduced to one row per written number before they meet the routes; notes only count as different
    or equal, so a digest stands for them.
    """
    different = release_events(events, rules).select("order_id", "event_on", "recorded_at", F.sha2("note", 256).alias("note")).distinct()
    written = different.groupBy("order_id").agg(
        F.count("*").alias("events"),
        F.min("event_on").alias("released_on"),
        F.bool_or(F.to_date("recorded_at") <= F.date_add("event_on", 1)).alias("in_time"),
    )
    known = routes.select("order_id").distinct().withColumn("is_routed", F.lit(True))
    is_routed = F.coalesce("is_routed", F.lit(False))
    orders = written.join(known, "order_id", "left").groupBy(without_commas("order_id").alias("order_id")).agg(
        F.bool_or(is_routed).alias("is_routed"),
        F.bool_or(is_routed & F.col("in_time")).alias("delivered"),
        F.min("released_on").alias("released_on"),
        F.sum("events").alias("events"),
    )
    reason = F.when(F.col("is_routed"), "LATE").otherwise("NO_ROUTE")
    return orders.where(~F.col("delivered")).select("order_id", reason.alias("reason"), "released_on", "events")


def event_text_cleanup(events: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Per event row: cleaned id, reference code, trimmed note, dotted day and a day key."""
    clean = without_commas("order_id")
    day = dotted_day("event_on")
    return events.select(
        "order_id",
        clean.alias("order_id_clean"),
        cut("note", rules.ref_start, rules.ref_length).alias("ref_code"),
        strip_whitespace("note").alias("note_trimmed"),
        day.alias("event_day"),
        F.concat(clean, F.lit("|"), day).alias("day_key"),
    )
