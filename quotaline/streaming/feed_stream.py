"""The order-event feed kept up continuously from the event log.

The event log is read as a stream (declared schema, progress in a checkpoint); each
micro-batch is joined to the routing table, which is read as a static table. An event qualifies when it is at the release stage and
its event date is the date it was recorded or the day before, which is exactly what the
daily runs (event date = run date or the day before) can see; events logged later never
enter. Each micro-batch is inserted into the feed table with insert-if-new on the feed key,
so a batch replayed after a failure adds nothing twice and a restart resumes from the
checkpoint without loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotaline.config import DEFAULT_RULES, ReportRules
from quotaline.operators.events import feed_rows, release_events, routed
from quotaline.sinks import merge
from quotaline.sources.schemas import FEED_KEYS, FEED_SCHEMA, SOURCE_SCHEMAS


def timely_release_events(events: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Release events recorded on their event day or the day after; works on a stream or a table."""
    recorded = F.to_date("recorded_at")
    timely = F.col("event_on").between(F.date_sub(recorded, 1), recorded)
    return release_events(events, rules).where(timely).select("order_id", "event_on", "note")


def batch_feed_rows(batch: DataFrame, routes: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Distinct feed rows of one micro-batch of timely release events that have a routing row.

    A micro-batch is small next to the routing table, so ``routed`` broadcasts it (after a
    size check) and the routes stream past it; the routing table is never shuffled per batch.
    """
    return feed_rows(routed(batch, routes), rules).distinct()


def start_feed_stream(
    spark: SparkSession,
    events_path: str,
    routes: DataFrame,
    dest: str,
    checkpoint: str,
    rules: ReportRules = DEFAULT_RULES,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the stream from the event files at ``events_path`` into the feed table ``dest``.

    With ``available_now`` the query processes what is there and stops (a scheduled
    catch-up); otherwise it keeps running on new files.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS["order_events"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    events = timely_release_events(reader.parquet(events_path), rules)

    def insert_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch_feed_rows(batch, routes, rules)
        merge.insert_if_new(
            batch.sparkSession, dest, rows, FEED_KEYS, FEED_SCHEMA, partition_column="event_day", distinct=True
        )

    writer = events.writeStream.foreachBatch(insert_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
