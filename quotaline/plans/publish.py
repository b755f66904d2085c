"""Publishing jobs: the scorecards to their indicator tables, the order-event feed to the
dispatch table, and back-fills over many run dates.

Every publication is set-based (one Spark write per run, never one statement per row),
skips the write when the run has no rows, and can be repeated without changing the table.
Back-fills record each finished run, so a stopped back-fill resumes at the first run not
yet done; they read the large fact tables once for all their runs, staging every run's rows
in the work folder before writing them run by run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaline.config import DEFAULT_AS_OF, DEFAULT_RULES, ReportRules
from quotaline.functions.dates import month_starts, runs_frame, to_date
from quotaline.operators import events as feed
from quotaline.plans import jobs, scorecards
from quotaline.session import fresh_dir
from quotaline.sinks import merge, storage
from quotaline.sources.schemas import (
    BRANCH_REPORT_KEYS,
    BRANCH_REPORT_SCHEMA,
    FEED_KEYS,
    FEED_SCHEMA,
    SECTOR_REPORT_KEYS,
    SECTOR_REPORT_SCHEMA,
)
from quotaline.sources.tables import SourceTables
from quotaline.streaming.feed_stream import start_feed_stream

# Run dates of the scorecard back-fills: the 1st of each month, each reporting the closed month before.
HISTORY_FIRST_RUN = dt.date(2023, 2, 1)
HISTORY_LAST_RUN = dt.date(2024, 7, 1)
# Run dates of the feed back-fill.
FEED_FIRST_RUN = dt.date(2024, 1, 1)
FEED_LAST_RUN = dt.date(2024, 6, 30)


def _dest(spark: SparkSession, dest: str | None, name: str) -> str:
    return dest if dest is not None else fresh_dir(spark, name)


# --- indicator tables --------------------------------------------------------------------


def read_sector_table(spark: SparkSession, dest: str) -> DataFrame:
    """The published sector indicator table, read with its declared schema."""
    table = storage.read_snapshot(spark, dest, SECTOR_REPORT_SCHEMA)
    return table if table is not None else spark.createDataFrame([], SECTOR_REPORT_SCHEMA)


def read_branch_table(spark: SparkSession, dest: str) -> DataFrame:
    """The published branch indicator table, read with its declared schema."""
    table = storage.read_snapshot(spark, dest, BRANCH_REPORT_SCHEMA)
    return table if table is not None else spark.createDataFrame([], BRANCH_REPORT_SCHEMA)


def publish_sector_rows(spark: SparkSession, rows: DataFrame, dest: str, collation: str | None = None) -> str:
    return merge.upsert(spark, dest, rows, SECTOR_REPORT_KEYS, SECTOR_REPORT_SCHEMA, collation)


def publish_branch_rows(spark: SparkSession, rows: DataFrame, dest: str, collation: str | None = None) -> str:
    return merge.upsert(spark, dest, rows, BRANCH_REPORT_KEYS, BRANCH_REPORT_SCHEMA, collation)


def sector_scorecard_publish(
    spark: SparkSession,
    root: str,
    dest: str | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the sector scorecard for ``as_of``, upsert it into ``dest`` and return the table.

    Without ``dest`` a new table is created in the work folder.
    """
    dest = _dest(spark, dest, "sector-scorecard")
    publish_sector_rows(spark, jobs.sector_scorecard_job(spark, root, to_date(as_of), rules), dest)
    return read_sector_table(spark, dest)


def branch_scorecard_publish(
    spark: SparkSession,
    root: str,
    dest: str | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the branch scorecard for ``as_of``, upsert it into ``dest`` and return the table."""
    dest = _dest(spark, dest, "branch-scorecard")
    publish_branch_rows(spark, jobs.branch_scorecard_job(spark, root, to_date(as_of), rules), dest)
    return read_branch_table(spark, dest)


def _pending(spark: SparkSession, dest: str, runs: list[dt.date]) -> list[dt.date]:
    """Runs from the first one not recorded as finished onward."""
    done = storage.finished_runs(spark, dest)
    for i, run in enumerate(runs):
        if run.isoformat() not in done:
            return runs[i:]
    return []


def _stage(spark: SparkSession, df: DataFrame, name: str, run: str) -> tuple[DataFrame, str]:
    """Write ``df`` to a new folder of the work folder, one partition per run, and read it back.

    Returns the frame and the folder, which the caller removes once its runs are written.
    """
    path = fresh_dir(spark, name)
    df.repartition(run).write.partitionBy(run).parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def _backfill(
    spark: SparkSession,
    dest: str,
    runs: list[dt.date],
    rows: DataFrame,
    publish_rows,
) -> None:
    """Stage the rows of all pending runs once, then upsert each run's rows in date order."""
    staged, folder = _stage(spark, rows, "report-runs", "as_of")
    # Runs that produced rows: at most one entry per run.
    busy = {r[0] for r in staged.select("as_of").distinct().collect()}
    for as_of in runs:
        if as_of in busy:
            publish_rows(spark, staged.where(F.col("as_of") == F.lit(as_of)).drop("as_of"), dest)
        storage.mark_run(spark, dest, as_of.isoformat())
    storage.remove_own(spark, folder)


def sector_scorecard_history(
    spark: SparkSession,
    root: str,
    dest: str | None = None,
    first_run: dt.date = HISTORY_FIRST_RUN,
    last_run: dt.date = HISTORY_LAST_RUN,
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Back-fill the sector indicator table with one closed-month report per month, in order.

    Each run reports the month before its run date and is upserted on its own; a stopped
    back-fill resumes at the first run not yet recorded. The reports of all pending runs are
    computed in one plan (daily sales of the days they need, one pass over the order lines)
    and staged; each run then upserts its own rows.
    """
    dest = _dest(spark, dest, "sector-history")
    tables = SourceTables(spark, root)
    pending = _pending(spark, dest, month_starts(to_date(first_run), to_date(last_run)))
    if pending:
        daily = jobs.sales_by_period(spark, tables, pending[0], rules, pending[-1])
        wide = scorecards.sector_kpi_wide(daily, tables.targets, tables.holidays, runs_frame(spark, pending), rules)
        _backfill(spark, dest, pending, scorecards.sector_scorecard_rows(wide), publish_sector_rows)
    return read_sector_table(spark, dest)


def branch_scorecard_history(
    spark: SparkSession,
    root: str,
    dest: str | None = None,
    first_run: dt.date = HISTORY_FIRST_RUN,
    last_run: dt.date = HISTORY_LAST_RUN,
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Back-fill the branch indicator table with one closed-month report per month, in order."""
    dest = _dest(spark, dest, "branch-history")
    tables = SourceTables(spark, root)
    pending = _pending(spark, dest, month_starts(to_date(first_run), to_date(last_run)))
    if pending:
        daily_net = jobs.invoice_net_revenue_job(spark, tables, pending[0], rules, pending[-1])
        wide = scorecards.branch_kpi_wide(daily_net, tables.targets, tables.holidays, runs_frame(spark, pending), rules)
        _backfill(spark, dest, pending, scorecards.branch_scorecard_rows(wide), publish_branch_rows)
    return read_branch_table(spark, dest)


# --- order-event feed --------------------------------------------------------------------


def read_feed(spark: SparkSession, dest: str) -> DataFrame:
    """The feed table, read with its declared schema."""
    table = storage.read_appends(spark, dest, FEED_SCHEMA)
    return table if table is not None else spark.createDataFrame([], FEED_SCHEMA)


def feed_days(as_of: dt.date) -> list[str]:
    """Dotted event days a daily run for ``as_of`` can produce: the day before and the day itself."""
    return [f"{d.year:04d}.{d.month:02d}.{d.day}" for d in (as_of - dt.timedelta(days=1), as_of)]


def publish_feed_rows(
    spark: SparkSession, rows: DataFrame, dest: str, as_of: dt.date | None = None, distinct: bool = False, collation: str | None = None
) -> str:
    """Insert feed rows into the feed table ``dest`` (partitioned by event day) if their key is new."""
    days = feed_days(as_of) if as_of is not None else None
    return merge.insert_if_new(
        spark, dest, rows, FEED_KEYS, FEED_SCHEMA, partition_column="event_day", partition_values=days, distinct=distinct, collation=collation
    )


def order_event_feed_publish(
    spark: SparkSession,
    root: str,
    dest: str | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Run the daily feed for ``as_of`` into ``dest`` (insert-if-new) and return the table."""
    dest = _dest(spark, dest, "order-feed")
    as_of = to_date(as_of)
    publish_feed_rows(spark, jobs.order_event_feed_rows(spark, root, as_of, rules), dest, as_of, distinct=True)
    return read_feed(spark, dest)


def event_feed_backfill(
    spark: SparkSession,
    root: str,
    dest: str | None = None,
    first_run: dt.date = FEED_FIRST_RUN,
    last_run: dt.date = FEED_LAST_RUN,
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Re-run the daily feed for every day from ``first_run`` to ``last_run`` into one table.

    Runs go in date order with insert-if-new, days without new rows write nothing, and a
    stopped back-fill resumes at the first day not yet recorded. Rather than re-reading the
    event log and routing table every day, the back-fill prepares all runs in one pass: the
    routed release events of the whole range, minus the keys already stored, each assigned
    to the first run that sees it (run D sees event days D-1 and D, so a row belongs to run
    max(event day, first pending run)). Each run then appends exactly its own new rows, which
    is what the daily job with insert-if-new would add on that day.
    """
    dest = _dest(spark, dest, "feed-backfill")
    first_run, last_run = to_date(first_run), to_date(last_run)
    days = [first_run + dt.timedelta(days=i) for i in range((last_run - first_run).days + 1)]
    pending = _pending(spark, dest, days)
    if not pending:
        return read_feed(spark, dest)
    t = SourceTables(spark, root)
    start = pending[0] - dt.timedelta(days=1)
    window = feed.feed_over_range(t.order_events, t.order_routes, start, pending[-1], rules)
    stored = storage.read_appends(spark, dest, FEED_SCHEMA)
    if stored is not None:
        span = [feed_days(start + dt.timedelta(days=i))[1] for i in range((pending[-1] - start).days + 1)]
        window = merge.without_keys(window, stored.where(F.col("event_day").isin(span)), FEED_KEYS, FEED_SCHEMA)
    planned, staged = _stage(
        spark, window.withColumn("run_day", F.greatest(F.col("event_on"), F.lit(pending[0]))), "feed-backfill-plan", "run_day"
    )
    # Runs that add rows: at most one entry per day of the range.
    busy = {r[0] for r in planned.select("run_day").distinct().collect()}
    for as_of in pending:
        if as_of in busy:
            rows = storage.conform(planned.where(F.col("run_day") == F.lit(as_of)), FEED_SCHEMA)
            storage.append_dir(rows, dest, "event_day", FEED_KEYS)
        storage.mark_run(spark, dest, as_of.isoformat())
    storage.remove_own(spark, staged)
    return read_feed(spark, dest)


def events_glob(root: str) -> str:
    """A glob naming the event-log file(s) of an extract folder (a stream source needs a pattern or folder)."""
    return f"{root.rstrip('/')}/order_event[s].parquet"


def order_event_feed_stream(
    spark: SparkSession,
    root: str,
    dest: str | None = None,
    checkpoint: str | None = None,
    rules: ReportRules = DEFAULT_RULES,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Catch the feed table up with the event log as a stream and return the table.

    Re-running with the same ``dest`` and ``checkpoint`` resumes where the last run stopped;
    ``files_per_batch`` caps the event files read per micro-batch.
    """
    dest = _dest(spark, dest, "feed-stream")
    checkpoint = checkpoint if checkpoint is not None else f"{dest}/_checkpoint"
    tables = SourceTables(spark, root)
    query = start_feed_stream(
        spark, events_glob(root), tables.order_routes, dest, checkpoint, rules, files_per_batch=files_per_batch
    )
    query.awaitTermination()
    return read_feed(spark, dest)
