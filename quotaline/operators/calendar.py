"""Working-day calendar: Monday to Friday days that are not holidays.

A holiday on a weekend removes nothing more, and a date listed twice counts once. The day
spine of a month is generated from two dates (at most 31 rows); the holiday table is a small
dimension joined to it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaline.functions.dates import ReportDates


def _days(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    return spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))


def _flag_days(days: DataFrame, holidays: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    listed = holidays.select("day").distinct().withColumn("is_holiday", F.lit(True))
    weekday = F.dayofweek("day")
    return (
        days.join(listed, "day", "left")
        .select(
            *keep,
            "day",
            weekday.alias("weekday"),
            F.coalesce(F.col("is_holiday"), F.lit(False)).alias("is_holiday"),
        )
        .withColumn("is_working", F.col("weekday").between(2, 6) & ~F.col("is_holiday"))
    )


def month_day_spine(spark: SparkSession, holidays: DataFrame, dates: ReportDates) -> DataFrame:
    """One row per day of the report month with weekday (1 = Sunday), holiday, working and elapsed flags."""
    spine = _flag_days(_days(spark, dates.month, dates.month_end), holidays)
    return spine.withColumn("elapsed", F.col("day") <= F.lit(dates.cutoff)).select(
        "day", "weekday", "is_holiday", "is_working", "elapsed"
    )


def working_days(spark: SparkSession, holidays: DataFrame, dates: ReportDates) -> DataFrame:
    """One row: the month, its working days, and those elapsed up to the cutoff."""
    spine = month_day_spine(spark, holidays, dates)
    return spine.agg(
        F.count_if("is_working").cast("int").alias("total_days"),
        F.count_if(F.col("is_working") & F.col("elapsed")).cast("int").alias("elapsed_days"),
    ).select(F.lit(dates.month).alias("month"), "total_days", "elapsed_days")


def working_day_calendar(
    spark: SparkSession, holidays: DataFrame, first_month: dt.date, last_month: dt.date
) -> DataFrame:
    """Calendar days, weekdays and working days of every month from ``first_month`` to ``last_month``."""
    last_day = (last_month.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
    days = _flag_days(_days(spark, first_month.replace(day=1), last_day), holidays)
    return (
        days.groupBy(F.trunc("day", "month").alias("month"))
        .agg(
            F.count("*").cast("int").alias("calendar_days"),
            F.count_if(F.col("weekday").between(2, 6)).cast("int").alias("weekdays"),
            F.count_if("is_working").cast("int").alias("total_days"),
        )
    )


def run_working_days(runs: DataFrame, holidays: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Working days of each run's month, and those elapsed up to its cutoff, one row per run.

    ``runs`` is the parameter table of ``functions.dates.runs_frame``; each run expands to the
    days of its month (at most 31 rows per run). ``keep`` names run columns to carry along.
    """
    days = runs.select("as_of", *keep, "cutoff", F.explode(F.sequence("month", "month_end")).alias("day"))
    # A date listed twice repeats only a holiday row, which never counts, so the holiday
    # list needs no de-duplication here.
    listed = holidays.select("day", F.lit(True).alias("is_holiday"))
    working = F.dayofweek("day").between(2, 6) & F.col("is_holiday").isNull()
    return (
        days.join(listed, "day", "left")
        .groupBy("as_of", *keep)
        .agg(
            F.count_if(working).cast("int").alias("total_days"),
            F.count_if(working & (F.col("day") <= F.col("cutoff"))).cast("int").alias("elapsed_days"),
        )
    )
