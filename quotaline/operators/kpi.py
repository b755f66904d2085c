"""Attainment, expected pace and pace variance, shared by the sector and branch reports.

The functions take the entity key columns as an argument, so one implementation serves
(sector, basis) and (branch_id) alike. The order of rounding is part of the result: the
variance divides the rounded attainment by the unrounded pace.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaline.functions.numbers import bround3, ratio


def attainment(actuals: DataFrame, targets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``round(value / target, 3)`` per actual row; null without a target above zero."""
    keys = list(keys)
    joined = actuals.select("month", *keys, "value").join(
        targets.select(*keys, "target"), keys, "left"
    )
    return joined.select("month", *keys, bround3(ratio(F.col("value"), F.col("target"))).alias("attainment"))


def expected_pace(targets: DataFrame, days: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Daily target, target to date and expected pace per target row, from the working-day counts.

    ``days`` is the one-row output of ``working_days``; its counts are attached as scalar
    sub-queries. All three values are null when the target is null or zero or the month has
    no working day.
    """
    keys = list(keys)
    targets = targets.withColumns(
        {
            "total_days": days.select("total_days").scalar(),
            "elapsed_days": days.select("elapsed_days").scalar(),
        }
    )
    t = F.col("target").cast("double")
    valid = (t != 0) & (F.col("total_days") != 0)
    daily = F.when(valid, F.try_divide(t, F.col("total_days").cast("double")))
    return targets.select(
        "month",
        *keys,
        daily.alias("daily_target"),
        (daily * F.col("elapsed_days")).alias("target_to_date"),
        F.when(valid, F.try_divide(F.col("elapsed_days").cast("double"), F.col("total_days").cast("double"))).alias(
            "expected_pace"
        ),
    )


def pace_variance(attained: DataFrame, pace: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``round(attainment / expected_pace − 1, 3)`` per attainment row; null when undefined."""
    keys = list(keys)
    joined = attained.join(pace.select(*keys, "expected_pace"), keys, "left")
    variance = bround3(ratio(F.col("attainment"), F.col("expected_pace")) - 1)
    return joined.select("month", *keys, variance.alias("pace_variance"))
