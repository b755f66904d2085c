"""Monthly goals from the target sheet.

The sheet holds sector goals (scope ``SETOR``) and branch goals (scope ``FILIAL``). A
(month, entity) may have several rows, meant to be added; only rows dated exactly on the
month's first day count as that month's goal.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaline.config import BASES, DEFAULT_RULES, ReportRules
from quotaline.functions.numbers import MONEY, cents
from quotaline.functions.text import code


def sector_monthly_targets(
    targets: DataFrame, month: dt.date, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Each sector's goal for ``month``, rounded to cents, repeated for both bases."""
    return (
        targets.where((F.col("month") == F.lit(month)) & (code("scope") == rules.sector_scope))
        .groupBy(code("sector").alias("sector"))
        .agg(cents(F.sum("target")).alias("target"))
        .select(
            F.lit(month).alias("month"),
            "sector",
            F.explode(F.array(*[F.lit(b) for b in BASES])).alias("basis"),
            "target",
        )
    )


def branch_monthly_targets(
    targets: DataFrame, month: dt.date, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Each branch's goal for ``month``: the exact sum of its rows, null when all are null."""
    return (
        targets.where(
            (F.col("month") == F.lit(month))
            & (code("scope") == rules.branch_scope)
            & F.col("branch_id").isNotNull()
        )
        .groupBy("branch_id")
        .agg(F.sum("target").cast(MONEY).alias("target"))
        .select(F.lit(month).alias("month"), "branch_id", "target")
    )


def ytd_targets(
    targets: DataFrame, start: dt.date, end: dt.date, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Cumulative sector goals over the months from ``start`` to ``end``, both included."""
    return (
        targets.where(
            F.col("month").between(F.lit(start), F.lit(end)) & (code("scope") == rules.sector_scope)
        )
        .groupBy(code("sector").alias("sector"))
        .agg(F.sum("target").cast(MONEY).alias("target"))
    )
