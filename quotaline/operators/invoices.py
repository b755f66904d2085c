"""Invoiced revenue net of freight and taxes, per branch.

The net amount is computed per rounding group: the lines of one invoice that share fiscal
code, customer, date, book value and the three tax amounts. Each group's five sums are
rounded to cents before they are combined; rounding per line or per invoice gives other
cents, so the groups are part of the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotaline.config import DEFAULT_RULES, ReportRules
from quotaline.functions.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small
from quotaline.functions.numbers import MONEY, bround3, cents, ratio
from quotaline.functions.text import branch_label, code

INVOICE_LINE_COLUMNS = (
    "branch_id",
    "invoice_id",
    "fiscal_code",
    "line_flag",
    "unit_price",
    "quantity",
    "freight",
    "book_value",
    "pis",
    "icms",
    "cofins",
)
# Type of summed money columns.
TOTAL_MONEY = "decimal(38,2)"


def _sale_codes(fiscal_codes: DataFrame, rules: ReportRules) -> DataFrame:
    return fiscal_codes.where(code("nature").isin(*rules.sale_natures)).select(
        code("fiscal_code").alias("sale_code")
    )


def postable_invoice_lines(
    invoices: DataFrame,
    lines: DataFrame,
    fiscal_codes: DataFrame,
    rules: ReportRules = DEFAULT_RULES,
    period: tuple[dt.date, dt.date] | None = None,
    exclude_branches: tuple[int, ...] = (),
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Invoice lines that count toward revenue, with their invoice's customer, date and flag.

    A line counts when it joins its invoice on branch and number (numbers recur across
    branches), the invoice is normal, the fiscal code is a sale and the line is postable:
    line flag ``N``, or ``S`` with a non-null invoice finance flag. ``period`` limits the
    invoice issue dates; the invoice side is broadcast when its checked size allows. Beyond
    that, with the settings in ``quotaline.session``, Spark drops the lines of other invoices by
    a Bloom filter before their shuffle.
    """
    head = invoices.where(code("status") == rules.normal_invoice)
    body = lines
    if period is not None:
        head = head.where(F.col("issued_on").between(F.lit(period[0]), F.lit(period[1])))
    if exclude_branches:
        head = head.where(~F.col("branch_id").isin(*exclude_branches))
        body = body.where(~F.col("branch_id").isin(*exclude_branches))
    head = head.select(
        "branch_id", "invoice_id", "customer_id", "issued_on", F.col("finance_flag").alias("invoice_flag")
    )
    if period is not None:
        head = broadcast_if_small(head, broadcast_rows)
    flag = code("line_flag")
    postable = (flag == "N") | ((flag == "S") & F.col("invoice_flag").isNotNull())
    return (
        body.join(head, ["branch_id", "invoice_id"])
        .where(postable)
        .join(_sale_codes(fiscal_codes, rules), code("fiscal_code") == F.col("sale_code"), "left_semi")
        .select(*INVOICE_LINE_COLUMNS, "customer_id", "issued_on", F.col("invoice_flag").alias("finance_flag"))
    )


def invoice_group_amounts(postable: DataFrame) -> DataFrame:
    """One row per rounding group with its line count, five cent-rounded sums and net amount.

    ``net`` is null when any of its sums covers only nulls.
    """
    groups = postable.groupBy(
        "branch_id",
        "invoice_id",
        code("fiscal_code").alias("fiscal_code"),
        "customer_id",
        F.col("issued_on").alias("day"),
        "book_value",
        "pis",
        "icms",
        "cofins",
    ).agg(
        F.count("*").alias("lines"),
        cents(F.sum(F.col("unit_price") * F.col("quantity"))).alias("sales"),
        cents(F.sum("freight")).alias("freight"),
        cents(F.sum("icms")).alias("icms_total"),
        cents(F.sum("pis")).alias("pis_total"),
        cents(F.sum("cofins")).alias("cofins_total"),
    )
    net = F.col("sales") + F.col("freight") - F.col("icms_total") - F.col("pis_total") - F.col("cofins_total")
    return groups.withColumn("net", net.cast(MONEY))


def invoice_net_revenue(groups: DataFrame) -> DataFrame:
    """Net revenue per day and branch: the exact sum of its group nets, skipping nulls."""
    return groups.groupBy("day", "branch_id").agg(F.sum("net").cast(TOTAL_MONEY).alias("net_revenue"))


def branch_mtd_revenue(net: DataFrame, month: dt.date) -> DataFrame:
    """Net revenue per branch summed over the month to date; no total row."""
    return net.groupBy("branch_id").agg(F.sum("net_revenue").cast(TOTAL_MONEY).alias("value")).select(
        F.lit(month).alias("month"), "branch_id", "value"
    )


def branch_daily_pace(net: DataFrame, pace: DataFrame, days: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Net revenue and target of every branch on every day so far, with running totals.

    ``net`` is ``invoice_net_revenue``, ``pace`` the branches' ``kpi.expected_pace`` and ``days`` the elapsed
    days of ``month_day_spine``. Every branch with revenue or a target has a row for each day. The target falls
    evenly on working days; its running total is the daily target times the working days so far.
    """
    branches = net.select("branch_id").union(pace.select("branch_id")).distinct().where(~F.col("branch_id").isin(*rules.excluded_branches))
    every_day = days.agg(F.collect_list(F.struct("day", "is_working")).alias("days"))
    grid = branches.withColumn("days", every_day.scalar()).select("branch_id", F.inline("days"))
    rows = grid.join(net.withColumn("is_invoiced", F.lit(True)), ["day", "branch_id"], "left").join(pace.select("branch_id", "daily_target"), "branch_id", "left")

    so_far = Window.partitionBy("branch_id").orderBy("day")
    revenue = F.when(F.col("is_invoiced"), F.col("net_revenue")).otherwise(0).cast(TOTAL_MONEY)
    share = F.when(F.col("daily_target").isNotNull(), F.when(F.col("is_working"), F.col("daily_target")).otherwise(0.0))
    return rows.select(
        "day", "branch_id", revenue.alias("net_revenue"), share.alias("daily_target"),
        bround3(ratio(revenue, share)).alias("attainment"),
        F.sum(F.coalesce("net_revenue", F.lit(0))).over(so_far).cast(TOTAL_MONEY).alias("revenue_to_date"),
        (F.col("daily_target") * F.count_if("is_working").over(so_far)).alias("target_to_date"),
    )


def branch_revenue_history(net: DataFrame) -> DataFrame:
    """Net revenue per issue month and branch."""
    return net.groupBy(F.trunc("day", "month").alias("month"), "branch_id").agg(
        F.sum("net_revenue").cast(TOTAL_MONEY).alias("value")
    )


def branch_labels(invoices: DataFrame, targets: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Display name of every branch code used by invoices or targets."""
    used = invoices.select("branch_id").union(targets.select("branch_id")).where(
        F.col("branch_id").isNotNull()
    ).distinct()
    return used.select("branch_id", branch_label("branch_id", rules.branch_names).alias("branch"))
