"""Order sales per day, sector and basis, and their month, prior-year, year-to-date and
monthly roll-ups.

A sale is dated two ways: by the order's issue date (``EMISSAO``) and by its close-out date
(``BAIXA``); an order can count under both, in different months. The order-line table has
no date of its own, so it is joined once to the orders that qualify on either basis instead
of once per basis.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotaline.config import (
    BASES,
    CURRENT,
    DEFAULT_RULES,
    ISSUED,
    PRIOR,
    SALES_YTD,
    SETTLED,
    TOTAL_LABEL,
    ReportRules,
)
from quotaline.functions.dates import ReportDates
from quotaline.functions.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small
from quotaline.functions.numbers import MONEY, bround3, cents, ratio
from quotaline.functions.text import code

# Type of exact sums of price × quantity.
EXACT = "decimal(38,7)"

# A named, closed date range: (label, first day, last day).
Period = tuple[str, dt.date, dt.date]


def report_periods(dates: ReportDates, last: ReportDates | None = None) -> list[Period]:
    """This month to the cutoff, and the same calendar days a year earlier.

    With ``last``, the periods reach to that later run's cutoffs and so cover all runs between.
    """
    last = last or dates
    return [(CURRENT, dates.month, last.cutoff), (PRIOR, dates.prior_month, last.prior_cutoff)]


def _in_periods(col: Column, periods: Sequence[Period]) -> Column:
    return reduce(or_, [col.between(F.lit(a), F.lit(b)) for _, a, b in periods])


def _period_of(col: Column, periods: Sequence[Period]) -> Column:
    expr = None
    for label, a, b in periods:
        cond = col.between(F.lit(a), F.lit(b))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def qualifying_orders(
    orders: DataFrame,
    sectors: DataFrame,
    periods: Sequence[Period] | None,
    rules: ReportRules = DEFAULT_RULES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Orders that count as sales on either date, with their sector, both dates (``EMISSAO``, ``BAIXA``) and ``keep``.

    ``sectors`` maps (customer_id, address_id) to a sector (billing or customer sectors).
    The date filter is written on the raw date columns so that it reaches the Parquet scan.
    """
    ok = (code("status") != rules.cancelled_status) & code("finance_flag").isin(*rules.finance_flags)
    if periods:
        ok = ok & (_in_periods(F.col("issued_on"), periods) | _in_periods(F.col("settled_on"), periods))
    dated = orders.where(ok).select(
        "order_id", "customer_id", "address_id", F.col("issued_on").alias(ISSUED), F.col("settled_on").alias(SETTLED)
    )
    return dated.join(sectors, ["customer_id", "address_id"]).select("order_id", "sector", ISSUED, SETTLED, *keep)


def _by_basis(dated: DataFrame, keep: Sequence[str], periods: Sequence[Period] | None) -> DataFrame:
    """``keep, basis, day, period``: one row per basis whose date lies in a period.

    With ``periods=None`` every non-null date counts and ``period`` is null.
    """
    rows = dated.unpivot(list(keep), [ISSUED, SETTLED], "basis", "day")
    if periods:
        return rows.withColumn("period", _period_of(F.col("day"), periods)).where(F.col("period").isNotNull())
    return rows.where(F.col("day").isNotNull()).withColumn("period", F.lit(None).cast("string"))


def eligible_orders(
    orders: DataFrame,
    sectors: DataFrame,
    periods: Sequence[Period] | None,
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Orders that count as sales, one row per order and basis whose date lies in a period."""
    rows = _by_basis(qualifying_orders(orders, sectors, periods, rules), ["order_id", "sector"], periods)
    return rows.select("order_id", "basis", "day", "sector", "period")


def sale_lines(lines: DataFrame, fiscal_codes: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Order lines whose fiscal code is a sale, with their exact amount (price × quantity).

    Identical lines each count. Unknown codes drop out. The fiscal-code table is a small
    fixed dimension, so the semi join is planned as a broadcast by its size.
    """
    sale_codes = fiscal_codes.where(code("nature").isin(*rules.sale_natures)).select(
        code("fiscal_code").alias("code")
    )
    return (
        lines.select(
            "order_id",
            code("fiscal_code").alias("code"),
            (F.col("unit_price") * F.col("quantity")).alias("amount"),
        )
        .join(sale_codes, "code", "left_semi")
        .select("order_id", "amount")
    )


def daily_sales_by_period(
    lines: DataFrame,
    fiscal_codes: DataFrame,
    orders: DataFrame,
    periods: Sequence[Period] | None,
    rules: ReportRules = DEFAULT_RULES,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Exact sales per (day, sector, basis, period) over the lines of ``qualifying_orders``.

    When the orders fit the broadcast limit, the line table streams through a broadcast hash
    join with no shuffle of its own. Otherwise both sides are shuffled on order_id; with the
    settings in ``quotaline.session``, Spark first drops the lines of other orders by a Bloom
    filter of the qualifying ones, so lines of past years never travel. Lines are summed per
    pair of dates before each sum is counted under both. A day's sum is null only when all its
    counted amounts are null.
    """
    sold = sale_lines(lines, fiscal_codes, rules).join(broadcast_if_small(orders, broadcast_rows), "order_id")
    dated = sold.groupBy("sector", ISSUED, SETTLED).agg(F.sum("amount").alias("amount"))
    return _by_basis(dated, ["sector", "amount"], periods).groupBy("day", "sector", "basis", "period").agg(F.sum("amount").alias("sales"))


def customer_sales(
    lines: DataFrame,
    fiscal_codes: DataFrame,
    orders: DataFrame,
    periods: Sequence[Period] | None,
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Exact sales per (customer_id, day, sector, basis, period) over ``qualifying_orders`` that keep their customer.

    Lines are summed per customer and pair of dates before any shuffle of the sums, so a customer
    with a large share of all lines is no larger than the others after it.
    """
    sold = sale_lines(lines, fiscal_codes, rules).join(orders, "order_id")
    dated = sold.groupBy("customer_id", "sector", ISSUED, SETTLED).agg(F.sum("amount").alias("sales"))
    return _by_basis(dated, ["customer_id", "sector", "sales"], periods)


def sector_growth_drivers(by_customer: DataFrame, customers: DataFrame) -> DataFrame:
    """What every customer added to a sector's sales in each of the two periods, and the change between them.

    Exact amounts, zero in a period without sales: new buyers have no ``prior_year``, lost ones no
    ``actual``. Customers are named last, when only their sums are left.
    """

    def total(period: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("period") == period, F.col("sales"))), F.lit(0)).cast(EXACT)

    totals = by_customer.groupBy("sector", "basis", "customer_id").agg(total(CURRENT).alias("actual"), total(PRIOR).alias("prior_year"))
    # One digit less than the type allows leaves room for the difference at full scale.
    change = F.col("actual").cast("decimal(37,7)") - F.col("prior_year").cast("decimal(37,7)")
    return totals.join(customers.select("customer_id", "name"), "customer_id", "left").select(
        "sector", "basis", "customer_id", "name", "actual", "prior_year", change.cast(EXACT).alias("change")
    )


def customer_sales_and_revenue(by_customer: DataFrame, invoice_groups: DataFrame) -> DataFrame:
    """What each customer ordered, settled and was invoiced per month, exact.

    Orders and invoices are each summed per customer and month before they meet, in one union and one more
    sum, so a customer found on one side only keeps its row. An amount without any value is null.
    """
    names = {ISSUED: "issued_sales", SETTLED: "settled_sales"}
    month = F.trunc("day", "month").alias("month")
    sold = by_customer.groupBy(month, "customer_id").agg(
        *[F.sum(F.when(F.col("basis") == basis, F.col("sales"))).alias(name) for basis, name in names.items()]
    )
    invoiced = invoice_groups.groupBy(month, "customer_id").agg(F.sum("net").alias("net_revenue"))
    return (
        sold.unionByName(invoiced, allowMissingColumns=True)
        .groupBy("month", "customer_id")
        .agg(*[F.sum(name).cast(EXACT).alias(name) for name in names.values()], F.sum("net_revenue").cast("decimal(38,2)").alias("net_revenue"))
    )


def daily_sales(by_period: DataFrame) -> DataFrame:
    """The (day, sector, basis, sales) rows of ``daily_sales_by_period``."""
    return by_period.select("day", "sector", "basis", "sales")


def sector_rollup(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sales per ``keys`` and sector plus one all-sector ``GERAL`` row per ``keys``.

    One aggregation computes both levels (grouping sets); ``GERAL`` is rounded from the exact
    total, so it can be a cent away from the sum of the rounded sectors. The total row is
    told apart by ``grouping``, not by a null sector.
    """
    keys = list(keys)
    rolled = daily.groupingSets([keys + ["sector"], keys], *keys, "sector").agg(
        F.sum("sales").alias("total"), F.grouping("sector").alias("is_total")
    )
    return rolled.select(
        *keys,
        F.when(F.col("is_total") == 1, F.lit(TOTAL_LABEL)).otherwise(F.col("sector")).alias("sector"),
        cents(F.col("total")).alias("value"),
    )


def ytd_attainment(by_period: DataFrame, targets: DataFrame, start: dt.date, end: dt.date, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Sales since ``start`` against the targets since then, at the end of every month up to ``end``.

    ``by_period`` holds the daily sales from ``start`` to ``end``. Every sector with sales or a target has a
    row in every month. Running totals add up exact amounts and are rounded once.
    """
    month = F.trunc("day", "month").alias("month")
    monthly = by_period.select(month, "sector", "basis", "sales")
    sold = monthly.groupingSets([["month", "basis", "sector"], ["month", "basis"]], "month", "basis", "sector").agg(
        F.sum("sales").alias("sales"), F.grouping("sector").alias("is_total")
    )
    sold = sold.select("month", "basis", F.when(F.col("is_total") == 1, TOTAL_LABEL).otherwise(F.col("sector")).alias("sector"), "sales")
    goals = (
        targets.where(F.col("month").between(F.lit(start), F.lit(end)) & (code("scope") == rules.sector_scope))
        .groupBy(F.trunc("month", "month").alias("month"), code("sector").alias("sector"))
        .agg(F.sum("target").alias("target"))
        .where(F.col("sector").isNotNull())
    )
    bases = F.explode(F.array(*[F.lit(b) for b in BASES])).alias("basis")
    spine = (
        sold.select("sector").union(goals.select("sector")).distinct().select("sector", bases)
        .select("*", F.explode(F.sequence(F.trunc(F.lit(start), "month"), F.lit(end), F.expr("interval 1 month"))).alias("month"))
    )
    so_far = Window.partitionBy("sector", "basis").orderBy("month")
    totals = spine.join(sold, ["month", "basis", "sector"], "left").join(goals, ["month", "sector"], "left").select(
        "month", "sector", "basis",
        cents(F.sum("sales").over(so_far)).alias("sales"),
        F.sum("target").over(so_far).cast(MONEY).alias("target"),
    )
    return totals.withColumn("attainment", bround3(ratio(F.col("sales"), F.col("target"))))


def run_period_sales(daily: DataFrame, runs: DataFrame) -> DataFrame:
    """Month-to-date and prior-year sales of every run, per sector and basis, with GERAL rows.

    ``daily`` holds (day, sector, basis, sales) for at least the runs' periods; ``runs`` is the
    small parameter table of ``functions.dates.runs_frame``. Each run contributes two month
    keys (its month, up to the cutoff, and the same month a year earlier, up to the same day),
    so one equi-join on the month tags every daily row with the runs and period it belongs
    to, and one aggregation rolls all of them up.
    Columns: as_of, period, basis, sector, value.
    """
    keys = runs.select(
        "as_of",
        F.inline(
            F.array(
                F.struct(F.col("month").alias("key_month"), F.col("cutoff").alias("last_day"), F.lit(CURRENT).alias("period")),
                F.struct(
                    F.col("prior_month").alias("key_month"), F.col("prior_cutoff").alias("last_day"), F.lit(PRIOR).alias("period")
                ),
            )
        ),
    )
    tagged = (
        daily.select("day", "sector", "basis", "sales", F.trunc("day", "month").alias("key_month"))
        .join(F.broadcast(keys), "key_month")
        .where(F.col("day") <= F.col("last_day"))
    )
    return sector_rollup(tagged, ["as_of", "period", "basis"])


def mtd_sales(by_period: DataFrame, dates: ReportDates) -> DataFrame:
    """Sales from the 1st of the report month to the cutoff, per sector and basis, with GERAL."""
    return (
        sector_rollup(by_period.where(F.col("period") == CURRENT), ["basis"])
        .select(F.lit(dates.month).alias("month"), "sector", "basis", "value")
    )


def prior_year_mtd_sales(by_period: DataFrame, dates: ReportDates) -> DataFrame:
    """Sales over the same calendar days a year earlier, rows carrying last year's month."""
    return (
        sector_rollup(by_period.where(F.col("period") == PRIOR), ["basis"])
        .select(F.lit(dates.prior_month).alias("month"), "sector", "basis", "value")
    )


def ytd_sales(by_period: DataFrame) -> DataFrame:
    """Cumulative sales per sector and basis over one range, with GERAL rows."""
    return sector_rollup(by_period, ["basis"]).select(
        "sector", "basis", F.lit(SALES_YTD).alias("indicator"), "value"
    )


def monthly_sales_history(by_period: DataFrame) -> DataFrame:
    """Sales per month, sector and basis over every date, with GERAL rows per month and basis."""
    monthly = by_period.withColumn("month", F.trunc("day", "month"))
    return sector_rollup(monthly, ["month", "basis"]).select("month", "sector", "basis", "value")


def sector_growth(by_period: DataFrame, dates: ReportDates) -> DataFrame:
    """Sales of the month and of the same days last year side by side, with their ratio.

    The ratio comes from the rounded values; it is null when either is missing or last year's is zero.
    """
    totals = sector_rollup(by_period, ["period", "basis"]).groupBy("sector", "basis").agg(
        *[F.max(F.when(F.col("period") == p, F.col("value"))).alias(name) for p, name in ((CURRENT, "actual"), (PRIOR, "prior_year"))]
    )
    return totals.select(
        F.lit(dates.month).alias("month"), "sector", "basis", "actual", "prior_year",
        bround3(ratio(F.col("actual"), F.col("prior_year"))).alias("ratio"),
    )


def open_order_backlog(
    orders: DataFrame, lines: DataFrame, fiscal_codes: DataFrame, sectors: DataFrame, cutoff: dt.date, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Number and value of the orders issued up to ``cutoff`` and not settled by then, with GERAL rows.

    Orders count by the rules of ``eligible_orders`` and only with a sale line. Lines are summed
    per order first, so an order is one row when the months and sectors are rolled up.
    """
    unsettled = orders.where((F.col("issued_on") <= F.lit(cutoff)) & (F.col("settled_on").isNull() | (F.col("settled_on") > F.lit(cutoff))))
    issued = qualifying_orders(unsettled, sectors, None, rules)
    per_order = (
        sale_lines(lines, fiscal_codes, rules)
        .join(issued.select("order_id", "sector", F.trunc(ISSUED, "month").alias("month")), "order_id")
        .groupBy("month", "sector", "order_id").agg(F.sum("amount").alias("sales"))
    )
    rolled = per_order.groupingSets([["month", "sector"], ["month"]], "month", "sector").agg(
        F.count("*").alias("orders"), cents(F.sum("sales")).alias("value"), F.grouping("sector").alias("is_total")
    )
    sector = F.when(F.col("is_total") == 1, F.lit(TOTAL_LABEL)).otherwise(F.col("sector"))
    return rolled.select("month", sector.alias("sector"), "orders", "value")
