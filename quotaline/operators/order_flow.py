"""What becomes of orders: counted as sales or left out, settled, released and delivered."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotaline.config import DEFAULT_RULES, ISSUED, SETTLED, TOTAL_LABEL, ReportRules
from quotaline.functions.numbers import ratio
from quotaline.functions.text import code, without_commas
from quotaline.operators.events import release_events
from quotaline.operators.sales import EXACT, qualifying_orders, sale_lines


def sales_left_out(
    orders: DataFrame, lines: DataFrame, fiscal_codes: DataFrame, sectors: DataFrame, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Every order line under the first reason that keeps it out of the sector report, or as ``COUNTED``.

    The reasons, in this order: ``NO_ORDER``, ``CANCELLED``, ``FINANCE`` (the order may not post), ``NO_SECTOR``
    and ``NATURE`` (the line is no sale). ``value`` is exact, and null without any amount. Lines are summed per
    order before they meet the orders, so an order is one row there, however many lines it has. An address
    listed twice in a sector counts its lines twice, as the report does, but its orders once.
    """
    sale_codes = fiscal_codes.where(code("nature").isin(*rules.sale_natures)).select(code("fiscal_code").alias("code"), F.lit(True).alias("is_sale")).distinct()
    is_sale, amount = F.coalesce("is_sale", F.lit(False)), F.col("unit_price") * F.col("quantity")

    def summed(which: Column, name: str) -> Column:
        return F.struct(F.count_if(which).alias("lines"), F.sum(F.when(which, amount)).cast("decimal(31,7)").alias("value")).alias(name)

    per_order = (
        lines.select("order_id", code("fiscal_code").alias("code"), "unit_price", "quantity")
        .join(sale_codes, "code", "left").groupBy("order_id")
        .agg(summed(F.lit(True), "all"), summed(is_sale, "sale"), summed(~is_sale, "other"))
    )

    places = sectors.groupBy("customer_id", "address_id", "sector").agg(F.count("*").cast("decimal(5,0)").alias("times"))
    may_post = F.coalesce(code("finance_flag").isin(*rules.finance_flags), F.lit(False))
    refused = F.when(code("status") == rules.cancelled_status, "CANCELLED").when(~may_post, "FINANCE")
    known = orders.join(places, ["customer_id", "address_id"], "left").select(
        "order_id", F.trunc("issued_on", "month").alias("month"), "sector", "times",
        F.coalesce(refused, F.when(F.col("sector").isNull(), "NO_SECTOR"), F.lit("")).alias("refused"),
    )

    def part(reason: Column, name: str) -> Column:
        return F.struct(reason.alias("reason"), F.col(f"{name}.lines").alias("lines"), F.col(f"{name}.value").alias("value"))

    refused = F.coalesce("refused", F.lit("NO_ORDER"))
    by_nature = F.filter(F.array(part(F.lit("COUNTED"), "sale"), part(F.lit("NATURE"), "other")), lambda p: p["lines"] > 0)
    parts = per_order.join(known, "order_id", "left").select(
        "order_id", "month", "sector", F.coalesce("times", F.lit(1).cast("decimal(5,0)")).alias("times"),
        F.inline(F.when(refused == "", by_nature).otherwise(F.array(part(refused, "all")))),
    )
    return parts.groupBy("month", "sector", "reason").agg(
        F.count("order_id").alias("orders"),
        F.sum(F.col("lines") * F.col("times").cast("long")).alias("lines"),
        F.sum(F.col("value") * F.col("times")).cast(EXACT).alias("value"),
    )


def settlement_curve(
    orders: DataFrame, lines: DataFrame, fiscal_codes: DataFrame, sectors: DataFrame, cutoff: dt.date, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """How much of each month's issued sales was settled within 0, 1, 2 and more months, as known at ``cutoff``.

    One row per month, sector (``GERAL`` over all) and age up to the cutoff's month. Amounts are exact; null
    ones add nothing. An order settled before its issue counts from age 0. Lines are summed per month, sector
    and age of settlement at once; the running totals are taken over those few sums.
    """

    def months(day: Column) -> Column:
        return 12 * F.year(day) + F.month(day)

    issued = qualifying_orders(orders.where(F.col("issued_on") <= F.lit(cutoff)), sectors, None, rules)
    age = F.when(F.col(SETTLED) <= F.lit(cutoff), F.greatest(months(F.col(SETTLED)) - months(F.col(ISSUED)), F.lit(0)))
    dated = issued.select("order_id", "sector", F.trunc(ISSUED, "month").alias("month"), age.alias("age"))
    by_age = (
        sale_lines(lines, fiscal_codes, rules).join(dated, "order_id")
        .groupingSets([["month", "sector", "age"], ["month", "age"]], "month", "sector", "age")
        .agg(F.sum("amount").alias("sales"), F.grouping("sector").alias("is_total"))
        .select("month", F.when(F.col("is_total") == 1, TOTAL_LABEL).otherwise(F.col("sector")).alias("sector"), "age", F.coalesce("sales", F.lit(0)).alias("sales"))
    )
    ages = F.sequence(F.lit(0), months(F.lit(cutoff)) - months(F.col("month")))
    # Sales not settled by the cutoff have no age: they are part of what was issued and match no row below.
    spine = by_age.groupBy("month", "sector").agg(F.sum("sales").cast(EXACT).alias("issued")).select("*", F.explode(ages).alias("age"))
    so_far = Window.partitionBy("month", "sector").orderBy("age")
    return (
        spine.join(by_age, ["month", "sector", "age"], "left")
        .select("month", "sector", "age", "issued", F.coalesce(F.sum("sales").over(so_far), F.lit(0)).cast(EXACT).alias("settled"))
        .withColumn("share", ratio(F.col("settled"), F.col("issued")))
    )


def fulfilment_times(
    orders: DataFrame, events: DataFrame, routes: DataFrame, sectors: DataFrame, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """How many orders of each month and sector were released and planned for delivery, and the days each step took.

    An order's first release and first planned delivery count, however its number is written there, so repeated
    events and routes change nothing. ``p50`` (``p90``) is the smallest number of days that half (nine tenths) of the
    orders do not exceed. An order counts once in each of its sectors and once in ``GERAL``.
    """
    number = without_commas("order_id").alias("number")
    released = release_events(events, rules).groupBy(number).agg(F.min("event_on").alias("released_on"))
    planned = routes.where(F.col("planned_on").isNotNull()).groupBy(number).agg(F.min("planned_on").alias("planned_on"))
    places = sectors.groupBy("customer_id", "address_id").agg(F.collect_set("sector").alias("sectors"))
    placed = orders.where(code("status") != rules.cancelled_status).join(places, ["customer_id", "address_id"])
    steps = placed.select(F.col("order_id").cast("string").alias("number"), "issued_on", "sectors").join(released, "number", "left").join(planned, "number", "left")
    days = steps.select(
        F.trunc("issued_on", "month").alias("month"),
        F.explode(F.concat("sectors", F.array(F.lit(TOTAL_LABEL)))).alias("sector"),
        F.date_diff("released_on", "issued_on").alias("release"),
        F.date_diff("planned_on", "released_on").alias("delivery"),
    )
    return days.groupBy("month", "sector").agg(
        F.count("*").alias("orders"),
        F.count("release").alias("released"),
        F.count("delivery").alias("planned"),
        *[
            F.expr(f"percentile_disc({share / 100}) within group (order by {step})").cast("int").alias(f"{step}_p{share}")
            for step in ("release", "delivery") for share in (50, 90)
        ],
    )
