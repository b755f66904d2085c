"""Row-level views used to audit the calendar arithmetic and the money arithmetic of the
reports, and the data-quality checks of the raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaline.config import DEFAULT_RULES, ReportRules
from quotaline.functions.numbers import MONEY, bround3, cents, ratio
from quotaline.functions.text import branch_label, code, dotted_day


def calendar_arithmetic(order_headers: DataFrame) -> DataFrame:
    """For every distinct order issue date: month and year bounds, shifts, parts and formats."""
    day = F.col("day")
    return (
        order_headers.select(F.col("issued_on").alias("day"))
        .distinct()
        .select(
            "day",
            F.trunc(day, "month").alias("month_start"),
            F.last_day(day).alias("month_end"),
            F.trunc(day, "year").alias("year_start"),
            F.date_sub(day, 1).alias("yesterday"),
            F.add_months(day, -12).alias("prior_year_day"),
            F.dayofweek(day).alias("weekday"),
            F.year(day).alias("year"),
            F.month(day).alias("month"),
            F.dayofmonth(day).alias("day_of_month"),
            F.dayofmonth(F.last_day(day)).alias("days_in_month"),
            dotted_day(day).alias("dotted"),
            F.date_format(day, "yyyy-MM-dd").alias("iso"),
            F.to_date(F.date_format(day, "dd.MM.yyyy"), "dd.MM.yyyy").alias("parsed"),
        )
    )


def line_arithmetic(invoice_lines: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Per invoice line: exact amount, cents, net of taxes, gap to book value and tax share."""
    amount = F.col("unit_price") * F.col("quantity")
    amount_cents = cents(amount)
    taxes = F.col("icms") + F.col("pis") + F.col("cofins")
    return invoice_lines.select(
        "branch_id",
        "invoice_id",
        amount.alias("amount"),
        amount_cents.alias("amount_cents"),
        (amount_cents + F.col("freight") - F.col("icms") - F.col("pis") - F.col("cofins")).cast(MONEY).alias("net_line"),
        (F.col("book_value") - (amount_cents + F.col("freight"))).cast(MONEY).alias("book_gap"),
        bround3(ratio(taxes, F.col("book_value"))).alias("tax_share"),
        branch_label("branch_id", rules.branch_names).alias("branch"),
    )


def quality_rules(tables) -> dict[str, DataFrame]:
    """Offending rows of each referential and sanity rule of the extracts, by rule name.

    Each frame holds the rows that break the rule; ``repeated_events`` holds one row per
    repeated event with its number of surplus ``copies``.
    """
    lines, headers = tables.order_lines, tables.order_headers
    known_codes = tables.fiscal_codes.select(code("fiscal_code").alias("known_code"))
    event_cols = tables.order_events.columns
    repeated = (
        tables.order_events.groupBy(*event_cols)
        .agg((F.count("*") - 1).alias("copies"))
        .where(F.col("copies") > 0)
    )
    return {
        "lines_without_order": lines.join(headers.select("order_id"), "order_id", "left_anti"),
        "lines_unknown_code": lines.join(known_codes, code("fiscal_code") == F.col("known_code"), "left_anti"),
        "invoice_lines_without_invoice": tables.invoice_lines.join(
            tables.invoices.select("branch_id", "invoice_id"), ["branch_id", "invoice_id"], "left_anti"
        ),
        "addresses_unknown_zone": tables.addresses.where(F.col("zone_id").isNotNull()).join(
            tables.zones.select("zone_id"), "zone_id", "left_anti"
        ),
        "orders_without_address": headers.join(
            tables.addresses.select("customer_id", "address_id"), ["customer_id", "address_id"], "left_anti"
        ),
        "orders_settled_before_issue": headers.where(F.col("settled_on") < F.col("issued_on")),
        "repeated_events": repeated,
        "targets_off_month": tables.targets.where(F.dayofmonth("month") != 1),
    }


def validation_report(spark, tables, quarantine: str) -> DataFrame:
    """Write each rule's offending rows under ``quarantine/<rule>`` and count them.

    The counts are read from the quarantine copies, so the extracts are scanned once per
    rule; the sources are never modified. Every rule has a row, zero included.
    """
    counts = []
    for rule, rows in quality_rules(tables).items():
        target = f"{quarantine.rstrip('/')}/{rule}"
        rows.write.mode("errorifexists").parquet(target)
        stored = spark.read.schema(rows.schema).parquet(target)
        n = F.sum("copies") if rule == "repeated_events" else F.count("*")
        counts.append(
            stored.agg(F.coalesce(n, F.lit(0)).cast("bigint").alias("rows")).select(
                F.lit(rule).alias("rule"), "rows"
            )
        )
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out
