"""Report jobs over an extract folder.

Each function takes a Spark session and the folder holding the raw extracts
(``<root>/<table>.parquet``), plus the job's parameters with their usual defaults, and
returns the result as a DataFrame. They wire the typed sources to the operators; the
operators hold the logic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quotaline.config import DEFAULT_AS_OF, DEFAULT_RULES, ReportRules
from quotaline.functions.dates import ReportDates, runs_frame, to_date
from quotaline.operators import calendar, invoices, kpi, order_flow, sales, targets
from quotaline.operators.audit import calendar_arithmetic, line_arithmetic
from quotaline.operators import events as feed
from quotaline.operators.sectors import billing_sectors, customer_sectors
from quotaline.plans import scorecards
from quotaline.sources.tables import SourceTables

SECTOR_KEYS = ("sector", "basis")
BRANCH_KEYS = ("branch_id",)

# Default range of the year-to-date job and its target counterpart.
YTD_START = dt.date(2023, 1, 1)
YTD_END = dt.date(2023, 10, 31)
YTD_TARGET_END = dt.date(2023, 10, 1)

# Months covered by the target sheet, for the working-day calendar.
CALENDAR_FIRST = dt.date(2023, 1, 1)
CALENDAR_LAST = dt.date(2024, 12, 1)


def _tables(spark: SparkSession, root: str | SourceTables) -> SourceTables:
    return root if isinstance(root, SourceTables) else SourceTables(spark, root)


# --- sectors and sales -------------------------------------------------------------------


def billing_sectors_job(spark: SparkSession, root: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    t = _tables(spark, root)
    return billing_sectors(t.addresses, t.zones, rules)


def customer_sectors_job(spark: SparkSession, root: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    t = _tables(spark, root)
    return customer_sectors(t.addresses, t.zones, t.customers, rules)


def eligible_orders_job(
    spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    t = _tables(spark, root)
    dates = ReportDates.of(as_of)
    return sales.eligible_orders(
        t.order_headers, billing_sectors(t.addresses, t.zones, rules), sales.report_periods(dates), rules
    )


def sales_by_period(
    spark: SparkSession,
    root: str | SourceTables,
    as_of: dt.date = DEFAULT_AS_OF,
    rules: ReportRules = DEFAULT_RULES,
    last_run: dt.date | None = None,
) -> DataFrame:
    """Daily sales of the current month to date and of the same days last year, tagged by period.

    With ``last_run``, the days of all runs from ``as_of`` to it.
    """
    t = _tables(spark, root)
    periods = sales.report_periods(ReportDates.of(as_of), ReportDates.of(last_run or as_of))
    orders = sales.qualifying_orders(t.order_headers, billing_sectors(t.addresses, t.zones, rules), periods, rules)
    return sales.daily_sales_by_period(t.order_lines, t.fiscal_codes, orders, periods, rules)


def daily_sales_job(
    spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    return sales.daily_sales(sales_by_period(spark, root, as_of, rules))


def mtd_sales_job(
    spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    dates = ReportDates.of(as_of)
    return sales.mtd_sales(sales_by_period(spark, root, as_of, rules), dates)


def prior_year_mtd_sales_job(
    spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    dates = ReportDates.of(as_of)
    return sales.prior_year_mtd_sales(sales_by_period(spark, root, as_of, rules), dates)


def ytd_daily_sales(t: SourceTables, start: dt.date, end: dt.date, rules: ReportRules) -> DataFrame:
    """Daily sales to active customers over [start, end]."""
    sectors = customer_sectors(t.addresses, t.zones, t.customers, rules)
    periods = [("YTD", start, end)]
    orders = sales.qualifying_orders(t.order_headers, sectors, periods, rules)
    return sales.daily_sales_by_period(t.order_lines, t.fiscal_codes, orders, periods, rules)


def ytd_sales_job(
    spark: SparkSession,
    root: str,
    start: dt.date = YTD_START,
    end: dt.date = YTD_END,
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Cumulative sales per sector and basis over [start, end], for active customers only."""
    return sales.ytd_sales(ytd_daily_sales(_tables(spark, root), to_date(start), to_date(end), rules))


def all_daily_sales(spark: SparkSession, root: str | SourceTables, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Daily sales per sector and basis over every date of the extract (period is null)."""
    t = _tables(spark, root)
    orders = sales.qualifying_orders(t.order_headers, billing_sectors(t.addresses, t.zones, rules), None, rules)
    return sales.daily_sales_by_period(t.order_lines, t.fiscal_codes, orders, None, rules)


def monthly_sales_history_job(spark: SparkSession, root: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    return sales.monthly_sales_history(all_daily_sales(spark, root, rules))


def ytd_attainment_job(
    spark: SparkSession, root: str, start: dt.date = YTD_START, end: dt.date = YTD_END, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Cumulative sales of active customers against cumulative targets, per month, sector and basis."""
    t = _tables(spark, root)
    start, end = to_date(start), to_date(end)
    return sales.ytd_attainment(ytd_daily_sales(t, start, end, rules), t.targets, start, end, rules)


def customer_sales(t: SourceTables, periods: list[sales.Period] | None, rules: ReportRules) -> DataFrame:
    """Daily sales per customer, sector and basis in the periods, or over all dates."""
    orders = sales.qualifying_orders(
        t.order_headers, billing_sectors(t.addresses, t.zones, rules), periods, rules, keep=["customer_id"]
    )
    return sales.customer_sales(t.order_lines, t.fiscal_codes, orders, periods, rules)


def sector_growth_drivers_job(
    spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Which customers explain each sector's rise or fall against the same days last year."""
    t = _tables(spark, root)
    return sales.sector_growth_drivers(customer_sales(t, sales.report_periods(ReportDates.of(as_of)), rules), t.customers)


def customer_sales_and_revenue_job(spark: SparkSession, root: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """What each customer ordered, settled and was invoiced per month, over every date."""
    t = _tables(spark, root)
    return sales.customer_sales_and_revenue(customer_sales(t, None, rules), _month_groups(t, None, rules))


def sector_growth_job(
    spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Month-to-date sales as a ratio to the same days last year, per sector and basis, GERAL included."""
    return sales.sector_growth(sales_by_period(spark, root, as_of, rules), ReportDates.of(as_of))


def open_order_backlog_job(
    spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Orders issued but not yet settled the day before ``as_of``, per month of issue and sector."""
    t = _tables(spark, root)
    cutoff = ReportDates.of(as_of).cutoff
    return sales.open_order_backlog(
        t.order_headers, t.order_lines, t.fiscal_codes, billing_sectors(t.addresses, t.zones, rules), cutoff, rules
    )


def sales_left_out_job(spark: SparkSession, root: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """What the sector report counts and what it leaves out, with the reason, over all order lines."""
    t = _tables(spark, root)
    return order_flow.sales_left_out(t.order_headers, t.order_lines, t.fiscal_codes, billing_sectors(t.addresses, t.zones, rules), rules)


def settlement_curve_job(
    spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """How much of each month's issued sales was settled after so many months, as known the day before ``as_of``."""
    t = _tables(spark, root)
    cutoff = ReportDates.of(as_of).cutoff
    return order_flow.settlement_curve(
        t.order_headers, t.order_lines, t.fiscal_codes, billing_sectors(t.addresses, t.zones, rules), cutoff, rules
    )


def order_fulfilment_times_job(spark: SparkSession, root: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """How far each month's orders got on their way to the customer, and how many days each step took."""
    t = _tables(spark, root)
    return order_flow.fulfilment_times(t.order_headers, t.order_events, t.order_routes, billing_sectors(t.addresses, t.zones, rules), rules)


# --- targets and calendar ----------------------------------------------------------------


def sector_monthly_targets_job(
    spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    return targets.sector_monthly_targets(_tables(spark, root).targets, ReportDates.of(as_of).month, rules)


def branch_monthly_targets_job(
    spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    return targets.branch_monthly_targets(_tables(spark, root).targets, ReportDates.of(as_of).month, rules)


def ytd_targets_job(
    spark: SparkSession,
    root: str,
    start: dt.date = YTD_START,
    end: dt.date = YTD_TARGET_END,
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    return targets.ytd_targets(_tables(spark, root).targets, to_date(start), to_date(end), rules)


def working_days_job(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return calendar.working_days(spark, _tables(spark, root).holidays, ReportDates.of(as_of))


def month_day_spine_job(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return calendar.month_day_spine(spark, _tables(spark, root).holidays, ReportDates.of(as_of))


def working_day_calendar_job(
    spark: SparkSession, root: str, first: dt.date = CALENDAR_FIRST, last: dt.date = CALENDAR_LAST
) -> DataFrame:
    return calendar.working_day_calendar(spark, _tables(spark, root).holidays, first, last)


def sector_expected_pace_job(
    spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    t = _tables(spark, root)
    dates = ReportDates.of(as_of)
    goal = targets.sector_monthly_targets(t.targets, dates.month, rules)
    return kpi.expected_pace(goal, calendar.working_days(spark, t.holidays, dates), SECTOR_KEYS)


def branch_expected_pace_job(
    spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    t = _tables(spark, root)
    dates = ReportDates.of(as_of)
    goal = targets.branch_monthly_targets(t.targets, dates.month, rules)
    return kpi.expected_pace(goal, calendar.working_days(spark, t.holidays, dates), BRANCH_KEYS)


# --- sector KPIs -------------------------------------------------------------------------


def sector_attainment_job(
    spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    t = _tables(spark, root)
    dates = ReportDates.of(as_of)
    actual = sales.mtd_sales(sales_by_period(spark, t, as_of, rules), dates)
    goal = targets.sector_monthly_targets(t.targets, dates.month, rules)
    return kpi.attainment(actual, goal, SECTOR_KEYS)


def sector_pace_variance_job(
    spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    t = _tables(spark, root)
    dates = ReportDates.of(as_of)
    actual = sales.mtd_sales(sales_by_period(spark, t, as_of, rules), dates)
    goal = targets.sector_monthly_targets(t.targets, dates.month, rules)
    pace = kpi.expected_pace(goal, calendar.working_days(spark, t.holidays, dates), SECTOR_KEYS)
    return kpi.pace_variance(kpi.attainment(actual, goal, SECTOR_KEYS), pace, SECTOR_KEYS)


def sector_kpi_wide_job(
    spark: SparkSession,
    root: str | SourceTables,
    as_of: dt.date = DEFAULT_AS_OF,
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Wide sector KPIs of one run (with its ``as_of`` and internal coverage columns)."""
    t = _tables(spark, root)
    daily = sales_by_period(spark, t, as_of, rules)
    runs = runs_frame(spark, [to_date(as_of)])
    return scorecards.sector_kpi_wide(daily, t.targets, t.holidays, runs, rules)


def sector_kpi_wide_view(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One wide row per sector and basis: actual, target, attainment, pace, variance, last year."""
    return sector_kpi_wide_job(spark, root, as_of).drop("as_of", "has_prior", "prior_month")


def sector_scorecard_job(
    spark: SparkSession,
    root: str | SourceTables,
    as_of: dt.date = DEFAULT_AS_OF,
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """The long sector indicator table for ``as_of`` (not published; see ``publish``)."""
    return scorecards.sector_scorecard_rows(sector_kpi_wide_job(spark, root, as_of, rules)).drop("as_of")


# --- invoices and branch KPIs ------------------------------------------------------------


def postable_invoice_lines_job(spark: SparkSession, root: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    t = _tables(spark, root)
    return invoices.postable_invoice_lines(t.invoices, t.invoice_lines, t.fiscal_codes, rules)


def _month_groups(
    t: SourceTables, dates: ReportDates | None, rules: ReportRules, last: ReportDates | None = None
) -> DataFrame:
    period = (dates.month, (last or dates).cutoff) if dates is not None else None
    lines = invoices.postable_invoice_lines(
        t.invoices, t.invoice_lines, t.fiscal_codes, rules, period, rules.excluded_branches
    )
    return invoices.invoice_group_amounts(lines)


def invoice_group_amounts_job(
    spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    return _month_groups(_tables(spark, root), ReportDates.of(as_of), rules)


def invoice_net_revenue_job(
    spark: SparkSession,
    root: str | SourceTables,
    as_of: dt.date = DEFAULT_AS_OF,
    rules: ReportRules = DEFAULT_RULES,
    last_run: dt.date | None = None,
) -> DataFrame:
    """Net revenue per day and branch, month to date; with ``last_run``, the days of all runs up to it."""
    last = ReportDates.of(last_run or as_of)
    return invoices.invoice_net_revenue(_month_groups(_tables(spark, root), ReportDates.of(as_of), rules, last))


def all_invoice_net_revenue(spark: SparkSession, root: str | SourceTables, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Net revenue per day and branch over every invoice date."""
    return invoices.invoice_net_revenue(_month_groups(_tables(spark, root), None, rules))


def branch_mtd_revenue_job(
    spark: SparkSession, root: str | SourceTables, as_of: dt.date = DEFAULT_AS_OF, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Month-to-date net revenue per branch."""
    dates = ReportDates.of(as_of)
    return invoices.branch_mtd_revenue(invoice_net_revenue_job(spark, root, as_of, rules), dates.month)


def branch_revenue_history_job(spark: SparkSession, root: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    return invoices.branch_revenue_history(all_invoice_net_revenue(spark, root, rules))


def branch_labels_job(spark: SparkSession, root: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    t = _tables(spark, root)
    return invoices.branch_labels(t.invoices, t.targets, rules)


def branch_attainment_job(
    spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    t = _tables(spark, root)
    dates = ReportDates.of(as_of)
    actual = branch_mtd_revenue_job(spark, t, as_of, rules)
    goal = targets.branch_monthly_targets(t.targets, dates.month, rules)
    return kpi.attainment(actual, goal, BRANCH_KEYS)


def branch_pace_variance_job(
    spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    t = _tables(spark, root)
    dates = ReportDates.of(as_of)
    actual = branch_mtd_revenue_job(spark, t, as_of, rules)
    goal = targets.branch_monthly_targets(t.targets, dates.month, rules)
    pace = kpi.expected_pace(goal, calendar.working_days(spark, t.holidays, dates), BRANCH_KEYS)
    return kpi.pace_variance(kpi.attainment(actual, goal, BRANCH_KEYS), pace, BRANCH_KEYS)


def branch_daily_pace_job(
    spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Revenue and target of each branch on every day of the month so far, with running totals."""
    t = _tables(spark, root)
    days = calendar.month_day_spine(spark, t.holidays, ReportDates.of(as_of)).where("elapsed")
    return invoices.branch_daily_pace(
        invoice_net_revenue_job(spark, t, as_of, rules), branch_expected_pace_job(spark, t, as_of, rules), days, rules
    )


def branch_kpi_wide_job(
    spark: SparkSession,
    root: str | SourceTables,
    as_of: dt.date = DEFAULT_AS_OF,
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Wide branch KPIs of one run (with its ``as_of`` and internal coverage columns)."""
    t = _tables(spark, root)
    daily_net = invoice_net_revenue_job(spark, t, as_of, rules)
    runs = runs_frame(spark, [to_date(as_of)])
    return scorecards.branch_kpi_wide(daily_net, t.targets, t.holidays, runs, rules)


def branch_kpi_wide_view(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One wide row per branch: net revenue, target, attainment, expected pace, variance."""
    return branch_kpi_wide_job(spark, root, as_of).drop("as_of", "has_actual", "has_target")


def branch_scorecard_job(
    spark: SparkSession,
    root: str | SourceTables,
    as_of: dt.date = DEFAULT_AS_OF,
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """The long branch indicator table for ``as_of`` (not published; see ``publish``)."""
    return scorecards.branch_scorecard_rows(branch_kpi_wide_job(spark, root, as_of, rules)).drop("as_of")


# --- order events ------------------------------------------------------------------------


def order_event_feed_rows(
    spark: SparkSession, root: str | SourceTables, as_of: dt.date = DEFAULT_AS_OF, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    t = _tables(spark, root)
    return feed.order_event_feed(t.order_events, t.order_routes, to_date(as_of), rules)


def feed_preview_job(
    spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    return feed.feed_preview(order_event_feed_rows(spark, root, as_of, rules))


def missed_late_events_job(spark: SparkSession, root: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    t = _tables(spark, root)
    return feed.missed_late_events(t.order_events, t.order_routes, rules)


def undelivered_orders_job(spark: SparkSession, root: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Released orders that no daily feed ever delivered, with the reason."""
    t = _tables(spark, root)
    return feed.undelivered_orders(t.order_events, t.order_routes, rules)


def string_functions_job(spark: SparkSession, root: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    return feed.event_text_cleanup(_tables(spark, root).order_events, rules)


# --- audits ------------------------------------------------------------------------------


def date_functions_job(spark: SparkSession, root: str) -> DataFrame:
    return calendar_arithmetic(_tables(spark, root).order_headers)


def numeric_functions_job(spark: SparkSession, root: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    return line_arithmetic(_tables(spark, root).invoice_lines, rules)


def target_sheet_gaps_job(
    spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Sectors and branches whose sales and targets do not line up in the report month."""
    t = _tables(spark, root)
    sector_wide = sector_kpi_wide_job(spark, t, as_of, rules)
    branch_wide = branch_kpi_wide_job(spark, t, as_of, rules)
    return scorecards.target_sheet_gaps(sector_wide, branch_wide, t.zones, rules).drop("as_of")
