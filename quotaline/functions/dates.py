"""Reporting-date arithmetic.

Every report is driven by one explicit ``as_of`` date (the day the job runs), never by the
clock. The report covers the month of the day before ``as_of`` up to that day, so a run on
the 1st reports the closed previous month.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame


def to_date(value: dt.date | str) -> dt.date:
    """Accept a date or an ISO ``yyyy-mm-dd`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def shift_months(day: dt.date, months: int) -> dt.date:
    """Move a date by whole months, clamping to the last day (29 February becomes 28)."""
    index = day.year * 12 + (day.month - 1) + months
    year, month = divmod(index, 12)
    last = calendar.monthrange(year, month + 1)[1]
    return dt.date(year, month + 1, min(day.day, last))


def month_start(day: dt.date) -> dt.date:
    return day.replace(day=1)


def month_end(day: dt.date) -> dt.date:
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    """First days of every month from ``first``'s month through ``last``'s month."""
    out, cur = [], month_start(first)
    while cur <= last:
        out.append(cur)
        cur = shift_months(cur, 1)
    return out


RUN_COLUMNS = "as_of date, cutoff date, month date, month_end date, prior_month date, prior_cutoff date"


def runs_frame(spark, as_ofs) -> DataFrame:
    """One row per run date with its resolved report dates.

    A parameter table with one row per requested run (never per data row), so it is always
    small enough to broadcast.
    """
    rows = []
    for as_of in as_ofs:
        d = ReportDates.of(as_of)
        rows.append((d.as_of, d.cutoff, d.month, d.month_end, d.prior_month, d.prior_cutoff))
    return spark.createDataFrame(rows, RUN_COLUMNS)


@dataclass(frozen=True)
class ReportDates:
    """The dates a month-to-date report needs, resolved once from ``as_of``."""

    as_of: dt.date
    cutoff: dt.date
    month: dt.date
    month_end: dt.date
    prior_month: dt.date
    prior_cutoff: dt.date

    @classmethod
    def of(cls, as_of: dt.date | str) -> "ReportDates":
        as_of = to_date(as_of)
        cutoff = as_of - dt.timedelta(days=1)
        month = month_start(cutoff)
        return cls(
            as_of=as_of,
            cutoff=cutoff,
            month=month,
            month_end=month_end(month),
            prior_month=shift_months(month, -12),
            prior_cutoff=shift_months(cutoff, -12),
        )

    @property
    def prior_period(self) -> tuple[dt.date, dt.date]:
        return self.prior_month, self.prior_cutoff
