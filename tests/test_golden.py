"""Hand-computed results on small made-up extracts: nulls, boundaries and rounding order."""

import datetime as dt
import tempfile

import pytest
from quotaline.functions.dates import ReportDates
from tests import fixtures

AS_OF = dt.date(2024, 1, 16)


def _folder(spark, tables):
    return fixtures.write_tables(spark, tempfile.mkdtemp(prefix="fixture-", dir="/tmp"), tables)


@pytest.fixture(scope="module")
def sales_dir(spark):
    return _folder(spark, fixtures.sales_tables())


@pytest.fixture(scope="module")
def invoice_dir(spark):
    return _folder(spark, fixtures.invoice_tables())


def _table(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_closed_month_prior_cutoff_clamps_leap_day():
    dates = ReportDates.of(dt.date(2024, 3, 1))
    assert dates.cutoff == dt.date(2024, 2, 29)
    assert dates.prior_period == (dt.date(2023, 2, 1), dt.date(2023, 2, 28))
