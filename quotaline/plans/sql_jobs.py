"""Reports run from query text kept in files.

The text is Spark SQL with ``{table}`` placeholders for the inputs and named parameter
markers (``:as_of``) for the values, so a new run date needs no change to the text.
"""

from __future__ import annotations

import datetime as dt
import re
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from quotaline.config import DEFAULT_AS_OF
from quotaline.functions.dates import to_date
from quotaline.sources.tables import SourceTables


def read_query(name: str) -> str:
    """The text of a query file shipped with the package (``plans/<name>.sql``)."""
    return resources.files("quotaline.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")


def run_query_file(spark: SparkSession, text: str, tables: SourceTables, **params) -> DataFrame:
    """Run query ``text`` over the typed source tables with ``params`` bound by name."""
    frames = {n: tables[n] for n in tables_in(text)}
    return spark.sql(text, args=params, **frames)


def tables_in(text: str) -> list[str]:
    """Placeholders ``{name}`` used by a query text."""
    return sorted(set(re.findall(r"\{(\w+)\}", text)))


def daily_sales_sql_job(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Daily sales per sector and basis from ``daily_sales.sql``, with ``as_of`` bound as a parameter."""
    return run_query_file(spark, read_query("daily_sales"), SourceTables(spark, root), as_of=to_date(as_of))
