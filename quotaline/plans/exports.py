"""File exports and loads: the decimal-comma sheet of the sector report, snapshot copies of
the target sheet, typed copies of the extracts and the quarantine of rows that break the
data-quality rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotaline.config import DEFAULT_AS_OF, DEFAULT_RULES, ISSUED, TOTAL_LABEL, ReportRules
from quotaline.functions.dates import to_date
from quotaline.operators.audit import validation_report
from quotaline.plans import jobs
from quotaline.session import fresh_dir
from quotaline.sinks import storage
from quotaline.sources import files
from quotaline.sources.schemas import SOURCE_SCHEMAS
from quotaline.sources.tables import SourceTables, typed_source_load

CSV_EXPORT_COLUMNS = [
    ("row", "quoted"),
    ("month", "plain"),
    ("sector", "quoted"),
    ("basis", "quoted"),
    ("value", "decimal"),
]
# Header line of the sheet: an unnamed row-number column, then month, sector, basis, value.
CSV_EXPORT_HEADER = '"";"MES";"SETOR";"TIPO";"VALOR"'
CSV_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("row", T.IntegerType()),
        T.StructField("month", T.DateType()),
        T.StructField("sector", T.StringType()),
        T.StructField("basis", T.StringType()),
        T.StructField("value", T.DecimalType(18, 2)),
    ]
)


def _dest(spark: SparkSession, dest: str | None, name: str) -> str:
    return dest if dest is not None else fresh_dir(spark, name)


def export_sector_mtd_csv(
    spark: SparkSession,
    root: str,
    dest: str | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
    rules: ReportRules = DEFAULT_RULES,
) -> str:
    """Write the month's issued-basis sales per sector (no total) as one semicolon CSV file.

    Returns the file's path. Rows are numbered by sector in code-point order. The sheet has
    one row per sector, so it is gathered into one file by design.
    """
    dest = _dest(spark, dest, "sector-mtd-csv")
    mtd = jobs.mtd_sales_job(spark, root, to_date(as_of), rules).where(
        (F.col("basis") == ISSUED) & (F.col("sector") != TOTAL_LABEL)
    )
    numbered = mtd.withColumn("row", F.row_number().over(Window.orderBy("sector")))
    body = files.decimal_comma_lines(numbered, CSV_EXPORT_COLUMNS, keep=("row",))
    header = spark.range(1).select(F.lit(CSV_EXPORT_HEADER).alias("value"), F.lit(0).alias("row"))
    staging = f"{dest}/_staging"
    (
        header.unionByName(body)
        .coalesce(1)
        .sortWithinPartitions("row")
        .select("value")
        .write.mode("errorifexists")
        .text(staging)
    )
    return _single_file(spark, staging, f"{dest}/sector_mtd.csv")


def _single_file(spark: SparkSession, staging: str, target: str) -> str:
    """Move the one part file of ``staging`` (made by this run) to ``target``; drop the staging folder."""
    fs, root, jvm = storage.filesystem(spark, staging)
    parts = [s.getPath() for s in fs.listStatus(root) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    fs.rename(parts[0], jvm.org.apache.hadoop.fs.Path(target))
    fs.delete(root, True)
    return target


def sector_mtd_csv_export(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Export the sheet and return its rows as read back with the sheet's conventions."""
    path = export_sector_mtd_csv(spark, root, as_of=as_of)
    return files.read_decimal_comma_csv(spark, path, CSV_EXPORT_SCHEMA)


def target_snapshot_load(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Save the target sheet as a snapshot CSV and load it back with the declared schema."""
    dest = _dest(spark, dest, "targets-snapshot")
    files.write_snapshot_csv(SourceTables(spark, root).targets, dest)
    return files.read_snapshot_csv(spark, dest, SOURCE_SCHEMAS["targets"])


def typed_source_load_job(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Copy every extract, read with its declared schema, to the warehouse; rows per table."""
    return typed_source_load(SourceTables(spark, root), _dest(spark, warehouse, "warehouse"))


def source_validation_report(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Count and quarantine the rows breaking each data-quality rule of the extracts."""
    return validation_report(spark, SourceTables(spark, root), _dest(spark, quarantine, "quarantine"))
