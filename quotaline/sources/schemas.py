"""Declared schemas of the raw ERP extracts.

Every source table is read with these schemas, never by inference, so a column that changes
name or type stops the job instead of flowing silently into the reports.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
PRICE = T.DecimalType(16, 4)
QUANTITY = T.DecimalType(12, 3)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "zones": _schema(("zone_id", T.IntegerType()), ("sector", T.StringType())),
    "fiscal_codes": _schema(
        ("fiscal_code", T.StringType()), ("nature", T.StringType()), ("description", T.StringType())
    ),
    "holidays": _schema(("day", T.DateType()), ("name", T.StringType())),
    "targets": _schema(
        ("month", T.DateType()),
        ("scope", T.StringType()),
        ("sector", T.StringType()),
        ("branch_id", T.IntegerType()),
        ("target", MONEY),
    ),
    "customers": _schema(
        ("customer_id", T.LongType()), ("name", T.StringType()), ("customer_flag", T.StringType())
    ),
    "addresses": _schema(
        ("customer_id", T.LongType()),
        ("address_id", T.IntegerType()),
        ("zone_id", T.IntegerType()),
        ("billing_flag", T.StringType()),
        ("street", T.StringType()),
    ),
    "order_headers": _schema(
        ("order_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("address_id", T.IntegerType()),
        ("issued_on", T.DateType()),
        ("settled_on", T.DateType()),
        ("status", T.StringType()),
        ("finance_flag", T.StringType()),
    ),
    "order_lines": _schema(
        ("order_id", T.LongType()),
        ("product_id", T.LongType()),
        ("fiscal_code", T.StringType()),
        ("unit_price", PRICE),
        ("quantity", QUANTITY),
    ),
    "invoices": _schema(
        ("branch_id", T.IntegerType()),
        ("invoice_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("issued_on", T.DateType()),
        ("status", T.StringType()),
        ("finance_flag", T.StringType()),
    ),
    "invoice_lines": _schema(
        ("branch_id", T.IntegerType()),
        ("invoice_id", T.LongType()),
        ("fiscal_code", T.StringType()),
        ("line_flag", T.StringType()),
        ("unit_price", PRICE),
        ("quantity", QUANTITY),
        ("freight", MONEY),
        ("book_value", MONEY),
        ("pis", MONEY),
        ("icms", MONEY),
        ("cofins", MONEY),
    ),
    "order_events": _schema(
        ("order_id", T.StringType()),
        ("stage", T.StringType()),
        ("event_on", T.DateType()),
        ("note", T.StringType()),
        ("recorded_at", T.TimestampNTZType()),
    ),
    "order_routes": _schema(
        ("order_id", T.StringType()),
        ("route_id", T.LongType()),
        ("stop_no", T.IntegerType()),
        ("planned_on", T.DateType()),
    ),
}

SOURCE_TABLES = tuple(SOURCE_SCHEMAS)

# Output schemas of the published tables.
SECTOR_REPORT_SCHEMA = _schema(
    ("month", T.DateType()),
    ("sector", T.StringType()),
    ("basis", T.StringType()),
    ("indicator", T.StringType()),
    ("value", T.DoubleType()),
    ("id", T.IntegerType()),
)
SECTOR_REPORT_KEYS = ("month", "sector", "basis", "indicator")

BRANCH_REPORT_SCHEMA = _schema(
    ("month", T.DateType()),
    ("branch", T.StringType()),
    ("indicator", T.StringType()),
    ("value", T.DoubleType()),
    ("id", T.IntegerType()),
)
BRANCH_REPORT_KEYS = ("month", "branch", "indicator")

FEED_SCHEMA = _schema(
    ("order_id", T.StringType()),
    ("ref_code", T.StringType()),
    ("status", T.StringType()),
    ("event_day", T.StringType()),
)
FEED_KEYS = ("order_id", "ref_code", "event_day")
