"""Small hand-built extracts for golden tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from quotaline.sources.schemas import SOURCE_SCHEMAS

d = dt.date


def write_tables(spark, folder: str, tables: dict[str, list[tuple]]) -> str:
    """Write every source table (empty when not given) as ``<folder>/<name>.parquet``."""
    for name, schema in SOURCE_SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


ZONES = [(20, "NORTH"), (21, "SOUTH"), (22, "WEST"), (23, "EAST"), (99, "OTHER")]
ADDRESSES = [
    (1, 1, 20, "S", "street 1"),
    (1, 2, 21, "N", "street 2"),
    (2, 1, 21, "S", "street 3"),
    (3, 1, 22, "S", "street 4"),
    (4, 1, 99, "S", "street 5"),
]
CUSTOMERS = [(1, "ONE", "S"), (2, "TWO", "S"), (3, "THREE", "N"), (4, "FOUR", "S")]
FISCAL = [("A", "V", "sale"), ("B", "SR", "sale with substitution"), ("X", "D", "return")]
HOLIDAYS = [(d(2024, 1, 1), "new year")]

# order: (id, customer, address, issued, settled, status, flag, [(code, price, quantity)])
ORDERS = [
    (1, 1, 1, d(2024, 1, 2), d(2024, 1, 10), "F", "S", [("A", 100, 3), ("B", 25, 2), ("X", 999, 1)]),
    (2, 2, 1, d(2024, 1, 15), None, "A", "L", [("A", 326, 4)]),
    (3, 2, 1, d(2023, 12, 28), d(2024, 1, 3), "F", "N", [("A", 60, 10)]),
    (4, 3, 1, d(2024, 1, 5), None, "A", "S", [("A", 40, 1)]),
    (5, 1, 1, d(2024, 1, 16), None, "A", "S", [("A", 7, 1)]),
    (6, 1, 1, d(2024, 1, 8), d(2024, 1, 9), "C", "S", [("A", 7, 1)]),
    (7, 1, 2, d(2024, 1, 8), None, "A", "S", [("A", 7, 1)]),
    (8, 4, 1, d(2024, 1, 8), None, "A", "S", [("A", 7, 1)]),
    (9, 1, 1, d(2023, 1, 15), d(2023, 1, 16), "F", "S", [("A", 200, 1)]),
    (10, 1, 1, d(2024, 1, 9), None, "A", "X", [("A", 7, 1)]),
]

SECTOR_TARGETS = [
    (d(2024, 1, 1), "SETOR", "NORTH", None, D("1000.00")),
    (d(2024, 1, 1), "SETOR", "SOUTH", None, D("3000.00")),
    (d(2024, 1, 1), "SETOR", "EAST", None, D("500.00")),
]
BRANCH_TARGETS = [
    (d(2024, 1, 1), "FILIAL", None, 1, D("900.00")),
    (d(2024, 1, 1), "FILIAL", None, 3, D("100.00")),
    (d(2024, 1, 1), "FILIAL", None, 4, D("200.00")),
]

# invoice line: (branch, invoice, status, header flag, code, line flag, price, qty, freight, book, pis, icms, cofins)
INVOICE_LINES = [
    (3, 100, "N", "S", "A", "S", "10.005", "1", "1", "11.00", "0.10", "1.20", "0.30"),
    (3, 100, "N", "S", "A", "S", "10.005", "1", "1", "11.00", "0.10", "1.20", "0.30"),
    (3, 100, "N", "S", "A", "S", "10.005", "1", "0", "10.00", "0.10", "1.20", "0.30"),
    (3, 100, "N", "S", "A", "S", "10.005", "1", "0", "10.01", "0.10", "1.20", "0.30"),
    (3, 101, "C", "S", "A", "S", "7", "1", "0", "7", "0", "0", "0"),
    (3, 102, "N", None, "A", "S", "7", "1", "0", "7", "0", "0", "0"),
    (3, 102, "N", None, "A", "N", "5", "1", "0", "5", "0", "0", "0"),
    (4, 100, "N", "L", "B", "S", "50", "2", "10", "110", "1", "12", "3"),
    (1, 100, "N", "S", "A", "S", "7", "1", "0", "7", "0", "0", "0"),
]


def sales_tables() -> dict[str, list[tuple]]:
    headers = [(o[0], o[1], o[2], o[3], o[4], o[5], o[6]) for o in ORDERS]
    lines = [
        (o[0], 10 + i, code, D(str(price)), D(str(qty)))
        for o in ORDERS
        for i, (code, price, qty) in enumerate(o[7])
    ]
    return {
        "zones": ZONES,
        "addresses": ADDRESSES,
        "customers": CUSTOMERS,
        "fiscal_codes": FISCAL,
        "holidays": HOLIDAYS,
        "order_headers": headers,
        "order_lines": lines,
        "targets": SECTOR_TARGETS + BRANCH_TARGETS,
    }


def invoice_tables() -> dict[str, list[tuple]]:
    heads = sorted({(r[0], r[1], 1, d(2024, 1, 10), r[2], r[3]) for r in INVOICE_LINES})
    lines = [
        (r[0], r[1], r[4], r[5], D(r[6]), D(r[7]), D(r[8]), D(r[9]), D(r[10]), D(r[11]), D(r[12]))
        for r in INVOICE_LINES
    ]
    return {
        "fiscal_codes": FISCAL,
        "holidays": HOLIDAYS,
        "invoices": heads,
        "invoice_lines": lines,
        "targets": SECTOR_TARGETS + BRANCH_TARGETS,
    }


# The eight holidays of the branch calendar.
BRANCH_HOLIDAYS = [
    d(2024, 1, 1),
    d(2024, 2, 13),
    d(2024, 3, 29),
    d(2024, 4, 21),
    d(2024, 5, 1),
    d(2024, 5, 30),
    d(2024, 11, 15),
    d(2024, 12, 25),
]
