"""Business rules and labels shared by every report.

The values below are the ones the sales department's reports have always used;
they are grouped in one frozen object so that a job can override any of them
without touching the code that applies them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Default reporting date of the jobs (the day the report is run).
DEFAULT_AS_OF = dt.date(2024, 5, 17)

# Labels of the two ways a sale is dated: by order issue and by order close-out.
ISSUED = "EMISSAO"
SETTLED = "BAIXA"
BASES = (ISSUED, SETTLED)

# Label of the all-sector total row.
TOTAL_LABEL = "GERAL"

# Period tags of eligible orders.
CURRENT = "CURRENT"
PRIOR = "PRIOR"

# Indicator names of the sector report, in report order.
SALES_MONTH = "RESULTADO MES"
TARGET_MONTH = "META MES ATUAL"
ATTAINMENT = "ALCANCE"
EXPECTED_PACE = "ALCANCE ESPERADO"
PACE_VARIANCE = "VAR ALCANCE ESPERADO"
SALES_PRIOR_YEAR = "RESULTADO MES ANO PASSADO"
SALES_YTD = "RESULTADO YTD"
SECTOR_INDICATORS = (SALES_MONTH, TARGET_MONTH, ATTAINMENT, EXPECTED_PACE, PACE_VARIANCE, SALES_PRIOR_YEAR)

# Indicator names of the branch report, in report order.
NET_SALES = "VENDA LIQUIDA"
BRANCH_INDICATORS = (NET_SALES, TARGET_MONTH, ATTAINMENT, EXPECTED_PACE, PACE_VARIANCE)

# Display names of branch codes; any other code is shown as its number.
BRANCH_NAMES = {1: "MATRIZ", 3: "JOINVILLE", 4: "CRICIUMA", 5: "CHAPECO", 8: "BC"}


@dataclass(frozen=True)
class ReportRules:
    """Filters that decide which rows count as sales."""

    # Zone codes that are sales sectors.
    sector_zones: tuple[int, ...] = tuple(range(20, 29))
    # Natures of operation that count as a sale: sale, resale, sale with tax substitution.
    sale_natures: tuple[str, ...] = ("V", "R", "SR")
    # Order status of a cancelled order.
    cancelled_status: str = "C"
    # Finance flags under which an order may post.
    finance_flags: tuple[str, ...] = ("S", "L", "N")
    # Flag of a billing address; flag of an active customer.
    billing_flag: str = "S"
    customer_flag: str = "S"
    # Invoice status of a normal (issued, valid) invoice.
    normal_invoice: str = "N"
    # Branches left out of the branch revenue report (the head office).
    excluded_branches: tuple[int, ...] = (1,)
    # Target sheet scopes.
    sector_scope: str = "SETOR"
    branch_scope: str = "FILIAL"
    # Order-tracking stage of release to routing, and where the reference code sits in the note.
    release_stage: str = "1810"
    ref_start: int = 24
    ref_length: int = 8
    branch_names: dict[int, str] = field(default_factory=lambda: dict(BRANCH_NAMES))


DEFAULT_RULES = ReportRules()
