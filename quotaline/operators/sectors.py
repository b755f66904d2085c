"""Which sales sector a customer address belongs to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaline.config import DEFAULT_RULES, ReportRules
from quotaline.functions.text import code


def billing_sectors(addresses: DataFrame, zones: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Sector of every billing address whose zone is a sales sector.

    Zones are a small fixed dimension, left to the planner's size-checked broadcast; the
    addresses are scanned once. Two zones may share one sector name.
    """
    sectors = zones.where(F.col("zone_id").isin(*rules.sector_zones)).select(
        "zone_id", code("sector").alias("sector")
    ).where(F.col("sector").isNotNull())
    billing = addresses.where(
        F.col("zone_id").isin(*rules.sector_zones) & (code("billing_flag") == rules.billing_flag)
    ).select("customer_id", "address_id", "zone_id")
    return billing.join(sectors, "zone_id").select("customer_id", "address_id", "sector")


def customer_sectors(
    addresses: DataFrame, zones: DataFrame, customers: DataFrame, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Billing sectors of parties flagged as active customers, each row once."""
    active = customers.where(code("customer_flag") == rules.customer_flag).select("customer_id")
    return (
        billing_sectors(addresses, zones, rules)
        .join(active, "customer_id", "left_semi")
        .distinct()
    )
