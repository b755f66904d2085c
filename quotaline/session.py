"""Session settings and the shared work folder.

Jobs that publish or stage data write under the folder the cluster names in
``spark.checkpoint.dir`` (a shared, durable location), never under a machine-local
temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the reports are tuned for: adaptive execution re-plans joins and partition
# counts at run time and splits skewed join partitions (a single customer or fiscal code
# can hold a large share of all rows). The Bloom filter limits let joins drop fact rows before
# their shuffle also where the other side is large, up to a month of orders or invoices.
JOIN_FILTER_CONF = {
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "1g",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1t",
}
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
} | JOIN_FILTER_CONF


def filter_joins(spark: SparkSession) -> None:
    """Set the Bloom filter limits of the session, except for those that it sets itself.

    Spark's own limits allow a filter only from sides of up to 10 MB, so that a month of orders or
    invoices would be joined to the shuffled lines of all years.
    """
    chosen = spark.conf.getAll
    for key, value in JOIN_FILTER_CONF.items():
        if key not in chosen:
            spark.conf.set(key, value)


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job outputs")
    return folder.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
