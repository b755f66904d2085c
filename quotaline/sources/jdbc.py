"""Parallel reads from the operational database over JDBC.

The table is read in ``num_partitions`` slices of a numeric column (for instance the order
number), each slice by its own task, so the extract is spread over the cluster instead of
arriving through one connection. Any JDBC driver on the classpath can be used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_sliced(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
    schema: T.StructType | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` (a table name or a parenthesised sub-query with an alias) in slices.

    ``lower_bound`` and ``upper_bound`` only decide the slice boundaries; rows outside them
    are still read, by the first and last slice. With ``schema``, the columns are cast to it.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", str(num_partitions))
        .option("fetchsize", str(fetch_size))
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    df = reader.load()
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df
