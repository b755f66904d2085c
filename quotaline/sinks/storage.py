"""Path-based tables on a Hadoop-compatible file system.

A snapshot table is a folder of numbered sub-directories, each written by one Spark job. A
sub-directory counts only once Spark's committer has written its ``_SUCCESS`` marker, so
a reader never sees the files of a job that is still running or that failed.

* A snapshot table (``version-NNNNNNNN``) holds one full copy of the table per version;
  readers take the newest committed version. Upserts write a new version.
* An append table is a folder partitioned by one column (such as the day), appended to by
  Spark; an insert reads back only the partitions its rows fall in.

Progress markers of multi-run jobs live under ``_runs``; Spark's readers skip folders whose
names start with an underscore.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SNAPSHOT = "version"
_DIR = re.compile(r"^(version)-(\d{8})$")


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, the path itself and the JVM gateway."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def committed(spark: SparkSession, path: str, kind: str) -> list[int]:
    """Numbers of the committed sub-directories of ``kind`` under ``path``, ascending."""
    fs, root, jvm = filesystem(spark, path)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        if not status.isDirectory():
            continue
        match = _DIR.match(status.getPath().getName())
        if match and match.group(1) == kind:
            done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(done):
                out.append(int(match.group(2)))
    return sorted(out)


def _all_numbers(spark: SparkSession, path: str) -> list[int]:
    fs, root, _ = filesystem(spark, path)
    if not fs.exists(root):
        return []
    nums = []
    for status in fs.listStatus(root):
        match = _DIR.match(status.getPath().getName())
        if match:
            nums.append(int(match.group(2)))
    return nums


def next_dir(spark: SparkSession, path: str, kind: str) -> str:
    """A fresh sub-directory name, above every existing one (committed or not)."""
    nums = _all_numbers(spark, path)
    return f"{path.rstrip('/')}/{kind}-{(max(nums) + 1 if nums else 1):08d}"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast ``df``'s columns to ``schema``."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_dir(df: DataFrame, target: str) -> None:
    """Write ``df`` as Parquet to a new directory; fails if it already exists."""
    df.write.mode("errorifexists").parquet(target)


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The newest committed version of a snapshot table, or None when there is none."""
    versions = committed(spark, path, SNAPSHOT)
    if not versions:
        return None
    return spark.read.schema(schema).parquet(f"{path.rstrip('/')}/{SNAPSHOT}-{versions[-1]:08d}")


def append_table_exists(spark: SparkSession, path: str) -> bool:
    """True once an append table holds any file that readers see.

    No marker is asked for: a first write that stopped half-way has stored rows too, and the
    next insert must be compared with them.
    """
    fs, root, _ = filesystem(spark, path)
    return fs.exists(root) and any(status.getPath().getName()[0] not in "_." for status in fs.listStatus(root))


def read_appends(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The whole append table, or None when it has not been created yet."""
    if not append_table_exists(spark, path):
        return None
    return spark.read.schema(schema).parquet(path)


def read_partitions(
    spark: SparkSession, path: str, schema: T.StructType, column: str, values: list[str]
) -> DataFrame | None:
    """The rows of an append table in the partitions ``column=value`` that exist, or None."""
    fs, root, jvm = filesystem(spark, path)
    dirs = [f"{path.rstrip('/')}/{column}={v}" for v in values]
    present = [d for d in dirs if fs.exists(jvm.org.apache.hadoop.fs.Path(d))]
    if not present:
        return None
    return spark.read.schema(schema).option("basePath", path).parquet(*present)


# Number of hash buckets a partition's rows are spread over when appended, so that one
# large partition value (a very busy day) is written by several tasks.
APPEND_SPREAD = 8


def append_dir(df: DataFrame, path: str, partition_column: str | None, keys: tuple[str, ...] = ()) -> None:
    """Append ``df`` to the table at ``path`` (created on the first call).

    Rows are clustered by the partition column (and spread by a hash of ``keys``) before the
    write, so each task writes few files; adaptive execution merges the small clusters.
    """
    if partition_column is not None:
        spread = F.pmod(F.xxhash64(*keys), F.lit(APPEND_SPREAD)) if keys else F.lit(0)
        df = df.repartition(F.col(partition_column), spread)
        df.write.mode("append").partitionBy(partition_column).parquet(path)
    else:
        df.write.mode("append").parquet(path)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created earlier in the same run."""
    fs, root, _ = filesystem(spark, path)
    fs.delete(root, True)


def mark_run(spark: SparkSession, path: str, label: str) -> None:
    """Record that the run ``label`` of a multi-run job finished."""
    fs, root, jvm = filesystem(spark, path)
    marker = jvm.org.apache.hadoop.fs.Path(root, f"_runs/{label}")
    fs.create(marker, True).close()


def finished_runs(spark: SparkSession, path: str) -> set[str]:
    """Labels of the runs recorded by ``mark_run``."""
    fs, root, jvm = filesystem(spark, path)
    runs = jvm.org.apache.hadoop.fs.Path(root, "_runs")
    if not fs.exists(runs):
        return set()
    return {status.getPath().getName() for status in fs.listStatus(runs)}
