"""Typed loading of the raw extracts.

``SourceTables`` reads each table of an extract folder (``<root>/<name>.parquet``) with its
declared schema. Before the first read of a table it compares the schema of each of its files
with the declaration and raises ``SchemaDriftError`` on any difference in column names or types.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotaline.session import filter_joins
from quotaline.sources.schemas import SOURCE_SCHEMAS, SOURCE_TABLES


class SchemaDriftError(ValueError):
    """A source file's columns or types differ from the declared schema."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name.lower(), f.dataType.simpleString()) for f in schema.fields]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


# Files already checked in this process, with the schema they were compared with. A file that is
# rewritten gets a new time and is checked again.
_VERIFIED: set[tuple[str, int, int, str]] = set()
# Files whose footers are read at the same time. This mostly waits for the storage.
FOOTERS_AT_ONCE = 64
# Where Spark keeps the types of a file that Parquet itself does not know.
SPARK_TYPES = "org.apache.spark.sql.parquet.row.metadata"


def _files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, size and modification time of each file of a table; hidden files are no part of it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found, folders = [], [hpath]
    while folders:
        for status in fs.listStatus(folders.pop()):
            name = status.getPath()
            if status.isDirectory():
                folders.append(name)
            elif name.getName()[0] not in "_." or name == hpath:
                found.append((name.toString(), status.getLen(), status.getModificationTime()))
    return found


def _layouts(spark: SparkSession, paths: list[str], fmt: str) -> list[str]:
    """For each file a text that is the same where columns and types are the same."""
    if fmt != "parquet":
        return paths
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    open_file, from_path = jvm.org.apache.parquet.hadoop.ParquetFileReader.open, jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath
    hadoop_path = jvm.org.apache.hadoop.fs.Path

    def layout(path: str) -> str:
        reader = open_file(from_path(hadoop_path(path), conf))
        try:
            stored = reader.getFileMetaData()
            return f"{stored.getSchema().toString()}\n{stored.getKeyValueMetaData().get(SPARK_TYPES)}"
        finally:
            reader.close()

    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        return list(pool.map(layout, paths))


def read_declared(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read ``path`` with ``schema`` after checking that each of its files has exactly that schema.

    Files are told apart by their footers; Spark reads the schema of one file of each layout, so the
    number of Spark jobs does not grow with the number of files.
    """
    declared = schema.json()
    new = [key for file in _files(spark, path) if (key := (*file, declared)) not in _VERIFIED]

    layouts = dict(zip(_layouts(spark, [key[0] for key in new], fmt), new, strict=True))
    for file, *_ in layouts.values():
        stored = spark.read.format(fmt).load(file).schema
        if _shape(stored) != _shape(schema):
            raise SchemaDriftError(f"{file}: stored columns {_shape(stored)} differ from declared {_shape(schema)}")
    _VERIFIED.update(new)
    return spark.read.format(fmt).schema(schema).load(path)


class SourceTables:
    """The twelve extract tables of one folder, each read once with its declared schema.

    Every job reads its tables here, so this also sets the session's limits for join filters.
    """

    def __init__(self, spark: SparkSession, root: str):
        filter_joins(spark)
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SOURCE_SCHEMAS:
            raise KeyError(f"unknown source table {name!r}")
        if name not in self._frames:
            self._frames[name] = read_declared(
                self.spark, table_path(self.root, name), SOURCE_SCHEMAS[name]
            )
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCE_SCHEMAS:
            raise AttributeError(name)
        return self[name]


def typed_source_load(tables: SourceTables, warehouse: str) -> DataFrame:
    """Copy every extract, as read with its declared schema, into ``warehouse``.

    Returns one row per table with the number of rows read. The counts come from the copies
    just written, so the extracts are scanned once.
    """
    spark = tables.spark
    counts = []
    for name in SOURCE_TABLES:
        target = f"{warehouse.rstrip('/')}/{name}"
        tables[name].write.mode("errorifexists").parquet(target)
        copy = spark.read.schema(SOURCE_SCHEMAS[name]).parquet(target)
        counts.append(copy.groupBy().count().select(F.lit(name).alias("table_name"), F.col("count").alias("rows")))
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out
