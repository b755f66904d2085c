"""From raw documents to a training mix: language, copies, near copies, benchmark passages, source weights.

Each stage takes what the one before it kept, written as Parquet and read again, so a lost executor
costs work of one stage only, and no stage carries the plan of another.

Stages decide on rows, not on ids: rows without an id or with a repeated one are judged like all
others, and exactly one row of each text remains. Null texts count as empty; they go first, having no
language. Texts of any length are read whole, further columns pass through under any name, and an
empty table stays empty.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaline.llm import decontamination, exact_dedup, language_id, near_duplicates, source_mixing

#: Documents whose language is less certain are dropped.
LEAST_CERTAINTY = 0.5


def _numbered(docs: DataFrame) -> DataFrame:
    """``doc, row``: whole documents with a number for each row. The files read stay as they are, and so do the numbers."""
    return docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"))


def _without(numbered: DataFrame, dropped: DataFrame) -> DataFrame:
    return numbered.join(dropped, "row", "left_anti").select("doc.*")


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts without letters or of no certain language."""
    found = language_id.language(F.col("text"), language_id.train(docs))
    certain = (found["lang_pred"] != language_id.UNDETERMINED) & (found["score"] >= LEAST_CERTAINTY)
    return docs.filter(certain)


def first_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one of all documents with the same text: the one with the largest id."""
    rows = _numbered(docs)
    copies = exact_dedup.copy_groups(rows.select(F.struct("doc.doc_id", "row").alias("doc_id"), "doc.text"))
    return _without(rows, copies.filter("not kept").select("doc_id.row"))


def one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one of each group of near duplicates."""
    rows = _numbered(docs)
    groups = near_duplicates.similar_groups(rows.select("row", "doc.text"), id_col="row")
    return _without(rows, groups.filter("doc_id <> component_id").select(F.col("doc_id").alias("row")))


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items for a twentieth of their words or more."""
    rows = _numbered(docs)
    hits = decontamination.benchmark_hits(rows.select("row", "doc.text"), spark.read.parquet(f"{root}/benchmark.parquet"), id_col="row")
    return _without(rows, hits.filter("n_hit > 0 and 20 * n_hit >= n_words").select(F.col("doc_id").alias("row")))


def weighted_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents in the order of the mix, files included."""
    return source_mixing.mixed(docs).repartitionByRange("mix_slot").sortWithinPartitions("mix_slot", "mix_place")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("known_language", known_language),
    ("first_copies", first_copies),
    ("one_of_similar", one_of_similar),
    ("free_of_benchmarks", free_of_benchmarks),
    ("weighted_mix", weighted_mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; each is written under ``spark.checkpoint.dir``."""
    folder = f"{spark.conf.get('spark.checkpoint.dir')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
