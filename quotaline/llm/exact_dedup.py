"""Exact de-duplication that survives texts copied millions of times.

Only a digest of each text travels. A Misra-Gries summary (``DataFrame.freqItems``) names the
digests that may hold more than ``support`` of all rows; there are at most ``1 / support`` of
them, whatever the size of the corpus. Their groups are counted exactly, and the winners are
broadcast, so that copies of very frequent texts are resolved where they lie. All other groups
are small and meet in an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A text in more than this share of all rows is resolved without a shuffle of its copies.
FREQUENT_SHARE = 0.001


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", support: float = FREQUENT_SHARE) -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Rows with identical text form a group; the largest id stays. A null text counts as empty.
    Rows that repeat an id belong to one document and share its verdict; a row without an id
    stays only in a group where no row has one. An empty table gives an empty result. Other
    columns are not read.
    """
    digest = F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)
    rows = docs.select(F.col(id_col).alias("doc_id"), digest.alias("text_sha256")).checkpoint()

    best = [F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")]
    frequent = rows.freqItems(["text_sha256"], support).select(F.explode("text_sha256_freqItems").alias("text_sha256"))
    winners = rows.join(F.broadcast(frequent), "text_sha256", "left_semi").groupBy("text_sha256").agg(*best)

    marked = rows.join(F.broadcast(winners), "text_sha256", "left")
    resolved = marked.filter(F.col("group_size").isNotNull())
    group = Window.partitionBy("text_sha256")
    shuffled = marked.filter(F.col("group_size").isNull()).select(
        "text_sha256",
        "doc_id",
        F.max("doc_id").over(group).alias("keep_id"),
        F.count("*").over(group).alias("group_size"),
    )
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return resolved.unionByName(shuffled).select("doc_id", "keep_id", "group_size", kept, "text_sha256")
