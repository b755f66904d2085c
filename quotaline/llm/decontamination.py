"""Find documents that contain passages of benchmark items.

Every item is cut into windows of consecutive words, and a document is searched for exact
occurrences of them. A prefix-filtered set join keeps the search small: the shingles of each
window are ordered by how often the documents use them, and since all of them must occur, the
rarest alone is a sufficient prefix to join on. Where it matches, its place in the window gives
the only possible start in the document; the start and the length are checked first, then the
words themselves. Windows whose rarest shingle occurs nowhere are dropped before the join.

The windows are broadcast in blocks of bounded size, one after the other, so that a benchmark of
any size takes the same plan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotaline.llm.text import lower_ascii

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
#: Windows broadcast at a time; each takes about 500 bytes.
BLOCK_WINDOWS = 200_000
#: Everything in ASCII but digits and lower-case letters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words of a text, with A-Z lower-cased; null and wordless texts have none."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def _shingle(words: Column, at: Column, width: int) -> Column:
    return F.xxhash64(F.lit(width), *[F.get(words, at + i) for i in range(width)])


def _item_windows(items: DataFrame, item_col: str, text_col: str, size: int) -> DataFrame:
    words = items.select(F.col(item_col).cast("string").alias("item_id"), words_of(F.col(text_col)).alias("words")).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - size, F.lit(0)))
    return words.select("item_id", "words", F.explode(starts).alias("start")).select(
        "item_id", F.slice("words", F.col("start") + 1, size).alias("window")
    ).distinct().withColumn("width", F.least(F.size("window"), F.lit(SHINGLE_WORDS)))


def _occurrences(docs: DataFrame, windows: DataFrame, width: int) -> DataFrame:
    """``doc_id, item_id, start, length`` of each window of this shingle width in ``docs(doc_id, words)``."""
    places = docs.select("doc_id", "words", F.posexplode_outer("words").alias("at", "_word")).select(
        "doc_id", "words", "at", _shingle(F.col("words"), F.col("at"), width).alias("shingle")
    )
    offsets = F.sequence(F.lit(0), F.size("window") - width)
    shingles = windows.select("item_id", "window", F.explode(offsets).alias("offset")).withColumn(
        "shingle", _shingle(F.col("window"), F.col("offset"), width)
    )
    uses = places.join(F.broadcast(shingles.select("shingle").distinct()), "shingle").groupBy("shingle").agg(F.count("*").alias("uses"))
    rarest = F.min_by(F.struct("shingle", "offset"), F.struct("uses", "shingle", "offset"))
    # A shingle that no document uses rules its window out.
    prefixes = (
        shingles.join(uses, "shingle", "left")
        .withColumn("uses", F.coalesce("uses", F.lit(0)))
        .groupBy("item_id", "window").agg(rarest.alias("prefix"), F.min("uses").alias("uses"))
        .filter("uses > 0")
        .select("item_id", "window", "prefix.shingle", "prefix.offset")
    )
    start, length = F.col("at") - F.col("offset"), F.size("window")
    fits = (start >= 0) & (start + length <= F.size("words"))
    same = F.slice("words", F.greatest(start + 1, F.lit(1)), length) == F.col("window")
    return places.join(F.broadcast(prefixes), "shingle").filter(fits & same).select("doc_id", "item_id", start.alias("start"), length.alias("length"))


def benchmark_hits(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_hit, item_ids``.

    ``n_hit`` counts the document's words inside an occurrence of a window: ``window_words``
    consecutive words of an item, or all its words if it has fewer. ``item_ids`` lists the items
    with such windows, as sorted strings. Null and wordless texts have no words and no hits;
    wordless items match nothing; repeated items count once. Rows that repeat an id count as one
    document. Empty tables give no hits or no rows.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), words_of(F.col(text_col)).alias("words"))
    windows = _item_windows(items, item_col, item_text_col, window_words)
    sizes = {r["width"]: r["count"] for r in windows.groupBy("width").count().collect()}

    found = []
    for width, count in sorted(sizes.items()):
        blocks = -(-count // BLOCK_WINDOWS)
        for i in range(blocks):
            block = windows.filter((F.col("width") == width) & (F.pmod(F.xxhash64("window"), F.lit(blocks)) == i))
            found.append(_occurrences(docs, block, width))
    lengths = docs.select("doc_id", F.size("words").cast("long").alias("n_words"))
    none = F.array().cast("array<string>")
    if not found:
        return lengths.select("*", F.lit(0).cast("long").alias("n_hit"), none.alias("item_ids"))

    end = F.col("start") + F.col("length")
    before = Window.partitionBy("doc_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    fresh = end - F.greatest("start", F.max(end).over(before))
    hits = (
        reduce(DataFrame.union, found)
        .withColumn("fresh", F.greatest(fresh, F.lit(0)))
        .groupBy(F.col("doc_id").alias("hit_id"))
        .agg(F.sum("fresh").alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    )
    return lengths.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")), "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("item_ids", none).alias("item_ids")
    )
