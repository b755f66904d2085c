"""Group documents whose sets of word shingles are similar, by an exact Jaccard join.

Two sets of similarity ``t`` must share a token among the first ``(1 - t) * size + 1`` of each,
whatever the order of all tokens. The join uses several orders in turn: pairs found under one
are kept only if the next finds them too, and only documents still paired take part in it.
Survivors are compared exactly.

What keeps this small on real text:

* Documents with equal sets count as one.
* Shingles that many documents use (shared passages, boilerplate) come last in every order. They
  are counted over all documents, as four bytes each, and the most used are broadcast.
* Large families of similar texts are linked first, each document with the likely original among
  those that share a few hashes with it. Pairs inside one family are then left out of the join, so their number does
  not grow with the square of the family.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from quotaline.llm.components import components
from quotaline.llm.shingles import reordered, shingle_set

#: Token orders that a pair must pass.
ORDERS = (1, 2)
#: Hashes that link families before the join: texts meet if their least shingle is the same under two of them.
FAMILY_HASHES = (3, 4, 5, 6, 7, 8)
#: A shingle used by more sets is frequent, unless more than FREQUENT_SHINGLES are; then the limit doubles.
FREQUENT_USES = 8
#: Frequent shingles that are broadcast at most; each takes eight bytes.
FREQUENT_SHINGLES = 2_000_000
#: Ids or tokens that are broadcast at most, to pick rows without a shuffle of all others.
BROADCAST_KEYS = 2_000_000
#: Shingles counted together by one task before it passes them on.
COUNTED_TOGETHER = 1_000_000
#: Documents that a Python worker handles at a time.
DOCS_TOGETHER = 500

LOW = np.uint64(0xFFFFFFFF)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), DOCS_TOGETHER):
            yield batch.slice(start, DOCS_TOGETHER)


def _sets(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    for text in batch.column("text"):
        yield shingle_set(text.as_py(), width)


def _count_keys(shingles: np.ndarray, bits: int) -> np.ndarray:
    """The leading bits of shingles: ``bits`` for the range in which they are counted, and four bytes."""
    return shingles >> np.uint64(32 - bits)


def _frequent(texts: DataFrame, width: int, bits: int) -> np.ndarray:
    """Count keys of the most used shingles, sorted."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(sets: list[np.ndarray]) -> pa.RecordBatch:
            keys = np.sort(_count_keys(np.concatenate(sets), bits))
            ranges = np.arange(2**bits)
            ends = np.searchsorted(keys, (ranges[1:] << 32).astype(np.uint64))
            parts = [part.tobytes() for part in np.split((keys & LOW).astype(np.uint32), ends)]
            return pa.RecordBatch.from_arrays([pa.array(ranges.astype(np.int32)), pa.array(parts, pa.binary())], ["range", "keys"])

        waiting, size = [], 0
        for batch in _slices(batches):
            for shingles in _sets(batch, width):
                waiting.append(shingles)
                size += len(shingles)
                if size >= COUNTED_TOGETHER:
                    yield packed(waiting)
                    waiting, size = [], 0
        if size:
            yield packed(waiting)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_range: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for part, keys in zip(batch.column("range").to_pylist(), batch.column("keys").to_pylist(), strict=True):
                by_range.setdefault(part, []).append(np.frombuffer(keys, np.uint32))
        for part in list(by_range):
            keys, uses = np.unique(np.concatenate(by_range.pop(part)), return_counts=True)
            often = uses > FREQUENT_USES
            keys = keys[often].astype(np.int64) | (part << 32)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(uses[often].astype(np.int64))], ["key", "uses"])

    counted = (
        texts.mapInArrow(send, "range int, keys binary")
        .repartition(2**bits, "range")
        .mapInArrow(count, "key long, uses long")
        .checkpoint()
    )
    level = F.floor(F.log2("uses"))
    levels = {r["level"]: r["count"] for r in counted.groupBy(level.alias("level")).count().collect()}
    lowest, total = max(levels, default=0) + 1, 0
    while lowest - 1 in levels and total + levels[lowest - 1] <= FREQUENT_SHINGLES:
        lowest -= 1
        total += levels[lowest]
    return np.sort(counted.filter(level >= lowest).select("key").toArrow().column("key").to_numpy().astype(np.uint64))


def _is_frequent(shingles: np.ndarray, frequent: np.ndarray, bits: int) -> np.ndarray:
    if not len(frequent):
        return np.zeros(len(shingles), bool)
    keys = _count_keys(shingles, bits)
    return frequent[np.minimum(np.searchsorted(frequent, keys), len(frequent) - 1)] == keys


def _ranked(shingles: np.ndarray, order: int, frequent: np.ndarray, bits: int) -> np.ndarray:
    """The shingles as tokens that sort by this order: frequent ones last, otherwise as if at random."""
    tokens = reordered(shingles, order) >> np.uint64(1)
    tokens |= _is_frequent(shingles, frequent, bits).astype(np.uint64) << np.uint64(63)
    return np.sort(tokens)


def _if_few(keys: DataFrame) -> DataFrame:
    """``keys``, marked for broadcast if they are few enough."""
    keys = keys.checkpoint()
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


def _similar(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the pairs ``a, b`` that are similar enough, compared exactly."""
    pairs = pairs.checkpoint()
    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    needed = texts.join(_if_few(needed), "doc_id", "left_semi").checkpoint()
    full = pairs.join(needed.toDF("a", "text_a"), "a").join(needed.toDF("b", "text_b"), "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lru_cache(16)(lambda text: shingle_set(text, width))
        for batch in _slices(batches):
            keep = []
            for a, b in zip(batch.column("text_a"), batch.column("text_b"), strict=True):
                one, two = known(a.as_py()), known(b.as_py())
                both = len(np.intersect1d(one, two, assume_unique=True))
                keep.append(100 * both >= percent * (len(one) + len(two) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return full.mapInArrow(compare, "a long, b long")


def _profiles(texts: DataFrame, width: int) -> DataFrame:
    """``doc_id, n_shingles, digest, families``: the digest tells equal sets, the keys hint at similar ones."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            sizes, digests, keys = [], [], []
            for shingles in _sets(batch, width):
                sizes.append(len(shingles))
                digests.append(xxh3_128_digest(shingles.tobytes()))
                least = [int(reordered(shingles, h).min()) for h in FAMILY_HASHES] if len(shingles) else []
                keys.append([(31 * one + two) % 2**63 for one, two in combinations(least, 2)])
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest", "families"])

    return texts.mapInArrow(summarise, "doc_id long, n_shingles long, digest binary, families array<long>")


def _own_shares(texts: DataFrame, width: int, frequent: Broadcast, bits: int) -> DataFrame:
    """``doc_id, own``: which share of a document's shingles is not frequent."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            shares = [1 - _is_frequent(s, frequent.value, bits).mean() for s in _sets(batch, width)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(shares, pa.float64())], ["doc_id", "own"])

    return texts.mapInArrow(count, "doc_id long, own double")


def _family_links(heads: DataFrame, texts: DataFrame, width: int, percent: int, frequent: Broadcast, bits: int) -> DataFrame:
    """Links of documents with the likely original of their families: the one with the fewest shingles of its own.

    Copies with changes of their own are similar to the original, but often not to each other.
    """
    keys = heads.select("doc_id", F.posexplode("families").alias("hash", "key"))
    met = keys.groupBy("hash", "key").count().filter("count > 1").drop("count")
    keys = keys.join(met, ["hash", "key"]).checkpoint()
    own = _own_shares(texts.join(_if_few(keys.select("doc_id").distinct()), "doc_id", "left_semi"), width, frequent, bits)
    leads = keys.join(own, "doc_id").groupBy("hash", "key").agg(F.min_by("doc_id", F.struct("own", "doc_id")).alias("lead"))
    pairs = keys.join(leads, ["hash", "key"]).filter("doc_id <> lead")
    return _similar(pairs.select(F.least("doc_id", "lead").alias("a"), F.greatest("doc_id", "lead").alias("b")).distinct(), texts, width, percent)


def _sharing(texts: DataFrame, order: int, width: int, percent: int, frequent: Broadcast, bits: int) -> DataFrame:
    """Pairs ``a, b`` from different families that share a token among the first under this order."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            first, sizes = [], []
            for shingles in _sets(batch, width):
                size = len(shingles)
                sizes.append(size)
                first.append(_ranked(shingles, order, frequent.value, bits)[: size + 1 + -percent * size // 100].view(np.int64))
            counts = np.array([len(f) for f in first])
            columns = [pa.array(np.concatenate(first))]
            columns += [pa.array(np.repeat(batch.column(c).to_numpy(zero_copy_only=False), counts)) for c in ("doc_id", "family")]
            columns += [pa.array(np.repeat(np.array(sizes, np.int32), counts)), pa.array(np.concatenate([np.arange(c, dtype=np.int32) for c in counts]))]
            yield pa.RecordBatch.from_arrays(columns, ["token", "doc_id", "family", "size", "place"])

    tokens = texts.mapInArrow(send, "token long, doc_id long, family long, size int, place int")
    shared = tokens.groupBy("token").agg(F.min("family").alias("low"), F.max("family").alias("high")).filter("low < high").select("token")
    tokens = tokens.join(_if_few(shared), "token", "left_semi").checkpoint()
    one, two = (tokens.select("token", *[F.col(c).alias(f"{c}_{x}") for c in ("doc_id", "family", "size", "place")]) for x in "ab")
    left = F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b"))
    enough = (100 + percent) * left >= percent * (F.col("size_a") + F.col("size_b"))
    return (
        one.join(two, "token").filter((F.col("family_a") < F.col("family_b")) & enough)
        .select(F.least("doc_id_a", "doc_id_b").alias("a"), F.greatest("doc_id_a", "doc_id_b").alias("b"))
        .distinct()
    )


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    Two documents are linked if the sets of their shingles of ``width`` words have a Jaccard
    similarity of ``percent`` / 100 or more. ``component_id`` is the smallest id that links lead
    to, the document's own included. Ids are whole numbers. Null, empty and blank texts have no
    shingles and no links. Rows that repeat an id and its text count as one document; a row
    without an id takes part only through texts equal to its own. An empty table gives no rows.
    """
    spark = docs.sparkSession
    bits = min(24, max(6, int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length()))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))

    profiles = _profiles(texts, width).checkpoint()
    classes = profiles.filter("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("head")).checkpoint()
    heads = classes.filter("head is not null").select(F.col("head").alias("doc_id"))
    texts = texts.join(_if_few(heads), "doc_id", "left_semi")

    frequent = spark.sparkContext.broadcast(_frequent(texts, width, bits))
    links = _family_links(profiles.join(heads, "doc_id", "left_semi"), texts, width, percent, frequent, bits).checkpoint()
    families = components(links).toDF("doc_id", "family")
    members = texts.join(_if_few(families), "doc_id", "left").withColumn("family", F.coalesce("family", "doc_id"))

    pairs = None
    for order in ORDERS:
        if pairs is not None:
            paired = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
            members = members.join(_if_few(paired), "doc_id", "left_semi")
        found = _sharing(members, order, width, percent, frequent, bits)
        pairs = (found if pairs is None else pairs.join(found, ["a", "b"], "left_semi")).checkpoint()
    # Many documents of two families may be linked; one link between the families says as much.
    linked = _similar(pairs, texts, width, percent)
    for side in "ab":
        linked = linked.join(families.toDF(side, "family"), side, "left").withColumn(side, F.coalesce("family", side)).drop("family")
    groups = components(linked.distinct()).toDF("family", "component")

    labels = classes.join(families.withColumnRenamed("doc_id", "head"), "head", "left").withColumn("family", F.coalesce("family", "head"))
    labels = labels.join(groups, "family", "left").select("digest", F.coalesce("component", "family").alias("component"))
    return profiles.join(labels, "digest", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
