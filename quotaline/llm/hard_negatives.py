"""Mine hard negatives: rows of another label that score almost as high as an anchor's best matches.

Vectors are stored by dimension. An anchor reads the dimensions in the order of its own largest
components. After every few of them, the least and most that the remaining ones can still add bound
the score of each row, and rows that cannot matter any more are dropped; few rows are read whole.

Every anchor has to meet every row, so both travel in groups: a part of the rows is laid down
first, and the anchors stream past it. No task holds more than a part and a group of anchors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Components that a part of the rows has on average.
PART_COMPONENTS = 300_000
#: Rows or anchors that travel as one record.
ROWS_TOGETHER, ANCHORS_TOGETHER = 2_000, 64
#: Dimensions read before rows are dropped.
DIMENSIONS_TOGETHER = 8

PACKED = "ids binary, labels array<string>, width int, components binary, positives array<array<struct<id: long, score: long>>>"
LEAST, MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def whole_components(vector: Column, scale: int = 256) -> Column:
    """The components times ``scale``, rounded down; null if the vector or one of them is null or not finite."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _packed(rows: DataFrame, together: int) -> DataFrame:
    """Groups of rows, the components of each as a table of one line for each dimension."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), together):
                group = batch.slice(start, together).to_pydict()
                width = max(map(len, group["components"]))
                table = np.zeros((width, len(group["id"])), np.int64)
                for i, components in enumerate(group["components"]):
                    table[: len(components), i] = components
                yield pa.RecordBatch.from_pylist(
                    [{"ids": np.array(group["id"], np.int64).tobytes(), "labels": group["label"], "width": width, "components": table.tobytes(), "positives": group["positives"]}],
                    schema,
                )

    pair = pa.struct([("id", pa.int64()), ("score", pa.int64())])
    schema = pa.schema({"ids": pa.binary(), "labels": pa.list_(pa.string()), "width": pa.int32(), "components": pa.binary(), "positives": pa.list_(pa.list_(pair))})
    return rows.select("id", "label", "components", "positives").mapInArrow(pack, PACKED)


class _Part:
    """Rows by dimension, with the least and greatest component of each."""

    def __init__(self, groups: list[dict]):
        width = max(g["width"] for g in groups)
        tables = [_table(g) for g in groups]
        self.ids = np.concatenate([np.frombuffer(g["ids"], np.int64) for g in groups])
        self.labels = np.array([label for g in groups for label in g["labels"]])
        self.columns = np.concatenate([np.pad(t, ((0, width - len(t)), (0, 0))) for t in tables], axis=1)
        self.least, self.greatest = self.columns.min(axis=1, initial=MOST), self.columns.max(axis=1, initial=LEAST)

    def scores(self, anchor: np.ndarray, rows: np.ndarray, least: int = LEAST, most: int = MOST, best: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Rows with scores from ``least`` to ``most``, and the scores; with ``best``, no others than so many and their ties are needed."""
        width = min(len(anchor), len(self.columns))
        order = np.argsort(-np.abs(anchor[:width]), kind="stable")
        ends = np.stack([anchor[order] * self.least[order], anchor[order] * self.greatest[order]])
        low, high = (np.append(np.cumsum(e[::-1])[::-1], 0) for e in (ends.min(axis=0), ends.max(axis=0)))
        known = np.zeros(len(rows), np.int64)
        for start in range(0, width, DIMENSIONS_TOGETHER):
            now = order[start : start + DIMENSIONS_TOGETHER]
            known = known + anchor[now] @ self.columns[np.ix_(now, rows)]
            after = min(start + DIMENSIONS_TOGETHER, width)
            needed = least
            if 0 < best < len(rows):
                needed = max(needed, np.partition(known, -best)[-best] + low[after])
            alive = (known + high[after] >= needed) & (known + low[after] <= most)
            rows, known = rows[alive], known[alive]
        return rows, known


def _table(group: dict) -> np.ndarray:
    return np.frombuffer(group["components"], np.int64).reshape(group["width"], len(group["labels"]))


def _first(part: _Part, rows: np.ndarray, scores: np.ndarray, count: int) -> Iterator[tuple[int, int]]:
    """The ``count`` highest scores with their ids; of equal ones, smaller ids first."""
    chosen = np.lexsort((part.ids[rows], -scores))[:count]
    return zip(part.ids[rows[chosen]].tolist(), scores[chosen].tolist(), strict=True)


def _met(anchors: DataFrame, rows: DataFrame, parts: int, search: Callable[..., Iterator[tuple]], names: list[str]) -> DataFrame:
    """What ``search(part, id, label, components, positives)`` yields for all anchors and parts of the rows."""

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting, part = None, [], None
        for batch in batches:
            for i in range(len(batch)):
                (record,) = batch.slice(i, 1).to_pylist()
                if record["part"] != number:
                    number, waiting, part = record["part"], [], None
                if not record["asks"]:
                    waiting.append(record)
                    continue
                if not waiting and part is None:
                    continue
                part, waiting = part or _Part(waiting), []
                ids, table = np.frombuffer(record["ids"], np.int64).tolist(), _table(record).T
                found = [
                    (anchor, *row) for anchor, label, components, positives in zip(ids, record["labels"], table, record["positives"], strict=True)
                    for row in search(part, anchor, label, components, positives)
                ]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], names)

    asking = _packed(anchors, ANCHORS_TOGETHER).select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.lit(True).alias("asks"), "*")
    together = rows.union(asking).repartition("part").sortWithinPartitions("part", "asks")
    return together.mapInArrow(stream, ", ".join(f"{n} long" for n in names))


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    positives: int = 5, negatives: int = 5, percent: int = 80,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Scores are inner products of whole components (see ``whole_components``); higher ones come
    first, then smaller ids. The positives of an anchor are its first other rows of the same label. For
    each of them, the first rows of other labels are returned that score at least ``percent`` / 100
    of it and no more than it.

    Ids are whole numbers and scores must fit 64 bits. Rows take no part if their id, label or vector is null or
    a component is null or not finite. A shorter vector counts as if it ended in zeros. Rows that
    repeat an id never match each other. An empty table gives no rows. Other columns are not read.
    """
    chosen = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
        whole_components(F.col(vector_col)).alias("components"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
        F.lit(None).cast("array<struct<id: long, score: long>>").alias("positives"),
    ).dropna(subset=["id", "label", "components"]).checkpoint()
    parts = (chosen.agg(F.sum(F.size("components"))).first()[0] or 0) // PART_COMPONENTS + 1
    rows = _packed(chosen, ROWS_TOGETHER).select(F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("int").alias("part"), F.lit(False).alias("asks"), "*")
    anchors = chosen.filter("anchor")

    def matches(part: _Part, anchor: int, label: str, components: np.ndarray, _: list | None) -> Iterator[tuple]:
        same = np.flatnonzero((part.labels == label) & (part.ids != anchor))
        yield from _first(part, *part.scores(components, same, best=positives), positives)

    def near_misses(part: _Part, anchor: int, label: str, components: np.ndarray, matched: list[dict]) -> Iterator[tuple]:
        wanted = [m["score"] for m in matched]
        others = np.flatnonzero(part.labels != label)
        found, scores = part.scores(components, others, -(-percent * min(wanted) // 100), max(wanted))
        for match in matched:
            fits = (100 * scores >= percent * match["score"]) & (scores <= match["score"])
            for row in _first(part, found[fits], scores[fits], negatives):
                yield match["id"], match["score"], *row

    def ranked(found: DataFrame, keys: list[str], score: str, row: str, count: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), row)
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)

    near = ranked(_met(anchors, rows, parts, matches, ["anchor_id", "id", "score"]), ["anchor_id"], "score", "id", positives)
    near = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    missed = _met(anchors.drop("positives").join(near, "id"), rows, parts, near_misses, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])
    missed = ranked(missed, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return missed.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
