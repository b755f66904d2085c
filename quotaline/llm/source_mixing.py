"""Interleave the documents of many sources so that every stretch of the mix has the target weights.

Each source is cut into blocks of equal row count. As in proportionate-fair scheduling, block
``k`` of a source with weight ``w`` may run from slot ``floor(k / w)`` (its release) and must
run before slot ``ceil((k + 1) / w)`` (its deadline). Serving the released block with the
earliest deadline in each slot meets all of them, so after any number of slots every source is
less than one block away from its exact share.

Releases and deadlines come from the exact weights, so no rounding adds up, however long the mix
is. The driver works the schedule out and blocks look their slot up in it. Blocks grow with the
corpus, so that the schedule never has more than ``SCHEDULED_BLOCKS`` besides one for each source.
Sources that run out leave their slots empty; readers skip those, and nothing is dropped or repeated.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from math import lcm

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows in a block, unless that makes too many blocks.
BLOCK_ROWS = 16
#: Blocks that the driver schedules at most, 40 bytes each.
SCHEDULED_BLOCKS = 1_000_000
#: Share of a source without a weight: less than a block in any mix of up to a thousand million blocks.
LEAST_SHARE = 1e-9
#: Rows numbered by one window partition; large sources are spread over many.
NUMBERED_TOGETHER = 2_000


def whole_shares(weights: Sequence[float]) -> list[int]:
    """Whole numbers in exactly the proportions of the weights as written: 0.3 is three tenths."""
    least = LEAST_SHARE * sum(weights)
    exact = [Fraction(str(float(max(w, least)))) for w in weights]
    unit = lcm(*(x.denominator for x in exact))
    return [int(x * unit) for x in exact]


def schedule(shares: Sequence[int], blocks: Sequence[int]) -> Iterator[tuple[int, int, int, int, int]]:
    """All blocks as ``(source, block, slot, release, deadline)``, by slot."""
    total = sum(shares)
    waiting = [(0, i, 0) for i, n in enumerate(blocks) if n]  # release, source, block
    ready: list[tuple[int, int, int, int]] = []
    slot = 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            release, i, block = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(block + 1) * total // shares[i]), i, block, release))
        deadline, i, block, release = heapq.heappop(ready)
        yield i, block, slot, release, deadline
        if block + 1 < blocks[i]:
            heapq.heappush(waiting, ((block + 1) * total // shares[i], i, block + 1))
        slot += 1


def _schedule_table(shares: Sequence[int], blocks: Sequence[int]) -> pa.Table:
    columns = {name: array("q") for name in ("_source", "mix_block", "mix_slot", "mix_release", "mix_deadline")}
    appends = [column.append for column in columns.values()]
    for row in schedule(shares, blocks):
        for append, value in zip(appends, row):
            append(value)
    return pa.table({name: pa.Array.from_buffers(pa.int64(), len(c), [None, pa.py_buffer(c)]) for name, c in columns.items()})


def mixed(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    source_col: str = "source",
    id_col: str = "doc_id",
    block_rows: int | None = None,
) -> DataFrame:
    """``docs`` with ``mix_block, mix_slot, mix_place, mix_release, mix_deadline`` added.

    Reading by ``mix_slot`` and ``mix_place`` gives the mix. Without ``weights``, each source
    weighs the square root of its row count, which lifts small sources; without ``block_rows``, blocks
    have ``BLOCK_ROWS`` rows, or a ``SCHEDULED_BLOCKS``-th of the table if that is more. Sources missing from
    given weights come in where the others leave slots empty. Rows of a source follow each other in an order
    fixed by a hash of their id. Null is a source like any other. An empty table stays empty.
    Existing columns of the added names are replaced. The list of sources is a catalogue that
    the driver can hold; their rows never reach it.
    """
    added = ["mix_block", "mix_slot", "mix_place", "mix_release", "mix_deadline"]
    docs = docs.drop(*added)
    sizes = {r[0]: r[1] for r in docs.groupBy(F.col(source_col)).count().collect()}
    given = {s: n**0.5 for s, n in sizes.items()} if weights is None else {s: weights.get(s, 0.0) for s in sizes}
    if not any(given.values()):
        given = dict.fromkeys(sizes, 1.0)
    sources = list(sizes)
    block_rows = block_rows or max(BLOCK_ROWS, -(-sum(sizes.values()) // SCHEDULED_BLOCKS))

    spark = docs.sparkSession
    catalogue = spark.createDataFrame(
        [(s, i, -(-sizes[s] // NUMBERED_TOGETHER)) for i, s in enumerate(sources)], "name string, _source int, parts int"
    )
    slots = spark.createDataFrame(_schedule_table(whole_shares([given[s] for s in sources]), [-(-sizes[s] // block_rows) for s in sources]))

    shuffled = F.xxhash64("id")
    part = F.shiftright(F.shiftrightunsigned(shuffled, 33) * F.col("parts"), 31)
    # The documents' own columns travel in one, so that their names cannot clash with those used here.
    rows = (
        docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"))
        .join(F.broadcast(catalogue), F.col("source").eqNullSafe(F.col("name")))
        .withColumns({"_order": shuffled, "_part": part})
    )
    before = Window.partitionBy("_source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy("_source", "_part").agg(F.count("*").alias("_rows"))
        .select("_source", "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    inside = Window.partitionBy("_source", "_part").orderBy("_order", "id")
    number = F.col("_start") + F.row_number().over(inside) - 1
    numbered = rows.join(starts, ["_source", "_part"]).withColumn("_number", number)
    blocks = numbered.withColumns({
        "mix_block": F.floor(F.col("_number") / block_rows),
        "mix_place": (F.col("_number") % block_rows).cast("int"),
    })
    return blocks.join(slots.hint("merge"), ["_source", "mix_block"]).select("doc.*", *added)
