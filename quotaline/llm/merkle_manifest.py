"""A Merkle tree over the rows of a dataset, with a proof for each row.

Rows are leaves, grouped (by language, say) and ordered by id within a group. Where a leaf
belongs follows from an index, not from sorting rows: the ids of a group form bitmaps of
``2**BITMAP_BITS`` ids, a directory holds how many ids lie before each bitmap, and the rank of an
id is that number plus the bits set before its own. Leaves then go to arrays of ``2**SLOT_BITS``
slots, keyed by group and place; an array is reduced by ``SLOT_BITS`` levels where it lies, and
what remains of it is one slot of the next, smaller, round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ids in one bitmap, as a power of two; Spark's bitmaps have this size.
BITMAP_BITS = 15
#: Bits of an id that one step of the directory covers: it orders at most ``2**16`` counts at a time.
DIRECTORY_BITS = 16
#: Slots in one array, as a power of two, and levels of the tree that one round covers.
SLOT_BITS = 10


def digest(*parts: Column) -> Column:
    """SHA-256 in lower-case hex of the parts, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def leaf(columns: list[str]) -> Column:
    """Digest of a row: each value as ``-`` if it is null, else as its length in bytes, a colon and its text."""
    texts = [F.col(c).cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts])


def folded(node: Column, proof: Column) -> Column:
    """The root that a leaf and the siblings on its way up lead to."""
    return F.aggregate(proof, node, lambda n, s: digest(F.coalesce(s["left"], F.lit("")), n, F.coalesce(s["right"], F.lit(""))))


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings on the way up."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.coalesce(s["left"], s["right"], F.lit(""))), ""), 256)


def _ids_before(counts: DataFrame, steps: int) -> DataFrame:
    """``group, key, before``: how many ids of the group lie under smaller keys, from ``group, key, n``.

    Keys that share all but their last bits are added up together; what lies before those comes
    from the next step, which counts by the leading bits alone.
    """
    parent = F.shiftright("key", DIRECTORY_BITS)
    shared = ["group", parent] if steps > 1 else ["group"]
    sooner = Window.partitionBy(*shared).orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("group", "key", parent.alias("parent"), F.coalesce(F.sum("n").over(sooner), F.lit(0)).alias("before"))
    if steps == 1:
        return before.drop("parent")
    above = _ids_before(counts.groupBy("group", parent.alias("key")).agg(F.sum("n").alias("n")), steps - 1)
    above = above.toDF("group", "parent", "sooner")
    return before.join(above, ["group", "parent"]).select("group", "key", (F.col("before") + F.col("sooner")).alias("before"))


def _placed(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The leaves with their ``place`` within the group from 0 on, and the ``size`` of every group."""
    key, bit = F.shiftright("id", BITMAP_BITS), F.col("id").bitwiseAND(2**BITMAP_BITS - 1)
    bitmaps = leaves.groupBy("group", key.alias("key")).agg(F.bitmap_construct_agg(bit).alias("ids")).checkpoint()
    counts = bitmaps.select("group", "key", F.bitmap_count("ids").alias("n"))
    steps = -(-(64 - BITMAP_BITS) // DIRECTORY_BITS) - 1
    index = bitmaps.join(_ids_before(counts, steps), ["group", "key"])

    byte, rest = F.shiftright(bit, 3).cast("int"), bit.bitwiseAND(7).cast("int")
    own = F.conv(F.hex(F.substring(F.col("ids"), byte + 1, F.lit(1))), 16, 10).cast("int")
    lower = own.bitwiseAND(F.call_function("shiftleft", F.lit(1), rest) - 1)
    rank = F.bitmap_count(F.substring(F.col("ids"), F.lit(1), byte)) + F.bit_count(lower)
    found = leaves.withColumn("key", key).join(index, ["group", "key"])
    return (
        found.select("group", (F.col("before") + rank).alias("place"), F.col("leaf").alias("node"), F.col("id").alias("label")),
        counts.groupBy("group").agg(F.sum("n").alias("size")),
    )


def _parents(nodes: Column) -> Column:
    pairs = F.sequence(F.lit(1), F.size(nodes), F.lit(2))
    return F.transform(pairs, lambda first: F.sha2(F.array_join(F.slice(nodes, first, 2), ""), 256))


def _siblings(slot: Column, tree: Column, levels: Column) -> Column:
    def sibling(level: Column) -> Column:
        place, nodes = F.call_function("shiftright", slot, level), F.get(tree, level)
        return F.struct(
            F.when(place % 2 == 1, F.get(nodes, place - 1)).alias("left"),
            F.when(place % 2 == 0, F.get(nodes, place + 1)).alias("right"),
        )

    return F.transform(F.slice(F.sequence(F.lit(0), F.lit(SLOT_BITS - 1)), F.lit(1), levels), sibling)


def _climbed(nodes: DataFrame, sizes: DataFrame, largest: int) -> tuple[DataFrame, DataFrame]:
    """Every node of ``group, place, node, label`` with its ``proof``, and the ``top`` of every group.

    ``largest`` is the size of the largest group.
    """
    slot = F.struct(F.col("place").bitwiseAND(2**SLOT_BITS - 1).cast("int").alias("slot"), "node", "label")
    arrays = nodes.groupBy("group", F.shiftright("place", SLOT_BITS).alias("array")).agg(F.array_sort(F.collect_list(slot)).alias("slots"))
    levels = F.when(F.col("size") > 1, F.least(F.lit(SLOT_BITS), F.length(F.bin(F.col("size") - 1)))).otherwise(0)
    arrays = arrays.join(sizes, "group").withColumns({"levels": levels, "nodes": F.col("slots")["node"]})
    tree = F.aggregate(
        F.slice(F.sequence(F.lit(1), F.lit(SLOT_BITS)), F.lit(1), F.col("levels")),
        F.array("nodes"),
        lambda done, _: F.concat(done, F.array(_parents(F.element_at(done, -1)))),
    )
    arrays = arrays.select("group", "array", "slots", "levels", tree.alias("tree")).checkpoint()
    tops = arrays.select("group", F.col("array").alias("place"), F.get(F.element_at("tree", -1), F.lit(0)).alias("node"), F.col("array").alias("label"))

    proofs = F.transform("slots", lambda s: F.struct(s["label"].alias("label"), s["node"].alias("node"), _siblings(s["slot"], F.col("tree"), F.col("levels")).alias("proof")))
    if largest <= 2**SLOT_BITS:
        return arrays.select("group", F.inline(proofs)), tops.select("group", F.col("node").alias("top"))
    fewer = sizes.select("group", F.ceil(F.col("size") / 2**SLOT_BITS).alias("size"))
    above, roots = _climbed(tops, fewer, -(-largest // 2**SLOT_BITS))
    above = above.select("group", F.col("label").alias("array"), F.col("proof").alias("above"))
    found = arrays.join(above, ["group", "array"]).select("group", "above", F.inline(proofs))
    return found.select("group", "label", "node", F.concat("proof", "above").alias("proof")), roots


def _numbered(groups: DataFrame) -> DataFrame:
    """The groups with their ``place`` in the order of their names, counted in parts that follow each other."""
    parts = groups.repartitionByRange("group").withColumn("part", F.spark_partition_id()).checkpoint()
    sooner = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(sooner), F.lit(0)).alias("start"))
    inside = F.row_number().over(Window.partitionBy("part").orderBy("group")) - 1
    return parts.withColumn("inside", inside).join(starts, "part").withColumn("place", F.col("start") + F.col("inside"))


def manifest(docs: DataFrame, columns: list[str], id_col: str = "doc_id", group_col: str = "lang") -> DataFrame:
    """One row per group and id: ``id, group, leaf, subroot, root, proof``.

    The leaf is the digest of ``columns``. Two nodes that follow each other have one parent, the
    digest of both; a last one without a partner has a parent of its own. The tree of a group ends in
    its ``subroot``; the subroots, by group name (null first, then by bytes), are the leaves of one
    more tree, which ends in ``root``. ``proof`` holds the siblings from leaf to root, so that
    ``folded(leaf, proof)`` gives ``root``.

    Ids are whole numbers. Rows without an id are left out, as no proof could be asked for them; of
    rows that repeat an id within a group, the smallest digest counts. A null value differs from an
    empty one. An empty table gives no rows. Other columns are not read.
    """
    name = F.col(group_col).cast("string")
    group = F.when(name.isNull(), "").otherwise(F.concat(F.lit("="), name))
    leaves = docs.select(F.col(id_col).cast("long").alias("id"), group.alias("group"), leaf(columns).alias("leaf"))
    leaves = leaves.filter("id is not null").groupBy("group", "id").agg(F.min("leaf").alias("leaf")).checkpoint()

    placed, sizes = _placed(leaves)
    sizes = sizes.checkpoint()
    largest = sizes.agg(F.max("size")).first()[0] or 0
    rows, subroots = _climbed(placed, sizes, largest)

    subroots = _numbered(subroots).select(F.lit("").alias("group"), "place", F.col("top").alias("node"), F.col("group").alias("label"))
    count = subroots.groupBy("group").agg(F.count("*").alias("size"))
    groups, top = _climbed(subroots, count, sizes.count())
    groups = groups.join(top, "group").select(F.col("label").alias("group"), F.col("node").alias("subroot"), F.col("top").alias("root"), F.col("proof").alias("above"))
    return rows.join(groups, "group").select(
        F.col("label").alias("id"), F.when(F.col("group") != "", F.substr("group", F.lit(2))).alias("group"),
        F.col("node").alias("leaf"), "subroot", "root", F.concat("proof", "above").alias("proof"),
    )
