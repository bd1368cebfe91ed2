"""A Merkle manifest of a dataset: one root that changes with any record, and a proof per record.

The records of every group form a binary hash tree in ascending order of their
ids, and the roots of the groups form one more tree.  Nothing is sorted to
find a record's place.  The ids of a group are merged into a bitmap, kept as
64-bit words so that gaps take no room, with a directory of running popcounts
over it.  A record's place is the directory's count for its word plus the set
bits below its own.

The place splits into a block and a slot.  One group-by collects each block's
slots, which then collapse ten tree levels at once into the block's head, and
the heads are the slots of the next round.  A proof reads its siblings from
the slot arrays on its way up.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promptlake.runtime import fresh_dir, write_and_read

WORD_BITS = 6
# Running counts of the directory cover at most 2^20 entries at a time.
DIRECTORY_BITS = 20
# A block has 2^10 slots.
BLOCK_BITS = 10
LEAST_ID = -(1 << 63)


def record_hash(*fields: Column) -> Column:
    """SHA-256, in lowercase hex, of the fields in order: "-" for null, else byte length, ":" and value."""
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(f.cast("string")).cast("string"), F.lit(":"), f.cast("string")), F.lit("-"))
        for f in fields]), 256)


def _merged(leaf: str) -> Column:
    """The leaf of all rows that share an id: their own hash if equal, else the hash of their summed digests."""
    words = [F.sum(F.conv(F.substring(leaf, start, 16), 16, 10).cast("decimal(20,0)")) for start in (1, 17, 33, 49)]
    return F.when(F.min(leaf) == F.max(leaf), F.min(leaf)).otherwise(F.sha2(F.concat_ws(",", *words), 256))


def _directory(counts: DataFrame, bits: int) -> DataFrame:
    """(tree, block, n) with `before`, the sum of n over smaller blocks of the tree, and `size`, the tree's sum."""
    if bits <= DIRECTORY_BITS:
        tree = Window.partitionBy("tree")
        return counts.select("tree", "block", (F.sum("n").over(tree.orderBy("block")) - F.col("n")).alias("before"),
                             F.sum("n").over(tree).alias("size"))
    part = F.shiftright("block", DIRECTORY_BITS)
    above = _directory(counts.groupBy("tree", part.alias("block")).agg(F.sum("n").alias("n")), bits - DIRECTORY_BITS)
    within = F.sum("n").over(Window.partitionBy("tree", part).orderBy("block")) - F.col("n")
    inner = counts.select("tree", "block", part.alias("part"), within.alias("within"))
    return inner.join(above.withColumnRenamed("block", "part"), ["tree", "part"]).select(
        "tree", "block", (F.col("before") + F.col("within")).alias("before"), "size")


def rank_ids(ids: DataFrame) -> DataFrame:
    """`ids` (tree, id, ...), each pair once, with `idx`, the smaller ids of its tree, and `size`, all of them."""
    placed = ids.withColumns({"block": F.shiftright("id", WORD_BITS), "bit": F.col("id").bitwiseAND(63).cast("int")})
    bitmap = placed.groupBy("tree", "block").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    bitmap = write_and_read(bitmap.withColumn("n", F.bit_count("bits").cast("long")),
                            fresh_dir(ids.sparkSession, "manifest"))
    index = bitmap.select("tree", "block", "bits").join(_directory(bitmap, 64 - WORD_BITS), ["tree", "block"])
    below = F.expr("bit_count(bits & ~shiftleft(-1L, bit))")
    return placed.join(index, ["tree", "block"]).select(*ids.columns, (F.col("before") + below).alias("idx"), "size")


def tree_levels(nodes: list[str], height: int) -> list[list[str]]:
    """The levels of a hash tree from `nodes` up, `height` of them below the last; a node without a partner rises alone."""
    levels = [nodes]
    for _ in range(height):
        below = levels[-1]
        levels.append([sha256("".join(below[i:i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)])
    return levels


@F.arrow_udf(T.StructType([T.StructField("levels", T.ArrayType(T.ArrayType(T.StringType()))),
                           T.StructField("head", T.StringType())]))
def _collapse(hashes: pa.Array, size: pa.Array) -> pa.Array:
    rows = []
    for nodes, n in zip(hashes.to_pylist(), size.to_pylist()):
        *levels, top = tree_levels(nodes, min(BLOCK_BITS, (n - 1).bit_length()))
        rows.append({"levels": levels, "head": top[0]})
    return pa.array(rows, pa.struct([("levels", pa.list_(pa.list_(pa.string()))), ("head", pa.string())]))


def _climb(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every node's way to the root of its tree, and the roots.

    `nodes` has tree, idx, size (nodes in the tree), hash and more columns.
    The first result has its columns but size, with `root` and `path`: per
    level the sibling (null if the node has none) and whether the node is the
    right one of the two.  The second result has tree and root.
    """
    kept = [c for c in nodes.columns if c not in ("tree", "size")]
    slots = F.array_sort(F.collect_list(F.struct("idx", *[c for c in kept if c != "idx"])))
    blocks = nodes.groupBy("tree", F.shiftright("idx", BLOCK_BITS).alias("block")).agg(
        F.max("size").alias("size"), slots.alias("slots"))
    blocks = write_and_read(blocks.withColumn("tops", _collapse("slots.hash", "size")).select(
        "tree", "block", "size", "slots", "tops.*"), fresh_dir(nodes.sparkSession, "manifest"))
    if blocks.where(F.col("size") > 1 << BLOCK_BITS).isEmpty():
        roots = blocks.select("tree", F.col("head").alias("root"))
        up = blocks.select("*", F.col("head").alias("root"), F.expr(
            "cast(array() as array<struct<sibling: string, right: boolean>>)").alias("above"))
    else:
        parents = blocks.select("tree", F.col("block").alias("idx"), F.col("head").alias("hash"),
                                F.shiftright(F.col("size") + (1 << BLOCK_BITS) - 1, BLOCK_BITS).alias("size"))
        above, roots = _climb(parents)
        up = blocks.join(above.select("tree", F.col("idx").alias("block"), "root", F.col("path").alias("above")),
                         ["tree", "block"])
    slot = f"cast(idx & {(1 << BLOCK_BITS) - 1} as int)"
    path = F.expr(f"""concat(transform(levels, (level, l) -> struct(
        get(level, shiftright({slot}, l) ^ 1) as sibling, (shiftright({slot}, l) & 1) = 1 as right)), above)""")
    return up.select("tree", "root", "levels", "above", F.inline("slots")).select("tree", *kept, "root",
                                                                                  path.alias("path")), roots


def fold_proof(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    def step(node: Column, level: Column) -> Column:
        return F.sha2(F.when(level["sibling"].isNull(), node).when(level["right"], F.concat(level["sibling"], node))
                      .otherwise(F.concat(node, level["sibling"])), 256)

    return F.aggregate(path, leaf, step)


def siblings(path: Column) -> Column:
    """The sibling hashes on a path, from the leaf up."""
    return F.filter(path["sibling"], lambda s: s.isNotNull())


def build_manifest(records: DataFrame, id_col: str, group_col: str, leaf: Column,
                   presented: Column | None = None) -> DataFrame:
    """One row per record: id, leaf, presented, subroot, root and path.

    `leaf` is the hash of the original record, `presented` that of the copy to
    be checked (by default the same).  A record is unchanged if
    ``fold_proof(presented, path)`` gives the root.  Ids are whole numbers, a
    null id counting as the least.  Groups come in byte order, null first.
    Rows that share group and id, repeated rows among them, share one leaf and
    one proof.  Other columns don't matter.  An empty table gives an empty
    result.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    rows = records.select(tree.alias("tree"), F.coalesce(F.col(id_col).cast("long"), F.lit(LEAST_ID)).alias("id"),
                          F.col(id_col).isNull().alias("no_id"), leaf.alias("hash"),
                          (leaf if presented is None else presented).alias("presented"))
    leaves = rows.groupBy("tree", "id").agg(_merged("hash").alias("hash"), _merged("presented").alias("presented"),
                                            F.count_if("no_id").alias("no_ids"), F.count(F.lit(1)).alias("copies"))
    leaves = write_and_read(leaves, fresh_dir(records.sparkSession, "manifest"))
    ways, subroots = _climb(rank_ids(leaves))

    count = Window.partitionBy(F.lit(0))
    groups = subroots.select(F.lit("").alias("tree"), (F.row_number().over(count.orderBy("tree")) - 1).cast("long")
                             .alias("idx"), F.count(F.lit(1)).over(count).alias("size"), F.col("root").alias("hash"),
                             F.col("tree").alias("group"))
    tops = write_and_read(_climb(groups)[0].select(F.col("group").alias("tree"), F.col("root").alias("top"),
                                                   F.col("path").alias("rest")), fresh_dir(records.sparkSession, "manifest"))
    copies = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return (ways.join(tops, "tree").select("*", copies.alias("copy")).select(
        F.when(F.col("copy") > F.col("no_ids"), F.col("id")).alias("id"), F.col("hash").alias("leaf"), "presented",
        F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("path", "rest").alias("path")))
