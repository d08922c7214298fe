"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

The rows of a group are the leaves of a binary tree, in the order of their ids;
the groups' roots are joined to one root in the same way. Which leaf a row is
comes from bitmaps of the ids instead of a sort: a row's place is the number of
ids below its own, which a directory of counts gives for whole bitmaps and a
count of bits for the rest. Leaves then go into arrays of slots, each of which
is reduced by several levels of the tree at once.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.shipping import ship_by_value
from strata.sources.parquet import read_table

#: Ids covered by one bitmap, as bits.
BITMAP_BITS = 15
#: Levels of the tree that one array of slots is reduced by, so that it has 2**12 slots.
LEVELS = 12
#: Parts into which the rows of a group are dealt where they meet what holds for the whole group.
PARTS = 64


def digest(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the parts, one after another."""
    return F.sha2(F.concat(*[p.cast("binary") for p in parts]), 256)


def framed(value: Column) -> Column:
    """A value with its length in bytes before it, so that no two rows read alike; ``-`` for NULL."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(columns: Iterable[Column]) -> Column:
    """The digest of a row over these columns."""
    return digest(*map(framed, columns))


def add_slots(rows: DataFrame) -> DataFrame:
    """Add ``slot``, how many different ids (``id``, a long) of the row's ``tree`` are below its own, and ``size``, how many there are."""
    placed = rows.withColumns({"bucket": F.shiftright("id", BITMAP_BITS), "place": F.col("id").bitwiseAND((1 << BITMAP_BITS) - 1)})
    bitmaps = placed.groupBy("tree", "bucket").agg(F.bitmap_construct_agg("place").alias("ids"))
    before = Window.partitionBy("tree").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    held = F.sum(F.bitmap_count("ids"))
    bitmaps = bitmaps.withColumns({"before": F.coalesce(held.over(before), F.lit(0)), "size": held.over(Window.partitionBy("tree"))})
    byte = F.conv(F.hex(F.expr("substring(ids, int(place div 8) + 1, 1)")), 16, 10).cast("int")
    below = F.bit_count(byte.bitwiseAND(F.expr("shiftleft(1, int(place % 8)) - 1")))
    slot = F.col("before") + F.bitmap_count(F.expr("substring(ids, 1, int(place div 8))")) + below
    return placed.join(bitmaps, ["tree", "bucket"]).select(*rows.columns, slot.alias("slot"), "size")


def reduce_slots(nodes: pa.Table) -> pa.Table:
    """Fold one array of slots by up to LEVELS levels: each slot's siblings on the way, and the node that is left.

    ``size`` is the number of slots in the whole tree, which tells how many
    levels there still are. A node without a sibling is hashed alone.
    """
    places = [slot % (1 << LEVELS) for slot in nodes["slot"].to_pylist()]
    row, siblings = dict(zip(places, nodes["node"].to_pylist())), [[] for _ in places]
    for level in range(min(LEVELS, (nodes["size"][0].as_py() - 1).bit_length())):
        for place, found in zip(places, siblings):
            found.append(row.get(place >> level ^ 1, ""))
        row = {at // 2: sha256((row[at] + row.get(at + 1, "")).encode()).hexdigest() for at in row if at % 2 == 0}
    kept = nodes.select(["tree", "slot", "size", "id"])
    return kept.append_column("siblings", pa.array(siblings, pa.list_(pa.string()))).append_column("top", pa.array([row[0]] * len(places), pa.string()))


def merkle_tree(leaves: DataFrame) -> DataFrame:
    """``tree``, ``slot``, ``id``, ``siblings`` and ``root`` for each leaf (``tree``, ``slot``, ``size``, ``id``, ``node``).

    Slots count from 0 to ``size`` of their tree without gaps.
    ``siblings`` are the digests that lie beside the way from a leaf to the
    root, one for each level, and empty where a node has none.
    """
    largest = leaves.agg(F.max("size")).first()[0] or 1
    array, steps = F.shiftright("slot", LEVELS), []
    while not steps or largest > 1:
        steps.append(leaves.withColumn("array", array).groupBy("tree", "array").applyInArrow(
            lambda slots: reduce_slots(slots), "tree string, slot long, size long, id long, siblings array<string>, top string"))
        # one row for each array of slots
        leaves = steps[-1].select(
            "tree", array.alias("slot"), (F.shiftright(F.col("size") - 1, LEVELS) + 1).alias("size"), F.lit(None).cast("long").alias("id"),
            F.col("top").alias("node"),
        ).distinct().checkpoint()
        largest = (largest - 1 >> LEVELS) + 1
    found = steps.pop().withColumnRenamed("top", "root")
    while steps:
        above = found.select("tree", F.col("slot").alias("array"), F.col("siblings").alias("more"), "root")
        found = steps.pop().withColumn("array", array).join(above, ["tree", "array"]).select(
            "tree", "slot", "id", F.concat("siblings", "more").alias("siblings"), "root")
    return found


PROOF = ["slot", "siblings", "subroot", "group_slot", "group_siblings", "root"]


def add_proofs(df: DataFrame, group: str, key: str, leaf: str = "leaf") -> DataFrame:
    """Add each row's proof: ``slot`` and ``siblings`` up to its group's ``subroot``, ``group_slot`` and ``group_siblings`` up to the ``root``.

    ``df`` is read more than once. Groups are strings, in the order of their
    bytes, NULL first; keys are integers. The tree has one leaf for each group
    and key: of different rows under one key, the one with the smallest digest,
    so that the proofs of the others fail. Repeated rows share a leaf. Rows
    without a key are in no tree and get NULL. Existing columns of the added
    names are replaced.
    """
    df = df.drop(*PROOF)
    named = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit(""))  # never NULL, in the same order
    rows = df.select(named.alias("tree"), F.col(key).cast("long").alias("id"), F.col(leaf).alias("node")).where("id is not null")
    leaves = add_slots(rows.groupBy("tree", "id").agg(F.min("node").alias("node"))).checkpoint()
    proofs = merkle_tree(leaves).withColumnRenamed("root", "subroot")
    groups = merkle_tree_of_groups(proofs.select("tree", "subroot").distinct())
    groups = groups.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    part = F.pmod("slot", F.lit(PARTS)).cast("int")
    proofs = proofs.withColumn("part", part).join(groups, ["tree", "part"]).select(F.col("tree").alias("__tree"), F.col("id").alias("__id"), *PROOF)
    return df.join(proofs, (named == F.col("__tree")) & (F.col(key) == F.col("__id")), "left").drop("__tree", "__id")


def merkle_tree_of_groups(subroots: DataFrame) -> DataFrame:
    """``tree``, ``group_slot``, ``group_siblings`` and ``root`` for each group's ``subroot``."""
    slot = (F.row_number().over(Window.orderBy("tree")) - 1).cast("long")
    placed = subroots.withColumn("slot", slot).checkpoint()  # one row for each group
    top = merkle_tree(placed.select(
        F.lit("").alias("tree"), "slot", F.lit(placed.count()).cast("long").alias("size"), F.lit(None).cast("long").alias("id"), F.col("subroot").alias("node")))
    top = top.select("slot", F.col("siblings").alias("group_siblings"), "root")
    return placed.join(top, "slot").select("tree", F.col("slot").alias("group_slot"), "group_siblings", "root")


def folded(node: Column, slot: Column, siblings: Column) -> Column:
    """The root that a leaf in ``slot`` and its siblings lead to."""

    def up(below: Column, level: Column) -> Column:
        right = F.getbit(slot, level["at"]) == 1
        return F.sha2(F.when(right, F.concat(level["node"], below)).otherwise(F.concat(below, level["node"])).cast("binary"), 256)

    return F.aggregate(F.transform(siblings, lambda node, at: F.struct(node.alias("node"), at.alias("at"))), node, up)


def document_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's leaf and proof in a manifest by language, checked after a change to about a seventh of the documents.

    There ``n_chars`` is one more than in the manifest, which the folded root shows.
    """
    docs = read_table(spark, source_dir, "documents")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0

    def leaf(n_chars: Column) -> Column:
        return leaf_digest([F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text")])

    found = F.when(changed & F.col("n_chars").isNotNull(), leaf(F.col("n_chars") + 1))
    rows = docs.select("doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"), found.alias("found")).checkpoint()
    subroot = folded(F.coalesce("found", "leaf"), F.col("slot"), F.col("siblings"))
    proven = add_proofs(rows, "lang", "doc_id").withColumn("folded_root", folded(subroot, F.col("group_slot"), F.col("group_siblings")))
    return proven.select(
        "doc_id", "leaf", "subroot", "root", digest(F.array_join(F.concat("siblings", "group_siblings"), "")).alias("proof_sha256"),
        "folded_root", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"),
    )


ship_by_value(__name__)
