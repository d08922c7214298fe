"""Groups of near-duplicate texts by SuperMinHash signatures.

Every shingle of a text draws one slot of the signature after another, in an
order of its own, with ranks that rise by one each time. Slots keep their
lowest rank, and drawing stops once no later rank could be lower, which for
ordinary texts is after a few draws. Texts that agree in a band of slots share
a bucket. Buckets only propose links; each is confirmed on the full shingle
sets, and confirmed links are joined to groups.

In a bucket, all texts are compared with its hub, the one that shares most of
its bands with other texts, so that a bucket of any size takes one comparison
for each text. Texts that are then still in different groups are compared with
each other in small buckets, and with further hubs in large ones. For what
the hubs leave apart in large buckets, an exact search by the rarest shingles
finds every pair that can still be linked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from strata.functions.shipping import ship_by_value
from strata.llm.columns import add_columns, pieces
from strata.llm.words import BASE, Words, lower_case, mix
from strata.sources.parquet import read_table

#: Slots in a band.
ROWS = 5
#: The chance that a pair just at the threshold shares no bucket.
MISSED = 1e-6
#: In buckets up to this size, all texts of different groups are compared with each other.
SMALL_BUCKET = 40
#: Counters for how common shingles are.
COUNTERS = 1 << 20
#: Rows of a few numbers that are kept in one partition.
ROWS_PER_PART = 200_000
#: Texts with one shingle that are compared in one task.
POSTINGS = 1_000
PIECE_BYTES = 400_000


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts, as sorted hashes one text after another, and their number for each.

    A text with fewer words than a shingle has one, of all its words; a text
    without words has none.
    """
    words = Words(texts, lower_case())
    found = [words.windows(size)]
    for short in range(1, size):
        values, first = words.windows(short)
        whole = words.counts()[words.text[first]] == short
        found.append((mix(values[whole] + np.uint64(short)), first[whole]))
    values, first = (np.concatenate(part) for part in zip(*found))
    order = np.lexsort((values, words.text[first]))
    values, text = values[order], words.text[first[order]]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return values[new], np.bincount(text[new], minlength=len(texts))


def signatures(values: np.ndarray, counts: np.ndarray, slots: int) -> np.ndarray:
    """SuperMinHash signatures, one row for each set of ``values``; the draw number is in the top 16 bits."""
    text = np.repeat(np.arange(len(counts)), counts)
    done = np.full((len(counts), slots), np.uint64(2**64 - 1))
    # the first draw of every shingle
    draw = mix(values)
    slot = (draw % np.uint64(slots)).astype(np.int64)
    np.minimum.at(done.reshape(-1), text * slots + slot, draw >> np.uint64(16))
    # later draws, for sets whose highest slot could still be lowered
    sets, ranks, orders = np.flatnonzero(counts), done[counts > 0], None
    text = (np.cumsum(counts > 0) - 1)[text]
    for step in range(1, slots):
        waiting = (ranks.max(1) >> np.uint64(48)) >= step
        if not waiting.any():
            break
        if orders is None or waiting.mean() < 0.75:
            done[sets] = ranks
            live = waiting[text]
            text = (np.cumsum(waiting) - 1)[text[live]]
            sets, ranks, values = sets[waiting], ranks[waiting], values[live]
            rows = np.arange(len(values))
            if orders is None:
                orders = np.empty((len(values), slots), np.uint8)
                orders[:] = np.arange(slots, dtype=np.uint8)
                orders[rows, slot[live]] = 0
            else:
                orders = orders[live]
        draw = mix(values + np.uint64(step * BASE % 2**64))
        at = step + (draw % np.uint64(slots - step)).astype(np.int64)
        slot = orders[rows, at].astype(np.int64)
        orders[rows, at] = orders[:, step]
        np.minimum.at(ranks.reshape(-1), text * slots + slot, (draw >> np.uint64(16)) | np.uint64(step << 48))
    done[sets] = ranks
    return done


def band_count(threshold: float) -> int:
    """So many bands that the promise above holds; too low a threshold would need too many."""
    bands = math.ceil(math.log(MISSED) / math.log(1 - threshold**ROWS))
    if bands * ROWS > 250:
        raise ValueError(f"a threshold of {threshold} takes {bands} bands; 0.76 is the lowest that 250 slots allow")
    return bands


def add_signatures(df: DataFrame, text: str, size: int, threshold: float) -> DataFrame:
    """Add ``n_shingles``, ``set_high`` and ``set_low`` (equal for equal sets) and ``bands`` (none for an empty set)."""
    bands = band_count(threshold)
    fields = [StructField(n, LongType()) for n in ("n_shingles", "set_high", "set_low")] + [StructField("bands", ArrayType(LongType()))]

    def make(piece: pa.RecordBatch) -> list[pa.Array]:
        values, counts = shingle_sets(piece.column(piece.schema.get_field_index(text)), size)
        ends = np.cumsum(counts)
        sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(values ^ np.uint64(salt)))]) for salt in (BASE, 77)]
        ranks = signatures(values, counts, bands * ROWS).reshape(len(counts), bands, ROWS)
        keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), ranks.shape[:2])
        for row in range(ROWS):
            keys = mix(keys * np.uint64(BASE) + ranks[:, :, row])
        keys = keys[counts > 0].view(np.int64).reshape(-1)
        offsets = np.concatenate([[0], np.cumsum((counts > 0) * bands)]).astype(np.int32)
        return [
            pa.array(counts, pa.int64()), *(pa.array((s[ends] - s[ends - counts]).view(np.int64)) for s in sums),
            pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys)),
        ]

    return add_columns(df, text, fields, lambda: make, PIECE_BYTES)


def add_shingle_sets(df: DataFrame, text: str, size: int) -> DataFrame:
    """Add ``shingles``, the sorted 64-bit hashes of a text's distinct shingles."""

    def make(piece: pa.RecordBatch) -> list[pa.Array]:
        values, counts = shingle_sets(piece.column(piece.schema.get_field_index(text)), size)
        return [pa.array([part.tobytes() for part in np.split(values, np.cumsum(counts)[:-1])], pa.binary())]

    return add_columns(df, text, [StructField("shingles", BinaryType())], lambda: make, PIECE_BYTES)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) whose sets share at least ``percent`` percent of their union."""

    @F.arrow_udf("boolean")
    def alike(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for one, other in zip(left, right):  # read in place, as sets of long texts are large
            one, other = (np.frombuffer(s.as_buffer(), np.uint64) for s in (one, other))
            shared = len(np.intersect1d(one, other, assume_unique=True))
            out.append(100 * shared >= percent * (len(one) + len(other) - shared))
        return pa.array(out, pa.bool_())

    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "a").join(right, "b").where(alike("left", "right")).select("a", "b")


def shingle_counts(sets: DataFrame) -> np.ndarray:
    """In how many sets shingles are, by the low bits of their hashes; those that share a counter are added up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            values = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint64)
            total += np.bincount((values % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["counter", "n"])

    found = sets.select("shingles").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(COUNTERS, np.int64)
    out[found["counter"].to_numpy()] = found["n"].to_numpy()
    return out


def rare_shingle_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) of different groups that can share ``percent`` percent of their union, and few others.

    ``sets`` has ``id``, ``shingles``, ``root`` and ``members``, the size of the
    group. With all shingles in one order, the rarest first, the first one that
    two texts share has at least as many behind it in both as they have to
    share. So only the head of each text is looked at, and of the smaller text
    a shorter one, which in texts on one template holds what is their own.
    """
    counts = sets.sparkSession.sparkContext.broadcast(shingle_counts(sets))

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in pieces([whole], "shingles", PIECE_BYTES)):
            ids, roots, members, shingles = (batch.column(n) for n in ("id", "root", "members", "shingles"))
            sizes = np.array([len(s) // 8 for s in shingles.to_pylist()], np.int64)
            values, text = np.frombuffer(b"".join(shingles.to_pylist()), np.uint64), np.repeat(np.arange(len(sizes)), sizes)
            common = counts.value[(values % np.uint64(COUNTERS)).astype(np.int64)]
            order = np.lexsort((values, common, text))
            rest = np.cumsum(sizes)[text] - np.arange(len(text))  # this shingle and those behind it
            head = np.flatnonzero((100 * rest >= percent * sizes[text]) & (common[order] > 1))
            at = pa.array(text[head])
            yield pa.RecordBatch.from_arrays([
                pa.array(values[order[head]].view(np.int64)), ids.take(at), roots.take(at), members.take(at), pa.array(sizes[text[head]]),
                pa.array(rest[head]), pa.array(common[order[head]] // POSTINGS + 1),
            ], ["shingle", "id", "root", "members", "size", "rest", "parts"])

    kinds = ", ".join(f"{n} long" for n in ("shingle", "id", "root", "members", "size", "rest", "parts"))
    rows = sets.select("id", "root", "members", "shingles").mapInArrow(heads, kinds).checkpoint()
    # pairs inside the largest group of a shingle's texts are never formed
    mixed = rows.groupBy("shingle").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.max_by("root", F.struct("members", "root")).alias("main"),
    ).where("low < high").select("shingle", "main")
    rows = rows.join(mixed, "shingle").withColumn("other", F.col("root") != F.col("main"))
    small = rows.where(F.col("rest") * (100 + percent) >= 2 * percent * F.col("size")).select(
        "shingle", F.col("id").alias("a"), F.col("root").alias("one"), F.col("size").alias("size_a"), F.col("rest").alias("rest_a"), "parts",
        F.explode(F.when(F.col("other"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))).alias("other"),
    ).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts")
    large = rows.select(
        "shingle", F.col("id").alias("b"), F.col("root").alias("two"), F.col("size").alias("size_b"), F.col("rest").alias("rest_b"), "other",
        F.pmod(F.xxhash64("id"), "parts").alias("part"),
    )
    enough = F.least("rest_a", "rest_b") * (100 + percent) >= percent * (F.col("size_a") + F.col("size_b"))
    same = [small[n] == large[n] for n in ("shingle", "other", "part")]
    ordered = F.expr("one <> two and (size_a < size_b or size_a = size_b and a < b)")
    return small.join(large, [*same, ordered, enough]).select("a", "b").distinct()


def connected(links: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id that links (a, b) lead to, for every id in a link but the roots.

    Alternates between tying the larger neighbours and the smaller ones of each
    id to its smallest neighbour, until nothing changes; no neighbourhood is
    ever gathered in one place.
    """
    edges, state, neighbours = links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root")), None, Window.partitionBy("id")
    while True:
        both = edges.union(edges.select("root", "id")).withColumn("low", F.least(F.min("root").over(neighbours), F.col("id")))
        edges = both.where("root > id").select(F.col("root").alias("id"), F.col("low").alias("root"))
        edges = edges.withColumn("low", F.min("root").over(neighbours)).select(F.explode(F.array(
            F.struct("id", F.col("low").alias("root")), F.struct(F.col("root").alias("id"), F.col("low").alias("root")),
        )).alias("edge")).select("edge.*").where("id > root").distinct()
        edges = stored(edges)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("id", "root").cast("decimal(38,0)"))).first()
        if now == state:
            return edges
        state = now


def stored(df: DataFrame) -> DataFrame:
    """A checkpoint of rows of a few numbers each, in as few partitions as their number asks for.

    Each partition leaves files of its own in every shuffle that follows.
    """
    df = df.checkpoint()
    return df.coalesce(df.count() // ROWS_PER_PART + 1)


def near_duplicate_groups(
    df: DataFrame, key: str = "doc_id", text: str = "text", size: int = 3, percent: int = 85
) -> DataFrame:
    """For each row its ``key``, ``n_shingles`` and ``component_id``, the smallest key of its group.

    Texts are linked if their sets of ``size``-word shingles (A-Z lowered)
    share ``percent`` percent of their union. Rows without words are linked
    with nothing and are groups of their own. Keys are integers; repeated rows
    stay, and rows without a key have a NULL group.
    """
    texts = df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    signed = add_signatures(texts, "text", size, percent / 100).drop("text").checkpoint()
    filled = signed.where("n_shingles > 0 and id is not null")
    # one text stands for all with an equal set
    copies = filled.groupBy("set_high", "set_low").agg(F.min("id").alias("first"), F.first("bands").alias("bands"))
    copies = copies.checkpoint()
    members = copies.select(F.col("first").alias("id"), F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(members.join(sizes, "bucket"))
    scores = members.groupBy("id").agg(F.sum("size").alias("score"))
    members = stored(members.join(scores, "id"))
    sets = add_shingle_sets(texts.join(scores.select("id"), "id", "left_semi").dropDuplicates(["id"]), "text", size).drop("text").checkpoint()

    def stars(rows: DataFrame, hubs: DataFrame) -> DataFrame:
        """Pairs of each bucket's hub, the row with the highest score, and its rows of other groups."""
        best = hubs.groupBy("bucket").agg(F.max_by(F.struct("id", "root"), F.struct("score", F.negative("id"))).alias("hub"))
        found = rows.join(best, "bucket").where("root <> hub.root")
        return found.select(F.col("hub.id").alias("a"), F.col("id").alias("b")).distinct()

    alone = members.withColumn("root", F.col("id"))
    links = stored(confirmed(stars(alone, alone), sets, percent))
    small = True
    while True:
        roots = connected(links)
        grouped = members.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
        mixed = grouped.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
        grouped = stored(grouped.join(mixed.select("bucket"), "bucket", "left_semi"))
        large = grouped.where(F.col("size") > SMALL_BUCKET)
        # further hubs come from outside the group that the bucket's first hub is in
        first = large.groupBy("bucket").agg(F.max_by("root", F.struct("score", F.negative("id"))).alias("main"))
        pairs = stars(large, large.join(first, "bucket").where("root <> main"))
        if small:
            one = grouped.where(F.col("size") <= SMALL_BUCKET).select("bucket", F.col("id").alias("a"), F.col("root").alias("one"))
            other = one.select("bucket", F.col("a").alias("b"), F.col("one").alias("other"))
            pairs = pairs.union(one.join(other, "bucket").where("a < b and one <> other").select("a", "b").distinct())
        more = stored(confirmed(pairs, sets, percent))  # each joins two groups, so this ends
        if more.isEmpty():
            break
        links, small = stored(links.union(more)), False
    apart = stored(large.select("id", "root").distinct())
    if not apart.isEmpty():
        members = roots.groupBy("root").agg((F.count("*") + 1).alias("members"))
        apart = apart.join(members, "root", "left").fillna(1, "members").join(sets, "id").checkpoint()
        more = stored(confirmed(rare_shingle_pairs(apart, percent), sets, percent))
        roots = roots if more.isEmpty() else connected(links.union(more))
    groups = copies.join(roots.withColumnRenamed("id", "first"), "first", "left").select(
        "set_high", "set_low", F.coalesce("root", "first").alias("group"),
    )
    return signed.join(groups, ["set_high", "set_low"], "left").select(
        F.col("id").alias(key), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.when(F.col("id").isNotNull(), F.col("group"))).otherwise(F.col("id")).alias("component_id"),
    )


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document; the one with the smallest id of each group is kept."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return near_duplicate_groups(docs).withColumn("kept", F.col("doc_id") == F.col("component_id"))


ship_by_value(__name__)
