"""Prefix trie of conversations: which openings conversations share, and what sharing them saves.

A node stands for a distinct sequence of first turns; its members are the conversations that
begin with it. Trained or served as a trie, a shared turn is processed once.

Sums over subtrees come from an Euler tour. Each node has an enter and an exit arc. The tour
walks from a node's enter arc through its children, in the order of their ids, to its exit
arc. Ranking that list gives every arc the sum of weights from it to the end of the tour, and
a subtree's sum is the difference between its two arcs, however deep or wide it is.

The list is ranked in three steps. Node ids follow the order of conversations, so most arcs
lead to a node near by: blocks of nodes are ranked each by itself, up to where the tour
leaves the block. Arcs at which the tour enters a block form a much shorter list, which is
ranked by pointer jumping, in as many joins as the logarithm of its length. Each arc then adds
the rank of the arc where it left its block.

A conversation with most of the turns, a node with most of the children and a node at which
most conversations end are each split by ranges: running values are taken within a range,
then carried over from range to range. Only the digest of the conversations that end at a node
is read in one task, as digests must be, from text pieces that were joined before.

Turns are ordered by ``turn`` (null first), then role and text. Null roles and texts are
empty; repeated rows are turns of their own. Rows without a conversation id are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.lineage import frees_shuffles
from ledgerline.sources.tables import checkpoint_dir

#: Nodes ranked together in a block.
BLOCK_NODES = 1 << 18
SUMS = ("nodes", "leaves", "saved")
#: ``monotonically_increasing_id`` numbers the rows of a partition from its number times 2^33.
PARTITION_BITS = 33


def turn_places(turns: DataFrame) -> DataFrame:
    """``turns`` without its texts: ``conv_id``, ``part``, ``place`` (from 1), ``turn_hash`` (two longs) and ``length``.

    ``part`` numbers ranges of the order by conversation and turn, and rows that share ``conv_id`` and ``part`` have
    places in a row. The result is a checkpoint.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role, text).where(
        "conv_id IS NOT NULL"
    )
    # The start of a text orders like the whole text, and keeps the ranges' bounds short.
    ordered = rows.withColumn("start", F.left("text", F.lit(32))).repartitionByRange("conv_id", "turn", "role", "start").sortWithinPartitions(
        "conv_id", "turn", "role", "text"
    )
    numbered = ordered.select(
        "conv_id", F.monotonically_increasing_id().alias("id"), F.length("text").cast("long").alias("length"),
        F.xxhash64("role", "text").alias("hash_a"), F.xxhash64("text", F.lit(1), "role").alias("hash_b"),
    ).checkpoint().withColumn("part", F.shiftright("id", PARTITION_BITS))
    carried = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = numbered.groupBy("conv_id", "part").agg(F.min("id").alias("first"), F.count("*").alias("n")).select(
        "conv_id", "part", "first", F.coalesce(F.sum("n").over(carried), F.lit(0)).alias("before")
    )
    return numbered.join(ranges, ["conv_id", "part"]).select(
        "conv_id", "part", (F.col("id") - F.col("first") + F.col("before") + 1).alias("place"), "hash_a", "hash_b", "length"
    ).checkpoint()


def _prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """A row per conversation and depth, 0 included, with the hash of its first turns and that of one turn fewer.

    A hash is the exclusive or of hashes that include each turn's place, so running values of ranges can be combined.
    """
    places = turn_places(turns)
    names = ("a", "b")
    of_turn = {n: F.xxhash64("place", f"hash_{n}") for n in names}
    rows = places.select("conv_id", "part", F.col("place").alias("depth"), "length", *(of_turn[n].alias(n) for n in names))
    running = Window.partitionBy("conv_id", "part").orderBy("depth")
    carried = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy("conv_id", "part").agg(*(F.bit_xor(n).alias(n) for n in names)).select(
        "conv_id", "part", *(F.coalesce(F.bit_xor(n).over(carried), F.lit(0)).alias(f"before_{n}") for n in names)
    )
    within = rows.withColumns({f"up_to_{n}": F.bit_xor(n).over(running) for n in names})
    prefix = {n: F.col(f"up_to_{n}").bitwiseXOR(F.col(f"before_{n}")) for n in names}
    deeper = within.join(ranges, ["conv_id", "part"]).select(
        "conv_id", "part", "depth", "length", *(prefix[n].alias(n) for n in names),
        *(prefix[n].bitwiseXOR(F.col(n)).alias(f"parent_{n}") for n in names),
    )
    ids = turns.select("conv_id")
    ids = (ids if conversations is None else ids.union(conversations.select("conv_id"))).where("conv_id IS NOT NULL").distinct()
    zero = F.lit(0).cast("long")
    root = ids.select(
        F.col("conv_id").cast("long").alias("conv_id"), zero.alias("part"), zero.alias("depth"), zero.alias("length"),
        *(zero.alias(c) for c in names), *(F.lit(None).cast("long").alias(f"parent_{n}") for n in names),
    )
    return root.union(deeper)


def _tour(nodes: DataFrame) -> DataFrame:
    """``id``, ``enter_next`` and ``exit_next`` of each node: the arcs that follow its own two.

    Node v has the arcs 2 v (enter) and 2 v + 1 (exit). The tour ends with -1.
    """
    children = nodes.where("parent IS NOT NULL").select("id", "parent", F.shiftright("id", PARTITION_BITS).alias("part"))
    # A sibling's successor lies in the same range of ids, or comes first in a later one.
    near = children.withColumn("sibling", F.lead("id").over(Window.partitionBy("parent", "part").orderBy("id")))
    firsts = children.groupBy("parent", "part").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    later = firsts.select("parent", "part", "first", "last", F.lead("first").over(Window.partitionBy("parent").orderBy("part")).alias("later"))
    far = later.where("later IS NOT NULL").select(F.col("last").alias("id"), "later")
    siblings = near.join(far, "id", "left").select("id", F.coalesce("sibling", "later").alias("sibling"))
    first_child = firsts.groupBy("parent").agg(F.min("first").alias("child")).withColumnRenamed("parent", "id")
    return nodes.join(siblings, "id", "left").join(first_child, "id", "left").select(
        "id", F.coalesce(2 * F.col("child"), 2 * F.col("id") + 1).alias("enter_next"),
        F.coalesce(2 * F.col("sibling"), 2 * F.col("parent") + 1, F.lit(-1)).alias("exit_next"),
        F.lit(1).cast("long").alias("nodes"), F.col("child").isNull().cast("long").alias("leaves"), "saved",
    )


def _rank_block(ids: np.ndarray, after: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the tour leaves the block after each arc, and the weights up to there; arcs alternate enter and exit."""
    node = np.searchsorted(ids, after >> 1)
    inside = (after >= 0) & (ids[np.minimum(node, len(ids) - 1)] == after >> 1)
    # One entry past the end stands for the outside; it leads to itself and weighs nothing.
    ahead = np.append(np.where(inside, 2 * node + (after & 1), len(after)), len(after))
    last, total = np.arange(len(ahead)), np.vstack([weights, np.zeros((1, weights.shape[1]), np.int64)])
    while (ahead < len(after)).any():
        last = np.where(ahead < len(after), last[ahead], last)
        total += total[ahead]
        ahead = ahead[ahead]
    return after[last[:-1]], total[:-1]


def _rank_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rank blocks of rows that come sorted by ``id``."""
    waiting, rows = [], 0

    def ranked() -> pa.RecordBatch:
        table = pa.Table.from_batches(waiting)
        column = {c: table[c].to_numpy() for c in table.column_names}
        after = np.stack([column["enter_next"], column["exit_next"]], 1).ravel()
        weights = np.zeros((len(after), len(SUMS)), np.int64)
        weights[::2] = np.stack([column[c] for c in SUMS], 1)
        out, total = _rank_block(column["id"], after, weights)
        arc = np.stack([2 * column["id"], 2 * column["id"] + 1], 1).ravel()
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (arc, out, *total.T)], ["arc", "next", *SUMS])

    for batch in batches:
        waiting.append(batch)
        rows += batch.num_rows
        if rows >= BLOCK_NODES:
            yield ranked()
            waiting, rows = [], 0
    if rows:
        yield ranked()


def _jump(heads: DataFrame) -> DataFrame:
    """Rank the list ``arc`` -> ``next`` by pointer jumping; ``SUMS`` become sums up to its end."""
    heads = heads.checkpoint()
    while not heads.where("next >= 0").isEmpty():
        ahead = heads.select(F.col("arc").alias("at"), F.col("next").alias("then"), *(F.col(c).alias(f"{c}_then") for c in SUMS))
        heads = heads.join(ahead, F.col("next") == F.col("at"), "left").select(
            "arc", F.coalesce("then", F.lit(-1)).alias("next"), *((F.col(c) + F.coalesce(f"{c}_then", F.lit(0))).alias(c) for c in SUMS)
        ).checkpoint()
    return heads.drop("next")


def subtree_sums(nodes: DataFrame) -> DataFrame:
    """``id`` and, summed over each node's subtree, ``nodes``, ``leaves`` and ``saved``.

    ``nodes`` has ``id``, ``parent`` (null at the root) and ``saved``; there is one root.
    """
    arcs = _tour(nodes).repartitionByRange("id").sortWithinPartitions("id").mapInArrow(
        _rank_blocks, "arc long, next long, " + ", ".join(f"{c} long" for c in SUMS)
    ).checkpoint()
    entered = arcs.where("next >= 0").select(F.col("next").alias("arc")).distinct()
    heads = _jump(arcs.join(entered, "arc", "left_semi"))
    ahead = heads.select(F.col("arc").alias("next"), *(F.col(c).alias(f"{c}_ahead") for c in SUMS))
    ranks = arcs.join(ahead, "next", "left").select(
        F.shiftright("arc", 1).alias("id"), F.when(F.col("arc") % 2 == 0, 1).otherwise(-1).alias("sign"),
        *((F.col(c) + F.coalesce(f"{c}_ahead", F.lit(0))).alias(c) for c in SUMS),
    )
    return ranks.groupBy("id").agg(*(F.sum(F.col("sign") * F.col(c)).alias(c) for c in SUMS))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the pieces of each node, joined by commas; rows come sorted by node and piece."""
    node = digest = None
    for batch in batches:
        done = []
        for key, piece in zip(batch.column("node").to_pylist(), batch.column("piece")):
            if key != node:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(piece.as_py().encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], ["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


@frees_shuffles
def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` (``conv_id``) names conversations that may have no turns; they belong to the root only.
    ``conv_id`` is the node's smallest member, which identifies it together with ``depth``. ``saved_tokens`` counts the
    code points that need not be repeated for all but one member, summed over the subtree; ``n_nodes`` is its size.
    ``ends_sha256`` identifies the members that end at the node. No conversations, no nodes.
    """
    checkpoint_dir(turns.sparkSession)
    prefixes = _prefixes(turns, conversations).checkpoint()
    key, parent_key = ["depth", "a", "b"], ["parent_a", "parent_b"]
    grouped = prefixes.groupBy(*key).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("length").alias("length"), *(F.max(c).alias(c) for c in parent_key)
    )
    nodes = grouped.repartitionByRange("conv_id", "depth").sortWithinPartitions("conv_id", "depth").withColumn(
        "id", F.monotonically_increasing_id()
    ).checkpoint()
    above = nodes.select(
        F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"), (F.col("depth") + 1).alias("depth"),
        *(F.col(n).alias(f"parent_{n}") for n in "ab"),
    )
    linked = nodes.join(above, ["depth", *parent_key], "left").select(
        "id", "conv_id", "depth", "parent", "parent_conv_id", "n_convs", ((F.col("n_convs") - 1) * F.col("length")).alias("saved"), "a", "b"
    ).checkpoint()
    children = linked.groupBy("parent").agg(F.count("*").alias("n_children")).where("parent IS NOT NULL").withColumnRenamed("parent", "id")

    ends = prefixes.groupBy("conv_id").agg(F.max(F.struct(*key)).alias("end")).select("conv_id", "end.*")
    ends = ends.join(linked.select(*key, F.col("id").alias("node")), key).select("node", "conv_id")
    numbered = ends.repartitionByRange("conv_id").sortWithinPartitions("conv_id").withColumn("range", F.spark_partition_id())
    members = F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string"))
    pieces = numbered.groupBy("node", "range").agg(F.array_join(members, ",").alias("piece"))
    digests = pieces.repartition("node").sortWithinPartitions("node", "range").select("node", "piece").mapInArrow(
        _digests, "node long, ends_sha256 string"
    ).withColumnRenamed("node", "id")

    sums = subtree_sums(linked.select("id", "parent", "saved"))
    return linked.drop("saved").join(sums, "id").join(children, "id", "left").join(digests, "id", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"), F.col("nodes").alias("n_nodes"),
    )
