"""Conversations that start alike, as a tree of shared beginnings with totals of every subtree.

Packing conversations for training, or keeping a model's cache between them, saves the tokens of
every beginning that several of them share. Each distinct sequence of first turns is a node.

Totals of subtrees are rolled up in bands of depth. Within a band every node adds its numbers to
its ancestors there, all bands at once; then the finished totals of each band's top nodes pass to
the band above, deepest first. So a row is repeated at most once per level of a band, and there
is one round per band instead of one per level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlens.session import stored

# Levels of a band, turn numbers ordered together, and neighbouring ids joined into one piece of text.
HEIGHT, BLOCK, PIECE = 16, 1024, 4096
# Nodes with a larger share of all children than one in this number are joined by broadcast: at most so many.
COMMON = 10_000


@dataclass
class Trie:
    """``nodes``, one row each, and ``ends``: the ``node`` at which every ``conv_id`` ends."""

    nodes: DataFrame
    ends: DataFrame


def numbered_messages(conversations: DataFrame) -> DataFrame:
    """The turns of ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``) as ``prefix_trie`` reads them.

    Returns ``conv_id``, ``place`` (from 1, by turn, null first), ``said`` (two hashes of role and
    text) and ``size`` (code points of the text), and one row with place 0 per conversation. Null
    roles and texts count as empty. Turns with one number are ordered by role, then by a hash of the
    text; repeated rows are turns of their own. Rows without ``conv_id`` are left out.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    said = F.struct(*[F.xxhash64(F.lit(seed), role, text).alias(name) for seed, name in ((1, "a"), (2, "b"))])
    block = F.coalesce(F.expr(f"turn div {BLOCK}"), F.lit(-2 ** 62))
    rows = stored(conversations.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", block.alias("block"), role.alias("role"), said.alias("said"),
        F.char_length(text).cast("long").alias("size")), "messages")
    order = Window.partitionBy("conv_id").orderBy("block")
    earlier = rows.groupBy("conv_id", "block").agg(F.count("*").alias("n")) \
        .select("conv_id", "block", (F.sum("n").over(order) - F.col("n")).alias("earlier"))
    inside = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "said")
    placed = rows.withColumn("rank", F.row_number().over(inside)).join(earlier, ["conv_id", "block"]) \
        .select("conv_id", (F.col("earlier") + F.col("rank")).alias("place"), "said", "size")
    starts = rows.select("conv_id").distinct() \
        .select("conv_id", F.lit(0).cast("long").alias("place"),
                F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b")).alias("said"),
                F.lit(0).cast("long").alias("size"))
    return placed.unionByName(starts)


def _paths(messages: DataFrame, height: int) -> DataFrame:
    """For each conversation and band the nodes it passes there (``path``) and in the band ``above``.

    A node is known by the exclusive or of its turns' hashes, each mixed with its place.
    """
    def mixed(part: str):
        return F.when(F.col("place") > 0, F.xxhash64("place", f"said.{part}")).otherwise(F.lit(0)).alias(part)
    bands = messages.select("conv_id", F.expr(f"place div {height}").alias("band"), "place", "size", mixed("a"), mixed("b")) \
        .groupBy("conv_id", "band").agg(
            F.array_sort(F.collect_list(F.struct("place", "a", "b", "size"))).alias("turns"),
            F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    order = Window.partitionBy("conv_id").orderBy("band")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    bands = bands.select("conv_id", "band", "turns", F.lead("band").over(order).isNull().alias("last"),
                         *[F.coalesce(F.bit_xor(x).over(earlier), F.lit(0)).alias(x) for x in ("a", "b")])
    start = F.struct("a", "b", F.expr("CAST(array() AS array<struct<a: bigint, b: bigint>>)").alias("path"))

    def step(state, turn):
        node = F.struct(state["a"].bitwiseXOR(turn["a"]).alias("a"), state["b"].bitwiseXOR(turn["b"]).alias("b"))
        return F.struct(node["a"].alias("a"), node["b"].alias("b"), F.concat(state["path"], F.array(node)).alias("path"))
    bands = bands.withColumn("path", F.aggregate("turns", start, step, lambda state: state["path"]))
    return bands.select("conv_id", "band", "last", "path", F.lag("path").over(order).alias("above"),
                        F.col("turns.size").alias("sizes"))


def prefix_trie(messages: DataFrame, height: int = HEIGHT) -> Trie:
    """The tree of shared beginnings of ``messages`` (see ``numbered_messages``).

    Places of a conversation run from 0 without gaps or repeats. ``nodes`` has ``node`` and ``parent``
    (null for the root), ``conv_id`` (smallest conversation starting so), ``parent_conv_id``,
    ``depth`` (turns), ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes of the subtree) and
    ``saved`` (code points of repeated last turns, over the subtree). Without messages there is no node.
    """
    paths = stored(_paths(messages, height), "paths")
    at = F.col("at")
    steps = paths.select("conv_id", "band", "last", "path", "above", "sizes", F.posexplode("path").alias("at", "node"))
    last = F.col("last") & (at == F.size("path") - 1)
    nodes = steps.select(
        "conv_id", "node", (F.col("band") * height + at).alias("depth"), last.alias("last"), F.get("sizes", at).alias("size"),
        F.when(at > 0, F.get("path", at - 1)).otherwise(F.get("above", F.lit(height - 1))).alias("parent"),
        F.slice("path", 1, at + 1).alias("inside"), F.when(at == 0, F.col("above")).alias("above")) \
        .groupBy("node").agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.every("last").cast("long").alias("leaf"),
            *[F.any_value(name).alias(name) for name in ("depth", "size", "parent", "inside", "above")])
    nodes = stored(nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("size")), "nodes")

    none = F.lit(0).cast("long")
    totals = ("n_leaves", "saved", "n_children")
    inside = nodes.select(F.explode("inside").alias("node"), F.col("leaf").alias("n_leaves"), "saved", none.alias("n_children"))
    children = nodes.where("parent IS NOT NULL").select(
        F.col("parent").alias("node"), none.alias("n_leaves"), none.alias("saved"), F.lit(1).cast("long").alias("n_children"))
    sums = stored(_added(inside.unionByName(children), totals), "band_totals")
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    if deepest >= height:
        tops = stored(nodes.where("above IS NOT NULL").select("node", "depth", "above").join(sums, "node"), "band_tops")
        passed = None
        for band in range(deepest // height, 0, -1):
            done = tops.where(F.col("depth") == band * height).select("node", "above", "n_leaves", "saved")
            if passed is not None:
                more = passed.select("node", F.col("n_leaves").alias("leaves"), F.col("saved").alias("more"))
                done = done.join(more, "node", "left").select(
                    "above", *[(F.col(x) + F.coalesce(y, none)).alias(x) for x, y in (("n_leaves", "leaves"), ("saved", "more"))])
            passed = stored(_added(done.select(F.explode("above").alias("node"), "n_leaves", "saved", none.alias("n_children")),
                                   totals), "passed_totals")
            sums = sums.unionByName(passed)
        sums = _added(sums, totals)
    nodes = stored(nodes.select("node", "parent", "conv_id", "depth", "n_convs").join(sums, "node"), "trie")
    ends = paths.where("last").select("conv_id", F.element_at("path", -1).alias("node"))
    return Trie(_with_parents(nodes), ends)


def _added(parts: DataFrame, totals: tuple[str, ...]) -> DataFrame:
    return parts.groupBy("node").agg(*[F.sum(name).alias(name) for name in totals])


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``. Parents of very many nodes are joined apart, so that no task gets all their children."""
    named = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    common = F.broadcast(named.where(F.col("n_children") * COMMON > F.lit(nodes.count())).drop("n_children"))
    return nodes.join(common, "parent").unionByName(
        nodes.join(common, "parent", "left_anti").join(named.drop("n_children"), "parent", "left"))


def id_list_digests(members: DataFrame, group: str, member: str) -> DataFrame:
    """SHA-256 (``digest``) of each group's ids in ascending order, as decimals joined by commas.

    Ids are put in order and written out in pieces of neighbouring values, at most ``PIECE`` ids each;
    one task then reads a group's pieces in turn, keeping only the state of the hash.
    """
    ids = F.array_join(F.transform(F.array_sort(F.collect_set(member)), lambda x: x.cast("string")), ",")
    pieces = members.groupBy(group, F.floor(F.col(member) / PIECE).alias("part")).agg(ids.alias("ids"))
    kind = members.schema[group].dataType

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = state = None
        for batch in batches:
            groups, digests = [], []
            for value, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if state is not None and value == now:
                    state.update(b"," + ids.encode())
                    continue
                if state is not None:
                    groups.append(now)
                    digests.append(state.hexdigest())
                now, state = value, hashlib.sha256(ids.encode())
            if groups:
                yield pa.RecordBatch.from_arrays([pa.array(groups, batch.schema.field(0).type), pa.array(digests)],
                                                 names=[group, "digest"])
            last = batch.schema.field(0).type
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([now], last), pa.array([state.hexdigest()])], names=[group, "digest"])
    return pieces.repartition(group).sortWithinPartitions(group, "part").select(group, "ids") \
        .mapInArrow(read, f"{group} {kind.simpleString()}, digest string")
