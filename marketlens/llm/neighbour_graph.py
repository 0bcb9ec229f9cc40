"""Nearest vectors by a neighbour graph: NN-descent to build it, greedy search to ask it.

W. Dong et al., "Efficient K-Nearest Neighbor Graph Construction for Generic Similarity Measures"
(2011): a neighbour of a neighbour is likely a neighbour. Every vector starts with the nearest
others of a small cell around a sampled pivot; rounds of joins then offer it the neighbours of its
neighbours until few lists change. A query starts from graph nodes near its pivots and walks to
the neighbours of the best nodes found so far until none is new.

Equal vectors are one node, so copies can't fill each other's lists; their ids are put back at the
end. Building and walking compare vectors of one byte per component, which keeps shuffles small;
the nodes found last are ranked by exact distances of the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlens.session import stored

# Neighbours kept for each node, and rows of a starting cell.
DEGREE, CELL = 20, 500
# Rounds end when fewer than this share of all neighbours are new.
SETTLED = 0.15
# Nodes that meet in one list; the list of a node that many others are near to is dealt into several.
MEETING = 64
# Pivots sampled to find starting places; candidates a query keeps, and nodes it opens per step.
PIVOTS, BEAM, OPENED = 256, 320, 160


@dataclass
class Graph:
    """Nodes (``node``, ``vector``, ``ids``), their ``codes`` (``node``, ``code``), links (``node``, ``near``), pivots."""

    nodes: DataFrame
    codes: DataFrame
    links: DataFrame
    pivot_ids: np.ndarray
    pivots: np.ndarray


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of the vectors that have a direction.

    Null, empty and zero vectors and those with null or non-finite components are left out, as are
    vectors of another length than most have.
    """
    part = F.col("embedding")
    fine = F.forall(part, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    found = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")) \
        .where(F.col("vec_id").isNotNull() & part.isNotNull() & fine & F.exists(part, lambda x: x != 0))
    sizes = found.groupBy(F.size("embedding").alias("size")).count()
    usual = sizes.agg(F.max_by("size", F.struct("count", "size"))).first()[0]
    return found.where(F.size("embedding") == F.lit(usual))


def _pack(vectors: pd.Series) -> list[bytes]:
    """Each vector as a scale (four bytes) and one signed byte per component."""
    points = np.array(vectors.tolist(), float)
    scale = (np.abs(points).max(axis=1, keepdims=True) / 127).astype(np.float32)
    scale = np.maximum(scale, np.finfo(np.float32).tiny)
    return [a + b for a, b in zip(map(bytes, scale), map(bytes, np.rint(points / scale).astype(np.int8)))]


def _unpack(codes) -> np.ndarray:
    raw = np.frombuffer(b"".join(codes), np.uint8).reshape(len(codes), -1)
    return raw[:, 4:].view(np.int8) * np.ascontiguousarray(raw[:, :4]).view(np.float32)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all points of ``a`` to all of ``b``, also for stacks of both."""
    inner = a @ np.swapaxes(b, -1, -2)
    return np.maximum((a ** 2).sum(-1)[..., :, None] + (b ** 2).sum(-1)[..., None, :] - 2 * inner, 0)


def _best(found: DataFrame, most: int, by: str = "node") -> DataFrame:
    """The ``most`` nearest (``near``, ``gap``) of each node."""
    order = Window.partitionBy(by).orderBy("gap", "near")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most).drop("place")


def build_graph(vectors: DataFrame, ids: int) -> Graph:
    """Build the graph over all ``usable`` vectors, keeping up to ``ids`` ids of equal ones."""
    first = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    copies = vectors.withColumn("turn", first).where(F.col("turn") <= ids) \
        .groupBy("embedding").agg(F.array_sort(F.collect_set("vec_id")).alias("ids"))
    nodes = stored(copies.select(F.col("ids")[0].alias("node"), F.col("embedding").alias("vector"), "ids"), "vectors")

    def pack(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                yield pd.DataFrame({"node": part["node"], "code": _pack(part["vector"])})

    codes = stored(nodes.select("node", "vector").mapInPandas(pack, "node long, code binary"), "codes")
    sample = codes.orderBy(F.xxhash64("node"), "node").limit(PIVOTS).toPandas()
    pivots = _unpack(sample["code"].tolist()) if len(sample) else np.zeros((0, 0), np.float32)
    links = stored(_cells(codes, pivots).withColumn("fresh", F.lit(True)), "links")
    turn = 0
    while _unsettled(links):
        offers = _offers(codes, links, turn).withColumn("fresh", F.lit(True))
        merged = links.withColumn("fresh", F.lit(False)).unionByName(offers) \
            .groupBy("node", "near").agg(F.min("gap").alias("gap"), F.min("fresh").alias("fresh"))
        links = stored(_best(merged, DEGREE), "links")
        turn += 1
    both = links.select("node", "near").union(links.select("near", "node"))
    return Graph(nodes, codes, stored(both.distinct(), "graph"), sample["node"].to_numpy(), pivots)


def _unsettled(links: DataFrame) -> bool:
    new, every = links.agg(F.count_if("fresh"), F.count("*")).first()
    return new > SETTLED * every


def _cells(codes: DataFrame, pivots: np.ndarray) -> DataFrame:
    """First neighbours: the nearest of the node's cells, around each of its two nearest pivots."""
    def assign(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                nearest = np.argsort(_distances(_unpack(part["code"].tolist()), pivots), axis=1)[:, :2]
                for k in range(nearest.shape[1]):
                    yield part.assign(pivot=nearest[:, k].astype(np.int32))

    def inside(cell: pd.DataFrame) -> pd.DataFrame:
        points, names = _unpack(cell["code"].tolist()), cell["node"].to_numpy()
        gaps = _distances(points, points)
        np.fill_diagonal(gaps, np.inf)
        near = np.argsort(gaps, axis=1)[:, :min(DEGREE, len(names) - 1)]
        return pd.DataFrame({"node": np.repeat(names, near.shape[1]), "near": names[near].ravel(),
                             "gap": np.take_along_axis(gaps, near, 1).ravel()})

    placed = stored(codes.mapInPandas(assign, "node long, code binary, pivot int"), "cells")
    parts = placed.groupBy("pivot").agg(F.ceil(F.count("*") / CELL).alias("parts"))  # large cells are split
    cells = placed.join(F.broadcast(parts), "pivot").withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    found = cells.groupBy("pivot", "part").applyInPandas(inside, "node long, near long, gap float")
    return _best(found.groupBy("node", "near").agg(F.min("gap").alias("gap")), DEGREE)


def _offers(codes: DataFrame, links: DataFrame, turn: int) -> DataFrame:
    """Nearer neighbours (``node``, ``near``, ``gap``) among the neighbours of neighbours.

    All nodes linked with a ``middle`` meet in its list, and each takes those of the others that are
    nearer than its farthest neighbour. Two nodes that both came by old links have met before. Lists
    of more than ``MEETING`` nodes are dealt into parts, anew in each ``turn``.
    """
    farthest = links.groupBy("node").agg(
        F.when(F.count("*") >= DEGREE, F.max("gap")).otherwise(float("inf")).cast("float").alias("worst"))
    guests = links.select(F.col("near").alias("middle"), "node", "fresh") \
        .union(links.select("node", "near", "fresh")).groupBy("middle", "node").agg(F.max("fresh").alias("fresh"))
    sizes = guests.groupBy("middle").agg(F.ceil(F.count("*") / MEETING).alias("parts"), F.max("fresh").alias("moved"))
    guests = guests.join(sizes.where("moved"), "middle") \
        .withColumn("part", F.pmod(F.xxhash64("node", F.lit(turn)), "parts"))
    lists = guests.join(codes.join(farthest, "node"), "node").groupBy("middle", "part") \
        .agg(*(F.collect_list(name).alias(name) for name in ("node", "fresh", "worst", "code")))

    def meet(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in (whole[at:at + 256] for whole in parts for at in range(0, len(whole), 256)):
            size = part["node"].map(len).to_numpy()
            there = np.arange(size.max()) < size[:, None]

            def padded(values: np.ndarray) -> np.ndarray:
                table = np.zeros((*there.shape, *values.shape[1:]), values.dtype)
                table[there] = values
                return table

            names, fresh, worst = (padded(np.concatenate(part[name].tolist())) for name in ("node", "fresh", "worst"))
            points = padded(_unpack([code for codes in part["code"] for code in codes]))
            gaps = _distances(points, points)
            new = (fresh[:, :, None] | fresh[:, None, :]) & there[:, None, :] & (names[:, :, None] != names[:, None, :])
            gaps[~(new & (gaps < worst[:, :, None]))] = np.inf
            most = min(DEGREE, gaps.shape[2])  # no more can enter a list
            near = np.argpartition(gaps, most - 1, axis=2)[:, :, :most]
            gap = np.take_along_axis(gaps, near, 2)
            row, guest, place = np.nonzero(gap < np.inf)
            yield pd.DataFrame({"node": names[row, guest], "near": names[row, near[row, guest, place]],
                                "gap": gap[row, guest, place]})

    return lists.select("node", "fresh", "worst", "code").mapInPandas(meet, "node long, near long, gap float")


def search(graph: Graph, queries: DataFrame, count: int = 10) -> DataFrame:
    """Up to ``count`` nearest others (``vec_id``, ``score``) of each query (``query_id``, ``embedding``).

    ``score`` is the Euclidean distance in double precision. Ties go to the smaller id, and a query's
    own id is never returned.
    """
    pivots, names = graph.pivots, graph.pivot_ids

    def enter(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                code = _pack(part["embedding"])
                gaps = _distances(_unpack(code), pivots)
                near = np.argsort(gaps, axis=1)[:, :OPENED]
                yield pd.DataFrame({"query_id": np.repeat(part["query_id"].to_numpy(), near.shape[1]),
                                    "near": names[near].ravel(), "gap": np.take_along_axis(gaps, near, 1).ravel()})

    def pack(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                yield pd.DataFrame({"query_id": part["query_id"], "asked": _pack(part["embedding"])})

    def measure(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                apart = _unpack(part["asked"].tolist()) - _unpack(part["code"].tolist())
                yield pd.DataFrame({"query_id": part["query_id"], "near": part["near"], "gap": (apart ** 2).sum(axis=1)})

    measured = "query_id long, near long, gap float"
    queries = queries.select("query_id", "embedding")
    asked = stored(queries.mapInPandas(pack, "query_id long, asked binary"), "queries")
    codes = graph.codes.withColumnRenamed("node", "near")
    # A query that is a node itself also starts there: a pivot need not reach its surroundings.
    own = queries.select("query_id", F.xxhash64("embedding").alias("hash")) \
        .join(graph.nodes.select(F.col("node").alias("near"), F.xxhash64("vector").alias("hash")), "hash") \
        .select("query_id", "near", F.lit(0).cast("float").alias("gap"))
    starts = queries.mapInPandas(enter, measured).unionByName(own).groupBy("query_id", "near").agg(F.min("gap").alias("gap"))
    beam = stored(starts.withColumn("open", F.lit(True)), "beam")
    while True:
        order = Window.partitionBy("query_id").orderBy(F.col("open").desc(), "gap", "near")
        ranked = beam.withColumn("turn", F.when(F.col("open"), F.row_number().over(order)))
        going = ranked.where(F.col("turn") <= OPENED).select("query_id", F.col("near").alias("node"))
        if beam.where("open").isEmpty():
            break
        reached = going.join(graph.links, "node").select("query_id", "near").distinct() \
            .join(beam, ["query_id", "near"], "left_anti")
        found = reached.join(codes, "near").join(asked, "query_id").mapInPandas(measure, measured)
        seen = ranked.select("query_id", "near", "gap", (F.col("open") & (F.col("turn") > OPENED)).alias("open"))
        beam = stored(_best(seen.unionByName(found.withColumn("open", F.lit(True))), BEAM, "query_id"), "beam")
    gap = F.aggregate(F.zip_with("embedding", "vector", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x)
    found = _best(beam, 4 * count, "query_id").select("query_id", F.col("near").alias("node")) \
        .join(graph.nodes, "node").join(queries, "query_id") \
        .select("query_id", F.explode("ids").alias("vec_id"), F.sqrt(gap).alias("score")).where("query_id <> vec_id")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count) \
        .select("query_id", "rank", "vec_id", "score")
