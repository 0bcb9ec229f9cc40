"""Hard negatives: vectors of another label that score almost as high as an anchor's own kind.

Candidates are stored as Parquet blocks in the order of a Hilbert curve, so that neighbours share
a block, with the least and greatest value of every component. From these bounds follows the range
of inner products that an anchor can have with a block; only blocks whose range meets one of the
anchor's score windows are read for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlens.session import scratch_path, stored

# Vectors of a block, at least; the number of blocks, at most, which bounds the table of their ranges.
BLOCK, BLOCKS = 4096, 10_000
# Anchors that go to all tasks at once, and scores that a task computes at once.
ANCHORS, SCORES = 8192, 2_000_000
# Components of greatest spread that span the curve, and bits of each.
AXES, BITS = 8, 6

_FOUND = "slot long, vec_id long, score long"


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``: the components of ``embedding`` times ``scale``, rounded down.

    Rows with a null id, label or vector, or a null or non-finite component, are left out.
    """
    part = F.col("embedding")
    fine = F.forall(part, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & part.isNotNull() & fine).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"),
        F.transform(part, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def hilbert_places(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on a Hilbert curve of each row of whole numbers below ``2 ** bits`` (J. Skilling, 2004)."""
    x = points.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in x:
            swap = np.where(axis >> bit & 1, 0, (x[0] ^ axis) & low)
            turned = np.where(axis >> bit & 1, low, 0)
            axis ^= swap
            x[0] ^= swap ^ turned
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flip
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            place = place << 1 | axis >> bit & 1
    return place


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """One row per vector; a shorter one is filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(vectors), width))
    row = np.repeat(np.arange(len(vectors)), sizes)
    rows[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = vectors.flatten().to_numpy()
    return rows


@dataclass
class Blocks:
    """Stored candidates (``block``, ``vec_id``, ``label``, ``vector``) and the range of each block.

    Row ``k`` of ``low`` and ``high`` bounds the components of block ``k``, then its labels.
    """

    rows: DataFrame
    width: int
    low: np.ndarray
    high: np.ndarray


def store_blocks(vectors: DataFrame, block: int = BLOCK) -> Blocks:
    """Write ``whole_vectors`` in curve order as blocks of about ``block`` rows or more."""
    spark = vectors.sparkSession
    spread = vectors.select(F.posexplode("vector").alias("axis", "x")).groupBy("axis") \
        .agg(F.stddev_pop("x").alias("spread"), F.avg("x").alias("middle")).toPandas().sort_values(["spread", "axis"], ascending=[False, True])
    width = len(spread)
    axes, middle = spread["axis"].to_numpy()[:AXES], spread["middle"].to_numpy()[:AXES]
    cell = np.maximum(spread["spread"].to_numpy()[:AXES], 1e-9) * 6 / 2 ** BITS  # three deviations to each side

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.zeros(batch.num_rows, np.int64)
            if width:
                points = _matrix(batch.column("vector"), width)[:, axes]
                at = hilbert_places(np.clip((points - middle) // cell + 2 ** (BITS - 1), 0, 2 ** BITS - 1), BITS)
            yield batch.append_column("curve", pa.array(at))

    count = max(1, min(BLOCKS, vectors.count() // block))
    path = scratch_path(spark, "vector_blocks")
    vectors.mapInArrow(place, "vec_id long, label long, vector array<long>, curve long") \
        .repartitionByRange(count, "curve", "vec_id", "label").drop("curve") \
        .withColumn("vector", F.col("vector").cast("array<int>")) \
        .withColumn("block", F.spark_partition_id()).write.partitionBy("block").parquet(path)
    rows = spark.read.schema("vec_id long, label long, vector array<int>, block int").parquet(path)

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, np.ndarray] = {}
        for _, values, labels, number in _runs(batches, width):
            both = np.column_stack([values, labels])
            edges = np.stack([both.min(axis=0), both.max(axis=0)])
            old = seen.get(number, edges)
            seen[number] = np.stack([np.minimum(old[0], edges[0]), np.maximum(old[1], edges[1])])
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.int32()), *(
                pa.array([list(edges[side]) for edges in seen.values()]) for side in (0, 1))], names=["block", "low", "high"])

    found = rows.mapInArrow(ranges, "block int, low array<double>, high array<double>").toPandas()
    size = int(found["block"].max()) + 1 if len(found) else 0
    low, high = np.full((size, width + 1), np.inf), np.full((size, width + 1), -np.inf)
    for number, least, greatest in found.itertuples(index=False):
        low[number], high[number] = np.minimum(low[number], least), np.maximum(high[number], greatest)
    return Blocks(rows, width, low, high)


def _runs(batches: Iterator[pa.RecordBatch], width: int,
          most: int = 4096) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """Ids, vectors, labels and block number of up to ``most`` rows of one block at a time."""
    for batch in batches:
        blocks = batch.column("block").to_numpy()
        starts = np.flatnonzero(np.append(True, blocks[1:] != blocks[:-1])) if len(blocks) else []
        for start, end in zip(starts, np.append(starts[1:], len(blocks)), strict=True):
            for at in range(start, end, most):
                part = batch.slice(at, min(most, end - at))
                yield (part.column("vec_id").to_numpy(), _matrix(part.column("vector"), width),
                       part.column("label").to_numpy(), int(blocks[at]))


@dataclass
class Windows:
    """Score windows of some anchors, for rows of the anchor's own label or (``same`` false) of others.

    Slot ``i * k + j`` is window ``j`` of anchor ``i``: scores from ``low[i, j]`` to ``high[i, j]``.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same: bool

    def reach(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each anchor must read a block with these ranges, and the highest score it may find."""
        up, down = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        least, most = up @ low[:-1] + down @ high[:-1], up @ high[:-1] + down @ low[:-1]
        inside = (low[-1] <= self.labels) & (self.labels <= high[-1])
        kind = inside if self.same else ~(inside & (low[-1] == high[-1]))
        return kind & ((self.low <= most[:, None]) & (least[:, None] <= self.high) & (self.low <= self.high)).any(axis=1), most


def _top(slots: np.ndarray, ids: np.ndarray, scores: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``most`` highest scores of each slot, ties by smaller id; an id with one score counts once."""
    order = np.lexsort((ids, -scores, slots))
    slots, ids, scores = slots[order], ids[order], scores[order]
    new = np.ones(len(slots), bool)
    new[1:] = (slots[1:] != slots[:-1]) | (ids[1:] != ids[:-1]) | (scores[1:] != scores[:-1])
    slots, ids, scores = slots[new], ids[new], scores[new]
    keep = np.arange(len(slots)) - np.searchsorted(slots, slots) < most
    return slots[keep], ids[keep], scores[keep]


def _best(blocks: Blocks, windows: Windows, most: int, numbers: set[int] | None = None) -> DataFrame:
    """The ``most`` best rows (``slot``, ``vec_id``, ``score``, ``rank``) in each window, read from the blocks
    ``numbers``, or from all that an anchor must read."""
    if numbers is None:
        numbers = {k for k in range(len(blocks.low)) if windows.reach(blocks.low[k], blocks.high[k])[0].any()}
    spark = blocks.rows.sparkSession
    shared = spark.sparkContext.broadcast((windows, blocks.low, blocks.high))
    width, slots = blocks.width, windows.low.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, low, high = shared.value
        floor = asked.low.copy()
        found = tuple(np.zeros(0, np.int64) for _ in range(3))
        for ids, vectors, labels, number in _runs(batches, width, max(1, SCORES // max(1, len(asked.ids)))):
            ask = np.flatnonzero(asked.reach(low[number], high[number])[0])
            scores = np.rint(asked.vectors[ask] @ vectors.T).astype(np.int64)
            kind = (asked.labels[ask][:, None] == labels) == asked.same
            fits = kind & (asked.ids[ask][:, None] != ids) & (scores >= floor[ask].min(axis=1)[:, None])
            anchor, row = np.nonzero(fits & (scores <= asked.high[ask].max(axis=1)[:, None]))
            score, anchor_at = scores[anchor, row], ask[anchor]
            cell, window = np.nonzero((score[:, None] >= floor[anchor_at]) & (score[:, None] <= asked.high[anchor_at]))
            if len(cell):
                new = anchor_at[cell] * slots + window, ids[row[cell]], score[cell]
                found = _top(*(np.concatenate(pair) for pair in zip(found, new, strict=True)), most)
                full = np.flatnonzero(np.arange(len(found[0])) - np.searchsorted(found[0], found[0]) == most - 1)
                floor.reshape(-1)[found[0][full]] = found[2][full]  # a window that is full needs no lower score
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["slot", "vec_id", "score"])

    order = Window.partitionBy("slot").orderBy(F.desc("score"), "vec_id")
    return blocks.rows.where(F.col("block").isin(sorted(numbers))).mapInArrow(run, _FOUND).distinct() \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least: int = 80,
                   block: int = BLOCK) -> DataFrame:
    """For each anchor and each of its best ``positives``, up to ``negatives`` rows of other labels.

    ``vectors`` and ``anchors`` are ``whole_vectors``. Scores are inner products, higher ones first, ties
    by smaller ``vec_id``. Positives are the anchor's best rows of its own label; negatives score from
    ``least`` per cent of the positive's score up to that score (none if it is negative). Returns
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. An anchor is no partner of its own id. A shorter vector counts as filled up with
    zeros; equal rows count once, other rows with the same id are rows of their own. Scores are exact
    below 2 ** 53. Without vectors or anchors there are no rows.
    """
    spark = vectors.sparkSession
    blocks = store_blocks(vectors, block)
    anchors = stored(anchors.distinct(), "anchors")
    parts = -(-anchors.count() // ANCHORS)
    out, schema = scratch_path(spark, "hard_negatives"), \
        "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(out)
    for part in range(parts if len(blocks.low) else 0):
        rows = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part).toArrow()
        if rows.num_rows:
            rows = rows.sort_by([("vec_id", "ascending"), ("label", "ascending")]).combine_chunks()
            asked = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"].combine_chunks(), blocks.width)
            _mine(blocks, asked, positives, negatives, least).write.mode("append").parquet(out)
    return spark.read.schema(schema).parquet(out)


def _mine(blocks: Blocks, asked: tuple[np.ndarray, ...], positives: int, negatives: int, least: int) -> DataFrame:
    """The hard negatives of one part of the anchors."""
    ids, count = asked[0], len(asked[0])
    any_score = np.full((count, 1), -2 ** 62), np.full((count, 1), 2 ** 62)
    windows = Windows(*asked, *any_score, same=True)
    # The block that may hold an anchor's highest score tells how low its positives can be at most.
    reached = [windows.reach(low, high) for low, high in zip(blocks.low, blocks.high, strict=True)]
    promising = np.argmax([np.where(reads, most, -np.inf) for reads, most in reached], axis=0)
    first = _best(blocks, windows, positives, set(promising.tolist())).where(F.col("rank") == positives).toPandas()
    windows.low[first["slot"], 0] = first["score"]
    found = _best(blocks, windows, positives).toPandas()
    # A window per anchor and positive; that of a missing positive is empty.
    high = np.full((count, positives), -1)
    partner = np.zeros((count, positives), np.int64)
    high[found["slot"], found["rank"] - 1] = found["score"]
    partner[found["slot"], found["rank"] - 1] = found["vec_id"]
    low = np.where(high < 0, 0, -(-high * least // 100))
    best = _best(blocks, Windows(*asked, low, high, same=False), negatives)
    names = blocks.rows.sparkSession.createDataFrame(pa.table({
        "slot": np.arange(count * positives), "anchor_id": np.repeat(ids, positives), "positive_id": partner.ravel(),
        "positive_score": high.ravel()}))
    return best.join(F.broadcast(names), "slot").select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
