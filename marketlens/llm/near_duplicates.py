"""Near-duplicate groups of documents by SuperMinHash signatures, banding and exact checks.

A document is the set of its word shingles. Its signature (O. Ertl, "SuperMinHash", 2017) gives
every shingle a random permutation of the slots, so values within a signature are correlated and
its estimate varies less than plain MinHash; a text stops as soon as no later step can lower a
slot. Documents that share a band of slots are candidates, every link is checked on full sets,
and linked documents form groups.

Large groups never give rows for all their pairs. Equal sets are first put together. Each bucket
has a centre, the member that shares most bands with others, which is mostly the text that the rest
were copied from; all members are compared with it. Only members that this leaves outside the main
group around their centre are compared with the others there, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.text_arrays import chunks, mix, text_shingles
from marketlens.session import stored

# 32 bands of 4 slots: a pair of similarity 0.8 shares no band with probability 5e-8.
BANDS, ROWS = 32, 4
# Shingles and documents on one side of a block of comparisons.
BLOCK, BLOCK_DOCS = 250_000, 3000
_STEP_BITS, _VALUE_BITS = np.uint64(24), np.uint64(40)


def super_minhash(elements: np.ndarray, owner: np.ndarray, count: int, slots: int) -> np.ndarray:
    """Signatures (``count`` by ``slots``) of the sets that ``owner`` assigns elements to.

    Step ``j`` gives each element one value in ``[j, j + 1)`` and one slot that it has not yet
    had, so a set is done once all its slots are below the next step. Empty sets keep the
    largest value in all slots.
    """
    none = np.uint64(2**64 - 1)
    signature = np.full(count * slots, none)
    order = None
    for step in range(slots):
        drawn = mix(elements + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % 2**64))
        low = drawn & np.uint64((1 << 24) - 1)
        pick = step + ((low * np.uint64(slots - step)) >> _STEP_BITS).astype(np.int64)
        value = (np.uint64(step) << _VALUE_BITS) | (drawn >> _STEP_BITS)
        if step == 0:
            slot = pick
        else:
            if order is None:
                order = np.tile(np.arange(slots, dtype=np.uint8), (len(elements), 1))
                rows = np.arange(len(elements))
                order[rows, first], order[:, 0] = 0, first  # the swap of step 0
            slot = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[:, step]
        np.minimum.at(signature, owner * slots + slot, value)
        worst = signature.reshape(count, slots).max(axis=1)
        active = (worst > (np.uint64(step + 1) << _VALUE_BITS))[owner]
        if not active.any():
            break
        elements, owner = elements[active], owner[active]
        if step == 0:
            first = pick[active]
        else:
            order, rows = order[active], np.arange(len(elements))
    return signature.reshape(count, slots)


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, size=1_000_000):
            n = batch.num_rows
            elements, owner = text_shingles(batch.column("text"), size)
            counts = np.bincount(owner, minlength=n)
            signature = super_minhash(elements, owner, n, BANDS * ROWS).reshape(n, BANDS, ROWS)
            keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (n, BANDS))
            for row in range(ROWS):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + signature[:, :, row])
            marks = []
            for salt in (1, 2):  # order-free digests of the whole set
                mark = np.zeros(n, np.uint64)
                np.add.at(mark, owner, mix(elements + np.uint64(salt)))
                marks.append(pa.array(mark.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts.astype(np.int64)), *marks,
                 pa.ListArray.from_arrays(np.arange(0, (n + 1) * BANDS, BANDS, dtype=np.int32),
                                          pa.array(keys.reshape(-1).view(np.int64)))],
                names=["doc_id", "n_shingles", "mark_a", "mark_b", "bands"])
    return run


def _confirm(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text_a", size=1_000_000):
            n = batch.num_rows
            a, owner_a = text_shingles(batch.column("text_a"), size)
            b, owner_b = text_shingles(batch.column("text_b"), size)
            both, owner = np.concatenate([a, b]), np.concatenate([owner_a, owner_b])
            order = np.lexsort((both, owner))
            both, owner = both[order], owner[order]
            shared = np.bincount(owner[1:][(both[1:] == both[:-1]) & (owner[1:] == owner[:-1])],
                                 minlength=n)
            union = np.bincount(owner, minlength=n) - shared
            ok = pa.array((100 * shared >= percent * union) & (shared > 0))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")],
                                             names=["a", "b"]).filter(ok)
    return run


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5,
                          percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): the group of near copies it is in.

    Texts are lower-cased (A-Z) and split at white space. Two documents are linked when 100
    times the shingles they share are at least ``percent`` times the shingles of both. Returns
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` that links reach) and
    ``kept`` (the document that gives its group the id).

    A text with fewer words than a shingle counts as one shingle; one without words, or null,
    has none and no links. Rows that repeat a ``doc_id`` are versions of one document and so in
    one group. A row without ``doc_id`` can't be named in a group: it has no ``component_id``
    and is kept. Other columns are ignored; an empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(texts.mapInArrow(
        _signatures(shingle_words),
        "doc_id long, n_shingles long, mark_a long, mark_b long, bands array<long>"), "signatures")
    able = signed.where("doc_id IS NOT NULL AND n_shingles > 0")
    mark = ["mark_a", "mark_b", "n_shingles"]
    classes = stored(able.groupBy(*mark).agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies")).where("copies > 1"), "repeated_texts")
    copies = stored(able.select("doc_id", *mark).join(classes, mark).where("doc_id > node"), "copies")
    links = copies.select(F.col("doc_id").alias("a"), F.col("node").alias("b")).distinct()
    # Bands are wide, so classes are made without them and copies are left out here.
    buckets = able.join(copies, ["doc_id", *mark], "left_anti") \
        .select(F.col("doc_id").alias("node"), "n_shingles", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    buckets = stored(buckets.join(shared, "band"), "shared_bands")
    scores = buckets.groupBy("node").agg(F.sum("members").alias("score"))
    central = buckets.join(scores, "node").groupBy("band").agg(F.max(F.struct("score", "node", "n_shingles")).alias("top"))
    central = central.select("band", F.col("top.node").alias("centre"), F.col("top.n_shingles").alias("centre_shingles"))
    around = stored(buckets.join(central, "band").where("node <> centre")
                    .select("node", "centre", "n_shingles", "centre_shingles").distinct(), "centres")
    sizes = F.col("n_shingles"), F.col("centre_shingles")
    able_pairs = around.where(100 * F.least(*sizes) >= percent * F.greatest(*sizes))  # others can't be similar enough
    found = _linked(texts, able_pairs.select(F.col("node").alias("a"), F.col("centre").alias("b")), shingle_words, percent)
    groups = stored(connected_components(links.unionByName(found)), "groups")
    found = _compare_outsiders(texts, around.drop("centre_shingles"), groups, shingle_words, percent)
    groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(found))
    return signed.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        (F.coalesce("component", "doc_id").eqNullSafe(F.col("doc_id"))).alias("kept"))


def keep_one_of_each(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without the near copies, with all their columns.

    Of rows that repeat a ``doc_id`` one stays; rows without ``doc_id`` all stay, unless their texts
    are equal.
    """
    groups = near_duplicate_groups(docs, shingle_words, percent)
    copies = stored(groups.where("NOT kept").select("doc_id").distinct(), "near_copies")
    kept = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    unnamed = F.when(F.col("doc_id").isNull(), F.xxhash64("text"))
    return kept.withColumn("_unnamed", unnamed).dropDuplicates(["doc_id", "_unnamed"]).drop("_unnamed")


def _linked(texts: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    # Stored first, so that Spark knows the size of the list and need not shuffle all texts for a short one.
    named = stored(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), "candidates")
    used = stored(texts.join(named, "doc_id", "left_semi"), "candidate_texts")
    left = pairs.join(used.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    both = left.join(used.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    found = both.select("a", "b", "text_a", "text_b").mapInArrow(
        _confirm(size, percent), "a long, b long")
    return stored(found.distinct(), "links")


def _open_centres(members: DataFrame) -> DataFrame:
    """Centres with members (``centre``, ``component``, ``n_shingles``) of several groups.

    Gives the largest group (``main``) and into how many blocks all members (``rows``) and those
    outside the largest group (``columns``) are dealt.
    """
    def blocks(docs: Column, shingles: Column) -> Column:
        return F.greatest(F.ceil(shingles / BLOCK), F.ceil(docs / BLOCK_DOCS)).cast("int")

    return members.groupBy("centre", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles")) \
        .groupBy("centre").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("groups"),
                               F.sum("n").alias("docs"), F.sum("shingles").alias("all"),
                               F.max(F.struct("n", "component", "shingles")).alias("top")) \
        .where("groups > 1") \
        .select("centre", "main", blocks(F.col("docs"), F.col("all")).alias("rows"),
                blocks(F.col("docs") - F.col("top.n"), F.col("all") - F.col("top.shingles")).alias("columns"))


def _compare_outsiders(texts: DataFrame, around: DataFrame, groups: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between members of one centre (``node``, ``centre``, ``n_shingles``) from different groups.

    Members outside a centre's largest group meet all its members. Both sides are dealt into blocks
    of about ``BLOCK`` shingles or ``BLOCK_DOCS`` documents at most, and each pair of blocks is compared on its own.
    """
    now = stored(around.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")), "members")
    open_ = now.join(stored(_open_centres(now), "open_centres"), "centre")

    def side(outer: bool, own: str, other: str) -> DataFrame:
        members = open_.where("component <> main") if outer else open_
        return members.select("centre", "node", "component", F.lit(outer).alias("outer"),
                              F.pmod(F.xxhash64("node"), F.greatest(own, F.lit(1))).cast("int").alias(own),
                              F.explode(F.sequence(F.lit(0), F.greatest(F.col(other) - 1, F.lit(0)))).alias(other))
    both = side(True, "columns", "rows").unionByName(side(False, "rows", "columns"))
    used = texts.join(stored(open_.select(F.col("node").alias("doc_id")).distinct(), "open_nodes"), "doc_id", "left_semi")

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        outer = block["outer"].to_numpy()
        names, group = block["node"].to_numpy(), block["component"].to_numpy()
        found, owner = text_shingles(pa.array(block["text"], pa.string()), size)
        counts = np.bincount(owner, minlength=len(block))
        known, which, times = np.unique(found, return_inverse=True, return_counts=True)
        common = np.cumsum(times > 1) - 1
        shared = times[which] > 1
        owner, column = owner[shared], common[which[shared]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        inside = np.zeros((int(outer.sum()), int((~outer).sum())), np.float32)
        place = np.where(outer, np.cumsum(outer), np.cumsum(~outer)) - 1
        for start in range(0, int(common[-1]) + 1 if len(common) else 0, 2048):
            a, b = np.searchsorted(column, [start, start + 2048])
            table = np.zeros((len(block), 2048), np.float32)
            table[owner[a:b], column[a:b] - start] = 1
            inside += table[outer] @ table[~outer].T
        union = counts[outer][:, None] + counts[~outer] - inside
        linked = (100 * inside >= percent * union) & (group[outer][:, None] != group[~outer]) & (inside > 0)
        left, right = np.nonzero(linked)
        links = pd.DataFrame({"a": names[outer][left], "b": names[~outer][right], "group": group[~outer][right]})
        return links.drop_duplicates(["a", "group"])[["a", "b"]]  # one link to a group is enough

    return stored(both.join(used.withColumnRenamed("doc_id", "node"), "node")
                  .groupBy("centre", "rows", "columns").applyInPandas(compare, "a long, b long"), "more_links")
