"""Shards that all hold the same mixture of sources, by stratified interleaving."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlens.session import stored


def interleaved_shards(docs: DataFrame, shards: int = 8, seed: int = 17) -> DataFrame:
    """Deal all rows of ``docs`` (``doc_id``, ``text``, ``source``) into ``shards`` shards.

    The rows of each source are shuffled by a seeded hash and ranked; rank over size places a row
    between 0 and 1, and the table in the order of these fractions is cut into equal runs. So
    shard sizes differ by at most one row, and a source's share of any two shards by two rows.

    Ranks are counted in hash buckets with the sizes of earlier buckets added, so no source,
    however large, is ordered in one task. Returns ``doc_id``, ``source``, ``size`` (UTF-8 bytes
    plus 1), ``text_crc32``, ``shard`` and ``slot`` (place in the shard, from 0). Null sources
    form a source of their own, a null text counts as empty, repeated rows each get a slot, and an
    empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        "doc_id", "source", F.octet_length(text).cast("long").alias("octets"), F.crc32(text).alias("text_crc32"),
        F.xxhash64("source").alias("stratum"), F.xxhash64(F.lit(seed), "doc_id", text).alias("turn")), "rows")
    total = rows.count()
    buckets = max(1, total // max(1000, int(total ** 0.5)))

    rows = rows.withColumn("bucket", F.pmod("turn", F.lit(buckets)))
    sizes = rows.groupBy("stratum", "bucket").agg(F.count("*").alias("n"))
    by_source = Window.partitionBy("stratum")
    sizes = stored(sizes.select(
        "stratum", "bucket", F.sum("n").over(by_source).alias("of"),
        (F.sum("n").over(by_source.orderBy("bucket")) - F.col("n")).alias("before")), "source_buckets")
    inside = Window.partitionBy("stratum", "bucket").orderBy("turn", "doc_id", "text_crc32")
    ranked = rows.withColumn("rank", F.row_number().over(inside)).join(sizes, ["stratum", "bucket"]) \
        .withColumn("fraction", (F.col("before") + F.col("rank") - 0.5) / F.col("of")) \
        .withColumn("bucket", F.floor(F.col("fraction") * buckets))
    ranked = stored(ranked.drop("before", "rank", "of", "turn"), "ranked_rows")

    sizes = ranked.groupBy("bucket").agg(F.count("*").alias("n"))
    sizes = sizes.select("bucket", (F.sum("n").over(Window.orderBy("bucket")) - F.col("n")).alias("before"))
    inside = Window.partitionBy("bucket").orderBy("fraction", "stratum")
    placed = ranked.withColumn("rank", F.row_number().over(inside)).join(sizes, "bucket") \
        .withColumn("place", F.col("before") + F.col("rank") - 1) \
        .withColumn("shard", F.expr(f"place * {shards} div {max(total, 1)}").cast("int"))
    start = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return placed.select("doc_id", "source", (F.col("octets") + 1).alias("size"), "text_crc32", "shard",
                         (F.col("place") - start).alias("slot"))
