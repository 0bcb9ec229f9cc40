"""Structured Streaming jobs over folders of arriving Parquet files.

Every job keeps its progress and state in a checkpoint folder, runs with
``trigger(availableNow=True)`` (process what has arrived, then stop) and can be stopped and
restarted any number of times: a restart reads only files it has not processed, and sinks are
either Spark's exactly-once file sink or idempotent keyed stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.urls import url_site
from marketlens.operators.answers import accepted, conform_entries, parse_responses
from marketlens.operators.crawl import listing_cards
from marketlens.operators.pages import parse_article_pages, parse_listing_pages
from marketlens.streaming.sinks import KeyedStore, run_updates

# Keyed state outgrows memory; RocksDB keeps it on disk. A restarted stream keeps the store it began with.
STATE_STORE = ("spark.sql.streaming.stateStore.providerClass",
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
# Files read at once; what has arrived since the last run is usually fewer.
FILES = 1000


def _source(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def _run(spark: SparkSession, writer) -> None:
    """Process what has arrived, then stop."""
    before = spark.conf.get(STATE_STORE[0])
    spark.conf.set(*STATE_STORE)
    try:
        writer.trigger(availableNow=True).start().awaitTermination()
    finally:
        spark.conf.set(STATE_STORE[0], before)


ARTICLE_PAGE_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()), T.StructField("crawl_id", T.LongType()),
    T.StructField("url", T.StringType()), T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("html", T.StringType()),
])

LISTING_PAGE_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()), T.StructField("crawl_id", T.LongType()),
    T.StructField("seed_id", T.LongType()), T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("url", T.StringType()),
    T.StructField("requested_at", T.TimestampType()), T.StructField("model", T.StringType()),
    T.StructField("raw", T.StringType()), T.StructField("error", T.StringType()),
])


def ingest_article_pages(spark: SparkSession, source: str, sink: str, checkpoint: str,
                         files_per_batch: int = FILES) -> DataFrame:
    """Parse article page files as they arrive into a Parquet table, one row per good fetch.

    Pages are parsed where they arrive; a repeated fetch is then dropped by streaming
    de-duplication on ``fetch_id`` of the parsed rows (state kept in the checkpoint, no HTML in
    it), so a copy arriving in a later file is never written twice; no watermark is
    used, so rows out of time order are never dropped. Returns the sink table.
    """
    pages = _source(spark, source, ARTICLE_PAGE_SCHEMA, files_per_batch).where(
        F.col("status") == 200)
    parsed = parse_article_pages(pages, keep=("url", "fetched_at")).dropDuplicates(["fetch_id"])
    _run(spark, parsed.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .option("path", sink).outputMode("append"))
    return spark.read.parquet(sink)


def discover_links(spark: SparkSession, source: str, store: str, checkpoint: str,
                   files_per_batch: int = FILES) -> DataFrame:
    """Article links seen on listing fetches: first sighting and number of sightings per link.

    Pages are parsed where they arrive and repeated fetches are dropped by streaming
    de-duplication of their cards (no HTML in the state or the shuffle); the per-link aggregate is kept in
    state and each micro-batch's changed links replace their rows in a keyed store, so late
    fetches still lower ``first_seen`` and raise the count.
    """
    pages = _source(spark, source, LISTING_PAGE_SCHEMA, files_per_batch).where(F.col("status") == 200)
    cards = pages.select("fetch_id", "url", "fetched_at", "html").mapInPandas(
        _cards_with_meta(), "fetch_id bigint, card_pos int, fetched_at timestamp, link string") \
        .dropDuplicates(["fetch_id", "card_pos"])
    agg = cards.where(F.col("link").isNotNull()).groupBy("link").agg(
        F.min(F.struct("fetched_at", "fetch_id")).alias("first"),
        F.count(F.lit(1)).alias("n_sightings"))
    out = agg.select("link", F.col("first.fetched_at").alias("first_seen"),
                     F.col("first.fetch_id").alias("first_fetch_id"), "n_sightings")
    table = KeyedStore(store, ("link",))
    return run_updates(spark, table, lambda: _run(spark, out.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint).foreachBatch(table.write)))


def _cards_with_meta():
    from marketlens.operators.pages import LISTING_SELECTORS, _listing_rows

    def run(batches):
        import pandas as pd
        for pdf in batches:
            parsed = next(_listing_rows(iter([pdf[["fetch_id", "url", "html"]]]), LISTING_SELECTORS))
            times = dict(zip(pdf["fetch_id"], pdf["fetched_at"]))
            rows = [(fid, card["card_pos"], times[fid], card["link"]) for fid, cards in
                    zip(parsed["fetch_id"], parsed["cards"]) for card in cards]
            yield pd.DataFrame(rows, columns=["fetch_id", "card_pos", "fetched_at", "link"])
    return run


def trend_windows(spark: SparkSession, source: str, store: str, checkpoint: str,
                  files_per_batch: int = FILES) -> DataFrame:
    """Daily (UTC) counts of accepted answers naming each trend, updated as answers arrive.

    No watermark: a late answer still updates its day, so the result equals the batch count.
    """
    responses = _source(spark, source, RESPONSE_SCHEMA, files_per_batch)
    typed = conform_entries(accepted(parse_responses(responses)), extra=("response_id", "requested_at"))
    rows = typed.select("requested_at", F.explode(F.array_distinct("trends")).alias("trend"))
    agg = rows.groupBy(F.window("requested_at", "1 day").alias("w"), "trend").agg(
        F.count(F.lit(1)).alias("n_answers"))
    out = agg.select(F.col("w.start").alias("window_start"), "trend", "n_answers")
    table = KeyedStore(store, ("window_start", "trend"))
    return run_updates(spark, table, lambda: _run(spark, out.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint).foreachBatch(table.write)))


def upsert_answers(spark: SparkSession, source: str, store: str, checkpoint: str,
                   files_per_batch: int = FILES) -> DataFrame:
    """Keep the typed main table current: newest accepted answer per article id wins.

    Each micro-batch is merged into the keyed store; the merge keeps the greater
    ``(requested_at, response_id)``, so late older answers change nothing and replays are
    idempotent.
    """
    responses = _source(spark, source, RESPONSE_SCHEMA, files_per_batch)
    typed = conform_entries(accepted(parse_responses(responses)), extra=("response_id", "requested_at"))
    out = typed.select("article_id", "response_id", "requested_at", "sectors", "business",
                       "sentiment_score")
    table = KeyedStore(store, ("article_id",), order=("requested_at", "response_id"))
    return run_updates(spark, table, lambda: _run(spark, out.writeStream.outputMode("append").option(
        "checkpointLocation", checkpoint).foreachBatch(table.write)))


def failure_alerts(spark: SparkSession, listing_source: str, article_source: str, store: str,
                   checkpoint: str, min_fetches: int = 5, min_rate: float = 0.5,
                   files_per_batch: int = FILES) -> DataFrame:
    """Hourly windows per site whose fetches fail too often, from both fetch streams.

    Repeats of a fetch within one table are dropped by streaming de-duplication; hourly counts
    per site are kept in state (no watermark, so late fetches count in their own hour) and
    written to a keyed store; the alert condition is applied to the stored counts.
    """
    def fetches(folder: str, schema: T.StructType, kind: str) -> DataFrame:
        return _source(spark, folder, schema, files_per_batch).select(
            "fetch_id", "url", "status", "fetched_at").dropDuplicates(["fetch_id"]) \
            .withColumn("kind", F.lit(kind))
    both = fetches(listing_source, LISTING_PAGE_SCHEMA, "listing").unionByName(
        fetches(article_source, ARTICLE_PAGE_SCHEMA, "article"))
    agg = both.groupBy(url_site(F.col("url")).alias("site"),
                       F.window("fetched_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_fetches"), F.count_if(F.col("status") != 200).alias("n_failed"))
    out = agg.select("site", F.col("w.start").alias("window_start"), "n_fetches", "n_failed")
    table = KeyedStore(store, ("site", "window_start"))
    counts = run_updates(spark, table, lambda: _run(spark, out.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint).foreachBatch(table.write)))
    if counts is None:
        return spark.createDataFrame([], "site string, window_start timestamp, n_fetches bigint, "
                                         "n_failed bigint")
    return counts.where((F.col("n_fetches") >= min_fetches)
                        & (F.col("n_failed") / F.col("n_fetches") >= min_rate))


def listing_links_batch(listing_pages: DataFrame) -> DataFrame:
    """Batch form of :func:`discover_links`, for comparison."""
    pages = listing_pages.dropDuplicates(["fetch_id"])
    meta = pages.select("fetch_id", "crawl_id", "seed_id", "url", "status", "fetched_at")
    parsed = meta.join(parse_listing_pages(pages.where(F.col("status") == 200)), "fetch_id", "left")
    cards = listing_cards(parsed).where(F.col("link").isNotNull()).join(
        pages.select("fetch_id", "fetched_at"), "fetch_id")
    return cards.groupBy("link").agg(
        F.min(F.struct("fetched_at", "fetch_id")).alias("first"),
        F.count(F.lit(1)).alias("n_sightings")).select(
        "link", F.col("first.fetched_at").alias("first_seen"),
        F.col("first.fetch_id").alias("first_fetch_id"), "n_sightings")
