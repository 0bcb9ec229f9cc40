"""Jobs over stored model calls (``model_responses``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.labels import INSIGHT_FIELDS, PUBLISHED_NAMES, TYPED_BRIDGE_FIELDS
from marketlens.operators import answers as A
from marketlens.operators.bridges import typed_bridges
from marketlens.operators.call_queue import reanalysis_queue as queue_calls
from marketlens.plans.export_jobs import publish_typed
from marketlens.session import scratch_path, stored
from marketlens.sources import files
from marketlens.sources.tables import load
from marketlens.streaming.sinks import KeyedStore


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "model_responses")


def parse_model_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted answers as compact JSON objects with their key counts."""
    return A.parse_model_answers(_responses(spark, folder))


def answer_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Calls that failed or gave no usable object, with the reason."""
    return A.answer_rejects(_responses(spark, folder))


def flatten_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Flat text row per accepted answer as the export writes it."""
    return A.flatten_answers(_responses(spark, folder))


def answers_to_flat_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The flatten job: write the flat CSV export (and the rejects quarantine), read it back.

    Writes ``<out>/main`` (CSV with header, overwriting) and ``<out>/rejects`` (Parquet).
    """
    out = out or scratch_path(spark, "flat_export")
    responses = _responses(spark, folder)
    flat = A.flatten_answers(responses).drop("response_id")
    files.write_main_csv(flat, f"{out}/main")
    A.answer_rejects(responses).write.mode("overwrite").parquet(f"{out}/rejects")
    back = files.read_csv_text(spark, f"{out}/main", list(INSIGHT_FIELDS))
    return back.select("article_id", "title", "link", "author", "summary", "keywords",
                       "sentiment_score", "business", "funding_rounds", "financial_metrics",
                       "sectors", "market_gaps")


def conform_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Typed main table with range and label checks and recorded violations."""
    return A.conform_answers(_responses(spark, folder))


def latest_answer_per_article(spark: SparkSession, folder: str) -> DataFrame:
    """Newest accepted answer per article URL with its attempt history."""
    return A.latest_answer_per_article(_responses(spark, folder))


def answer_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Schema drift report over accepted answers."""
    return A.answer_key_profile(_responses(spark, folder))


def model_call_health(spark: SparkSession, folder: str) -> DataFrame:
    """Daily call outcomes per model."""
    return A.model_call_health(_responses(spark, folder))


def typed_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of all accepted answers, with ``requested_at`` kept for ordering."""
    return A.conform_answers(_responses(spark, folder), keep=("response_id", "requested_at"))


def current_answers(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Typed row of the newest accepted answer of each article URL, with all or some columns."""
    return A.current_answers(typed_answers(spark, folder), columns)


def bridge_tables_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Twelve bridges from the typed main table, one scan for all fields."""
    return typed_bridges(A.conform_answers(_responses(spark, folder)))


def publish_model_insights(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish the current answers and their twelve bridges; one row per table as read back.

    ``status`` is ``failed`` where storing a table raised an error; its counts are then NULL and
    the other tables are still published.
    """
    root = root or scratch_path(spark, "published_answers")
    main = stored(current_answers(spark, folder), "current_answers")
    bridges = stored(typed_bridges(main, keys=("article_id",)), "answer_bridges")
    outcome = {r["name"]: r["status"] for r in publish_typed(main, bridges, TYPED_BRIDGE_FIELDS, root).collect()}
    counts = []
    for position, name in enumerate(PUBLISHED_NAMES, 1):
        row = (position, name, outcome[name], None, None, None)
        if outcome[name] == "written":
            table = spark.read.parquet(files.published_folder(root, name))
            values = F.lit(None) if name == "Main" else F.count_distinct(table.columns[-1])
            row = (*row[:3], *table.agg(F.count("*"), F.count_distinct("article_id"), values).first())
        counts.append(row)
    return spark.createDataFrame(
        counts, "position int, name string, status string, n_rows bigint, n_articles bigint, n_values bigint")


def reanalysis_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Articles that need a model call now, with the reason and the fetch to send."""
    return queue_calls(load(spark, folder, "article_pages"), load(spark, folder, "model_responses"))


def merge_answer_batches(spark: SparkSession, batches: list[DataFrame], store: str) -> DataFrame:
    """Merge typed answer batches, in order, into the main table stored at ``store``.

    Each batch is merged by ``article_id``; a newer answer (``requested_at``, then
    ``response_id``) replaces the stored row, other rows are inserted or kept.
    """
    table = KeyedStore(store, ("article_id",), order=("requested_at", "response_id"))
    for batch in batches:
        table.append(batch)
    table.compact(spark)
    return table.read(spark)
