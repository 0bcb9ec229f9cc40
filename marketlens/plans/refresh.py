"""The extraction job and the scheduled end-to-end refresh.

Stages pass data through stored tables, never through the Spark driver: crawl output, stored model
answers, the flat CSV export, the bridge CSVs and the published tables all live under one
output folder, so a failed stage leaves every earlier output in place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.labels import INSIGHT_FIELDS
from marketlens.operators import answers as A
from marketlens.operators.articles import article_identity, prompt_texts
from marketlens.operators.inference import latest_outcomes, request_insights, stored_answers
from marketlens.plans.crawl_jobs import crawl_full_articles
from marketlens.plans.export_jobs import publish_export, split_export
from marketlens.sources import files
from marketlens.sources.tables import load

Model = Callable[[str], str]


def answers_as_responses(outcomes: DataFrame) -> DataFrame:
    """Stored answers in the shape of ``model_responses`` (id derived from the URL)."""
    return outcomes.select(F.xxhash64("url").alias("response_id"), "url", "requested_at", "raw",
                           "error")


def extract_insights(spark: SparkSession, folder: str, model_factory: Callable[[], Model],
                     out: str, min_interval: float = 2.0, partitions: int | None = None) -> DataFrame:
    """Ask the model once per article and store every answer or failure under ``out/answers``.

    Then writes the flat CSV export (``out/flat``) and the typed main table (``out/main``) from
    the stored answers. Returns ``(article_id, url, raw, error)`` per article.
    """
    identity = article_identity(load(spark, folder, "scraped_articles"))
    prompts = prompt_texts(identity)
    outcomes = request_insights(prompts, model_factory, f"{out}/answers", min_interval, partitions)
    responses = answers_as_responses(outcomes)
    flat_export(responses, f"{out}/flat")
    A.conform_answers(responses).write.mode("overwrite").parquet(f"{out}/main")
    return outcomes.select("article_id", "url", "raw", "error")


def flat_export(responses: DataFrame, path: str) -> DataFrame:
    """Write the flat CSV export of accepted answers (overwriting) and return it read back."""
    spark = responses.sparkSession
    files.write_main_csv(A.flatten_answers(responses).drop("response_id"), path)
    return files.read_csv_text(spark, path, list(INSIGHT_FIELDS))


def scheduled_refresh(spark: SparkSession, folder: str, model_factory: Callable[[], Model],
                      out: str, as_of: str, days: int = 30, min_interval: float = 2.0) -> DataFrame:
    """Run crawl, extract, flatten, split and publish in order, stopping at the first failure.

    Returns ``(position, stage, status, n_rows)``: ``ok`` stages with their output row count,
    the first failing stage as ``failed`` and every later one as ``not_run``.
    """
    def crawl():
        return crawl_full_articles(spark, folder, days=days, as_of=as_of, out=f"{out}/crawl",
                                   run_date=as_of[:10])

    def extract():
        return extract_insights(spark, folder, model_factory, f"{out}/extract", min_interval)

    def flatten():
        answers = stored_answers(spark, f"{out}/extract/answers")
        if answers is None:
            raise FileNotFoundError("no stored answers")
        return flat_export(answers_as_responses(latest_outcomes(answers)), f"{out}/flat")

    def split():
        return split_export(files.read_csv_text(spark, f"{out}/flat"), f"{out}/bridges")

    def publish():
        return publish_export(files.read_csv_text(spark, f"{out}/flat"), f"{out}/published")

    stages = [("crawl", crawl), ("extract", extract), ("flatten", flatten), ("split", split),
              ("publish", publish)]
    rows, failed = [], False
    for position, (name, run) in enumerate(stages, start=1):
        if failed:
            rows.append((position, name, "not_run", None))
            continue
        try:
            rows.append((position, name, "ok", run().count()))
        except Exception:  # the first failing stage stops the refresh
            failed = True
            rows.append((position, name, "failed", None))
    return spark.createDataFrame(rows, "position int, stage string, status string, n_rows bigint")
