"""Distributed batch inference: one model call per article, stored before any reuse.

The caller supplies ``model_factory``: a picklable zero-argument function that builds a model
(a function from prompt text to answer text) once per task. Calls are spread over
``partitions`` tasks; inside a task they are spaced at least ``min_interval`` seconds apart, so
the request rate is bounded by ``partitions / min_interval``. A failed call is recorded with its
message and affects only its own row.

Answers are appended to a store folder (one sub-folder per run) before anything reads them, so
retries of later stages never call the model again, and a rerun asks only the articles without a
stored success.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import stored
from marketlens.sources.files import path_exists

ANSWER_SCHEMA = ("article_id string, url string, raw string, error string, "
                 "requested_at timestamp, run_id string")


def _call_batches(model_factory: Callable[[], Callable[[str], str]], min_interval: float,
                  run_id: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = model_factory()
        last = None
        for pdf in batches:
            raws, errors, times = [], [], []
            for prompt in pdf["prompt"]:
                if last is not None and min_interval > 0:
                    wait = min_interval - (time.monotonic() - last)
                    if wait > 0:
                        time.sleep(wait)
                last = time.monotonic()
                times.append(pd.Timestamp.now(tz="UTC"))
                try:
                    raw = model(prompt)
                    raw.encode()  # a reply that can't be stored is a failure of its own row
                    raws.append(raw)
                    errors.append(None)
                except Exception as exc:  # a failed call is stored as this row's error
                    raws.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"article_id": pdf["article_id"], "url": pdf["url"], "raw": raws,
                                "error": errors, "requested_at": times, "run_id": run_id})
    return run


def stored_answers(spark: SparkSession, store: str) -> DataFrame | None:
    if not path_exists(spark, store):
        return None
    return spark.read.schema(ANSWER_SCHEMA).parquet(store)


def request_insights(prompts: DataFrame, model_factory: Callable[[], Callable[[str], str]],
                     store: str, min_interval: float = 2.0, partitions: int | None = None,
                     wave: int = 10_000) -> DataFrame:
    """Ask the model for every prompt without a stored success; return one row per article.

    ``prompts`` has ``article_id``, ``url`` and ``prompt``. The result holds, per URL, its stored
    success (the earliest, unchanged by reruns) or else its latest failure. Answers are stored after
    every ``wave`` prompts or so, so a stopped run loses no more than that.
    """
    spark = prompts.sparkSession
    existing = stored_answers(spark, store)
    todo = prompts
    if existing is not None:
        done = existing.where(F.col("error").isNull() & F.col("raw").isNotNull()).select("url")
        todo = prompts.join(done, "url", "left_anti")
    n = partitions or spark.sparkContext.defaultParallelism
    run_id = uuid.uuid4().hex[:12]
    todo = stored(todo.select("article_id", "url", "prompt"), "prompts")
    waves = -(-todo.count() // wave)
    for number in range(waves):
        turn = todo.where(F.pmod(F.xxhash64("url"), F.lit(waves)) == number)
        answered = turn.repartition(n).mapInPandas(_call_batches(model_factory, min_interval, run_id), ANSWER_SCHEMA)
        answered.write.mode("append").partitionBy("run_id").parquet(store)
    if not waves and existing is None:
        return latest_outcomes(spark.createDataFrame([], ANSWER_SCHEMA))
    return latest_outcomes(stored_answers(spark, store))


def latest_outcomes(answers: DataFrame) -> DataFrame:
    """Per URL: the earliest stored success, else the latest failure."""
    ok = F.col("error").isNull() & F.col("raw").isNotNull()
    key = F.struct(ok.alias("ok"), F.when(ok, -F.unix_micros("requested_at"))
                   .otherwise(F.unix_micros("requested_at")).alias("t"))
    best = answers.groupBy("url").agg(F.max_by(
        F.struct("article_id", "raw", "error", "requested_at"), key).alias("b"))
    return best.select(F.col("b.article_id").alias("article_id"), "url", F.col("b.raw").alias("raw"),
                       F.col("b.error").alias("error"), F.col("b.requested_at").alias("requested_at"))
