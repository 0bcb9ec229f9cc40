"""One bad row among good ones must not stop a job. All answers and pages here are made up."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import functions as F

from marketlens.functions import answer_json
from marketlens.functions.answer_json import compact, parse_answer
from marketlens.operators.enrich import money_amounts
from marketlens.operators.inference import request_insights
from marketlens.sources.files import publish_tables


def test_half_surrogates_and_deep_nesting_in_answers():
    cut_off = parse_answer('{"title": "party \\ud83d"}', None)
    assert cut_off["reason"] is None
    cut_off["answer"].encode()
    deep = parse_answer('{"a": ' + "[" * 600 + "]" * 600 + "}", None)
    assert deep["reason"] is None and deep["answer"].count("[") == 600
    value = {"a": [1, {"b": None}, "x"], "c": True, "d": {}, "e": []}
    assert json.loads(compact(value)) == value and " " not in compact(value)


def test_oversized_amount_is_null(spark):
    rows = spark.createDataFrame([("$" + "9" * 45 + " and $5 million",), ("$2 billion",)], "t string")
    found = [r[0] for r in rows.select(money_amounts(F.col("t"))).collect()]
    assert [[None if x is None else float(x) for x in r] for r in found] == [[None, 5.0], [2000.0]]


def test_unstorable_reply_and_stopped_run(spark, scratch):
    prompts = spark.createDataFrame([(str(i), f"u{i}", f"p{i}") for i in range(12)], "article_id string, url string, prompt string")

    def first():
        def model(prompt):
            if prompt == "p3":
                return "\ud83d"
            return "{}"
        return model
    out = {r.url: r for r in request_insights(prompts, first, f"{scratch}/answers", 0, 2, wave=5).collect()}
    assert len(out) == 12 and out["u3"].raw is None and "UnicodeEncodeError" in out["u3"].error
    runs = spark.read.parquet(f"{scratch}/answers")
    again = request_insights(prompts, lambda: lambda prompt: "again", f"{scratch}/answers", 0, 2).collect()
    assert {r.url for r in again if r.raw == "again"} == {"u3"} and runs.count() == 12


def test_failed_publish_keeps_the_old_table(spark, scratch):
    def broken():
        return spark.range(3).select(F.raise_error(F.lit("broken on purpose")).alias("x"))
    good = publish_tables(spark, [("A", lambda: spark.range(5))], f"{scratch}/live", f"{scratch}/staging").collect()
    bad = publish_tables(spark, [("A", broken)], f"{scratch}/live", f"{scratch}/staging").collect()
    assert good[0].status == "written" and bad[0].status == "failed"
    assert spark.read.parquet(f"{scratch}/live/a").count() == 5
    publish_tables(spark, [("A", lambda: spark.range(7))], f"{scratch}/live", f"{scratch}/staging")
    assert spark.read.parquet(f"{scratch}/live/a").count() == 7


def test_answers_are_parsed_a_few_at_a_time():
    """However many answers Spark sends at once, only some are held as parsed values."""
    raw = pa.array(['{"title": "made up", "n": 5}', None, "no json"] * 1000)
    parts = list(answer_json._parse_answers_udf.func(iter([(raw, pa.nulls(len(raw), pa.string()))])))
    assert max(map(len, parts)) <= 256
    reasons = [row["reason"] for part in parts for row in part.to_pylist()]
    assert reasons == [None, "call_failed", "not_json"] * 1000
