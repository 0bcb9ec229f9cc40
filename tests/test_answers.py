"""Model answers: acceptance, quarantine, flat export text and the typed main table."""

from __future__ import annotations

import json

import pytest

from marketlens.functions.labels import INSIGHT_FIELDS
from marketlens.operators import answers as A
from marketlens.plans import answer_jobs

RESP_DDL = "response_id bigint, url string, requested_at timestamp, model string, raw string, error string"


def responses(spark, rows):
    import datetime as dt
    full = [(i, url, dt.datetime(2025, 1, 1 + i % 20), "m", raw, err) for i, (url, raw, err) in enumerate(rows)]
    return spark.createDataFrame(full, RESP_DDL)


def test_accept_and_reject_reasons(spark):
    # Made-up model answers, including deliberately broken JSON.
    df = responses(spark, [
        ("u1", '```json\n{"a": 1}\n```', None),   # fenced object
        ("u2", "{bad", None),
        ("u3", "{}", None),
        ("u4", "[1]", None),
        ("u5", None, "timeout"),
        ("u6", ' {"a": NaN, "a": 2, "b": [1.50]} ', None),  # repeated key keeps the last value
        ("u7", '{"a": 1} trailing', None),
    ])
    acc = {r.url: r for r in A.parse_model_answers(df).collect()}
    rej = {r.url: r.reason for r in A.answer_rejects(df).collect()}
    assert set(acc) == {"u1", "u6"}
    assert acc["u6"].answer == '{"a":2,"b":[1.50]}' and acc["u6"].n_keys == 2
    assert rej == {"u2": "not_json", "u3": "empty_object", "u4": "not_object",
                   "u5": "call_failed", "u7": "not_json"}


def test_flatten_values(spark):
    answer = json.dumps({"keywords": ["a", "b"], "topics": [], "people": None,
                         "financial_metrics": [1.5, 2], "Business": "B2B", "business": "B2C",
                         "Market Gaps": "x", "summary": {"k": 1}})
    row = A.flatten_answers(responses(spark, [("u", answer, None)])).first()
    assert row.keywords == "a, b" and row.topics == "" and row.people == "0"
    assert row.organizations is None and row.financial_metrics == "1.5, 2"
    assert row.business == "B2B" and row.market_gaps == "x" and row.summary == '{"k":1}'


def test_conform_checks_ranges_and_labels(spark):
    answer = json.dumps({"sentiment_score": "0.5", "sentiment_percentage": 700,
                         "relevance_score": 0, "severity_score": "NaN",
                         "locations": "Lyon, France", "keywords": "a, None, ,b",
                         "sentiment_analysis": " positive ", "business": "None",
                         "sectors": "fintech ai", "financial_metrics": ["$1.5B", 2],
                         "people": ["N/A", "Ann"], "events": True})
    url = "https://www.n.example/2025/04/16/a/"
    row = A.conform_answers(responses(spark, [(url, answer, None)])).first()
    assert row.sentiment_score == 0.5 and row.sentiment_percentage is None
    assert row.relevance_score is None and row.severity_score is None
    assert row.locations == ["Lyon, France"] and row.keywords == ["a", "None", "b"]
    assert row.sentiment_analysis == "Positive" and row.business is None
    assert row.sectors == "Fintech AI" and [float(x) for x in row.financial_metrics] == [2.0]
    assert row.people == ["Ann"] and row.events is None
    assert row.violations == ["events", "financial_metrics", "relevance_score",
                              "sentiment_percentage", "severity_score"]
    import hashlib
    assert row.article_id == hashlib.md5(url.encode()).hexdigest()
    assert str(row.publication_date) == "2025-04-16" and row.source == "N"


def _python_parse(raw, error):
    """Brute-force acceptance rule: strip, remove fences, parse leniently."""
    if error is not None or raw is None:
        return "call_failed", None
    text = raw.strip().replace("```json", "").replace("```", "")
    try:
        value = json.loads(text)
    except ValueError:
        return "not_json", None
    if not isinstance(value, dict):
        return "not_object", None
    if not value:
        return "empty_object", None
    return None, value


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_acceptance_matches_brute_force(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    src = spark.read.parquet(f"{folder}/model_responses.parquet").collect()
    expected_acc, expected_rej = {}, {}
    for r in src:
        reason, value = _python_parse(r.raw, r.error)
        if reason is None:
            expected_acc[r.response_id] = len(value)
        else:
            expected_rej[r.response_id] = reason
    got_acc = {r.response_id: r.n_keys for r in answer_jobs.parse_model_answers(spark, folder).collect()}
    got_rej = {r.response_id: r.reason for r in answer_jobs.answer_rejects(spark, folder).collect()}
    assert got_acc == expected_acc
    assert got_rej == expected_rej
    assert len(got_acc) + len(got_rej) == len(src)


def test_flatten_matches_brute_force(spark, sf001):
    src = spark.read.parquet(f"{sf001}/model_responses.parquet").collect()
    got = {r.response_id: r for r in answer_jobs.flatten_answers(spark, sf001).collect()}
    for r in src:
        reason, value = _python_parse(r.raw, r.error)
        if reason is not None:
            continue
        norm = {}
        for k, v in value.items():
            norm.setdefault(k.lower().replace(" ", "_"), v)
        if "Business" in value:
            norm["business"] = value["Business"]
        row = got[r.response_id]
        for field in INSIGHT_FIELDS:
            v = norm.get(field, "<absent>")
            if v == "<absent>":
                want = None
            elif v is None:
                want = "0"
            elif isinstance(v, list):
                want = ", ".join(x if isinstance(x, str) else json.dumps(x) for x in v)
            elif isinstance(v, str):
                want = v
            elif isinstance(v, dict):
                want = json.dumps(v, separators=(",", ":"), ensure_ascii=False)
            else:
                want = json.dumps(v)
            assert row[field] == want, (r.response_id, field)


def test_latest_answer_counts(spark, sf001):
    latest = {r.url: r for r in answer_jobs.latest_answer_per_article(spark, sf001).collect()}
    src = spark.read.parquet(f"{sf001}/model_responses.parquet").collect()
    by_url = {}
    for r in src:
        by_url.setdefault(r.url, []).append(r)
    for url, rows in by_url.items():
        ok = [r for r in rows if _python_parse(r.raw, r.error)[0] is None]
        if not ok:
            assert url not in latest
            continue
        best = max(ok, key=lambda r: (r.requested_at, r.response_id))
        got = latest[url]
        assert got.response_id == best.response_id
        assert got.n_attempts == len(rows) and got.n_accepted == len(ok)
        assert got.n_failed == sum(r.error is not None for r in rows)


def test_model_call_health_balances(spark, sf001):
    for r in answer_jobs.model_call_health(spark, sf001).collect():
        assert r.n_calls == r.n_failed + r.n_unusable + r.n_accepted
