"""Array files of articles and insights, and publishing with all bridges. All records are made up."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from marketlens.functions.answer_json import ArrayReader, _Number, compact
from marketlens.plans import answer_jobs, archive_jobs, article_jobs
from marketlens.sources.json_arrays import read_json_arrays


def test_bad_files_and_elements_are_set_aside(spark, tmp_path):
    source = tmp_path / "in"
    source.mkdir()
    article = {"url": "https://a.example/1/", "tags": ["x", "y"], "content": "a\tb\n€"}
    (source / "one.json").write_text(json.dumps([article, {**article, "body": None}], indent=2), "utf-8")
    (source / "two.json").write_text(json.dumps([article, None, 7, {}, []], indent=2), "utf-8")
    (source / "cut.json").write_text(json.dumps([article] * 3)[:90], "utf-8")
    found = archive_jobs.import_crawl_archive(spark, str(source), str(tmp_path / "out")).collect()
    assert [(r.url, r.tags, r.content, r.body) for r in found] == [(article["url"], ["x", "y"], article["content"], None)]
    aside = spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()
    assert sorted((r.reason, r.element) for r in aside if r.element) == [
        ("empty_object", "{}"), ("not_object", "7"), ("not_object", "[]"), ("not_object", "null")]
    assert [r.file.rsplit("/", 1)[1] for r in aside if r.reason == "not_an_array"] == ["cut.json"]
    with pytest.raises(AnalysisException):
        archive_jobs.import_crawl_archive(spark, str(tmp_path / "none"), str(tmp_path / "out"))


@pytest.mark.parametrize("text, right", [
    ('[]', True), (' [ {"a": "}{]["} , 1.50, "}" ]\n', True), ('\ufeff[{"a": {"b": {}}}]', True), ('[NaN, {"a": "\\"}"}]', True),
    ('', False), ('{}', False), ('[{"a": 1}', False), ('[{"a": 1}]}', False), ('[{"a": 1},]', False), ('[{"a": 1} {"a": 1}]', False),
    ('[{"a": 1}] []', False), ('[{"a": "}', False), ('[,{"a": 1}]', False), ('[{"a": 1}}', False), ('[{"a": tru}, {}]', False)])
def test_arrays_are_read_piece_by_piece(text, right):
    reader, pieces = ArrayReader(least=1), text.split("}")
    found = [element for piece in pieces[:-1] for element in reader.feed(piece + "}")] + reader.finish(pieces[-1])
    assert reader.ok == right
    if right:
        assert [compact(element) for element in found] == [compact(element) for element in json.loads(
            text.lstrip("\ufeff"), parse_float=_Number, parse_int=_Number, parse_constant=_Number)]


def test_large_and_damaged_files_are_cut_at_braces(spark, tmp_path):
    rows = [{"n": n, "text": "a } b ü " * (n % 50), "deep": {"x": [{}]}} for n in range(4000)]
    (tmp_path / "large.json").write_text(json.dumps(rows, ensure_ascii=False), "utf-8")
    (tmp_path / "brace.json").write_text(json.dumps(rows[:3]) + "}", "utf-8")
    (tmp_path / "cut.json").write_text(json.dumps(rows)[:-1], "utf-8")
    (tmp_path / "empty.json").write_text("")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        objects, aside = read_json_arrays(spark, str(tmp_path))
        assert sorted((json.loads(r.answer) for r in objects.collect()), key=lambda row: row["n"]) == rows
        assert sorted((r.file.rsplit("/", 1)[1], r.reason) for r in aside.collect()) == [
            (name, "not_an_array") for name in ("brace.json", "cut.json")]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_stored_answers_keep_number_text(spark, tmp_path):
    (tmp_path / "in.json").write_text('[{"Title": "T", "relevance_score": 1.50, "severity_score": NaN}, {"title": null}]')
    rows = archive_jobs.import_insight_archive(spark, str(tmp_path / "in.json"), str(tmp_path / "out")).collect()
    assert sorted((r.title, r.relevance_score, r.severity_score) for r in rows if r.severity_score) == [("T", "1.50", "NaN")]
    assert len(rows) == 2


def test_published_bridges_belong_to_current_answers(spark, sf001, tmp_path):
    rows = answer_jobs.publish_model_insights(spark, sf001, str(tmp_path)).collect()
    assert [r.position for r in rows] == list(range(1, 14)) and {r.status for r in rows} == {"written"}
    main = answer_jobs.current_answers(spark, sf001)
    assert (rows[0].n_rows, rows[0].n_values) == (main.count(), None)
    gaps = main.select("article_id", F.explode("market_gaps").alias("value"))
    found = next(r for r in rows if r.name == "Market Gaps")
    assert (found.n_rows, found.n_values) == (gaps.count(), gaps.select("value").distinct().count())
    again = answer_jobs.publish_model_insights(spark, sf001, str(tmp_path)).collect()
    assert again == rows


def test_model_free_tables_are_published(spark, sf0001, tmp_path):
    main = article_jobs.model_free_enrichment(spark, sf0001, str(tmp_path))
    published = spark.read.parquet(str(tmp_path / "published" / "keywords"))
    assert published.count() == main.select(F.explode("keywords")).count()
    assert (tmp_path / "bridges" / "topics").is_dir() and spark.read.parquet(str(tmp_path / "published" / "main")).count() == main.count()
