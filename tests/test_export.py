"""Flat export: typed reading, splitting into bridges, CSV round trips and publishing."""

from __future__ import annotations

import pytest
from marketlens.sources import files


def export_df(spark, rows, cols=("article_id", "link", "funding_rounds", "people", "sentiment_score")):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))


def test_bridge_csv_round_trip_keeps_text(spark, scratch):
    text = 'q "quoted", line\nbreak é'
    df = export_df(spark, [("1", "l", "Seed", None, None)])
    bridges = spark.createDataFrame([("people", "1", text), ("people", None, "b")],
                                    "field string, article_id string, value string")
    paths = files.write_bridges(bridges, scratch, ("people", "events"))
    back = files.read_csv_text(spark, paths["people"]).collect()
    assert sorted(((r.article_id, r.people) for r in back), key=repr) == sorted(
        [("1", text), (None, "b")], key=repr)
    import glob
    raw = open(sorted(glob.glob(f"{paths['people']}/part-*.csv"))[0], encoding="utf-8").read()
    assert raw.startswith("﻿article_id,people")
    empty_parts = glob.glob(f"{paths['events']}/part-*.csv")
    assert any(open(p, encoding="utf-8").read().startswith("﻿article_id,events") for p in empty_parts)


def test_publish_continues_after_failure(spark, scratch):
    good = spark.createDataFrame([(1,)], "a int")

    def broken():
        raise RuntimeError("made-up failure")
    out = files.publish_tables(spark, [("A", lambda: good), ("B", broken), ("C", None), ("D", lambda: good)],
                               scratch, f"{scratch}/_staging")
    assert [(r.name, r.status) for r in out.collect()] == [
        ("A", "written"), ("B", "failed"), ("C", "skipped"), ("D", "written")]


def test_flat_csv_round_trip(spark, scratch, sf001):
    from marketlens.plans.answer_jobs import answers_to_flat_export, flatten_answers
    back = answers_to_flat_export(spark, sf001, out=scratch)
    want = flatten_answers(spark, sf001).select(*back.columns)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
