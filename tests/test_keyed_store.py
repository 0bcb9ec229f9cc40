"""Keyed tables: small updates write few rows, repeated ones change nothing, compaction keeps the content."""

from __future__ import annotations

from marketlens.streaming.sinks import KeyedStore

ROW = "k long, at long, v string"


def content(spark, store: KeyedStore) -> dict:
    rows = store.read(spark).collect()
    assert len({row.k for row in rows}) == len(rows)
    return {row.k: row.v for row in rows}


def test_small_update_writes_only_its_rows(spark, scratch):
    store = KeyedStore(f"{scratch}/t", ("k",))
    assert store.read(spark) is None
    store.write(spark.range(5000).selectExpr("id AS k", "0L AS at", "'old' AS v"), 0)
    store.write(spark.createDataFrame([(3, 1, "new"), (9000, 1, "new")], ROW), 1)
    assert spark.read.parquet(f"{scratch}/t/changes/epoch=1").count() == 2
    found = content(spark, store)
    assert len(found) == 5001 and {k for k, v in found.items() if v == "new"} == {3, 9000}


def test_repeated_and_late_updates_change_nothing(spark, scratch):
    store = KeyedStore(f"{scratch}/t", ("k",), order=("at",))
    first, second = [(1, 5, "a"), (1, 9, "b"), (2, 1, "c")], [(1, 7, "late"), (2, 2, "d")]
    store.write(spark.createDataFrame(first, ROW), 0)
    store.write(spark.createDataFrame(second, ROW), 1)
    expected = {1: "b", 2: "d"}
    assert content(spark, store) == expected
    store.write(spark.createDataFrame(second, ROW), 1)
    assert store.append(spark.createDataFrame(first, ROW)) == 2
    assert content(spark, store) == expected


def test_compaction_waits_for_enough_changes(spark, scratch):
    store = KeyedStore(f"{scratch}/t", ("k",))
    for turn in range(4):
        store.append(spark.createDataFrame([(turn % 2, turn, f"v{turn}")], ROW))
    assert not store.compact(spark, changes=4) and store.compact(spark, changes=3)
    assert not store.compact(spark, changes=0)
    store.write(spark.createDataFrame([(1, 3, "v3")], ROW), 3)  # a repeated update that the new base already has
    assert content(spark, store) == {0: "v2", 1: "v3"}
    assert store.append(spark.createDataFrame([(0, 9, "v9")], ROW)) == 4
    assert content(spark, store) == {0: "v9", 1: "v3"}
