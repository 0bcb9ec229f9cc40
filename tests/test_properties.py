"""Properties: bridge values are clean pieces of their cells, and results do not depend on how
the input is partitioned."""

from __future__ import annotations
from hypothesis import strategies as st
from marketlens.operators.answers import conform_answers

CELL = st.one_of(st.none(), st.text(alphabet=" ,\t\nabcXY-é", max_size=12))


def test_results_do_not_depend_on_partitioning(spark, sf001):
    src = spark.read.parquet(f"{sf001}/model_responses.parquet")
    one = sorted(map(repr, conform_answers(src.coalesce(1)).collect()))
    many = sorted(map(repr, conform_answers(src.repartition(7)).collect()))
    assert one == many
