"""Bridge tables from the typed main table: one row per article and list element."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.labels import TYPED_BRIDGE_FIELDS


def typed_bridges(typed: DataFrame, fields: tuple[str, ...] = TYPED_BRIDGE_FIELDS,
                  keys: tuple[str, ...] = ("response_id", "article_id")) -> DataFrame:
    """``(field, *keys, value)`` for every element of every list field, in one scan.

    The list columns are packed into one array of ``(field, values)`` pairs and exploded twice,
    so the main table is read once however many bridges are made.
    """
    present = [f for f in fields if f in typed.columns]
    pairs = typed.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("values")) for f in present])).alias("p"))
    return pairs.select(F.col("p.field").alias("field"), *keys,
                        F.explode(F.col("p.values")).alias("value"))


def element_rows(df: DataFrame, column: str, keys: tuple[str, ...], alias: str) -> DataFrame:
    """One row per element of an array column (NULL arrays give none)."""
    return df.select(*keys, F.explode(F.col(column)).alias(alias))
