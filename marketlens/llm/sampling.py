"""Bounded, repeatable samples of rows for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import stored

_PARTS = 1_000_000


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a third of them, by the CRC-32 of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def bounded_sample(rows: DataFrame, group: str, most: int, by: str) -> DataFrame:
    """About ``most`` rows of each value of ``group`` (all, where there are fewer), by a hash of ``by``."""
    share = rows.groupBy(group).agg((F.lit(float(most)) / F.count("*")).alias("_share"))
    return rows.join(stored(share, "sample_shares"), group) \
        .where(F.pmod(F.xxhash64(by), F.lit(_PARTS)) < F.col("_share") * _PARTS).drop("_share")
