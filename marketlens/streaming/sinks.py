"""Keyed tables as a log of changes, for streams and batches that update a few rows at a time.

``<store>/changes/epoch=e`` holds only the rows that update ``e`` brought; a reader keeps one row per
key. Writing an update again, as a stream does after a failure, replaces its own folder with the
same rows. ``compact`` writes the current rows as ``<store>/base/epoch=e``, after which older changes
are no longer read.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.files import _hadoop_fs


@dataclass(frozen=True)
class KeyedStore:
    """A table with one row per ``keys``: the one with the greatest ``order``, or without it the last written."""

    path: str
    keys: tuple[str, ...]
    order: tuple[str, ...] = ()

    def write(self, batch: DataFrame, epoch: int) -> None:
        """Store one update; also a ``foreachBatch`` function. Its rows are combined per key first."""
        self._newest(batch, self.order).write.mode("overwrite").parquet(f"{self.path}/changes/epoch={epoch}")

    def append(self, batch: DataFrame) -> int:
        """Store a batch as the next update and return its number."""
        epoch = max(self._epochs(batch.sparkSession, "changes"), default=-1) + 1
        self.write(batch, epoch)
        return epoch

    def read(self, spark: SparkSession) -> DataFrame | None:
        """The current rows, or None if nothing was ever written."""
        base, changes = self._live(spark)
        parts = [spark.read.option("basePath", f"{self.path}/{kind}").parquet(*[f"{self.path}/{kind}/epoch={e}" for e in epochs])
                 for kind, epochs in (("base", base), ("changes", changes)) if epochs]
        if not parts:
            return None
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        return self._newest(rows, (*self.order, "epoch")).drop("epoch")

    def compact(self, spark: SparkSession, changes: int = 16) -> bool:
        """Rewrite the table once more than ``changes`` updates, and as many rows as it has, have come since the last time.

        So over time no row is rewritten more often than rows arrive. Returns whether it was done. Old folders
        stay for readers that still use them; deleting them is up to the owner of the store.
        """
        base, newer = self._live(spark)
        if len(newer) <= changes:
            return False
        sizes = [spark.read.parquet(*[f"{self.path}/{kind}/epoch={e}" for e in epochs]).count() if epochs else 0
                 for kind, epochs in (("base", base), ("changes", newer))]
        if sizes[1] < sizes[0]:
            return False
        self.read(spark).write.mode("overwrite").parquet(f"{self.path}/base/epoch={newer[-1]}")
        return True

    def _newest(self, rows: DataFrame, order: tuple[str, ...]) -> DataFrame:
        if not order:
            return rows.dropDuplicates(list(self.keys))
        best = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*rows.columns), F.struct(*order)).alias("row"))
        return best.select("row.*")

    def _live(self, spark: SparkSession) -> tuple[list[int], list[int]]:
        """The newest complete base, if any, and the complete changes after it."""
        base = self._epochs(spark, "base")[-1:]
        return base, [e for e in self._epochs(spark, "changes") if not base or e > base[0]]

    def _epochs(self, spark: SparkSession, kind: str) -> list[int]:
        fs, path = _hadoop_fs(spark, f"{self.path}/{kind}")
        if not fs.exists(path):
            return []
        done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        return sorted(int(status.getPath().getName().split("=", 1)[1]) for status in fs.listStatus(path)
                      if fs.exists(done(status.getPath(), "_SUCCESS")))


def run_updates(spark: SparkSession, store: KeyedStore, start: Callable[[], None]) -> DataFrame | None:
    """Run a stream that writes to ``store`` until it stops, compact the store if due, and read it."""
    start()
    store.compact(spark)
    return store.read(spark)
