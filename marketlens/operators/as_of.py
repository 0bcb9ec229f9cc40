"""As-of matches: the state that held when something happened."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def as_of_join(events: DataFrame, states: DataFrame, key: str, at: str, state: str) -> DataFrame:
    """Add to each row of ``events`` the latest ``state`` of its ``key`` at or before its time ``at``.

    ``states`` has ``key``, ``at`` and ``state``; of states with the same time the greatest counts.
    Events without an earlier state, or with a null key or time, get NULL.

    Both tables are read in one order, day by day, so a key with very many states isn't
    ordered in one task: within a day the last state before the event holds, and otherwise the last
    one of the nearest day before it that has any.
    """
    day = F.date_trunc("day", F.col(at))
    happened = events.select(F.struct(*events.columns).alias("event"), key, at, day.alias("day"))
    held = states.dropna(subset=[key, at, state]).select(key, at, F.struct(at, state).alias("held"), day.alias("day"))
    order = Window.partitionBy(key, "day").orderBy(at, F.col("event").isNotNull(), "held") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matched = happened.unionByName(held, allowMissingColumns=True) \
        .withColumn("held", F.last("held", ignorenulls=True).over(order)).where("event IS NOT NULL")
    days = held.groupBy(key, "day").agg(F.max("held").alias("closing")) \
        .unionByName(happened.select(key, "day").distinct(), allowMissingColumns=True) \
        .groupBy(key, "day").agg(F.max("closing").alias("closing"))
    before = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(key, "day", F.last("closing", ignorenulls=True).over(before).alias("opening"))
    return matched.join(days, [key, "day"], "left").select(
        "event.*", F.coalesce("held", "opening")[state].alias(state))
