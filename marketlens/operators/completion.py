"""A full insight row for every article, whether a model answered for it or not."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.labels import INSIGHT_FIELDS

# Known from the article itself, and columns that describe one judgement and stay together.
FROM_ARTICLE = ("article_id", "title", "link", "author", "publication_date", "source")
TONE = ("sentiment_score", "sentiment_percentage", "sentiment_analysis")


def completed_insights(made: DataFrame, answers: DataFrame) -> DataFrame:
    """Fill the gaps of the model's ``answers`` from the table ``made`` without a model.

    Both have one row per article, matched by ``link``; the result has a row for each of ``made``. A
    column takes the answer unless that is NULL or an empty list; lists are never mixed. The three columns
    of tone come from whichever side gave the score. ``answered`` tells whether there was an answer, and
    ``from_text`` names, sorted, the filled columns that came from ``made``.
    """
    types = dict(answers.dtypes)
    fields = [name for name in INSIGHT_FIELDS if name not in FROM_ARTICLE]
    rows = made.select(*FROM_ARTICLE, F.struct(*[
        F.col(name) if name in made.columns else F.lit(None).cast(types[name]).alias(name) for name in fields]).alias("text")) \
        .join(answers.select("link", F.struct(*fields).alias("answer")), "link", "left")

    def filled(value: Column, name: str) -> Column:
        return value.isNotNull() & (F.size(value) > 0) if types[name].startswith("array") else value.isNotNull()
    columns, taken = [], []
    for name in fields:
        answer, text = F.col("answer")[name], F.col("text")[name]
        good = F.col("answer")["sentiment_score"].isNotNull() if name in TONE else filled(answer, name)
        columns.append(F.when(good, answer).otherwise(text).alias(name))
        taken.append(F.when(~good & filled(text, name), F.lit(name)))
    return rows.select(*FROM_ARTICLE, *columns, F.col("answer").isNotNull().alias("answered"),
                       F.array_sort(F.array_compact(F.array(*taken))).alias("from_text"))
