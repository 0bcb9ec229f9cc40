"""Dashboard reports over the current typed answers (one row per article URL).

Every report is a grouped aggregation; ranked outputs use ``row_number`` windows with a rank
limit, which Spark evaluates as a partial top-k before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.text import words
from marketlens.functions.times import utc_date
from marketlens.operators.enrich import funding_rounds
from marketlens.operators.learn import canonical_sector

# Answer fields that hold names an article should mention.
NAME_FIELDS = ("people", "organizations", "locations", "products", "events", "investors")


def market_gaps_by_sector(current: DataFrame, k: int = 5) -> DataFrame:
    rows = current.where(F.col("sectors").isNotNull()).select(
        F.col("sectors").alias("sector"), "article_id", "severity_score",
        F.explode(F.array_distinct("market_gaps")).alias("gap"))
    agg = rows.groupBy("sector", "gap").agg(
        F.count_distinct("article_id").alias("n_articles"),
        F.avg("severity_score").alias("mean_severity"))
    w = Window.partitionBy("sector").orderBy(
        F.desc("n_articles"), F.desc_nulls_last("mean_severity"), F.asc("gap"))
    ranked = agg.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("sector", F.col("rank").cast("int"), "gap", "n_articles", "mean_severity")


def weekly_trend_change(current: DataFrame) -> DataFrame:
    """Weekly article counts per trend, gaps filled with 0, and the change from the prior week."""
    rows = current.where(F.col("publication_date").isNotNull()).select(
        "article_id", F.date_trunc("week", "publication_date").cast("date").alias("week"),
        F.explode(F.array_distinct("trends")).alias("trend"))
    counts = rows.groupBy("trend", "week").agg(F.count_distinct("article_id").alias("n_articles"))
    spans = counts.groupBy("trend").agg(F.min("week").alias("lo"), F.max("week").alias("hi"))
    weeks = spans.select("trend", F.explode(F.sequence(
        "lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week"))
    filled = weeks.join(counts, ["trend", "week"], "left").select(
        "trend", "week", F.coalesce("n_articles", F.lit(0)).cast("long").alias("n_articles"))
    w = Window.partitionBy("trend").orderBy("week")
    return filled.withColumn("change", F.col("n_articles") - F.lag("n_articles").over(w))


def emerging_trends(current: DataFrame, as_of: str = "2025-06-30", days: int = 28,
                    top: int = 20) -> DataFrame:
    """Trends ranked by ``(recent + 1) / (prior + 1)`` over two windows of ``days`` before ``as_of``."""
    end = F.lit(as_of).cast("date")
    d = F.col("publication_date")
    recent_win = (d > F.date_sub(end, days)) & (d <= end)
    prior_win = (d > F.date_sub(end, 2 * days)) & (d <= F.date_sub(end, days))
    rows = current.where(recent_win | prior_win).select(
        "article_id", recent_win.alias("is_recent"), F.explode(F.array_distinct("trends")).alias("trend"))
    agg = rows.groupBy("trend").agg(
        F.count_distinct(F.when(F.col("is_recent"), F.col("article_id"))).alias("recent"),
        F.count_distinct(F.when(~F.col("is_recent"), F.col("article_id"))).alias("prior"))
    scored = agg.where(F.col("recent") >= 1).withColumn(
        "lift", (F.col("recent") + 1) / (F.col("prior") + 1))
    order = [F.desc("lift"), F.desc("recent"), F.asc("trend")]
    # orderBy + limit plans as a per-partition top-k followed by a merge of those candidates.
    topn = scored.orderBy(*order).limit(top)
    ranked = topn.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("rank").cast("int"), "trend", "recent", "prior", "lift")


def article_pairs(current: DataFrame, column: str, left: str, right: str,
                  extra: tuple[str, ...] = ()) -> DataFrame:
    """Unordered pairs of distinct elements of ``column`` named together in one article.

    Pairs are built inside the row, so their number is bounded by the list length of each
    article, not by how often an element occurs overall.
    """
    items = current.select("article_id", *extra, F.array_sort(F.array_distinct(column)).alias("v"))
    pairs = F.expr("flatten(transform(v, (x, i) -> transform(slice(v, i + 2, size(v)), y -> struct(x, y))))")
    return items.select("article_id", *extra, F.explode(pairs).alias("p")).select(
        "article_id", *extra, F.col("p.x").alias(left), F.col("p.y").alias(right))


def investor_coinvestment_pairs(current: DataFrame) -> DataFrame:
    pairs = article_pairs(current, "investors", "investor_a", "investor_b",
                          extra=("publication_date",))
    return pairs.groupBy("investor_a", "investor_b").agg(
        F.count_distinct("article_id").alias("n_articles"),
        F.max("publication_date").alias("last_date"))


def investor_sector_matrix(current: DataFrame) -> DataFrame:
    rows = current.where(F.col("sectors").isNotNull()).select(
        F.col("sectors").alias("sector"), "article_id", "funding_rounds",
        F.explode(F.array_distinct("investors")).alias("investor"))
    with_stage = rows.select("investor", "sector", "article_id",
                             F.explode_outer("funding_rounds").alias("stage"))
    agg = with_stage.groupBy("investor", "sector").agg(
        F.count_distinct("article_id").alias("n_articles"),
        F.array_sort(F.collect_set("stage")).alias("stages"))
    total = F.sum("n_articles").over(Window.partitionBy("investor"))
    return agg.withColumn("share", F.col("n_articles") / total)


def sector_sentiment_summary(current: DataFrame) -> DataFrame:
    label = F.col("sentiment_analysis")
    return current.groupBy(F.col("sectors").alias("sector")).agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.avg("sentiment_score").alias("mean_sentiment"),
        F.avg("relevance_score").alias("mean_relevance"),
        F.count_if(label == "Positive").alias("positive"),
        F.count_if(label == "Neutral").alias("neutral"),
        F.count_if(label == "Negative").alias("negative"),
        F.count_if(label.isNull()).alias("n_unlabelled"))


def organization_monthly_leaderboard(current: DataFrame, top: int = 10) -> DataFrame:
    rows = current.where(F.col("publication_date").isNotNull()).select(
        F.trunc("publication_date", "month").alias("month"), "article_id",
        F.explode(F.array_distinct("organizations")).alias("organization"))
    agg = rows.groupBy("month", "organization").agg(
        F.count_distinct("article_id").alias("n_articles"))
    w = Window.partitionBy("month").orderBy(F.desc("n_articles"), F.asc("organization"))
    ranked = agg.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("month", F.col("rank").cast("int"), "organization", "n_articles")


def funding_amount_by_stage(current: DataFrame) -> DataFrame:
    rows = current.where((F.size("funding_rounds") > 0) & (F.size("financial_metrics") > 0)).select(
        "article_id", F.array_max("financial_metrics").alias("amount"),
        F.explode(F.array_distinct("funding_rounds")).alias("stage"))
    return rows.groupBy("stage").agg(
        F.count_distinct("article_id").alias("n_articles"),
        F.sum(F.col("amount").cast("decimal(38,6)")).cast("decimal(38,6)").alias("total_amount"),
        F.max("amount").cast("decimal(20,6)").alias("max_amount"))


def approx_daily_distinct_organizations(typed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: HyperLogLog estimate of distinct organizations and exact answer count."""
    rows = typed.select("response_id", utc_date(F.col("requested_at")).alias("day"),
                        F.explode_outer("organizations").alias("org"))
    return rows.groupBy("day").agg(
        F.approx_count_distinct("org", rsd).alias("n_orgs"),
        F.count_distinct("response_id").alias("n_answers"))


def investor_funding_timeline(current: DataFrame) -> DataFrame:
    """Per investor, month and funding stage: articles, largest amount and place by that amount."""
    stages = F.array_distinct(F.flatten(F.transform("funding_rounds", funding_rounds)))
    rows = current.where(F.col("publication_date").isNotNull()).select(
        F.trunc("publication_date", "month").alias("month"), F.array_max("financial_metrics").alias("amount"),
        stages.alias("stages"), F.explode(F.array_distinct("investors")).alias("investor"))
    agg = rows.select("investor", "month", F.explode("stages").alias("stage"), "amount") \
        .groupBy("investor", "month", "stage").agg(
            F.count(F.lit(1)).alias("n_articles"), F.max("amount").cast("decimal(20,6)").alias("max_amount"))
    place = F.rank().over(Window.partitionBy("month", "stage").orderBy(F.desc_nulls_last("max_amount")))
    return agg.withColumn("place", F.when(F.col("max_amount").isNotNull(), place))


def _word_run(text: Column) -> Column:
    return F.concat(F.lit(" "), F.array_join(words(text), " "), F.lit(" "))


def answer_grounding_audit(current: DataFrame, articles: DataFrame) -> DataFrame:
    """Per answer and name field, how many names its article mentions, and the others.

    A name is found when its words follow each other in the title or in the text. Names without
    words are ignored, as are answers without a stored article.
    """
    said = F.concat_ws("|", _word_run(F.col("title")), _word_run(F.col("text")))
    fields = F.array(*[F.struct(F.lit(f).alias("field"), F.array_distinct(f).alias("names")) for f in NAME_FIELDS])
    rows = current.withColumn("f", F.explode(fields)).select("response_id", "article_id", "f.field", F.filter(
        "f.names", lambda name: F.size(words(name)) > 0).alias("names")).where(F.size("names") > 0)
    missing = F.array_sort(F.filter("names", lambda name: ~F.contains(F.col("said"), _word_run(name))))
    return rows.join(articles.select("article_id", said.alias("said")), "article_id") \
        .withColumn("missing", missing).select(
            "response_id", "article_id", "field", F.size("names").cast("long").alias("n_values"),
            (F.size("names") - F.size("missing")).cast("long").alias("n_found"), "missing")


def model_answer_evaluation(typed: DataFrame, labels: DataFrame) -> DataFrame:
    """How often each model gives which answer for which human label.

    The latest label row of an article counts, and each model's newest answer to it.
    """
    order = [-F.unix_micros("labeled_at"), F.col("annotator")]
    for name in ("sector", "business", "sentiment"):
        order += [F.col(name).isNull(), F.col(name)]
    truth = labels.groupBy("url").agg(F.min_by(
        F.struct("sector", "business", "sentiment"), F.struct(*order)).alias("t"))
    newest = typed.groupBy("model", F.col("link").alias("url")).agg(F.max_by(
        F.struct("sectors", "business", "sentiment_analysis"), F.struct("requested_at", "response_id")).alias("a"))
    compared = F.array(*[F.struct(F.lit(field).alias("field"), label.alias("label"),
                                  F.coalesce(f"a.{field}", F.lit("None")).alias("answer"))
                         for field, label in (("sectors", canonical_sector(F.col("t.sector"))),
                                              ("business", F.col("t.business")),
                                              ("sentiment_analysis", F.col("t.sentiment")))])
    counts = newest.join(truth, "url").select("model", F.inline(compared)).where(F.col("label").isNotNull()) \
        .groupBy("model", "field", "label", "answer").agg(F.count(F.lit(1)).alias("n_articles"))
    every = F.sum("n_articles").over(Window.partitionBy("model", "field", "label"))
    return counts.withColumn("share", F.col("n_articles") / every)


def model_agreement(evaluation: DataFrame) -> DataFrame:
    """Share of answers that equal the label, per model and field of ``model_answer_evaluation``."""
    agreed = F.sum(F.when(F.col("label") == F.col("answer"), F.col("n_articles")).otherwise(0))
    return evaluation.groupBy("model", "field").agg((agreed / F.sum("n_articles")).alias("agreement"))
