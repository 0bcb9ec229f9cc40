"""Model-free enrichment of articles: keywords, sentiment, entities, rounds, money, votes.

All inputs are ``(article_id, text)`` rows (one per article). Dictionaries (lexicon, alias
lists) are fixed-size tables joined by broadcast after a size check; of the word tables that grow
with the data only the common words are, so a word found in most articles does not load one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.text import LETTER_PATTERN, py_strip, words
from marketlens.session import stored


# ---- TF-IDF keywords ----------------------------------------------------------------------

# Terms that stand in at least one of so many articles are common.
COMMON = 1000


def term_counts(docs: DataFrame) -> DataFrame:
    """How often (``n``) each article has each term, and its number of words: ``(article_id, term, n, n_words)``.

    Terms are words with a letter. Written once, so that all that is asked of the words later reads
    this narrow table and no text.
    """
    return stored(counted_terms(docs), "term_counts")


def counted_terms(docs: DataFrame) -> DataFrame:
    """``term_counts`` as a plan: texts are shuffled whole, as they are far smaller than a row for each of their words."""
    tokens = docs.select("article_id", "text").repartition("article_id").select("article_id", words(F.col("text")).alias("w"))
    return tokens.select("article_id", F.size("w").alias("n_words"), F.explode("w").alias("term")) \
        .where(F.col("term").rlike(LETTER_PATTERN)) \
        .groupBy("article_id", "term").agg(F.count(F.lit(1)).alias("n"), F.first("n_words").alias("n_words"))


def with_article_counts(counts: DataFrame, n_docs: int) -> DataFrame:
    """Add ``df``, the number of articles with the term, to the rows of ``term_counts``.

    Terms of at least one in ``COMMON`` articles make up most rows. There are at most ``COMMON`` times as many as an
    article has on average, so every task gets them, and only rows with a rarer term are shuffled.
    """
    df = stored(counts.groupBy("term").agg(F.count(F.lit(1)).alias("df")), "article_counts")
    common = F.col("df") >= n_docs / COMMON
    looked_up = counts.join(F.broadcast(df.where(common)), "term", "left")
    return looked_up.where("df IS NOT NULL").unionByName(
        looked_up.where("df IS NULL").drop("df").join(df.where(~common), "term"))


def top_keywords(docs: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` terms per article by ``tf * ln(N / df)`` (rounded to 6 places), then term."""
    counts = term_counts(docs)
    n_docs = docs.count()
    scored = with_article_counts(counts, n_docs).select(
        "article_id", "term",
        F.round(F.col("n") / F.col("n_words") * F.log(n_docs / F.col("df")), 6).alias("score"))
    w = Window.partitionBy("article_id").orderBy(F.desc("score"), F.asc("term"))
    ranked = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("article_id", F.col("rank").cast("int"), "term", "score")


# ---- lexicon sentiment ----------------------------------------------------------------------

def normalize_lexicon(lexicon: DataFrame) -> DataFrame:
    """Stripped, lower-cased terms; a term listed more than once weighs its mean weight."""
    return lexicon.select(F.lower(py_strip(F.col("term"))).alias("term"), "weight") \
        .groupBy("term").agg(F.avg("weight").alias("weight"))


def lexicon_sentiment(docs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Mean lexicon weight over word hits, its intensity and a three-way label."""
    lex = normalize_lexicon(lexicon)
    hits = docs.select("article_id", F.explode(words(F.col("text"))).alias("term")) \
        .join(lex, "term").groupBy("article_id").agg(
            F.avg("weight").alias("score"), F.count(F.lit(1)).alias("n_hits"))
    out = docs.select("article_id").join(hits, "article_id", "left")
    score = F.coalesce(F.col("score"), F.lit(0.0))
    return out.select(
        "article_id", score.alias("score"), (F.abs(score) * 100).alias("percentage"),
        sentiment_label(score).alias("label"), F.coalesce("n_hits", F.lit(0)).cast("long").alias("n_hits"))


def sentiment_label(score: Column) -> Column:
    return F.when(score > 0.05, "Positive").when(score < -0.05, "Negative").otherwise("Neutral")


# ---- alias matching (gazetteer, sector synonyms, business cues) ---------------------------

def alias_table(aliases: DataFrame) -> DataFrame:
    """``(field, gram, n_words, canonical)``: each alias as its lower-cased word sequence."""
    w = words(F.col("alias"))
    return aliases.select("field", F.array_join(w, " ").alias("gram"), F.size(w).alias("n_words"),
                          "canonical").where(F.col("n_words") > 0).distinct()


def match_aliases(docs: DataFrame, aliases: DataFrame) -> DataFrame:
    """``(article_id, field, canonical, n_mentions)`` for aliases found as whole word runs.

    Aliases are looked up by their first word. Each word of a text carries the few words after it, as
    many as the longest alias has, so that the rest of an alias is checked within the joined row.
    """
    table = alias_table(aliases)
    longest = table.agg(F.max("n_words")).first()[0] or 1
    table = table.select("field", "canonical", F.substring_index("gram", " ", 1).alias("first"),
                         F.concat("gram", F.lit(" ")).alias("gram"))
    runs = F.transform("w", lambda word, i: F.struct(
        word.alias("first"), F.concat(F.array_join(F.slice("w", i + 1, longest), " "), F.lit(" ")).alias("run")))
    found = docs.select("article_id", words(F.col("text")).alias("w")).select("article_id", F.inline(runs)) \
        .join(table, "first").where(F.startswith("run", "gram"))
    return found.groupBy("article_id", "field", "canonical").agg(F.count(F.lit(1)).alias("n_mentions"))


ENTITY_FIELDS = ("topics", "people", "organizations", "locations", "products", "events",
                 "investors", "sub_sectors", "trends")


def gazetteer_entities(docs: DataFrame, aliases: DataFrame,
                       matches: DataFrame | None = None) -> DataFrame:
    """Listed entities per article (every alias field except sectors and business)."""
    if matches is None:
        return match_aliases(docs, aliases.where(~F.col("field").isin("sectors", "business")))
    return matches.where(~F.col("field").isin("sectors", "business"))


def sector_vote(docs: DataFrame, aliases: DataFrame, matches: DataFrame | None = None) -> DataFrame:
    """Sector with the most matched synonyms (ties: least name); NULL and 0 without matches."""
    votes = (match_aliases(docs, aliases.where(F.col("field") == "sectors")) if matches is None
             else matches.where(F.col("field") == "sectors"))
    best = votes.groupBy("article_id").agg(F.min_by(
        F.struct("canonical", "n_mentions"),
        F.struct(-F.col("n_mentions"), F.col("canonical"))).alias("best"))
    out = docs.select("article_id").join(best, "article_id", "left")
    return out.select("article_id", F.col("best.canonical").alias("sector"),
                      F.coalesce(F.col("best.n_mentions"), F.lit(0)).cast("long").alias("n_votes"))


def business_vote(docs: DataFrame, aliases: DataFrame, matches: DataFrame | None = None) -> DataFrame:
    """B2B or B2C by counted cue phrases; a tie (including none) gives NULL."""
    cues = (match_aliases(docs, aliases.where(F.col("field") == "business")) if matches is None
            else matches.where(F.col("field") == "business"))
    sides = cues.groupBy("article_id").agg(
        F.sum(F.when(F.col("canonical") == "B2B", F.col("n_mentions")).otherwise(0)).alias("b2b"),
        F.sum(F.when(F.col("canonical") == "B2C", F.col("n_mentions")).otherwise(0)).alias("b2c"))
    out = docs.select("article_id").join(sides, "article_id", "left")
    b2b = F.coalesce(F.col("b2b"), F.lit(0)).cast("long")
    b2c = F.coalesce(F.col("b2c"), F.lit(0)).cast("long")
    return out.select("article_id", b2b.alias("b2b"), b2c.alias("b2c"),
                      F.when(b2b > b2c, "B2B").when(b2c > b2b, "B2C").alias("business"))


# ---- funding rounds and money ---------------------------------------------------------------

_EDGE_BEFORE = r"(?<![\p{L}\p{N}])"
_EDGE_AFTER = r"(?![\p{L}\p{N}])"
ROUND_PATTERN = (_EDGE_BEFORE + r"(?i:(pre[- ]seed)|(pre-series \p{L})|(series \p{L})|(seed))"
                 + _EDGE_AFTER)


def funding_rounds(text: Column) -> Column:
    """Distinct funding stages in order of first mention, in canonical spelling."""
    found = F.regexp_extract_all(text, F.lit(ROUND_PATTERN), 0)

    def canonical(m: Column) -> Column:
        low = F.lower(m)
        letter = F.upper(F.substring(m, -1, 1))
        return (F.when(low.startswith("pre-series"), F.concat(F.lit("Pre-Series "), letter))
                .when(low.startswith("pre"), F.lit("Pre-Seed"))
                .when(low.startswith("series"), F.concat(F.lit("Series "), letter))
                .otherwise(F.lit("Seed")))
    return F.array_distinct(F.transform(found, canonical))


MONEY_PATTERN = (r"\$([0-9]{1,3}(?:,[0-9]{3})+|[0-9]+)(\.[0-9]+)?"
                 r"(?:([KMBkmb])(?!\p{L})| ((?i:thousand|million|billion))" + _EDGE_AFTER + ")?")


def money_amounts(text: Column) -> Column:
    """Every ``$`` amount in millions of US dollars, in order, as ``decimal(20,6)``; NULL if it doesn't fit."""
    pat = F.lit(MONEY_PATTERN)
    whole = F.regexp_extract_all(text, pat, 1)
    frac = F.regexp_extract_all(text, pat, 2)
    letter = F.regexp_extract_all(text, pat, 3)
    word = F.regexp_extract_all(text, pat, 4)
    zipped = F.arrays_zip(whole.alias("w"), frac.alias("f"), letter.alias("l"), word.alias("s"))

    def value(z: Column) -> Column:
        number = F.concat(F.replace(z["w"], F.lit(","), F.lit("")), z["f"]).try_cast("decimal(38,10)")
        scale = F.lower(F.concat(z["l"], z["s"]))
        mult = (F.when(scale.isin("k", "thousand"), F.lit(0.001))
                .when(scale.isin("m", "million"), F.lit(1))
                .when(scale.isin("b", "billion"), F.lit(1000))
                .otherwise(F.lit(0.000001))).cast("decimal(10,6)")
        return F.try_multiply(number, mult).try_cast("decimal(20,6)")
    return F.transform(zipped, value)


# ---- extractive stand-ins for the model-only fields ----------------------------------------

SENTENCE_SPLIT = r"(?<=[.!?])\s+"
CUSTOMER_CUES = r"(?i)\b(customers?|users?|clients?|consumers?|buyers?|patients?|developers?)\b"
COMPETITOR_CUES = r"(?i)\b(compet\w*|rivals?|versus|vs\.?|incumbents?)\b"
TECH_CUES = r"(?i)\b(AI|artificial intelligence|machine learning|models?|data|automation|robotics|cloud|software|platform|quantum|chips?)\b"
IMPACT_CUES = r"(?i)\b(shutdown|outage|layoffs?|fined|breach|recall|lawsuit|record|acquires?|acquisition|raises?|ipo|bankrupt\w*|decline|surge)\b"


def extractive_fields(docs: DataFrame) -> DataFrame:
    """Model-free stand-ins for the fields only a language model fills.

    ``summary`` is the lead sentence; ``customer_insights`` and ``competitor_analysis`` join the
    sentences that mention customers or competitors; ``relevance_score`` and ``severity_score``
    scale the share of sentences with technology cues and impact cues onto 1 to 10.
    ``innovations`` and ``market_gaps`` stay NULL: they are inferences, not text spans.
    """
    sentences = F.filter(F.split(F.trim(F.regexp_replace("text", r"\s+", " ")), SENTENCE_SPLIT),
                         lambda s: s != "")
    n = F.greatest(F.size("s"), F.lit(1))

    def joined(pattern: str) -> Column:
        hits = F.filter("s", lambda x: x.rlike(pattern))
        return F.when(F.size(hits) > 0, F.array_join(hits, " "))

    def scaled(pattern: str) -> Column:
        share = F.size(F.filter("s", lambda x: x.rlike(pattern))) / n
        return F.round(F.lit(1.0) + F.lit(9.0) * F.least(F.lit(1.0), share * 4), 1)
    return docs.select("article_id", sentences.alias("s")).select(
        "article_id",
        F.get("s", 0).alias("summary"),
        F.lit(None).cast("array<string>").alias("innovations"),
        F.lit(None).cast("array<string>").alias("market_gaps"),
        joined(COMPETITOR_CUES).alias("competitor_analysis"),
        joined(CUSTOMER_CUES).alias("customer_insights"),
        scaled(TECH_CUES).alias("relevance_score"),
        scaled(IMPACT_CUES).alias("severity_score"))
