"""Documents that hold benchmark questions, also with other numbers, names or units.

Every text becomes a template: numbers, capitalised words and units of measure give way to a
typed placeholder. Windows of template words are joined by hash; a shared window lays document
and question side by side. That alignment counts if the templates agree over a long enough run,
or in most words with some put in, left out or changed, and the slots in it are consistent: a value of the question that occurs twice must have one
counterpart in the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlens.session import stored

# Words of a window for questions of at least LONG words and for shorter ones. With one word changed,
# LONG words still hold a whole window.
SMALL, LONG = 4, 17
WINDOW = 2 * SMALL
# Words in a row that must agree, or this share of a question's words with gaps between them. Questions
# under SHORTEST words must agree as a whole.
RUN, SHARE, SHORTEST = 13, 0.8, 11
# Words that may be put in or left out at a place, and words that must agree to go on behind it.
MOVED, AGAIN = 3, 3
# Ordinary words that a question needs for its placeholders to be filled otherwise; one under SHORTEST words needs one more.
ORDINARY = 4

NUMBER, NAME, UNIT = 1, 2, 3
UNITS = (
    "mm", "cm", "m", "km", "inch", "inches", "foot", "feet", "yard", "yards", "mile", "miles",
    "mg", "g", "kg", "gram", "grams", "kilogram", "kilograms", "ton", "tons", "ounce", "ounces",
    "pound", "pounds", "ml", "l", "litre", "litres", "liter", "liters", "gallon", "gallons",
    "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks",
    "month", "months", "year", "years", "cent", "cents", "dollar", "dollars", "euro", "euros",
    "percent", "degree", "degrees", "metre", "metres", "meter", "meters", "kilometre",
    "kilometres", "kilometer", "kilometers", "centimetre", "centimetres", "centimeter",
    "centimeters", "watt", "watts", "volt", "volts", "mph", "kmh",
)


# Ordinary words that often begin a sentence; a capital doesn't make them names.
OPENERS = (
    "A", "After", "An", "And", "Are", "As", "At", "Before", "By", "Can", "Did", "Do", "Does", "During", "Each", "Every", "Find",
    "For", "From", "Give", "Given", "Has", "Have", "He", "How", "If", "In", "Is", "It", "Its", "Let", "Name", "Of", "On", "One",
    "She", "Some", "Suppose", "That", "The", "Their", "Then", "There", "These", "They", "This", "To", "Was", "We", "Were", "What",
    "When", "Where", "Which", "While", "Who", "Whose", "Why", "With", "You",
)

# Scripts that don't part words, all above U+0E00: each character counts as one. Classes name plain letters
# first, since those are decided fastest. Names in a row are taken possessively: that needs no stack, however long a list is.
_UNPARTED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
_REST = rf"[a-zA-Z[\p{{L}}\p{{M}}&&[\x{{00}}-\x{{0E00}}[^{_UNPARTED}]]]]"
_OPENER = rf"(?:{'|'.join(OPENERS)})(?!{_REST})"
_NAME = rf"(?=[A-Z[\p{{Lu}}]])(?!{_OPENER}){_REST}+"
_WORD = rf"{_NAME}(?:\s+{_NAME})*+|{_REST}+|[\x{{0E01}}-\x{{10FFFF}}&&[{_UNPARTED}]]|\p{{Nd}}+(?:[.,]\p{{Nd}}+)*+"


def words(text: Column) -> Column:
    """Numbers (with their separators) and runs of letters, in order; capitalised words in a row are one."""
    return F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))


def _kind(word: Column) -> Column:
    """Placeholder number of a word, or the hash of an ordinary one."""
    first = F.substring(word, 1, 1)
    plain = F.when(word.isin(*UNITS), F.lit(UNIT)).otherwise(F.xxhash64(word))
    return F.when((word >= "a") & (word < "{"), plain) \
        .when(word.isin(*OPENERS), F.xxhash64(F.lower(word))) \
        .when(F.lower(first) != first, F.lit(NAME)) \
        .when(first.rlike(r"\p{Nd}"), F.lit(NUMBER)) \
        .otherwise(F.xxhash64(word)).cast("long")


def _slot(kind: Column) -> Column:
    return kind.between(NUMBER, UNIT)


def _small_windows(template: Column) -> Column:
    """Hash of the ``SMALL`` template words at every place."""
    places = F.sequence(F.lit(0), F.greatest(F.size(template) - SMALL, F.lit(0)))
    return F.when(F.size(template) >= SMALL, F.transform(
        places, lambda i: F.xxhash64(*[F.get(template, i + k) for k in range(SMALL)]))).otherwise(F.array().cast("array<long>"))


def _windows(small: Column) -> Column:
    """Hash of the ``WINDOW`` template words at every place, from those of its halves."""
    places = F.sequence(F.lit(0), F.greatest(F.size(small) - SMALL - 1, F.lit(0)))
    return F.when(F.size(small) > SMALL, F.transform(
        places, lambda i: F.xxhash64(F.get(small, i), F.get(small, i + SMALL)))).otherwise(F.array().cast("array<long>"))


def _longest_run(pairs: Column) -> Column:
    """End and length of the longest run of pairs whose kinds agree."""
    start = F.struct(*[F.lit(0).alias(n) for n in ("at", "run", "length", "end")])

    def step(state: Column, pair: Column) -> Column:
        at = state["at"] + 1
        run = F.when(_kind(pair["ours"]) == _kind(pair["theirs"]), state["run"] + 1).otherwise(0)
        more = run > state["length"]
        return F.struct(at.alias("at"), run.alias("run"), F.when(more, run).otherwise(state["length"]).alias("length"),
                        F.when(more, at).otherwise(state["end"]).alias("end"))
    return F.aggregate(pairs, start, step)


def _places(theirs: Column, ours: Column) -> Column:
    """For each word of the question its place (from 1) in ``ours``, 0 if it has none.

    ``ours`` starts ``MOVED`` words before the question would. The walk stays in step while words
    agree, and elsewhere moves up to ``MOVED`` words to where the next ``AGAIN`` agree.
    """
    size = F.size(theirs)
    moves = sorted(range(2 * MOVED + 1), key=lambda m: abs(m - MOVED))

    def step(state: Column, i: Column) -> Column:
        def agree(move: Column, length: int) -> Column:
            return (i + move + length - 1 <= F.size(ours)) & (i + length - 1 <= size) & \
                (F.slice(theirs, i, length) == F.slice(ours, i + move, length))
        move = F.when(agree(state["move"], 1), state["move"])
        for other in moves:
            move = move.when(agree(F.lit(other), AGAIN), F.lit(other))
        return F.struct(F.coalesce(move, state["move"]).alias("move"),
                        F.concat(state["places"], F.array(F.coalesce(i + move, F.lit(0)))).alias("places"))
    start = F.struct(F.lit(MOVED).alias("move"), F.array().cast("array<int>").alias("places"))
    return F.aggregate(F.sequence(F.lit(1), size), start, step, lambda state: state["places"])


def _consistent(slots: Column) -> Column:
    """Whether each value of the question has one counterpart; of names in a row the last one counts."""
    def last(value: Column) -> Column:
        return F.substring_index(value, " ", -1)

    def alike(x: Column, y: Column) -> Column:
        return (last(x["theirs"]) != last(y["theirs"])) | x["ours"].contains(y["ours"]) | y["ours"].contains(x["ours"])
    return F.forall(slots, lambda x: F.forall(slots, lambda y: alike(x, y)))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark question that it holds.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other
    columns are ignored. Returns ``doc_id``, ``item_id``, ``matched_words`` (how many words of the
    question agree) and ``changed_slots`` (placeholders filled otherwise than in the question;
    0 for a plain copy). Null and empty texts match nothing. A question under ``SMALL`` words, or
    without an ordinary word, says too little within a text and only matches a document that has the
    same words and no more. Rows without an id can't be reported. Repeated rows are reported once.
    """
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    asked = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL")
    items = asked.select("item_id", "text").union(asked.select("item_id", F.lower("text")))  # for copies in lower case
    items = items.select("item_id", words(F.col("text")).alias("said")).distinct().where(F.size("said") > 0) \
        .withColumn("template", F.transform("said", _kind)).withColumn("version", F.xxhash64("said"))
    items = stored(items.withColumn("ordinary", F.size(F.filter("template", lambda x: ~_slot(x)))), "questions")
    size = F.when(F.size("template") >= LONG, WINDOW).otherwise(SMALL)
    small = F.col("small")
    index = items.select("item_id", "version", "template", size.alias("size"), _small_windows(F.col("template")).alias("small")) \
        .select("item_id", "version", "template", "size", F.posexplode(
            F.when(F.col("size") == WINDOW, _windows(small)).otherwise(small)).alias("item_at", "window")) \
        .withColumn("plain", F.size(F.filter(F.slice("template", F.col("item_at") + 1, F.col("size")), lambda x: ~_slot(x))))
    most = F.max("plain").over(Window.partitionBy("item_id", "version"))
    index = index.withColumn("most", most).where("plain > 0 AND plain >= least(most, size / 2)")
    index = stored(index.select("item_id", "version", "window", "item_at"), "benchmark_windows")
    # An outer explode, since Spark would put a filter on the windows before an inner one and make them twice.
    seen = texts.select("doc_id", F.transform(words(F.col("text")), _kind).alias("template")) \
        .select("doc_id", _small_windows(F.col("template")).alias("small")) \
        .select("doc_id", F.size("small").alias("count"), F.posexplode_outer(F.concat(small, _windows(small))).alias("at", "window")) \
        .select("doc_id", "window", F.when(F.col("at") < F.col("count"), F.col("at")).otherwise(F.col("at") - F.col("count")).alias("doc_at"))
    # Questions are few beside the windows of all documents, which must not be shuffled.
    found = seen.join(F.broadcast(index), "window") \
        .select("doc_id", "item_id", "version", (F.col("doc_at") - F.col("item_at")).alias("shift")).distinct()
    found = stored(found, "aligned_questions")
    first = F.col("shift") + 1 - MOVED  # place in the document where the compared stretch starts
    sides = found.join(texts, "doc_id").join(items, ["item_id", "version"]) \
        .withColumn("ours", F.concat(F.array_repeat(F.lit(""), F.greatest(F.lit(0), 1 - first)), F.slice(
            words(F.col("text")), F.greatest(F.lit(1), first), F.size("said") + 2 * MOVED - F.greatest(F.lit(0), 1 - first)))) \
        .select("doc_id", "item_id", "said", "template", "ordinary", "ours")
    sides = stored(sides.distinct(), "aligned_words").withColumn("kinds", F.transform("ours", _kind))
    straight = F.slice(F.arrays_zip(F.col("said").alias("theirs"), F.slice("ours", MOVED + 1, F.size("said")).alias("ours")),
                       1, F.greatest(F.lit(0), F.size("ours") - MOVED))
    sides = stored(sides.select("doc_id", "item_id", "said", "ours", "ordinary", straight.alias("pairs"),
                                _places(F.col("template"), F.col("kinds")).alias("places")), "compared_words") \
        .withColumn("run", _longest_run(F.col("pairs")))
    agreed = F.filter(F.zip_with("said", "places", lambda word, at: F.struct(
        word.alias("theirs"), F.when(at > 0, F.get("ours", at - 1)).alias("ours"))), lambda x: x["ours"].isNotNull())
    run = F.slice("pairs", F.col("run.end") - F.col("run.length") + 1, F.col("run.length"))
    count = F.size("said")
    enough = F.size("agreed") >= F.when(count < SHORTEST, count).otherwise(SHARE * count)
    sides = sides.withColumn("agreed", agreed) \
        .select("doc_id", "item_id", "ordinary", F.explode(F.array(
            F.when(enough, F.col("agreed")), F.when(F.col("run.length") >= RUN, run))).alias("agreed")).where("agreed IS NOT NULL")
    slots = F.array_distinct(F.filter("agreed", lambda x: _slot(_kind(x["theirs"]))))
    changed = F.size(F.filter("slots", lambda x: x["theirs"] != x["ours"]))
    sides = stored(sides.select("doc_id", "item_id", "ordinary", F.size("agreed").alias("matched"), slots.alias("slots")), "agreeing_words") \
        .withColumn("changed", changed).where(_consistent(F.col("slots")) & (
            (F.col("changed") == 0) | (F.col("ordinary") >= F.when(F.col("matched") < SHORTEST, ORDINARY + 1).otherwise(ORDINARY))))
    whole = items.where((F.size("said") < SMALL) | (F.col("ordinary") == 0)).select("item_id", "version", F.size("said").alias("matched"))
    same = texts.select("doc_id", F.xxhash64(words(F.col("text"))).alias("version")).join(F.broadcast(whole), "version")
    return sides.select("doc_id", "item_id", "matched", "changed") \
        .union(same.select("doc_id", "item_id", "matched", F.lit(0))) \
        .groupBy("doc_id", "item_id").agg(F.max("matched").alias("matched_words"), F.min("changed").alias("changed_slots"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark question."""
    held = stored(benchmark_matches(docs, benchmark).select("doc_id").distinct(), "contaminated")
    return docs.join(held, "doc_id", "left_anti").select(*docs.columns)
