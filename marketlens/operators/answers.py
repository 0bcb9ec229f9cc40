"""Model answers to tables: accept or reject, flatten for export, type and check.

Stored model calls arrive as ``model_responses`` rows. One lenient JSON parse per row gives an
ordered list of top-level entries; every later step is a Spark expression over that list, so
the whole stage is a single narrow pass (no shuffle) until a query groups its output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.answer_json import parsed_answer
from marketlens.functions.labels import (
    BUSINESS_LABELS, INSIGHT_FIELDS, LIST_FIELDS, SCORE_RANGES, SECTOR_LABELS, SENTIMENT_LABELS,
)
from marketlens.functions.times import utc_date
from marketlens.functions.urls import url_pub_date, url_source



def parse_responses(responses: DataFrame) -> DataFrame:
    """Add ``reason``, ``n_keys``, ``answer`` and ``entries`` to each stored model call.

    ``reason`` is NULL for an accepted answer (a non-empty JSON object) and otherwise one of
    ``call_failed``, ``not_json``, ``empty_object`` or ``not_object``.
    """
    parsed = responses.withColumn("_p", parsed_answer("raw", "error"))
    return parsed.select("*", "_p.reason", "_p.n_keys", "_p.answer", "_p.entries").drop("_p")


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull())


def parse_model_answers(responses: DataFrame) -> DataFrame:
    """Accepted answers: one row per successful call whose answer is a non-empty object."""
    return accepted(parse_responses(responses.select(
        "response_id", "url", "requested_at", "raw", "error"))).select(
        "response_id", "url", "requested_at", "n_keys", "answer")


def answer_rejects(responses: DataFrame) -> DataFrame:
    """Quarantine: every call that was not accepted, with the reason and the stored text."""
    parsed = parse_responses(responses.select("response_id", "url", "raw", "error"))
    return parsed.where(F.col("reason").isNotNull()).select(
        "response_id", "url", "reason", "raw", "error")


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def field_entry_sql(field: str) -> str:
    """SQL for the entry of ``entries`` that answers ``field``.

    Keys match after lower-casing and turning spaces into underscores; for ``business`` the
    key ``Business`` wins over other spellings.
    """
    matched = (f"get(filter(entries, e -> replace(lower(e.key), ' ', '_') = {_sql_text(field)}), 0)")
    if field == "business":
        return f"coalesce(get(filter(entries, e -> e.key = 'Business'), 0), {matched})"
    return matched


def field_entry(field: str) -> Column:
    return F.expr(field_entry_sql(field))


def with_field_entries(acc: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """One struct column per insight field holding the answer entry for it (or NULL).

    The lookup runs once per field here; later expressions refer to these columns instead of
    repeating the search through ``entries``. Expressions are given as SQL text so that building
    the plan costs one call per column.
    """
    return acc.selectExpr(*keep, *[f"{field_entry_sql(f)} AS `_e_{f}`" for f in INSIGHT_FIELDS])


def flat_value_sql(e: str) -> str:
    """Export text of one answer value: lists joined by ', ', JSON null written as '0'."""
    return (f"CASE WHEN {e} IS NULL THEN CAST(NULL AS STRING) "
            f"WHEN {e}.type = 'array' THEN array_join(transform({e}.items, x -> coalesce(x, 'null')), ', ') "
            f"WHEN {e}.type = 'null' THEN '0' ELSE {e}.text END")


def flatten_answers(responses: DataFrame) -> DataFrame:
    """Flat text row per accepted answer, as the CSV export writes it."""
    acc = accepted(parse_responses(responses.select("response_id", "url", "raw", "error")))
    return flat_fields(acc, "response_id")


def flat_fields(acc: DataFrame, *keep: str) -> DataFrame:
    """The export text of all insight fields from the ``entries`` of accepted answers."""
    fields = with_field_entries(acc, keep)
    return fields.selectExpr(*keep,
                             *[f"{flat_value_sql(f'`_e_{f}`')} AS {f}" for f in INSIGHT_FIELDS])


# ---- typed main table -------------------------------------------------------------------

_MISSING_SQL = "('', 'None', 'N/A')"
_WS = r"[\s\x{1c}-\x{1f}]"
STRIP_SQL = "regexp_replace(@X@, r'(?U)^" + _WS + "+|" + _WS + "+\\z', '')"


def _missing_sql(e: str) -> str:
    return f"({e} IS NULL OR {e}.type = 'null' OR ({e}.type = 'string' AND {e}.text IN {_MISSING_SQL}))"


def _list_sql(e: str, sep: str) -> tuple[str, str]:
    pieces = STRIP_SQL.replace("@X@", "p")
    value = (f"CASE WHEN {_missing_sql(e)} THEN CAST(NULL AS ARRAY<STRING>) "
             f"WHEN {e}.type = 'array' THEN filter({e}.items, x -> x IS NOT NULL AND x NOT IN {_MISSING_SQL}) "
             f"WHEN {e}.type = 'string' THEN filter(transform(split({e}.text, '{sep}'), p -> {pieces}), p -> p != '') "
             f"WHEN {e}.type = 'number' THEN array({e}.text) END")
    failed = f"(NOT {_missing_sql(e)} AND {e}.type IN ('object', 'boolean'))"
    return value, failed


# Number text; Spark's own cast would also take a type suffix such as 5d.
_NUMBER_SQL = r"r'^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$'"


def _score_sql(e: str, lo: float, hi: float) -> tuple[str, str]:
    num = f"(CASE WHEN {e}.type IN ('number', 'string') AND {e}.text RLIKE {_NUMBER_SQL} THEN try_cast({e}.text AS DOUBLE) END)"
    ok = f"coalesce({num} IS NOT NULL AND NOT isnan({num}) AND {num} BETWEEN {lo} AND {hi}, false)"
    return (f"CASE WHEN NOT {_missing_sql(e)} AND {ok} THEN {num} END",
            f"(NOT {_missing_sql(e)} AND NOT {ok})")


def _label_sql(e: str, labels: tuple[str, ...]) -> tuple[str, str]:
    key = f"lower({STRIP_SQL.replace("@X@", e + '.text')})"
    cases = " ".join(f"WHEN {_sql_text(label.lower())} THEN {_sql_text(label)}" for label in labels)
    value = f"CASE WHEN NOT {_missing_sql(e)} AND {e}.type = 'string' THEN CASE {key} {cases} END END"
    return value, f"(NOT {_missing_sql(e)} AND ({value}) IS NULL)"


def _money_sql(e: str) -> tuple[str, str]:
    pieces, kind_failed = _list_sql(e, ",")
    kept = f"filter(transform({pieces}, x -> try_cast(x AS DECIMAL(20,6))), x -> x IS NOT NULL)"
    failed = f"({kind_failed} OR coalesce(size({kept}), 0) < coalesce(size({pieces}), 0))"
    return f"CAST({kept} AS ARRAY<DECIMAL(20,6)>)", failed


_URL_COLUMNS = {
    "article_id": "md5(url)",
    "link": "url",
}


def conform_entries(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed main table from parsed answers (``url`` and ``entries`` columns required).

    The id, link, date and source come from the URL; answer values are checked against their
    ranges and label sets; failing values become NULL (or are dropped from lists) and the
    field names are listed, sorted, in ``violations``.
    """
    df = with_field_entries(df, tuple(dict.fromkeys(extra + ("url",))))
    cols: dict[str, str] = {}
    failures: list[tuple[str, str]] = []
    for field in INSIGHT_FIELDS:
        e = f"`_e_{field}`"
        if field in _URL_COLUMNS:
            cols[field] = _URL_COLUMNS[field]
        elif field in ("publication_date", "source"):
            cols[field] = "NULL"
        elif field == "financial_metrics":
            cols[field], bad = _money_sql(e)
            failures.append((field, bad))
        elif field in LIST_FIELDS:
            cols[field], bad = _list_sql(e, ";" if field == "locations" else ",")
            failures.append((field, bad))
        elif field in SCORE_RANGES:
            cols[field], bad = _score_sql(e, *SCORE_RANGES[field])
            failures.append((field, bad))
        elif field in ("sentiment_analysis", "business", "sectors"):
            labels = {"sentiment_analysis": SENTIMENT_LABELS, "business": BUSINESS_LABELS,
                      "sectors": SECTOR_LABELS}[field]
            cols[field], bad = _label_sql(e, labels)
            failures.append((field, bad))
        else:
            cols[field] = f"CASE WHEN NOT {_missing_sql(e)} THEN {e}.text END"
    violations = ("array_sort(array_compact(array("
                  + ", ".join(f"CASE WHEN {bad} THEN '{name}' END" for name, bad in sorted(failures))
                  + ")))")
    ordered = ["article_id", "link", "title", "author", "publication_date", "source"] + [
        f for f in INSIGHT_FIELDS if f not in
        ("article_id", "link", "title", "author", "publication_date", "source")]
    typed = df.selectExpr(*extra, *[f"{cols[n]} AS {n}" for n in ordered if n not in
                                    ("publication_date", "source")],
                          "url", f"{violations} AS violations")
    u = F.col("url")
    return typed.select(*extra, *[
        (url_pub_date(u) if n == "publication_date" else url_source(u) if n == "source"
         else F.col(n)).alias(n) for n in ordered], "violations")


def conform_answers(responses: DataFrame, keep: tuple[str, ...] = ("response_id",)) -> DataFrame:
    """Typed main table, one row per accepted answer."""
    base = tuple(dict.fromkeys(("response_id", "url", "raw", "error") + tuple(keep)))
    acc = accepted(parse_responses(responses.select(*base)))
    return conform_entries(acc, extra=keep)


# ---- attempts, latest answers and profiles ----------------------------------------------

def latest_answer_per_article(responses: DataFrame) -> DataFrame:
    """Newest accepted answer per URL with its attempt counts.

    One aggregation keyed by URL; the newest answer is a ``max`` over ``(requested_at,
    response_id)``, which Spark combines map-side, so a URL with a great many calls (a live
    blog) is reduced before the shuffle instead of landing whole in one task.
    """
    parsed = parse_responses(responses.select("response_id", "url", "requested_at", "raw", "error"))
    is_ok = F.col("reason").isNull()
    agg = parsed.groupBy("url").agg(
        F.max(F.when(is_ok, F.struct("requested_at", "response_id"))).alias("latest"),
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_if(F.col("error").isNotNull()).alias("n_failed"),
        F.count_if(is_ok).alias("n_accepted"),
    )
    return agg.where(F.col("n_accepted") > 0).select(
        "url", F.col("latest.response_id").alias("response_id"),
        F.col("latest.requested_at").alias("requested_at"), "n_attempts", "n_failed", "n_accepted")


def current_answers(typed: DataFrame, columns: tuple[str, ...] = ()) -> DataFrame:
    """Per URL (``link``), the typed row of its newest answer (``requested_at``, ``response_id``).

    ``max_by`` is a partial aggregate, so hot URLs are combined before the shuffle. It carries
    only ``columns`` (all, if none are given).
    """
    cols = columns or typed.columns
    packed = typed.groupBy("link").agg(
        F.max_by(F.struct(*cols), F.struct("requested_at", "response_id")).alias("row"))
    return packed.select("row.*")


def answer_key_profile(responses: DataFrame) -> DataFrame:
    """How often each answer key appears, by JSON value type, over accepted answers."""
    acc = accepted(parse_responses(responses.select("response_id", "raw", "error")))
    total = acc.agg(F.count(F.lit(1))).scalar()
    per_key = acc.select(F.explode("entries").alias("e")).groupBy(
        F.col("e.key").alias("key_name"), F.col("e.type").alias("json_type")).agg(
        F.count(F.lit(1)).alias("n_answers"))
    return per_key.withColumn("share", F.col("n_answers") / total)


def model_call_health(responses: DataFrame) -> DataFrame:
    """Daily call outcomes per model: failed calls, unusable answers and accepted answers."""
    parsed = parse_responses(responses.select("model", "requested_at", "raw", "error"))
    out = parsed.groupBy("model", utc_date(F.col("requested_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count_if(F.col("reason") == "call_failed").alias("n_failed"),
        F.count_if(F.col("reason").isNotNull() & (F.col("reason") != "call_failed"))
        .alias("n_unusable"),
        F.count_if(F.col("reason").isNull()).alias("n_accepted"),
    )
    return out.withColumn("accept_rate", F.col("n_accepted") / F.col("n_calls"))
