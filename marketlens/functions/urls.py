"""Values derived from an article URL: date path, slug, source name and host."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def url_date(url: Column) -> Column:
    """First ``/dddd/dd/dd/`` in the URL as ``dddd-dd-dd``, else ``Unknown`` (no calendar check)."""
    found = F.regexp_extract(url, r"/([0-9]{4})/([0-9]{2})/([0-9]{2})/", 0)
    as_text = F.concat_ws("-", F.regexp_extract(url, r"/([0-9]{4})/([0-9]{2})/([0-9]{2})/", 1),
                          F.regexp_extract(url, r"/([0-9]{4})/([0-9]{2})/([0-9]{2})/", 2),
                          F.regexp_extract(url, r"/([0-9]{4})/([0-9]{2})/([0-9]{2})/", 3))
    return F.when(F.coalesce(found, F.lit("")) != "", as_text).otherwise(F.lit("Unknown"))


def url_pub_date(url: Column) -> Column:
    """The URL date as a DATE; NULL when absent or impossible (such as month 13)."""
    text = url_date(url)
    return F.when(text != "Unknown", F.try_to_date(text, "yyyy-MM-dd"))


def url_slug(url: Column) -> Column:
    """Text after the last slash; empty when the URL ends with one."""
    return F.substring_index(url, "/", -1)


def url_authority(url: Column) -> Column:
    """Text between ``://`` and the next ``/`` (whole remainder when there is none)."""
    return F.regexp_extract(url, r"://([^/]*)", 1)


def url_source(url: Column) -> Column:
    """Publication name: authority without ``www.``, first label, first letter upper-cased."""
    label = F.substring_index(F.replace(url_authority(url), F.lit("www."), F.lit("")), ".", 1)
    return F.concat(F.upper(F.substring(label, 1, 1)), F.lower(F.substring(label, 2, 1 << 30)))


def url_site(url: Column) -> Column:
    """Lower-cased host: between ``://`` and the next ``/``, ``?`` or the end."""
    return F.lower(F.regexp_extract(url, r"://([^/?]*)", 1))
