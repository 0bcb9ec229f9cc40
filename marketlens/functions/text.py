"""Text expressions: Python-style stripping, word runs and prompt text cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode white space plus U+001C..U+001F.
_WS_CLASS = r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

# A word is a maximal run of Unicode letters and digits.
WORD_PATTERN = r"[\p{L}\p{N}]+"
LETTER_PATTERN = r"\p{L}"


def py_strip(col: Column) -> Column:
    """Remove leading and trailing white space the way Python's ``str.strip()`` does."""
    return F.regexp_replace(col, rf"(?U)^{_WS_CLASS}+|{_WS_CLASS}+\z", "")


def words(col: Column) -> Column:
    """Array of the lower-cased words of a text, in order."""
    return F.regexp_extract_all(F.lower(col), F.lit(f"({WORD_PATTERN})"), 1)


def has_letter(col: Column) -> Column:
    return col.rlike(LETTER_PATTERN)


def clean_prompt_text(col: Column, max_length: int = 12000) -> Column:
    """Strip, turn line feeds into spaces, delete backslashes, keep ``max_length`` code points."""
    stripped = py_strip(col)
    one_line = F.replace(stripped, F.lit("\n"), F.lit(" "))
    no_backslash = F.replace(one_line, F.lit("\\"), F.lit(""))
    return F.substring(no_backslash, 1, max_length)


def split_list_text(col: Column, sep: str = ",") -> Column:
    """Comma-separated text to its stripped, non-empty pieces (NULL stays NULL)."""
    pieces = F.split(col, sep)
    return F.filter(F.transform(pieces, lambda p: py_strip(p)), lambda p: p != F.lit(""))
