"""Lenient parsing of model answer text.

Model answers are parsed with the same leniency as Python's ``json`` module: surrounding
white space is allowed, ``NaN`` and ``Infinity`` are numbers and a repeated key keeps its last
value (at the position where the key first appeared). Spark's own JSON readers either reject
these inputs or normalise number text, so this one step runs in Python, on Arrow batches.
Everything after it (choosing fields, typing, checking ranges) is done with Spark expressions on
the ``entries`` array this helper returns.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Markdown fences removed from the stripped answer text, the tagged form first.
FENCES = ("```json", "```")

ENTRY_TYPE = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("items", T.ArrayType(T.StringType())),
])

PARSED_TYPE = T.StructType([
    T.StructField("reason", T.StringType()),
    T.StructField("n_keys", T.IntegerType()),
    T.StructField("answer", T.StringType()),
    T.StructField("entries", T.ArrayType(ENTRY_TYPE)),
])

# The same type in Arrow, in which tasks hand the answers back.
PARSED_ARROW = pa.struct([
    ("reason", pa.string()), ("n_keys", pa.int32()), ("answer", pa.string()),
    ("entries", pa.list_(pa.struct([("key", pa.string()), ("type", pa.string()), ("text", pa.string()),
                                    ("items", pa.list_(pa.string()))]))),
])

# Answers parsed at a time: parsed values take many times the memory of their text.
SLICE = 256

_BLANKS = re.compile(r"[ \t\n\r]*")


class _Number(str):
    """A JSON number kept as its original text."""


def _loads(text: str):
    return json.loads(text, parse_float=_Number, parse_int=_Number, parse_constant=_Number)


def _json_type(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, _Number):
        return "number"
    if isinstance(value, str):
        return "string"
    if isinstance(value, list):
        return "array"
    return "object"


def valid_text(text: str) -> str:
    """``text`` with half surrogate pairs (a cut-off emoji) replaced, so that it has UTF-8 bytes."""
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _scalar(value) -> str:
    if isinstance(value, _Number):
        return str.__str__(value)
    return json.dumps(value, ensure_ascii=False)


def compact(value) -> str:
    """Compact JSON text with numbers written exactly as they appeared, however deep the nesting."""
    out, todo = [], [(False, value)]
    while todo:
        is_text, item = todo.pop()
        if is_text or not isinstance(item, (list, dict)):
            out.append(item if is_text else _scalar(item))
            continue
        parts = [(True, "[" if isinstance(item, list) else "{")]
        for n, part in enumerate(item):
            lead = "," if n else ""
            if isinstance(item, dict):
                parts += [(True, lead + _scalar(part) + ":"), (False, item[part])]
            else:
                parts += [(True, lead), (False, part)]
        todo += reversed([*parts, (True, "]" if isinstance(item, list) else "}")])
    return valid_text("".join(out))


def as_text(value) -> str | None:
    """Text of one value: strings unchanged, JSON null as None, anything else as compact JSON."""
    if value is None:
        return None
    if isinstance(value, str) and not isinstance(value, _Number):
        return valid_text(str(value))
    return compact(value)


def clean_answer_text(raw: str) -> str:
    text = raw.strip()
    for fence in FENCES:
        text = text.replace(fence, "")
    return text


def parse_answer(raw: str | None, error: str | None) -> dict:
    """Classify one model answer and, when accepted, list its top-level entries in order."""
    if error is not None or raw is None:
        return {"reason": "call_failed", "n_keys": None, "answer": None, "entries": None}
    try:
        value = _loads(clean_answer_text(raw))
    except (ValueError, RecursionError):
        return {"reason": "not_json", "n_keys": None, "answer": None, "entries": None}
    return describe_answer(value)


class ArrayReader:
    """Reads one JSON array piece by piece; ``ok`` turns false once the text can't be a single array.

    It holds the elements that aren't complete yet, and tries to read them again only when that text
    has doubled, so that the work grows in proportion to the text.
    """

    _decoder = json.JSONDecoder(parse_float=_Number, parse_int=_Number, parse_constant=_Number)

    def __init__(self, least: int = 1 << 16):
        self.ok, self._held, self._size = True, [], 0
        self._least = self._next_try = least
        self._expected = "start"  # or "first" (element or end), "element", "comma" (or end), "nothing"

    def feed(self, piece: str) -> list:
        """Take the next piece, which has to end with a closing brace, and return the elements it completes."""
        if not self.ok:
            return []
        self._held.append(piece)
        self._size += len(piece)
        return self._read(last=False) if self._size >= self._next_try else []

    def finish(self, piece: str = "") -> list:
        """Take the end of the text and return the elements left. ``ok`` then tells if the array was complete."""
        if not self.ok:
            return []
        self._held.append(piece)
        elements = self._read(last=True)
        self.ok = self.ok and self._expected == "nothing"
        return elements

    def _read(self, last: bool) -> list:
        text, at, found = "".join(self._held), 0, []
        if self._expected == "start":
            text = text.lstrip("\ufeff")
        while self.ok:
            at = _BLANKS.match(text, at).end()
            sign = text[at:at + 1]
            if not sign:
                break
            if self._expected == "start" and sign == "[":
                self._expected, at = "first", at + 1
            elif self._expected in ("first", "comma") and sign == "]":
                self._expected, at = "nothing", at + 1
            elif self._expected == "comma" and sign == ",":
                self._expected, at = "element", at + 1
            elif self._expected in ("first", "element"):
                try:
                    element, at = self._decoder.raw_decode(text, at)
                except json.JSONDecodeError as error:
                    cut_off = error.pos >= len(text) or error.msg.startswith("Unterminated string")
                    self.ok = cut_off and not last
                    break
                except (ValueError, RecursionError):
                    self.ok = False
                    break
                found.append(element)
                self._expected = "comma"
            else:
                self.ok = False
        self._held = [text[at:]] if self.ok else []
        self._size = len(text) - at
        self._next_try = max(self._least, 2 * self._size)
        return found


def describe_answer(value) -> dict:
    """Whether a parsed JSON value is a usable answer and, if so, its top-level entries in order."""
    if not isinstance(value, dict):
        return {"reason": "not_object", "n_keys": None, "answer": None, "entries": None}
    if not value:
        return {"reason": "empty_object", "n_keys": None, "answer": None, "entries": None}
    entries = []
    for key, item in value.items():
        items = [as_text(v) for v in item] if isinstance(item, list) else None
        entries.append({"key": valid_text(key), "type": _json_type(item), "text": as_text(item),
                        "items": items})
    return {"reason": None, "n_keys": len(value), "answer": compact(value), "entries": entries}


@F.arrow_udf(PARSED_TYPE)
def _parse_answers_udf(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for raw, error in batches:
        for at in range(0, len(raw), SLICE):
            yield pa.array(map(parse_answer, raw[at:at + SLICE].to_pylist(), error[at:at + SLICE].to_pylist()), PARSED_ARROW)


# Marked non-deterministic so the optimizer evaluates it exactly once per row: otherwise a filter
# on its result is pushed below the projection and the parse runs twice.
_parse_once = _parse_answers_udf.asNondeterministic()


def parsed_answer(raw: Column | str, error: Column | str) -> Column:
    """Struct ``(reason, n_keys, answer, entries)``; ``reason`` is NULL for accepted answers."""
    raw_col = F.col(raw) if isinstance(raw, str) else raw
    error_col = F.col(error) if isinstance(error, str) else error
    return _parse_once(raw_col, error_col)
