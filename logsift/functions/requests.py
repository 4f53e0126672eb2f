"""Validation of raw request messages.

A message body is accepted when it is valid UTF-8, exactly one JSON text
(white space around it allowed), an object, with no top-level key twice and
no key outside ``REQUEST_FIELDS``. Spark's JSON functions accept trailing
text and reject nested duplicate keys. Plain messages, objects of known keys with
unescaped strings or null, are told by a pattern and read by built-in
expressions; only the others go to a Python helper, over Arrow batches.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The request table's columns, in table order.
REQUEST_FIELDS = ("host", "method", "user_agent")
# Rejection reasons, in the order they are tested.
REASONS = ("not_utf8", "malformed", "not_object", "duplicate_key", "unknown_key")

INSPECTION_TYPE = T.StructType(
    [T.StructField(name, T.StringType()) for name in ("reason", *REQUEST_FIELDS)]
    + [T.StructField("keys", T.ArrayType(T.StringType()))])


class _JsonObject(dict):
    """A decoded JSON object that remembers whether a key was repeated."""

    def __init__(self, pairs):
        super().__init__(pairs)
        self.repeated = len(self) != len(pairs)


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


class _Number(str):
    """A number as the message writes it, of any length or size."""


_DECODER = json.JSONDecoder(object_pairs_hook=_JsonObject, parse_constant=_reject_constant,
                            parse_int=_Number, parse_float=_Number)


def _storable(text: str) -> str:
    """``text`` with U+FFFD for escaped surrogates that have no partner, which UTF-8 can't hold."""
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _compact(value) -> str:
    """Compact JSON text of a decoded value."""
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(f"{_compact(k)}:{_compact(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_compact, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def _field_text(value) -> str | None:
    if value is None:
        return None
    plain = isinstance(value, str) and not isinstance(value, _Number)
    return _storable(value if plain else _compact(value))


def inspect_body(body: bytes | None) -> dict:
    """Reason for rejecting one body (None when accepted), the three field
    values as text, and the top-level keys of any decoded object.

    Values nested too deeply for the decoder (some hundred levels) are malformed."""
    out = {"reason": None, "host": None, "method": None, "user_agent": None, "keys": None}
    if body is None:
        out["reason"] = "malformed"
        return out
    try:
        text = bytes(body).decode("utf-8")
    except UnicodeDecodeError:
        out["reason"] = "not_utf8"
        return out
    try:
        value = _DECODER.decode(text)
    except (ValueError, RecursionError):
        out["reason"] = "malformed"
        return out
    if not isinstance(value, _JsonObject):
        out["reason"] = "not_object"
        return out
    out["keys"] = list(map(_storable, value))
    if value.repeated:
        out["reason"] = "duplicate_key"
    elif any(k not in REQUEST_FIELDS for k in value):
        out["reason"] = "unknown_key"
    else:
        try:
            out.update({name: _field_text(value.get(name)) for name in REQUEST_FIELDS})
        except RecursionError:
            out["reason"] = "malformed"
    return out


@F.pandas_udf(INSPECTION_TYPE)
def _inspect(bodies: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([inspect_body(b) for b in bodies],
                        columns=["reason", *REQUEST_FIELDS, "keys"])


_SPACE = r"[ \t\n\r]*"
_TEXT = r'"[^"\\\x00-\x1f]*"'
_PAIR = rf'"(?:{"|".join(REQUEST_FIELDS)})"{_SPACE}:{_SPACE}(?:{_TEXT}|null){_SPACE}'
PLAIN = rf"^{_SPACE}\{{{_SPACE}(?:{_PAIR}(?:,{_SPACE}{_PAIR}){{0,{len(REQUEST_FIELDS) - 1}}})?\}}{_SPACE}\z"


def is_plain(body: Column) -> Column:
    """Whether built-in expressions can read the message; never NULL.

    Plain strings hold no quotes, so a quoted name before a colon is always a key."""
    text = body.cast("string")
    plain = F.is_valid_utf8(text) & text.rlike(PLAIN)
    for name in REQUEST_FIELDS:
        plain &= F.regexp_count(text, F.lit(f'"{name}"{_SPACE}:')) <= 1
    return F.coalesce(plain, F.lit(False))


def _read_plain(body: Column) -> Column:
    text = body.cast("string")
    fields, keys = [], []
    for name in REQUEST_FIELDS:
        start = f'"{name}"{_SPACE}:{_SPACE}'
        fields.append(F.when(text.rlike(f'{start}"'), F.regexp_extract(text, f'{start}"([^"]*)"', 1)).alias(name))
        keys.append(F.when(text.rlike(start), F.lit(name)))
    return F.struct(F.lit(None).cast("string").alias("reason"), *fields,
                    F.array_compact(F.array(*keys)).alias("keys")).cast(INSPECTION_TYPE)


def inspect_request(body: Column) -> Column:
    """Struct of reason (NULL when accepted), host, method, user_agent, keys.

    For a plain message Python gets a NULL instead of its text."""
    plain = is_plain(body)
    return F.when(plain, _read_plain(body)).otherwise(_inspect(F.when(~plain, body)))
