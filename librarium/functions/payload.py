"""Reading the JSON payload of a catalogue record.

A record's payload is a JSON object kept as text.  It is parsed once per row
into a ``map<string,string>``: string values become their text with escapes
resolved, every other value becomes its compact JSON text, and JSON ``null``
becomes a null value.  A payload that is null, truncated, not an object, or
followed by anything but white space parses to a null map.

Spark's JSON reader stops after the first complete value, so trailing text
would otherwise go unnoticed.  The payload is therefore parsed inside a
two-element array whose second element is a fixed marker object: trailing
text either breaks the array or shows up as a wrong element count or a
missing marker.  This keeps the check inside a single JVM-side parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The ten edition fields the curation jobs lift out of each payload, in output order.
EDITION_FIELDS = (
    "title",
    "isbn_10",
    "isbn_13",
    "publish_date",
    "key",
    "subjects",
    "description",
    "genres",
    "number_of_pages",
    "languages",
)

# Strict JSON: Spark's reader would otherwise accept single-quoted strings and NaN literals.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_MARK_KEY = "\u0001"
_MARK_VALUE = "\u0002"
_MARK_SUFFIX = '\n,{"\\u0001":"\\u0002"}]'


def _parse_wrapped(json_text: Column) -> Column:
    wrapped = F.concat(F.lit("["), json_text, F.lit(_MARK_SUFFIX))
    return F.from_json(wrapped, "array<map<string,string>>", STRICT_JSON)


# An escaped UTF-16 surrogate pair (a character outside the Basic Multilingual Plane) not
# preceded by a backslash.  Spark's JSON writer emits these, with upper-case hex digits,
# when it renders nested values.
_SURROGATE_PAIR = r"(?<!\\)\\u(D[89ABab][0-9A-Fa-f]{2})\\u(D[C-Fc-f][0-9A-Fa-f]{2})"


def _plain_supplementary(text: Column) -> Column:
    """Replace escaped surrogate pairs in compact JSON text by the characters they encode."""
    parts = F.split(text, _SURROGATE_PAIR, -1)
    escapes = F.regexp_extract_all(text, F.lit(_SURROGATE_PAIR), 0)
    chars = F.transform(
        escapes, lambda e: F.decode(F.unhex(F.concat(F.substring(e, 3, 4), F.substring(e, 9, 4))), "UTF-16BE")
    )
    joined = F.array_join(F.zip_with(parts, chars, lambda p, c: F.concat(p, F.coalesce(c, F.lit("")))), "")
    nested = text.startswith("{") | text.startswith("[")
    return F.when(nested & text.contains("\\uD"), joined).otherwise(text)


def _object_of(parsed: Column, plain_values: bool = True) -> Column:
    marker = F.element_at(F.element_at(parsed, 2), F.lit(_MARK_KEY))
    ok = (F.size(parsed) == 2) & (marker == F.lit(_MARK_VALUE))
    payload = F.element_at(parsed, 1)
    if plain_values:
        payload = F.transform_values(payload, lambda k, v: _plain_supplementary(v))
    return F.when(ok, payload)


def parse_json_object(json_text: Column, plain_values: bool = True) -> Column:
    """The payload as ``map<string,string>``, or null when it is not exactly one JSON object.

    Use :func:`with_payload` when the map feeds filters: as a plain column
    expression the optimizer may copy the parse into every pushed-down
    predicate.
    """
    return _object_of(_parse_wrapped(json_text), plain_values)


def with_payload(df: DataFrame, json_col: str = "json_column", out: str = "payload",
                 plain_values: bool = False) -> DataFrame:
    """Append ``out``, the parsed payload map, computed exactly once per row.

    The map is produced by a ``Generate`` node over a one-element array.  Filters
    on the map then stay above that node instead of being pushed below it with
    a copy of the JSON parse each.

    Nested values (lists, objects) may still hold escaped characters outside
    the Basic Multilingual Plane; :func:`edition_columns` and :func:`plain_value`
    write them plainly for the fields that are read.  ``plain_values=True``
    does so for every entry of the map instead, at the cost of a function call
    per entry.
    """
    tmp = "__payload_parsed"
    keep = [c for c in df.columns if c != out]
    staged = df.select(*keep, _parse_wrapped(F.col(json_col)).alias(tmp))
    return staged.select(*keep, F.explode(F.array(_object_of(F.col(tmp), plain_values))).alias(out))


def plain_value(payload: Column, field: str) -> Column:
    """The text of one payload field, with nested values' supplementary characters written plainly."""
    return _plain_supplementary(payload.getItem(field))


def edition_columns(payload: str = "payload", fields=EDITION_FIELDS) -> list[Column]:
    """Columns lifting ``fields`` out of a payload map, one string column each."""
    return [plain_value(F.col(payload), f).alias(f) for f in fields]


def parse_string_array(text: Column) -> Column:
    """JSON array text as ``array<string>``; null for null, unparsable or non-array text.

    Elements keep their order, repeats and exact text; a non-string element
    becomes its compact JSON text and a JSON null element stays null.
    """
    # As one of two elements, the text must be exactly one array; anything after it spoils the whole.
    wrapped = F.concat(F.lit("["), text, F.lit(',["end"]]'))
    parsed = F.from_json(wrapped, "array<array<string>>", STRICT_JSON)
    whole = (F.size(parsed) == 2) & (F.element_at(F.element_at(parsed, 2), 1) == "end")
    return F.when(F.ltrim(text).startswith("[") & whole, F.element_at(parsed, 1))
