"""Strict JSON-object test, built from Spark's own JSON parser.

``from_json`` and ``parse_json`` both stop after the first complete value and
ignore whatever follows, so ``{"a": 1} {"b": 2}`` would pass as a document.
Two token-only passes decide instead:

- wrapped as ``[t]`` and read by a strict ``from_json`` as an array of empty
  structs, the text must give exactly one element.  Nothing is materialised;
  the parser only tokenizes, and it flags single quotes, raw control
  characters, comments, NaN, leading zeros, trailing commas and a byte-order
  mark.  A second value after the first (``, {...}``) makes two elements, and
  other trailing text is a syntax error, except text that continues with ``]``,
  which closes the array early;
- wrapped as ``{"k": t}``, the text must give exactly one key.  This misses
  only text that continues with ``}`` after the first object, which the first
  pass rejects.

Together they accept exactly one strict JSON object with nothing after it.
(The second pass uses Spark's lenient shared tokenizer, which is harmless:
the first pass has already proven the object strict.)
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The four characters JSON treats as white space around values.
JSON_WHITESPACE = " \t\n\r"

# Reader options that turn off every leniency of Spark's JSON parser.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
}
STRICT_ARRAY_OPTIONS = {k: v for k, v in STRICT_JSON_OPTIONS.items() if k != "columnNameOfCorruptRecord"}

# Array elements read as structs without fields: parsed for syntax, never built.
_ELEMENTS = T.ArrayType(T.StructType([]))


def json_trim(text: Column) -> Column:
    """Strip JSON white space (and nothing else) from both ends."""
    return F.btrim(text, F.lit(JSON_WHITESPACE))


def is_json_object(trimmed: Column) -> Column:
    """True when ``trimmed`` is exactly one strict JSON object; never NULL."""
    one_element = F.coalesce(F.size(F.from_json(F.concat(F.lit("["), trimmed, F.lit("]")), _ELEMENTS, STRICT_ARRAY_OPTIONS)), F.lit(0)) == 1
    one_key = F.coalesce(F.size(F.json_object_keys(F.concat(F.lit('{"k":'), trimmed, F.lit("}")))), F.lit(0)) == 1
    test = trimmed.startswith("{") & trimmed.endswith("}") & one_element & one_key
    return F.coalesce(test, F.lit(False))
