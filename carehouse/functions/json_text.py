"""Strict parsing of JSON objects from text that is often not valid JSON.

Spark's built-in parsers are too permissive for notes and model responses. They ignore content after the
first value, `from_json` silently coerces numbers to strings, and variants reject duplicate keys. This
module prefixes every JSON string with a one-character tag before `from_json` parses the object as a map
of strings. A value's first character then identifies its type, and an untagged sentinel appended after
the object confirms that the parser consumed the entire input.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_TAG = "s"
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+"?)'
_STRICT = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def parse_object(text: Column) -> Column:
    """Parse exactly one JSON object for use with the accessors below. Return null for any other input."""
    tagged = F.regexp_replace(text, _JSON_STRING, f'"{_TAG}$1')
    wrapped = F.concat(F.lit('{"items":['), tagged, F.lit(',{"end":0}]}'))
    parsed = F.from_json(
        wrapped, "items array<map<string,string>>, broken string", _STRICT
    )

    def extract_single_object(result: Column) -> Column:
        is_fully_parsed = result["broken"].isNull() & F.map_contains_key(
            F.get(result["items"], 1), "end"
        )
        return F.when(is_fully_parsed, _reverse_entries(F.get(result["items"], 0)))

    return F.when(
        text.rlike(r"\A[ \t\r\n]*+\{"), _evaluate_once(parsed, extract_single_object)
    )


def has_key(parsed: Column, key: str) -> Column:
    """Check whether the key is present, even if its value is a JSON null."""
    return F.array_contains(parsed["keys"], _TAG + key)


def value_at(parsed: Column, key: str) -> Column:
    """Return a key's tagged value for the `as_*` accessors. For duplicate keys, the last value is used."""
    return F.get(
        parsed["values"], F.array_position(parsed["keys"], _TAG + key).cast("int") - 1
    )


def as_string(value: Column) -> Column:
    """Return the decoded text of a JSON string, or null for other types."""
    return F.when(value.startswith(_TAG), F.substr(value, F.lit(2)))


def as_number_text(value: Column) -> Column:
    """Return a JSON number as a string, or null for other types."""
    return F.when(value.rlike(r"\A[-\d]"), value)


def as_object(value: Column) -> Column:
    """Return a nested object in the same format as `parse_object`, or null for other types."""
    return F.when(
        value.startswith("{"),
        _evaluate_once(F.from_json(value, "map<string,string>"), _reverse_entries),
    )


def as_strings(value: Column) -> Column:
    """Return the string elements of a JSON array in order, or null for other types."""
    return F.when(
        value.startswith("["),
        F.array_compact(F.transform(F.from_json(value, "array<string>"), as_string)),
    )


def _reverse_entries(entries: Column) -> Column:
    return F.struct(
        F.reverse(F.map_keys(entries)).alias("keys"),
        F.reverse(F.map_values(entries)).alias("values"),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Pass `value` to `func` as a lambda argument, so Spark does not re-evaluate it for each use in a conditional."""
    return F.get(F.transform(F.array(value), func), 0)
