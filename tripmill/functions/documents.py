"""Strict JSON parsing that returns null on malformed input instead of raising."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "_end_of_text"


def _string_struct_schema(fields: Sequence[str]) -> str:
    return "struct<" + ", ".join(f"`{field}`: string" for field in fields) + ">"


def parse_json_object(text: Column, fields: Sequence[str]) -> Column:
    """Parse ``fields`` into a struct, or return null unless ``text`` is exactly one complete JSON object.

    Every field is read as a string, with nested arrays and objects kept as JSON, so a field with an
    unexpected type does not affect the others.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped in
    an array that ends with a sentinel derived from the text's hash. The sentinel is the second element
    only if the text contains exactly one value.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":"'), sentinel, F.lit('"}]')
    )
    parsed = F.from_json(
        wrapped,
        f"array<{_string_struct_schema([*fields, _END_SENTINEL])}>",
        _STRICT_JSON_OPTIONS,
    )

    def extract_single_value(values: Column) -> Column:
        return F.when(F.get(values, 1)[_END_SENTINEL] == sentinel, F.get(values, 0))

    # Bind the parsed array to a lambda argument so it is evaluated once despite being referenced twice.
    return F.transform(F.array(parsed), extract_single_value)[0]


def parse_json_array(text: Column, fields: Sequence[str]) -> Column:
    """Parse a JSON array into structs of string fields, or return null if ``text`` is not an array.

    Non-object elements keep their position and have null fields. Only arrays containing such elements
    fall back to per-element parsing, which is several times slower.
    """
    parsed_array = F.from_json(
        text, f"array<{_string_struct_schema(fields)}>", _STRICT_JSON_OPTIONS
    )
    elements = F.from_json(text, "array<string>", _STRICT_JSON_OPTIONS)
    fallback = F.transform(
        elements,
        lambda element: F.from_json(
            element, _string_struct_schema(fields), _STRICT_JSON_OPTIONS
        ),
    )
    return F.coalesce(F.when(text.startswith("["), parsed_array), fallback)
