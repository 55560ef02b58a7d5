"""Strict decoding of untrusted JSON text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "end_of_text_5c1f0b7e"

# Option for `to_json` and the JSON writer, which omit null fields by default.
KEEP_NULLS = {"ignoreNullFields": "false"}


def decode_utf8(payload: Column) -> Column:
    """Decode bytes to a string, returning null for invalid UTF-8."""
    return F.try_validate_utf8(payload.cast("string"))


def is_json_object(text: Column) -> Column:
    """Return whether `text` is exactly one complete JSON object; never null."""
    elements = F.from_json(
        _wrap_with_sentinel(text),
        f"array<struct<{_END_SENTINEL}: boolean>>",
        _STRICT_JSON_OPTIONS,
    )
    expected = [
        F.struct(F.lit(flag).cast("boolean").alias(_END_SENTINEL))
        for flag in (None, True)
    ]
    return elements.eqNullSafe(F.array(*expected))


def _wrap_with_sentinel(text: Column) -> Column:
    """Wrap `text` in a JSON array, followed by a sentinel element.

    Spark's parsers stop after the first value and ignore trailing content. Reaching the sentinel
    forces them to consume every character of `text`.
    """
    return F.concat(F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":true}}]'))


def decode_object(text: Column, schema: str) -> Column:
    """Parse `text` with the DDL `schema`, returning null unless it is one complete JSON object.

    A missing or mistyped field becomes null without affecting the others, and a string field
    accepts any JSON value as text.
    """
    # Most rows are validated and decoded in a single parse. An error can mean either malformed
    # JSON or just a mistyped field, so only those rows are parsed again.
    fast_parse = F.from_json(
        F.concat(F.lit('{"frame":'), _wrap_with_sentinel(text), F.lit("}")),
        f"frame array<struct<{schema}, {_END_SENTINEL} boolean>>, error string",
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "error"},
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        is_complete = parsed["frame"][_END_SENTINEL] == F.lit([None, True])
        return F.when(
            is_complete & parsed["error"].isNull(),
            parsed["frame"][0].dropFields(_END_SENTINEL),
        )

    fallback = F.when(
        is_json_object(text), F.from_json(text, schema, _STRICT_JSON_OPTIONS)
    )
    return F.coalesce(F.transform(F.array(fast_parse), unwrap_if_valid)[0], fallback)


def extract_array_elements(text: Column, field: str) -> Column:
    """Return each element of the array `field` as JSON text, or null if there is no such array."""
    all_objects = decode_object(text, f"{field} array<struct<>>")[field].isNotNull()
    strings = F.from_json(text, f"{field} array<string>", _STRICT_JSON_OPTIONS)[field]
    # Parsing as strings unquotes string elements, so mixed arrays use the slower variant type.
    # Variant rejects objects with duplicate keys; in that case, restore the quotes instead.
    variants = F.from_json(text, f"{field} array<variant>", _STRICT_JSON_OPTIONS)[field]
    mixed_elements = F.coalesce(
        F.transform(variants, lambda v: F.to_json(v)),
        F.transform(strings, _requote_element),
    )
    elements = F.when(all_objects, strings).when(is_json_object(text), mixed_elements)
    return F.transform(elements, lambda element: F.coalesce(element, F.lit("null")))


def _requote_element(element: Column) -> Column:
    is_valid_json = is_json_object(F.concat(F.lit('{"value":'), element, F.lit("}")))
    return F.when(is_valid_json, element).otherwise(F.to_json(element.cast("variant")))
