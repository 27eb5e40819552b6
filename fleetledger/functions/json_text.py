"""Strict parsing of JSON text against a declared schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
GENERIC_OBJECT_SCHEMA = "map<string, string>"


def parse_array_with_sentinel(text: Column, fields: str | None) -> Column:
    """Parse text expected to be a single JSON array of objects, for :func:`extract_validated_objects` to validate.

    On its own, ``from_json`` ignores anything after the first value and treats an object as a
    single-element array. The text is therefore wrapped in an outer array, followed by a sentinel.
    The sentinel stays in position only if the text is exactly one value, and the input cannot spoof it
    because it is a hash of the text. Objects are parsed as structs of ``fields`` if given, otherwise as maps.
    """
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(',[{"_seal":'), _sentinel_hash(text), F.lit("}]]")
    )
    object_type = (
        f"struct<{fields}, _seal: string>" if fields else GENERIC_OBJECT_SCHEMA
    )
    return F.from_json(
        wrapped_json, f"array<array<{object_type}>>", STRICT_JSON_OPTIONS
    )


def extract_validated_objects(parsed: Column, text: Column) -> Column:
    """Return the objects from :func:`parse_array_with_sentinel`, or null unless ``text`` is one array of objects."""
    objects = F.get(parsed, 0)
    sentinel = F.get(F.get(parsed, 1), 0)["_seal"]
    return F.when(
        (sentinel == _sentinel_hash(text))
        & F.forall(objects, lambda item: item.isNotNull()),
        objects,
    )


def parse_array_lenient(text: Column, object_type: str) -> Column:
    """Parse a JSON array, replacing non-object elements with null instead of rejecting the whole array.

    Non-array input returns an empty array.
    """
    elements = F.from_json(text, "array<string>")
    parsed_elements = F.transform(
        elements,
        lambda item: F.when(item.startswith("{"), F.from_json(item, object_type)),
    )
    parsed_array = F.when(
        text.startswith("["), F.from_json(text, f"array<{object_type}>")
    )
    return F.coalesce(parsed_array, parsed_elements, F.array())


def json_integer(value: Column) -> Column:
    """Cast a variant to long if it is a 64-bit JSON integer. Return null otherwise, e.g. for ``"7"`` or ``7.0``."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("long"))


def _sentinel_hash(text: Column) -> Column:
    return F.xxhash64(text).cast("string")
