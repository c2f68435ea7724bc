"""JSON helpers: header objects, object probing and defaults for missing fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logvista import schemas

# Raw JSON text that is a list of strings only: `[]`, `["a"]`, `["a", "b\"c"]`.
_STRING_LIST = r'^\[\s*(?:"(?:[^"\\]++|\\.)*+"\s*(?:,\s*"(?:[^"\\]++|\\.)*+"\s*)*+)?\]$'


def header_list(headers: Column) -> Column:
    """Turn a JSON header object (read as name -> raw JSON text) into an ordered list.

    Each entry is ``(name, values)``; source order and repeated names are kept.
    A value that is not a list of strings gives an empty list, and a missing
    object gives an empty list.
    """
    empty = F.array().cast("array<string>")

    def entry(e: Column) -> Column:
        raw = e["value"]
        values = F.when(raw.rlike(_STRING_LIST), F.from_json(raw, "array<string>"))
        return F.struct(e["key"].alias("name"), F.coalesce(values, empty).alias("values"))

    listed = F.transform(F.map_entries(headers), entry)
    return F.coalesce(listed, F.array().cast(schemas.HEADER_LIST))


def first_header_value(headers: Column, name: str) -> Column:
    """First value of the first header called exactly ``name``; '' if none or empty."""
    match = F.try_element_at(F.filter(headers, lambda h: h["name"] == F.lit(name)), F.lit(1))
    return F.coalesce(F.try_element_at(match["values"], F.lit(1)), F.lit(""))


# Standard JSON only: no single quotes, and no NaN or Infinity as a number.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_one_value(text: Column) -> Column:
    """True when the text holds one JSON value and nothing after it, which ``from_json`` doesn't check."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when the text is one JSON object and nothing else."""
    probe = F.from_json(text, schemas.JSON_OBJECT_PROBE, STRICT)
    return probe["_corrupt_record"].isNull() & text.isNotNull() & is_one_value(text)


def text_or_empty(col: Column) -> Column:
    return F.coalesce(col, F.lit(""))


def number_or_zero(col: Column, type_name: str) -> Column:
    return F.coalesce(col.try_cast(type_name), F.lit(0).cast(type_name))
