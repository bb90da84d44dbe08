"""Small column expressions on paths, URLs, patches and numbers.

All are built-in Spark expressions; none runs Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five predefined XML entities and the characters they stand for.
XML_ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"), ("&amp;", "&")]


def id_from_url(url: Column) -> Column:
    """Last non-empty ``/`` segment of a URL, or null when there is none."""
    parts = F.filter(F.split(url, "/"), lambda s: s != "")
    return F.try_element_at(parts, F.lit(-1))


def id_from_path(path: Column) -> Column:
    """File name of a path without its ``.json`` suffix."""
    name = F.try_element_at(F.split(path, "/"), F.lit(-1))
    return F.regexp_replace(name, r"\.json$", "")


def class_after(path: Column, marker: str) -> Column:
    """The path segment right after ``marker`` (for example ``advisories/``)."""
    return F.regexp_extract(path, "(?:^|/)" + marker.rstrip("/") + "/([^/]*)", 1)


def document_from_patch(patch: Column) -> Column:
    """Text from the first ``{`` to the last ``}`` with every newline-plus pair removed."""
    body = F.regexp_extract(patch, r"(?s)(\{.*\})", 1)
    return F.when(F.instr(patch, "{") > 0, F.replace(body, F.lit("\n+"), F.lit("")))


def xml_unescape(text: Column) -> Column:
    """Replace the predefined XML entities; ``&amp;`` goes last so it is not applied twice."""
    out = text
    for entity, char in XML_ENTITIES:
        out = F.replace(out, F.lit(entity), F.lit(char))
    return out


# A decimal number as text: optional sign, digits with an optional point, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def number_or_zero(text: Column) -> Column:
    """Text read as a decimal number, or 0.0 when absent, empty or not a number.

    The text is not trimmed: surrounding white space makes it unreadable.
    """
    return F.coalesce(F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double")), F.lit(0.0))


# JSON as its standard has it: Spark's readers would also take single quotes and NaN.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _json_list(body: Column, field: str, item: str) -> Column:
    """The list ``field`` of a text that is one JSON object, read as an array of ``item``; else null.

    Spark's readers ignore what follows the first value in a text. So the body is
    read as the first of two list items, which text after it would break or shift.
    """
    both = F.from_json(
        F.concat(F.lit("["), body, F.lit(',{"end":true}]')), f"array<struct<{field}: array<{item}>, end: boolean>>", STRICT_JSON
    )
    return F.when((F.size(both) == 2) & F.get(both, 1)["end"], F.get(both, 0)[field])


def json_items(body: Column, field: str) -> Column:
    """The items of the list ``field`` of a text that is one JSON object; null for any other text.

    An array of ``value`` (VARIANT) and ``text``. A repeated key in one item would
    make all of them unreadable as VARIANT. Then each is read alone: ``text`` holds
    it as JSON, and ``value`` is null where the item can't be read.
    """
    together = F.transform(
        _json_list(body, field, "variant"), lambda v: F.struct(v.alias("value"), F.lit(None).cast("string").alias("text"))
    )
    alone = F.transform(
        _json_list(body, field, "string"), lambda t: F.struct(F.try_parse_json(t).alias("value"), t.alias("text"))
    )
    return F.coalesce(together, alone)


def strip_ws(text: Column) -> Column:
    """Remove surrounding white space of any kind (``trim`` only removes spaces)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def without_trailing_slash(url: Column) -> Column:
    """A URL without one trailing ``/``."""
    return F.regexp_replace(url, "/$", "")
