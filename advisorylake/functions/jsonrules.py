"""Strict JSON schema checks as Spark SQL expressions.

``from_json`` is lenient: it ignores unknown keys, accepts missing fields and
reads ``12`` as ``"12"``. Feeds with a strict schema therefore parse each
document once into a VARIANT and check it against a declarative spec. The spec
below is turned into one ``array<string>`` expression of error reasons,
evaluated inside the JVM (``transform`` and ``flatten`` walk nested lists), so
the check runs per row with no Python on the executors.

The spec is rendered as SQL text and parsed once with ``expr``: a schema has
hundreds of nodes, and building them as separate ``Column`` calls from Python
costs seconds per query while parsing one string costs milliseconds.

Field presence follows the three cases of a typed record:

* ``REQUIRED``: must be present and not null;
* ``OPTIONAL``: may be absent or null;
* ``DEFAULTED``: may be absent, but an explicit null is an error.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from advisorylake.functions.times import RFC3339_PATTERN

REQUIRED = "required"
OPTIONAL = "optional"
DEFAULTED = "defaulted"

_INTEGRAL = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_NUMERIC = _INTEGRAL + ["FLOAT", "DOUBLE"]


def lit(text: str) -> str:
    """A SQL string literal holding ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _in(values: Sequence[str]) -> str:
    return ", ".join(lit(v) for v in values)


def _at(base: str, jp: str) -> str:
    """The VARIANT at JSON path ``jp`` below ``base`` (``$`` is ``base`` itself).

    Fields are looked up in their object's key map or list element, both
    bound to lambda variables, so the SQL text of a deep field never repeats
    its parents' extraction and stays linear in the size of the schema.
    """
    return base if jp == "$" else f"variant_get({base}, {lit(jp)}, 'variant')"


def _kind(base: str, jp: str) -> str:
    return f"schema_of_variant({_at(base, jp)})"


def _get(base: str, jp: str, sql_type: str) -> str:
    return f"try_variant_get({base}, {lit(jp)}, '{sql_type}')"


def _err(label: str, what: str) -> str:
    return f"array({lit(f'{label}: {what}')})"


_NONE = "cast(array() as array<string>)"


def _unless(ok: str, label: str, what: str) -> str:
    """No error when ``ok`` holds (or is unknown), else one reason."""
    return f"CASE WHEN NOT ({ok}) THEN {_err(label, what)} ELSE {_NONE} END"


class Spec:
    """A node of the expected JSON shape, rendered as SQL.

    ``errors`` checks the value at JSON path ``jp`` below the VARIANT
    expression ``base``; ``label`` names it in messages and ``depth`` keeps
    lambda variables of nested lists apart.
    """

    def errors(self, base: str, jp: str, label: str, depth: int = 0) -> str:
        raise NotImplementedError


@dataclass(frozen=True)
class Str(Spec):
    def errors(self, base, jp, label, depth=0):
        return _unless(f"{_kind(base, jp)} = 'STRING'", label, "expected a string")


@dataclass(frozen=True)
class Bool(Spec):
    def errors(self, base, jp, label, depth=0):
        return _unless(f"{_kind(base, jp)} = 'BOOLEAN'", label, "expected a boolean")


@dataclass(frozen=True)
class Num(Spec):
    def errors(self, base, jp, label, depth=0):
        k = _kind(base, jp)
        return _unless(f"{k} IN ({_in(_NUMERIC)}) OR startswith({k}, 'DECIMAL')", label, "expected a number")


@dataclass(frozen=True)
class UInt(Spec):
    def errors(self, base, jp, label, depth=0):
        k = _kind(base, jp)
        integral = f"{k} IN ({_in(_INTEGRAL)}) OR (startswith({k}, 'DECIMAL(') AND endswith({k}, ',0)'))"
        ok = f"({integral}) AND {_get(base, jp, 'decimal(38,0)')} >= 0"
        return _unless(ok, label, "expected a non-negative integer")


@dataclass(frozen=True)
class Time(Spec):
    """RFC 3339 text with a zone; a bare date is rejected."""

    def errors(self, base, jp, label, depth=0):
        s = f"upper({_get(base, jp, 'string')})"
        ok = f"{_kind(base, jp)} = 'STRING' AND {s} RLIKE {lit(RFC3339_PATTERN)} AND try_to_timestamp({s}) IS NOT NULL"
        return _unless(ok, label, "expected an RFC 3339 time")


@dataclass(frozen=True)
class Enum(Spec):
    values: tuple

    def errors(self, base, jp, label, depth=0):
        ok = f"{_kind(base, jp)} = 'STRING' AND {_get(base, jp, 'string')} IN ({_in(self.values)})"
        return _unless(ok, label, "value not in " + "/".join(self.values))


@dataclass(frozen=True)
class Any(Spec):
    """Free-form JSON: anything goes."""

    def errors(self, base, jp, label, depth=0):
        return _NONE


@dataclass(frozen=True)
class Arr(Spec):
    item: Spec

    def errors(self, base, jp, label, depth=0):
        arr = _get(base, jp, "array<variant>")
        e = f"_e{depth}"
        inner = f"flatten(transform({arr}, {e} -> {_value_errors(self.item, e, label + '[]', depth + 1)}))"
        return f"CASE WHEN {arr} IS NULL THEN {_err(label, 'expected a list')} ELSE {inner} END"


@dataclass(frozen=True)
class Obj(Spec):
    """An object; ``fields`` maps a key to ``(spec, presence)``.

    The object is read once as a map of its keys, bound to a lambda
    variable, and each field is looked up by key, so a field's value is not
    extracted again for every rule that checks it.
    """

    fields: dict = field(default_factory=dict)
    strict: bool = True

    def errors(self, base, jp, label, depth=0):
        as_map = _get(base, jp, "map<string,variant>")
        m = f"_m{depth}"
        parts = []
        if self.strict:
            k = f"_k{depth}"
            unknown = f"array_except(map_keys({m}), array({_in(list(self.fields))}))"
            parts.append(f"transform({unknown}, {k} -> concat({lit(f'{label}: unknown key ')}, {k}))")
        for key, (spec, presence) in self.fields.items():
            parts.append(field_errors(f"{m}[{lit(key)}]", "$", spec, presence, f"{label}.{key}" if label else key, depth + 1))
        body = f"concat({', '.join(parts)})" if len(parts) > 1 else parts[0]
        checked = f"CASE WHEN {m} IS NULL THEN {_err(label or 'document', 'expected an object')} ELSE {body} END"
        return f"flatten(transform(array({as_map}), {m} -> {checked}))"


@dataclass(frozen=True)
class OneKey(Spec):
    """An object holding one of ``keys``, as a string, and nothing else."""

    keys: Sequence[str]

    def errors(self, base, jp, label, depth=0):
        as_map = _get(base, jp, "map<string,variant>")
        picked = "coalesce(" + ", ".join(_at(base, f"{jp}.{k}") for k in self.keys) + ")"
        ok = f"size({as_map}) = 1 AND schema_of_variant({picked}) = 'STRING'"
        return _unless(ok, label, "must hold one of " + "/".join(self.keys) + " and nothing else")


def _value_errors(spec: Spec, e: str, label: str, depth: int) -> str:
    """Errors of a list element ``e``: list items may not be null."""
    return f"CASE WHEN is_variant_null({e}) THEN {_err(label, 'null item')} ELSE {spec.errors(e, '$', label, depth)} END"


def field_errors(base: str, jp: str, spec: Spec, presence: str, label: str, depth: int = 0) -> str:
    v = _at(base, jp)
    checked = spec.errors(base, jp, label, depth)
    if presence == REQUIRED:
        return (
            f"CASE WHEN {v} IS NULL THEN {_err(label, 'missing')} "
            f"WHEN is_variant_null({v}) THEN {_err(label, 'null')} ELSE {checked} END"
        )
    if presence == DEFAULTED:
        return f"CASE WHEN {v} IS NULL THEN {_NONE} WHEN is_variant_null({v}) THEN {_err(label, 'null')} ELSE {checked} END"
    return f"CASE WHEN {v} IS NULL OR is_variant_null({v}) THEN {_NONE} ELSE {checked} END"


def document_errors(doc: str, spec: Spec) -> Column:
    """All reasons the VARIANT column named ``doc`` fails ``spec``; empty exactly when it passes.

    ``doc`` holds ``try_parse_json(text)``; a null there means the text is not
    JSON at all (truncated, or with a repeated key).
    """
    sql = f"CASE WHEN {doc} IS NULL THEN {_err('document', 'not parseable JSON')} ELSE {spec.errors(doc, '$', '')} END"
    return F.expr(sql)


def value_errors(doc: str, spec: Spec, label: str) -> Column:
    """Reasons the VARIANT column named ``doc`` fails ``spec``, reported under ``label``."""
    return F.expr(spec.errors(doc, "$", label))


def req(spec: Spec):
    return (spec, REQUIRED)


def opt(spec: Spec):
    return (spec, OPTIONAL)


def dflt(spec: Spec):
    return (spec, DEFAULTED)
