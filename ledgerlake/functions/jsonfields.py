"""Strict decoding of JSON object payloads into typed columns.

A payload is parsed once into a VARIANT with ``try_parse_json``, which rejects what a
strict JSON parser rejects (single quotes, truncation, duplicate keys). Each field's
JSON type is read with ``schema_of_variant`` so that a number sent as text, or a
fractional number where an integer is required, is told apart from a missing key or
a JSON null. The values themselves are read as text by ``from_json``, all in one pass.

``decode_object`` works in three steps (parse, probe each field, type), so the payload
is parsed once per row by each of the two and each field's type is computed once.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.timecols import EVENT_TIME_LENGTH, EVENT_TIME_PATTERN

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def parse_variant(payload: Column) -> Column:
    """Payload text as a VARIANT, or NULL when it is not one strict JSON document."""
    return F.try_parse_json(payload)


def is_json_object(variant: Column) -> Column:
    """True when the parsed payload's root is a JSON object (never NULL)."""
    return F.coalesce(F.schema_of_variant(variant).startswith("OBJECT<"), F.lit(False))


def json_path(key: str) -> str:
    """VARIANT path of a top-level key."""
    return f"$.{key}" if key.isidentifier() else "$['" + key.replace("'", "\\'") + "']"


def _path_sql(key: str) -> str:
    """A key's VARIANT path as a SQL string literal."""
    return "'" + json_path(key).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _texts_sql(payload: str, keys: Iterable[str]) -> str:
    """The values of all keys as text, read in one pass. Casting each VARIANT value takes several times as long."""
    schema = ", ".join(f"`{k}` string" for k in keys).replace("\\", "\\\\").replace("'", "\\'")
    return f"from_json(`{payload}`, '{schema}')"


def _raw_sql(key: str, kind: str) -> str:
    return f"_texts.`{key}`" if kind in ("string", "time_text") else f"try_cast(_texts.`{key}` AS bigint)"


def _time_sql(text: str) -> str:
    """An event time's text as a timestamp, NULL if it has another form. The cast alone would allow blanks around it."""
    return f"CASE WHEN length({text}) = {EVENT_TIME_LENGTH} AND {text} RLIKE '{EVENT_TIME_PATTERN}' THEN try_cast({text} AS timestamp) END"


def _typed_sql(key: str, kind: str) -> tuple[str, str]:
    """(declared type matches, typed value) as SQL over ``<key>__sent``/``<key>__raw``."""
    sent, raw = f"`{key}__sent`", f"`{key}__raw`"
    if kind == "int":
        return f"{sent} = 'BIGINT'", raw
    if kind == "epoch_ms":
        return f"{sent} = 'BIGINT'", f"timestamp_seconds(floor({raw} / 1000))"
    if kind == "int32":
        return f"{sent} = 'BIGINT' AND {raw} BETWEEN {INT32_MIN} AND {INT32_MAX}", f"CAST({raw} AS INT)"
    if kind == "string":
        return f"{sent} = 'STRING'", raw
    if kind == "time_text":
        return f"{sent} = 'STRING' AND `{key}__time` IS NOT NULL", f"`{key}__time`"
    raise ValueError(f"unknown field kind {kind!r}")


def decode_object(
    df: DataFrame, payload: str, fields: Mapping[str, str], keep: list[str]
) -> DataFrame:
    """Decode ``payload`` as a JSON object with declared ``fields`` (name -> kind).

    Returns ``keep`` columns plus, per field ``f``: ``f`` (typed value, NULL unless
    present with the right type), ``f__present`` (present and not JSON null) and
    ``f__ok`` (absent, null or of the declared type); ``_is_object`` tells whether the
    payload is one strict JSON object. For ``time_text`` fields ``f__text`` keeps the
    sent text.

    The steps are written as SQL expressions, so building the plan costs one call
    into the JVM per column rather than one per operator.
    """
    kept = [f"`{c}`" for c in keep]
    parsed = df.selectExpr(
        *kept, f"`{payload}`", f"try_parse_json(`{payload}`) AS _v", f"{_texts_sql(payload, fields)} AS _texts"
    )
    # A document that the strict parser accepted is an object if it opens with a brace.
    opens = f"(startswith(`{payload}`, '{{') OR `{payload}` RLIKE '^[ \\\\t\\\\r\\\\n]*[{{]')"
    probes = kept + [f"`{payload}`", f"(_v IS NOT NULL AND {opens}) AS _is_object"]
    for key, kind in fields.items():
        probes.append(f"schema_of_variant(variant_get(_v, {_path_sql(key)})) AS `{key}__sent`")
        probes.append(f"{_raw_sql(key, kind)} AS `{key}__raw`")
        if kind == "time_text":
            probes.append(f"{_time_sql(f'_texts.`{key}`')} AS `{key}__time`")
    probed = parsed.selectExpr(*probes)
    typed = ["'_is_object', _is_object"]
    for key, kind in fields.items():
        sent = f"`{key}__sent`"
        present = f"(_is_object AND {sent} IS NOT NULL AND {sent} <> 'VOID')"
        ok, value = _typed_sql(key, kind)
        type_ok = f"(NOT {present} OR coalesce({ok}, false))"
        typed += [
            f"'{key}', CASE WHEN {present} AND {type_ok} THEN {value} END",
            f"'{key}__present', {present}",
            f"'{key}__ok', {type_ok}",
        ]
        if kind == "time_text":
            typed.append(f"'{key}__text', `{key}__raw`")
    # The typed fields come out of a one-row generator. Catalyst pushes filters
    # through projections by inlining them, which would re-parse the payload once
    # per reference in every downstream predicate; it does not push a predicate on
    # generator output below the generator, so each payload is parsed exactly once.
    return probed.selectExpr(*kept, f"`{payload}`", f"inline(array(named_struct({', '.join(typed)})))")
