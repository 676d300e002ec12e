"""Schema fingerprints for drift detection.

The canonical text of a table is ``name:type`` per column in column order, with Spark
SQL's lower-case type names, joined by ',', then ``|key=`` and the key columns joined
by ','. Its SHA-256 changes when a column is added, retyped or moved.
"""

from __future__ import annotations

import hashlib

from pyspark.sql.types import StructType

BOOTSTRAP = "BOOTSTRAP"


def canonical_schema(schema: StructType, key: list[str]) -> str:
    """Canonical text of a schema and its declared key."""
    columns = ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in schema.fields)
    return f"{columns}|key={','.join(key)}"


def schema_sha256(schema: StructType, key: list[str]) -> str:
    """Lower-case hex SHA-256 of the canonical text (UTF-8)."""
    return hashlib.sha256(canonical_schema(schema, key).encode("utf-8")).hexdigest()


def drift_status(actual: str, expected: str | None) -> str:
    """'pass' when equal; 'warn' when no baseline is set yet; else 'fail'."""
    if expected is None or expected == "" or expected == BOOTSTRAP:
        return "warn"
    return "pass" if actual == expected else "fail"
