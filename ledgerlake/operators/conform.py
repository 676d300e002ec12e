"""Fit rows to a target table's schema by column name."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class MissingColumn(ValueError):
    """A target column is absent from the rows and has no default."""


def conform_to(
    df: DataFrame,
    target: StructType,
    defaults: Mapping[str, object] | None = None,
    stamp: str | None = None,
) -> DataFrame:
    """Select the target's columns by name, in its order and types.

    A column the rows lack takes its default; a NULL in a column with a default takes
    the default too. ``stamp`` names a column set to the current time (an ingest time).
    A missing column without a default is an error, never a silent NULL."""
    defaults = dict(defaults or {})
    present = set(df.columns)
    out = []
    for field in target.fields:
        if field.name == stamp:
            out.append(F.current_timestamp().cast(field.dataType).alias(field.name))
        elif field.name in present:
            col = F.col(field.name).cast(field.dataType)
            if field.name in defaults:
                col = F.coalesce(col, F.lit(defaults[field.name]).cast(field.dataType))
            out.append(col.alias(field.name))
        elif field.name in defaults:
            out.append(F.lit(defaults[field.name]).cast(field.dataType).alias(field.name))
        else:
            raise MissingColumn(f"column {field.name!r} is missing and has no default")
    return df.select(*out)
