"""Text normalisation that Spark has no built-in for.

Unicode composition is applied by an Arrow-batched pandas UDF. Callers apply it to
the distinct values of a low-cardinality column (such as city), never per event.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def _nfc_strip_lower(values: pd.Series) -> pd.Series:
    return values.str.normalize("NFC").str.strip().str.lower()


def spelling_key(text: Column) -> Column:
    """Text in Unicode NFC, stripped of surrounding white space, lower-cased.

    Case, surrounding blanks and composed versus decomposed accents do not change it."""
    return _nfc_strip_lower(text)
