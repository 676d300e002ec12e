"""Time expressions. The session clock is UTC (see ``ledgerlake.session``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event times travel as text in exactly this form.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
EVENT_TIME_LENGTH = 19


def month_number(ts: Column) -> Column:
    """Month of a time or date as ``year * 100 + month``."""
    return F.year(ts) * 100 + F.month(ts)
