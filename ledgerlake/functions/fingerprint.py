"""Event fingerprints and keyed pseudo-random draws."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between the parts of a fingerprint.
FINGERPRINT_SEPARATOR = "|"


def event_fingerprint(
    time_text: Column, user_id: Column, session_id: Column, event_type: Column
) -> Column:
    """Lower-case hex SHA-1 of ``time|user|session|type``; a NULL part is skipped with
    its separator. Channel and premium are left out, so a corrected premium keeps the
    event's key."""
    return F.sha1(
        F.concat_ws(
            FINGERPRINT_SEPARATOR,
            time_text,
            user_id.cast("string"),
            session_id,
            event_type,
        )
    )


def keyed_draw(salt: str, key: Column, hex_digits: int = 8) -> Column:
    """Reproducible draw from a row key: the first ``hex_digits`` hex digits of
    ``md5(salt || '|' || key)`` read as a non-negative integer.

    The draw depends only on the key, never on partitioning or run order."""
    digest = F.md5(F.concat(F.lit(salt + FINGERPRINT_SEPARATOR), key))
    return F.conv(F.substring(digest, 1, hex_digits), 16, 10).cast("bigint")
