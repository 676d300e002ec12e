"""Column expressions: strict JSON field decoding, fingerprints, time and keyed draws.

Everything here returns a ``Column`` (or a projection) built from Spark's built-in
functions, so it runs inside whole-stage code generation with no Python in the data path.
"""

from ledgerlake.functions.jsonfields import (
    decode_object,
    is_json_object,
    parse_variant,
)
from ledgerlake.functions.fingerprint import event_fingerprint, keyed_draw
from ledgerlake.functions.timecols import month_number

__all__ = [
    "decode_object",
    "is_json_object",
    "parse_variant",
    "event_fingerprint",
    "keyed_draw",
    "month_number",
]
