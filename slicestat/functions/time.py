"""Event-time normalisation for mixed-format record timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time range: [1970-01-01T00:00:00Z, 2100-01-01T00:00:00Z) in epoch seconds.
MIN_EPOCH_SECONDS = 0
MAX_EPOCH_SECONDS = 4102444800

# The usual form, in UTC and whole seconds.
ISO_PLAIN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}Z?\z"
# ISO 8601 calendar date-times: extended form (2026-03-02T00:15:00, 'T' or space,
# seconds optional) or basic form (20260302T001500, 'T' or space), each with an optional
# fraction and an optional Z or numeric offset (+hh, +hhmm, +hh:mm).
_ZONE = r"(Z|[+-]\d{2}(:?\d{2})?)?"
ISO_EXTENDED = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2})?(\.\d+)?" + _ZONE + r"\z"
ISO_BASIC = r"^\d{8}[T ]\d{6}(\.\d+)?" + _ZONE + r"\z"


def iso_to_timestamp(s: Column) -> Column:
    """ISO 8601 date-time text -> timestamp truncated to whole seconds; UTC when no offset.

    Returns null for anything else (dates alone, week dates, junk, digit strings).
    """
    valid = s.rlike(ISO_EXTENDED) | s.rlike(ISO_BASIC)
    text = F.regexp_replace(s, r"^(\d{4})(\d{2})(\d{2})[T ](\d{2})(\d{2})(\d{2})", "$1-$2-$3T$4:$5:$6")
    text = F.regexp_replace(text, r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2})(?!:)", "$1:00")
    text = F.regexp_replace(text, r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?)$", "$1Z")
    text = F.regexp_replace(text, r"\.\d+", "")
    plain = F.concat(F.substring(s, 1, 19), F.lit("Z"))
    return F.when(s.rlike(ISO_PLAIN), plain.try_cast("timestamp")).when(valid, text.try_cast("timestamp"))


def in_range(ts: Column) -> Column:
    micros = F.unix_micros(ts)
    return (micros >= F.lit(MIN_EPOCH_SECONDS * 1_000_000)) & (micros < F.lit(MAX_EPOCH_SECONDS * 1_000_000))


def instant_of(ts: Column, kind: Column, whole: Column, text: Column) -> Column:
    """Timestamp field (variant) of the given JSON kind -> UTC instant, or null when it holds none.

    ``whole`` is its value if it is a whole number and ``text`` if it is a string, else null.
    Numbers are epoch seconds with the fraction kept (to the microsecond), null outside the
    accepted range, which also rejects epoch milliseconds; strings are ISO 8601 date-times
    truncated to whole seconds, still to be checked by ``in_range``.
    """
    in_bounds = lambda s: (s >= F.lit(MIN_EPOCH_SECONDS)) & (s < F.lit(MAX_EPOCH_SECONDS))
    seconds = F.try_variant_get(ts, "$", "decimal(38,9)")
    # Truncated to the microsecond, so a fraction never rounds into the next second.
    from_number = F.when(in_bounds(seconds), F.timestamp_micros(F.floor(seconds * F.lit(1_000_000)).cast("long")))
    return (
        F.when(whole.isNotNull(), F.when(in_bounds(whole), F.timestamp_seconds(whole)))
        .when(text.isNotNull(), iso_to_timestamp(text))
        .when(kind == "number", from_number)
    )


def raw_kind(ts: Column, kind: Column) -> Column:
    """Kind of a timestamp field: absent, null, number, string or other."""
    return (
        F.when(ts.isNull(), F.lit("absent"))
        .when(kind.isin("null", "number", "string"), kind)
        .otherwise(F.lit("other"))
    )
