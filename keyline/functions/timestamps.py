"""Timestamp text clean-up as column expressions.

Every function here is a built-in expression (regular expressions, ``try_to_date`` and
string assembly), so it runs inside whole-stage code generation and needs no Python UDF.
None of them depends on the session or machine time zone: texts are checked for their
exact shape, the date is validated on its own, and the output is assembled from the text's
own fields, so the written clock reading is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes of device time text for normalization, as regular expressions with the
# groups year, month, day, hour, minute and (optional) second:
#   'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-dd HH:mm'
SPACE_SHAPE = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2})(?::(\d{2}))?\z"
#   'yyyy-MM-ddTHH:mm:ss', optional '.SSS', optional 'Z' or '+hhmm' / '-hhmm' (discarded)
ISO_SHAPE = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.\d{3})?(?:Z|[+-]\d{4})?\z"
#   'yyyyMMddHHmmss' or 'yyyyMMddHHmm'
COMPACT_SHAPE = r"^(\d{4})(\d{2})(\d{2})(\d{2})(\d{2})(\d{2})?\z"

# 'yyyy-MM-dd HH:mm:ss' with an optional fraction of one to nine digits.
FRACTION_SHAPE = r"^((\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2}))(?:\.\d{1,9})?\z"

# The only accepted ISO local date-time text.
ISO_LOCAL_SHAPE = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})\z"
ISO_LOCAL_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


def _valid(y: Column, mo: Column, d: Column, h: Column, mi: Column, s: Column) -> Column:
    """True for a real calendar date and a time of day (hour 0-23, minute and second 0-59)."""
    date_ok = F.try_to_date(F.concat_ws("-", y, mo, d), "yyyy-MM-dd").isNotNull()
    return (date_ok & (h.cast("int") <= 23) & (mi.cast("int") <= 59) & (s.cast("int") <= 59))


def _stamp(y: Column, mo: Column, d: Column, h: Column, mi: Column, s: Column) -> Column:
    return F.concat(y, F.lit("-"), mo, F.lit("-"), d, F.lit(" "), h, F.lit(":"), mi, F.lit(":"), s)


def normalize_timestamp(c: Column) -> Column:
    """Mixed-format time text as 'yyyy-MM-dd HH:mm:ss', or null when no shape matches.

    Missing seconds become 00, a fraction is dropped without rounding and a zone suffix is
    discarded, never applied.
    """
    parts = []
    for shape in (SPACE_SHAPE, ISO_SHAPE, COMPACT_SHAPE):
        hit = c.rlike(shape)
        parts.append([F.when(hit, F.regexp_extract(c, shape, i)) for i in range(1, 7)])
    y, mo, d, h, mi, s = (F.coalesce(*[p[i] for p in parts]) for i in range(6))
    s = F.when(s == "", F.lit("00")).otherwise(s)
    return F.when(_valid(y, mo, d, h, mi, s), _stamp(y, mo, d, h, mi, s))


def trim_fraction(c: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss[.fraction]' text without its fraction, or null for other text."""
    g = [F.regexp_extract(c, FRACTION_SHAPE, i) for i in range(1, 8)]
    return F.when(c.rlike(FRACTION_SHAPE) & _valid(*g[1:]), g[0])


def parse_iso_local(c: Column) -> Column:
    """'yyyy-MM-ddTHH:mm:ss' text as a zone-less timestamp; null stays null.

    Any other non-null text fails the query (``raise_error``) rather than becoming null,
    whatever the session's ANSI setting.
    """
    g = [F.regexp_extract(c, ISO_LOCAL_SHAPE, i) for i in range(1, 7)]
    ok = c.rlike(ISO_LOCAL_SHAPE) & _valid(*g)
    return (
        F.when(c.isNull(), F.lit(None).cast("timestamp_ntz"))
        .when(ok, F.to_timestamp_ntz(c, F.lit(ISO_LOCAL_FORMAT)))
        .otherwise(F.raise_error(F.concat(F.lit("malformed ISO local date-time: "), c)).cast("timestamp_ntz"))
    )


def hour_minute_utc(ts: Column) -> Column:
    """24-hour 'HH:mm' of a timestamp in UTC, seconds dropped, whatever the session zone."""
    secs = F.unix_seconds(ts)
    hour = F.pmod(F.floor(secs / F.lit(3600)), F.lit(24))
    minute = F.pmod(F.floor(secs / F.lit(60)), F.lit(60))
    return F.format_string("%02d:%02d", hour.cast("int"), minute.cast("int"))


def date_plus_millis(day: Column, millis: Column) -> Column:
    """Zone-less timestamp of ``day`` at midnight plus ``millis`` milliseconds (carrying into
    later dates); a null offset gives null."""
    return F.timestamp_add("MILLISECOND", millis, day.cast("timestamp_ntz"))
