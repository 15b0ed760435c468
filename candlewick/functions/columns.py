"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
Time arithmetic works on epoch microseconds, which makes bucket and date
boundaries independent of the session time zone.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

DEFAULT_AS_OF = dt.datetime(2025, 12, 31, 12, 34, 56, tzinfo=UTC)

# The all-zero id that required-id checks reject.
EMPTY_UUID = "00000000-0000-0000-0000-000000000000"

_UNITS = {
    "second": MICROS_PER_SECOND,
    "minute": MICROS_PER_MINUTE,
    "hour": MICROS_PER_HOUR,
    "day": MICROS_PER_DAY,
}


def width_micros(width) -> int:
    """Bucket width in microseconds from '5 minutes', '1 hour', a timedelta or minutes."""
    if isinstance(width, dt.timedelta):
        micros = width // dt.timedelta(microseconds=1)
    elif isinstance(width, int):
        micros = width * MICROS_PER_MINUTE
    else:
        m = re.fullmatch(r"\s*(\d+)\s*([a-z]+?)s?\s*", str(width).lower())
        if not m or m.group(2) not in _UNITS:
            raise ValueError(f"unsupported bucket width: {width!r}")
        micros = int(m.group(1)) * _UNITS[m.group(2)]
    if micros <= 0:
        raise ValueError(f"bucket width must be positive: {width!r}")
    return micros


def as_utc(ts) -> dt.datetime:
    """A timezone-aware UTC datetime from a datetime or ISO text (naive means UTC)."""
    if isinstance(ts, str):
        ts = dt.datetime.fromisoformat(ts)
    if isinstance(ts, dt.date) and not isinstance(ts, dt.datetime):
        ts = dt.datetime(ts.year, ts.month, ts.day)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=UTC)
    return ts.astimezone(UTC)


def epoch_micros(ts) -> int:
    return (as_utc(ts) - dt.datetime(1970, 1, 1, tzinfo=UTC)) // dt.timedelta(microseconds=1)


def from_micros(us: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(microseconds=us)


def ts_lit(ts) -> Column:
    """A timestamp literal for an absolute instant."""
    return F.lit(as_utc(ts))


def floor_micros(us: int, width: int) -> int:
    return us - us % width


def ceil_micros(us: int, width: int) -> int:
    return -((-us) // width) * width


def bucket_start(ts, width) -> Column:
    """Start of the ``width`` interval holding ``ts``, aligned to the Unix epoch."""
    w = width_micros(width)
    u = F.unix_micros(_col(ts))
    return F.timestamp_micros(u - F.pmod(u, F.lit(w)))


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    u = F.unix_micros(_col(ts))
    days = ((u - F.pmod(u, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def date_start(d) -> Column:
    """Instant at which a UTC date begins."""
    return F.timestamp_micros(F.unix_date(_col(d)).cast("long") * F.lit(MICROS_PER_DAY))


_KEY_SHIFT = 10**20
_SEQ_OFFSET = 10**19


def tick_order_key(time="time", seq="seq") -> Column:
    """One decimal that orders ticks by (time, seq).

    ``min_by``/``max_by`` over this key keep a hash aggregate, where a struct
    key would force a sort aggregate. Any bigint ``seq`` fits below the shift.
    """
    u = F.unix_micros(_col(time)).cast("decimal(38,0)")
    s = _col(seq).cast("decimal(38,0)") + F.lit(str(_SEQ_OFFSET)).cast("decimal(38,0)")
    return (u * F.lit(str(_KEY_SHIFT)).cast("decimal(38,0)") + s).cast("decimal(38,0)")


def fold(c) -> Column:
    """Key form of a code: upper-cased, trailing spaces removed (case- and pad-insensitive)."""
    return F.upper(F.rtrim(_col(c)))


def is_blank(c) -> Column:
    """Null, empty, or only white space (Unicode spaces, tabs and newlines included)."""
    c = _col(c)
    return c.isNull() | c.rlike(r"(?U)^\s*$")


def utf16_length(c) -> Column:
    """Length in UTF-16 code units; a character outside the basic plane counts 2."""
    return (F.octet_length(F.encode(_col(c), "UTF-16LE")) / F.lit(2)).cast("int")


def too_long(c, limit: int) -> Column:
    return utf16_length(c) > F.lit(limit)


def market_identifier(symbol, exchange) -> Column:
    """``SYMBOL@EXCHANGE`` display label; null when either part is null."""
    return F.concat(_col(symbol), F.lit("@"), _col(exchange))


def deterministic_uuid(*parts) -> Column:
    """A lower-case UUID-shaped id derived from its inputs, so reruns agree."""
    h = F.md5(F.concat_ws("\u001f", *[_col(p).cast("string") for p in parts]))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.concat(F.lit("a"), F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def accepted_tick() -> Column:
    """Condition for a tick to be stored: the listing, time and all three prices present."""
    cond = None
    for c in ("time", "asset_id", "symbol", "exchange", "bid", "ask", "last"):
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return cond


def strip_ws(c) -> Column:
    """Text with white space (tabs, newlines, Unicode spaces) removed at both ends."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wide_product(a: Column, b: Column) -> Column:
    """Exact product of two decimals with up to 20 digits before the point and 8 after it.

    Whole parts and fractions are multiplied on their own, as one product of
    both would need more digits than a decimal has.
    """
    whole = [c.cast("decimal(20,0)") for c in (a, b)]
    rest = [(c - w).cast("decimal(8,8)") for c, w in zip((a, b), whole)]
    # Types are wide enough for each sum to keep 16 places: a sum may grow to 38 digits, not beyond.
    mixed = (whole[0] * rest[1]).cast("decimal(36,16)") + (rest[0] * whole[1]).cast("decimal(36,16)")
    return (whole[0] * whole[1]).cast("decimal(37,16)") + (mixed + rest[0] * rest[1]).cast("decimal(37,16)")


def strict_json(text) -> Column:
    """A text that is one JSON value as a variant, else null.

    The parser ignores what follows the first value. So the text is parsed as
    the first element of an array whose second one is the text's own digest,
    which is only found there if the value ends where the text does.
    """
    text = F.col(text) if isinstance(text, str) else text
    closed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), F.md5(text.cast("binary")), F.lit('"]')))
    ends = F.try_variant_get(closed, "$[1]", "string") == F.md5(text.cast("binary"))
    return F.when(ends, F.try_parse_json(text))
