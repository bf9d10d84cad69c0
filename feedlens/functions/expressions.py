"""Column helpers shared by every job.

All calendar logic is UTC and independent of the session time zone: dates and
buckets are computed from epoch microseconds, so a job gives the same answer
whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(c: str | Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    days = F.floor(F.unix_micros(col(c)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def floor_time(c: str | Column, every_seconds: int = 900) -> Column:
    """Start of the epoch-aligned bucket of ``every_seconds`` holding the timestamp."""
    micros = F.lit(every_seconds * 1_000_000)
    start = F.floor(F.unix_micros(col(c)) / micros) * F.lit(every_seconds)
    return F.timestamp_seconds(start)


def hour_minute(c: str | Column) -> Column:
    """'HH:mm' of a timestamp in UTC, 24-hour form."""
    seconds = F.pmod(F.floor(F.unix_micros(col(c)) / F.lit(1_000_000)), F.lit(86_400))
    return F.format_string(
        "%02d:%02d", (seconds / 3600).cast("int"), ((seconds % 3600) / 60).cast("int")
    )


def utc_minute_label(c: str | Column) -> Column:
    """'yyyy-MM-ddTHH:mm' of a timestamp in UTC, as used in alert keys."""
    return F.concat(F.date_format(utc_date(c), "yyyy-MM-dd"), F.lit("T"), hour_minute(c))


def utc_timestamp(value: dt.datetime | dt.date | str) -> Column:
    """A timestamp literal read as UTC (naive values are taken as UTC)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value)


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def as_datetime(value: dt.datetime | str) -> dt.datetime:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value


def day_start(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, null when den is 0 or either side is null."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def count_action(name: str, action: str | Column = "action") -> Column:
    """Rows whose action is exactly ``name``; other spellings count as neither."""
    return F.count_if(col(action) == F.lit(name))


def hash_bucket(c: str | Column, buckets: int, salt: str | int | Column | None = None) -> Column:
    """Stable bucket in 0..buckets-1 for an id.

    Uses the first 13 hex digits of the MD5 of the id's decimal text, so the
    assignment is the same in every run, arm and window, and can be
    recomputed by any SQL engine that has MD5. Another ``salt``, put before the
    id as ``salt:id``, splits the same ids anew.
    """
    text = col(c).cast("string")
    if salt is not None:
        salt = salt if isinstance(salt, Column) else F.lit(salt)
        text = F.concat(salt.cast("string"), F.lit(":"), text)
    digest = F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("long")
    return F.pmod(digest, F.lit(buckets)).cast("int")


def split_bits(c: str | Column, word: Column) -> Column:
    """64 bits of an id, each of which puts it in half 0 or 1 of a split of its own.

    Bit ``b`` of word ``w`` is the split under salt ``64 * w + b``. The bits are the first
    16 hex digits of the MD5 of ``word:id``.
    """
    text = F.concat(word.cast("string"), F.lit(":"), col(c).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 16), 16, -10).cast("long")


def salted_half(c: str | Column, salt: int | Column) -> Column:
    """The half, 0 or 1, that an id falls into under a whole-number ``salt``."""
    salt = salt if isinstance(salt, Column) else F.lit(salt)
    return F.getbit(split_bits(c, F.floor(salt / 64)), (salt % 64).cast("int")).cast("int")


def uniform_hash(*parts: Column) -> Column:
    """A pseudo-random double in [0, 1) that depends only on ``parts``."""
    h = F.xxhash64(*parts)
    return F.pmod(h, F.lit(1 << 52)).cast("double") / F.lit(float(1 << 52))


def format_number(c: str | Column, decimals: int) -> Column:
    """Fixed-point text of a number, rounded half-even first; 'n/a' for null."""
    c = col(c).cast("double")
    rounded = F.bround(c, decimals)
    # format_string renders a null argument as text, so nulls are caught first.
    return F.coalesce(F.when(rounded.isNotNull(), F.format_string(f"%.{decimals}f", rounded)), F.lit("n/a"))


def format_percent(c: str | Column, decimals: int = 2) -> Column:
    """A ratio as a percentage with a sign, e.g. 0.0512 -> '+5.12%'."""
    c = col(c).cast("double") * F.lit(100.0)
    rounded = F.bround(c, decimals)
    text = F.concat(F.format_string(f"%+.{decimals}f", rounded), F.lit("%"))
    return F.coalesce(F.when(rounded.isNotNull(), text), F.lit("n/a"))


def format_metric(c: str | Column, style: str | int) -> Column:
    """A metric as text: ``0``, ``2`` or ``4`` decimals, or ``"percent"`` (signed)."""
    if style == "percent":
        return format_percent(c)
    return format_number(c, int(style))
