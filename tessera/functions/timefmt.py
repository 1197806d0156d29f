"""Date and time expressions that do not depend on the session time zone.

Exchange text times are local wall-clock times at a fixed offset (UTC+8); parsing them with
the offset spelled out, and formatting through TIMESTAMP_NTZ arithmetic, gives the same
instants and texts whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXCHANGE_OFFSET = "+08:00"
EXCHANGE_OFFSET_SECONDS = 8 * 3600


def text_date(col: Column) -> Column:
    """A ``yyyy-MM-dd`` text as a DATE (null when it does not parse)."""
    return F.try_to_date(col, "yyyy-MM-dd")


def local_instant(date_text: Column, time_text: Column, offset: str = EXCHANGE_OFFSET) -> Column:
    """The instant of a local date and ``HH:mm:ss`` time at a fixed UTC offset (null if unparseable)."""
    stamp = F.concat_ws(" ", date_text, time_text, F.lit(offset))
    return F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd HH:mm:ss XXX"))


def second_of_day(time_text: Column) -> Column:
    """Seconds since midnight of an ``HH:mm:ss`` text, null unless it is exactly that shape."""
    parts = F.split(time_text, ":")
    valid = time_text.rlike(r"^[0-9]{2}:[0-9]{2}:[0-9]{2}$")
    return F.when(valid, parts[0].cast("int") * 3600 + parts[1].cast("int") * 60 + parts[2].cast("int"))


def wall_clock(epoch_seconds: Column, offset_seconds: int = EXCHANGE_OFFSET_SECONDS) -> Column:
    """Local wall-clock time of epoch seconds at a fixed offset, as a TIMESTAMP_NTZ."""
    micros = (epoch_seconds * 1_000_000).cast("long") + offset_seconds * 1_000_000
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
