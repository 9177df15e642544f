"""Normalising web server timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time layout inside the brackets of a server line, e.g. 10/Nov/2016:00:01:02 +0800.
SERVER_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
# Layout of normalised times in the formatted log and the access table.
LOCAL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DEFAULT_ZONE = "Asia/Shanghai"
# The day of rows whose time could not be read.
UNKNOWN_DAY = "19700101"


def bracket_text(raw: Column) -> Column:
    """Text after the first ``[`` (from the start when there is none) up to
    the last ``]``; NULL when there is no ``]`` after that point, so the
    time falls back to the epoch."""
    start = F.instr(raw, "[")
    last_close = F.length(raw) - F.length(F.substring_index(raw, "]", -1))
    size = last_close - start - 1
    return F.when(size >= 0, F.substring(raw, start + 1, size))


def server_time_seconds(raw: Column) -> Column:
    """Epoch seconds of a bracketed server time, NULL when it does not parse.

    Parsing is strict: a one-digit day, 31 February or an offset written
    ``+08:00`` do not parse. The offset is part of the text, so the result
    does not depend on the session time zone.
    """
    parsed = F.try_to_timestamp(bracket_text(raw), F.lit(SERVER_TIME_FORMAT))
    return F.unix_seconds(parsed)


def epoch_seconds_to_local_text(seconds: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Render epoch seconds as wall-clock text in ``zone``.

    The arithmetic runs on TIMESTAMP_NTZ values, so the session time zone
    plays no part.
    """
    utc_wall = F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    local_wall = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)
    # A whole-second TIMESTAMP_NTZ casts to exactly yyyy-MM-dd HH:mm:ss;
    # date_format would pass through the session zone first.
    return local_wall.cast("string")


def normalize_server_time(raw: Column, zone: str = DEFAULT_ZONE) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in ``zone``; an unparsable time becomes the
    epoch (1970-01-01 08:00:00 for UTC+8), as downstream jobs expect."""
    return epoch_seconds_to_local_text(F.coalesce(server_time_seconds(raw), F.lit(0)), zone)


def day_of_local_time(time_text: Column) -> Column:
    """yyyyMMdd from the first ten characters of a local time, not validated."""
    return F.replace(F.substring(time_text, 1, 10), F.lit("-"), F.lit(""))


def local_time_to_timestamp(time_text: Column) -> Column:
    """Local ``yyyy-MM-dd HH:mm:ss`` text as TIMESTAMP_NTZ, NULL if malformed.

    A cast to TIMESTAMP_NTZ reads the wall clock as written, independent of
    the session time zone."""
    well_formed = time_text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
    return F.when(well_formed, time_text.try_cast("timestamp_ntz"))


def hour_start(ts: Column) -> Column:
    """The TIMESTAMP_NTZ hour containing ``ts`` (a TIMESTAMP_NTZ), computed
    from its fields so no session zone (and no daylight-saving gap in it)
    plays a part, as it would with ``date_trunc``."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def minute_start(ts: Column) -> Column:
    """The TIMESTAMP_NTZ minute containing ``ts``, like :func:`hour_start`."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.minute(ts), F.lit(0))


def wall_seconds(ts: Column) -> Column:
    """Seconds from 1970-01-01 00:00:00 to the wall-clock time of a
    TIMESTAMP_NTZ, from its date and time fields only: differences of these
    are the wall-clock differences, whatever the session zone and its
    daylight-saving changes."""
    return (F.unix_date(ts.cast("date")).cast("bigint") * 86400
            + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts))
