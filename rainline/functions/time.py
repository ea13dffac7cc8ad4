"""Time zone handling that never depends on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rainline.config import LOCAL_ZONE

_DATE_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
# ISO-8601 date-time that carries its own offset ('Z', '+07:00', '+0700').
WITH_OFFSET = f"^{_DATE_TIME}(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)$"
# Zone-less date-time, read in the local zone.
WITHOUT_OFFSET = f"^{_DATE_TIME}$"


def local_ntz(ts: Column, zone: str = LOCAL_ZONE) -> Column:
    """Wall clock of an instant in ``zone``, as ``TimestampNTZType``.

    The two-argument ``convert_timezone`` reads its input in the session zone and
    converts to ``zone``, so the result is the same whatever the session zone is.
    """
    return F.convert_timezone(None, F.lit(zone), ts)


def local_date(ts: Column, zone: str = LOCAL_ZONE) -> Column:
    """Calendar date of an instant in ``zone``."""
    return F.to_date(local_ntz(ts, zone))


def local_hour(ts: Column, zone: str = LOCAL_ZONE) -> Column:
    return F.hour(local_ntz(ts, zone))


def local_time_parts(ts: Column, zone: str = LOCAL_ZONE) -> dict[str, Column]:
    """Local wall clock truncated to the second, its date and its text."""
    ntz = F.date_trunc("second", local_ntz(ts, zone)).cast("timestamp_ntz")
    return {
        "run_local": ntz,
        "run_date": F.to_date(ntz),
        "run_text": F.date_format(ntz, "yyyy-MM-dd HH:mm:ss"),
    }


def ntz_to_instant(ntz: Column, zone: str = LOCAL_ZONE) -> Column:
    """Instant of a zone-less wall clock read in ``zone``."""
    return F.make_timestamp(
        F.year(ntz), F.month(ntz), F.dayofmonth(ntz), F.hour(ntz), F.minute(ntz),
        F.date_part(F.lit("SECOND"), ntz), F.lit(zone),
    )


def parse_instant(text: Column) -> Column:
    """ISO-8601 text with an offset or ``Z`` to an instant; anything else gives NULL."""
    s = F.trim(text)
    return F.when(s.rlike(WITH_OFFSET), s.try_cast("timestamp"))


def parse_local_or_offset(text: Column, zone: str = LOCAL_ZONE) -> Column:
    """Date-time text read as local time in ``zone`` unless it carries its own offset."""
    s = F.trim(text)
    wall = F.when(s.rlike(WITHOUT_OFFSET), s.try_cast("timestamp_ntz"))
    return F.coalesce(parse_instant(s), ntz_to_instant(wall, zone))
