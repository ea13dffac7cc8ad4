"""Column expressions. Every function takes and returns ``Column`` objects and stays
inside Spark's code-generated expression engine; none is a Python UDF."""

from rainline.functions.text import clean_text, lenient_number, strip_ws, unit_short
from rainline.functions.angles import COMPASS_LABELS, compass16
from rainline.functions.time import (
    local_date, local_hour, local_ntz, local_time_parts, ntz_to_instant, parse_instant, parse_local_or_offset,
)

__all__ = [
    "clean_text", "lenient_number", "strip_ws", "unit_short", "COMPASS_LABELS", "compass16",
     "local_date", "local_hour", "local_ntz", "local_time_parts", "ntz_to_instant",
    "parse_instant", "parse_local_or_offset",
]
