"""Wind direction in degrees to a 16-point compass label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rainline.functions.text import lenient_number

# The sixteen compass points clockwise from north, each covering 22.5 degrees.
COMPASS_LABELS = ["N", "NNE", "NE", "ENE", "E", "ESE", "SE", "SSE",
                  "S", "SSW", "SW", "WSW", "W", "WNW", "NW", "NNW"]


def compass16(degrees: Column) -> Column:
    """``compass_label`` of text, which is trimmed and read leniently; blank or junk text
    gives NULL."""
    return compass_label(lenient_number(degrees))


def compass_label(x: Column) -> Column:
    """Label of the 22.5-degree sector holding the number ``x``, centred on north.

    The angle is wrapped into [0, 360); each sector's lower edge is inclusive, so 11.25
    is NNE and 348.75 is N. NULL, NaN and infinity give NULL.
    """
    finite = x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    sector = F.floor(F.pmod(F.pmod(x, F.lit(360.0)) + F.lit(11.25), F.lit(360.0)) / F.lit(22.5))
    labels = F.array(*[F.lit(s) for s in COMPASS_LABELS])
    return F.when(finite, F.get(labels, sector.cast("int")))
