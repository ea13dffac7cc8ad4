"""Request planning: split a forecast horizon into requests that never cross local midnight."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def request_segments(plan: DataFrame, start_hour: str | Column, horizon: int | Column = 48,
                     chunk: int | Column = 12) -> DataFrame:
    """Explode each plan row into ``(day, hour, duration)`` pieces.

    Pieces follow one another from ``start_hour`` of day 0; each takes the least of
    ``chunk``, the hours still needed and the hours left in its day, so durations sum to
    the horizon and no piece crosses midnight. Rows with a non-positive horizon give no
    pieces. Built from ``sequence`` and ``explode``: no Python per row.
    """
    h = F.col(start_hour) if isinstance(start_hour, str) else start_hour
    n = F.lit(horizon) if isinstance(horizon, int) else horizon
    m = F.lit(chunk) if isinstance(chunk, int) else chunk
    p = plan.withColumns({"__h": h.cast("int"), "__n": n.cast("int"), "__m": m.cast("int")}).where(F.col("__n") > 0)
    last_day = F.floor((F.col("__h") + F.col("__n") - 1) / 24).cast("int")
    days = p.select("*", F.explode(F.sequence(F.lit(0), last_day)).alias("day"))
    lo = F.greatest(F.col("__h"), F.col("day") * 24)
    hi = F.least(F.col("__h") + F.col("__n"), F.col("day") * 24 + 24)
    days = days.withColumns({"__lo": lo, "__hi": hi}).where(F.col("__lo") < F.col("__hi"))
    starts = days.select("*", F.explode(F.sequence(F.col("__lo"), F.col("__hi") - 1, F.col("__m"))).alias("__s"))
    return (starts.withColumns({
        "hour": (F.col("__s") % 24).cast("int"),
        "duration": (F.least(F.col("__s") + F.col("__m"), F.col("__hi")) - F.col("__s")).cast("int"),
        "day": F.col("day").cast("int"),
    }).drop("__h", "__n", "__m", "__lo", "__hi", "__s"))
