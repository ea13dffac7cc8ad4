"""Exact 1-nearest-neighbour join on squared degree differences, without a cross join.

Grid points fall into nested cells: each cell is cut four times in latitude and longitude
for the next level. Cuts follow the number of points, not degrees, so that a crowded region
gets small cells and a stray point far away changes next to nothing. A location descends through them, an equi-join on the cell a level. It
keeps only cells whose bounding box may hold a point as near as the nearest one it is sure
of, so a location far from the grid follows the few cells that face it. The points of the
cells left at the last level, about eight a cell, are compared one by one.

Equal points are collapsed to their lowest id first, so a location on a heavily repeated
point meets it once. Ties in distance go to the lowest grid id.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rainline.operators.ids import gapless_ids
from rainline.operators.store import staged

_SMALL_LEVELS = 3  # a level has at most 16 ** level cells, so these hold 4,096 or fewer
LOCATIONS_HELD = 1000  # locations a task descends with; each is sorted with a hundred cells or so a level, and all levels' rows are held at once


def _is_number(name: str) -> Column:
    return F.col(name).isNotNull() & ~F.isnan(name)


def _squares(lat: Column, lon: Column) -> Column:
    return lat * lat + lon * lon


def _inside(value: str, low: str, high: str) -> Column:
    """How far a value lies outside a range; 0 within it."""
    return F.greatest(F.col(low) - F.col(value), F.col(value) - F.col(high), F.lit(0.0))


def _across(value: str, low: str, high: str) -> Column:
    """How far a value lies from the farther end of a range."""
    return F.greatest(F.col(high) - F.col(value), F.col(value) - F.col(low))


def near_pairs(locations: DataFrame, grid: DataFrame) -> DataFrame:
    """Pairs of a location and a grid point, among them each location's nearest points.

    ``locations`` has ``__k``, ``__lat`` and ``__lon``; ``grid`` has ``__gid``, ``__glat``
    and ``__glon``, one row a point. Both are free of missing coordinates.

    A location becomes many rows on its way, so the number of tasks follows the number of
    locations. The bytes shuffled before that would say little about what a task must sort.
    """
    tasks = max(1, math.ceil(locations.count() / LOCATIONS_HELD))
    n = grid.count()
    levels = max(1, math.ceil(math.log(max(n, 1) / 8, 16)))
    cells = 4 ** levels
    # Ranks in latitude cut the grid into strips, ranks in longitude cut a strip into cells.
    strip = Window.partitionBy("__cy")
    grid = gapless_ids(grid, ["__glat", "__glon"], "__place", 0).withColumn("__cy", F.floor(F.col("__place") * cells / max(n, 1)).cast("long")).drop("__place")
    across = (F.row_number().over(strip.orderBy("__glon", "__glat")) - 1) * cells / F.count("*").over(strip)
    grid = staged(grid.withColumn("__cx", F.floor(across).cast("long")), "nested_cells")
    probe = locations.repartition(tasks, "__k").withColumns({"__cy": F.lit(0).cast("long"), "__cx": F.lit(0).cast("long")})
    quarters = F.array(*map(F.lit, range(4)))
    for level in range(1, levels + 1):
        up = 2 * (levels - level)
        boxes = (grid.groupBy(F.shiftright("__cy", up).alias("__cy"), F.shiftright("__cx", up).alias("__cx"))
                 .agg(F.min("__glat").alias("__south"), F.max("__glat").alias("__north"),
                      F.min("__glon").alias("__west"), F.max("__glon").alias("__east")))
        if level <= _SMALL_LEVELS:
            boxes = F.broadcast(boxes)
        for c in ("__cy", "__cx"):
            probe = probe.withColumn("__quarter", F.explode(quarters)).withColumn(c, F.col(c) * 4 + F.col("__quarter")).drop("__quarter")
        least = _squares(_inside("__lat", "__south", "__north"), _inside("__lon", "__west", "__east"))
        most = _squares(_across("__lat", "__south", "__north"), _across("__lon", "__west", "__east"))
        probe = probe.join(boxes, ["__cy", "__cx"]).select("__k", "__lat", "__lon", "__cy", "__cx", least.alias("__least"), most.alias("__most"))
        if level > _SMALL_LEVELS:
            probe = probe.repartition(tasks, "__k")
        probe = (probe.withColumn("__sure", F.min("__most").over(Window.partitionBy("__k")))
                 .where("__least <= __sure").drop("__least", "__most", "__sure"))
    return probe.repartition(tasks, "__cy", "__cx").join(grid, ["__cy", "__cx"]).drop("__cy", "__cx")


def nearest_point(locations: DataFrame, loc_key: str, lat: str, lon: str, grid: DataFrame,
                  grid_id: str = "id", grid_lat: str = "latitude", grid_lon: str = "longitude",
                  out_id: str = "coordinate_id", out_d2: str | None = None) -> DataFrame:
    """Add ``out_id`` (and optionally ``out_d2``) to every location row: the grid id
    minimising (Δlat)² + (Δlon)², ties to the lowest id. A location whose coordinate is
    NULL or not a number keeps its row with NULL results; such grid points are left out.
    ``loc_key`` must be unique per row."""
    points = (grid.where(_is_number(grid_lat) & _is_number(grid_lon))
              .groupBy(F.col(grid_lat).alias("__glat"), F.col(grid_lon).alias("__glon"))
              .agg(F.min(grid_id).alias("__gid")))
    placed = (locations.where(_is_number(lat) & _is_number(lon))
              .select(F.col(loc_key).alias("__k"), F.col(lat).alias("__lat"), F.col(lon).alias("__lon")))
    d2 = _squares(F.col("__lat") - F.col("__glat"), F.col("__lon") - F.col("__glon"))
    best = (near_pairs(placed, points).select("__k", F.struct(d2.alias("d2"), "__gid").alias("__pair")).groupBy("__k").agg(F.min("__pair").alias("__best"))
            .select(F.col("__k").alias(loc_key), F.col("__best.__gid").alias(out_id), F.col("__best.d2").alias(out_d2 or "__d2")))
    return locations.join(best if out_d2 else best.drop("__d2"), on=loc_key, how="left")
