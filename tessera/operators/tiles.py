"""Counts of positions in the square tiles of web maps, for every zoom level.

A tile is a quarter of the one around it, so each position's tile is worked out once, at the
closest zoom; those further out follow by halving. Positions are first counted by tile and
series, and only these counts are repeated for each zoom.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.features import missing

CLOSEST_ZOOM = 18
#: The map ends at about 85.05 degrees; positions beyond count in its outermost row.
LATITUDE_LIMIT = 86.0


def tile_counts(points: DataFrame, series: str = "series_id", lat: str = "lat", lon: str = "lon",
                closest: int = CLOSEST_ZOOM) -> DataFrame:
    """One row per ``zoom``, ``x`` and ``y`` with a position: ``readings`` and distinct ``series``.

    Tiles are numbered eastwards from the 180th meridian and southwards from the top. Longitudes
    wrap around; rows with a missing or infinite position are left out."""
    def finite(c: str):
        return ~missing(c) & (F.abs(c) < float("inf"))

    side = 1 << closest
    angle = F.radians(F.greatest(F.least(F.col(lat), F.lit(LATITUDE_LIMIT)), F.lit(-LATITUDE_LIMIT)))
    across = F.floor(side * F.pmod(F.col(lon) + 180.0, F.lit(360.0)) / 360)
    down = F.floor(side * (1 - F.log(F.tan(angle) + 1 / F.cos(angle)) / F.pi()) / 2)

    def inside(tile):
        return F.greatest(F.least(tile, F.lit(side - 1)), F.lit(0)).cast("long")

    closest_tiles = (points.where(finite(lat) & finite(lon))
                     .groupBy(F.col(series).alias("_series"), inside(across).alias("_x"), inside(down).alias("_y"))
                     .agg(F.count(F.lit(1)).alias("_n")))
    zoomed = closest_tiles.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(closest))))
    halved = {c: F.expr(f"shiftright(_{c}, {closest} - zoom)") for c in ("x", "y")}
    by_series = zoomed.withColumns(halved).groupBy("zoom", "x", "y", "_series").agg(F.sum("_n").alias("_n"))
    return by_series.groupBy("zoom", "x", "y").agg(F.sum("_n").alias("readings"), F.count(F.lit(1)).alias("series"))
