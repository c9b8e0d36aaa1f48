"""Exact nearest neighbours on the globe, within groups of rows.

The sphere lies in a cube that is halved again and again, so every level has a
grid of cells, down to cells of a few metres.  A row's own cell grows from the
finest level until it holds ``k + 1`` rows of its group.  These are at most a
cell's diagonal away, so the nearest ``k`` lie in the cells around it that are
twice as wide: nothing further out can be closer, and one join finds them all.

Crowded places stay cheap.  Rows at one place share one search, and only the
``k + 1`` smallest ids of a place can be anyone's neighbour.  A crowded cell is
searched on its finer levels, by few rows of any level, so the pairs compared
grow with the rows and not with the square of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

#: Cells are 4 / 2 ** level wide on a sphere of radius 1: from all of it to 3 m.
_LEVELS = 23


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance over the surface between two places in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2))
    part = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(part), F.lit(1.0)))


def _cell(level: Column) -> list[Column]:
    """The cell of a place, given by ``_x, _y, _z``, on a level."""
    return [F.floor((F.col(c) + 1.5) * F.pow(F.lit(2.0), level) / 4).alias(n) for c, n in zip(("_x", "_y", "_z"), _CELL)]


_CELL = ("_cx", "_cy", "_cz")


def nearest_in_group(
    rows: DataFrame, id_: str, latitude: str, longitude: str, by: Sequence[str], k: int, keep: Sequence[str] = ()
) -> DataFrame:
    """The ``k`` nearest other rows of the same group for every row.

    ``id_, rank, distance_km, neighbour``: ``neighbour`` is a struct of the
    other row's ``id_`` and ``keep`` columns; equal distances are ranked by its
    id.  Groups are equal in all ``by`` columns.  Rows with a NULL in these or
    in the place take no part; ids must be unique.
    """
    by, place = list(by), [*by, "_lat", "_lon"]
    rows = rows.select(id_, *by, F.col(latitude).alias("_lat"), F.col(longitude).alias("_lon"), *keep)
    rows = rows.dropna(subset=[*by, "_lat", "_lon"])

    smallest = F.row_number().over(Window.partitionBy(*place).orderBy(id_))
    firsts = rows.withColumn("_n", smallest).where(F.col("_n") <= k + 1)
    lat, lon = F.radians("_lat"), F.radians("_lon")
    places = (
        firsts.groupBy(*place)
        .agg(F.collect_list(F.struct(id_, *keep)).alias("_ids"))
        .withColumns({"_x": F.cos(lat) * F.cos(lon), "_y": F.cos(lat) * F.sin(lon), "_z": F.sin(lat)})
        # The places feed the cells, the searches and the search's targets.
        .checkpoint()
    )

    levels = F.explode(F.sequence(F.lit(0), F.lit(_LEVELS - 1))).alias("_level")
    celled = places.select("*", levels).select("*", *_cell(F.col("_level")))
    full = (
        celled.groupBy(*by, "_level", *_CELL)
        .agg(F.sum(F.size("_ids")).alias("_held"))
        .where(F.col("_held") > k)
        .drop("_held")
    )
    own = celled.join(full, [*by, "_level", *_CELL]).groupBy(*place).agg(F.max("_level").alias("_own"))

    around = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    searches = (
        places.drop("_ids")
        .join(own, place, "left")
        # A group that fills no cell at all is small and searched as a whole.
        .withColumn("_own", F.coalesce("_own", F.lit(0)))
        .withColumn("_level", F.greatest(F.col("_own") - 1, F.lit(0)))
        .select("*", *_cell(F.col("_level")))
    )
    for cell in _CELL:
        searches = searches.withColumn("_step", F.explode(around)).withColumn(cell, F.col(cell) + F.col("_step"))
    searches = searches.select(*[F.col(c).alias(f"_q{c}") if c in ("_lat", "_lon", "_x", "_y", "_z") else c for c in searches.columns])

    apart = sum(F.pow(F.col(c) - F.col(f"_q{c}"), F.lit(2)) for c in ("_x", "_y", "_z"))
    diagonal = 3.000001 * F.pow(4 / F.pow(F.lit(2.0), F.col("_own")), F.lit(2))
    asked = [*by, "_q_lat", "_q_lon"]
    found = (
        searches.join(celled, [*by, "_level", *_CELL])
        .where(apart <= diagonal)
        .select(
            *asked,
            great_circle_km(F.col("_q_lat"), F.col("_q_lon"), F.col("_lat"), F.col("_lon")).alias("distance_km"),
            F.explode("_ids").alias("neighbour"),
        )
    )
    nearest = F.row_number().over(Window.partitionBy(*asked).orderBy("distance_km", f"neighbour.{id_}"))
    found = found.withColumn("_n", nearest).where(F.col("_n") <= k + 1)
    lists = found.groupBy(*asked).agg(F.array_sort(F.collect_list(F.struct("_n", "distance_km", "neighbour"))).alias("_near"))
    lists = lists.withColumnsRenamed({"_q_lat": "_lat", "_q_lon": "_lon"})

    others = F.slice(F.filter("_near", lambda n: n["neighbour"][id_] != F.col(id_)), 1, k)
    return (
        rows.select(id_, *place)
        .join(lists, place)
        .select(id_, F.posexplode(others).alias("_at", "_other"))
        .select(id_, (F.col("_at") + 1).alias("rank"), "_other.distance_km", "_other.neighbour")
    )
