"""New cases around each reported place, whatever the borders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epipulse.functions.numbers import clamp_nonnegative
from epipulse.operators.cases import deltas, sum_measures

EARTH_KM = 6371.0
PLACE = ["latitude", "longitude"]


def place_changes(located: DataFrame) -> DataFrame:
    """New cases per coordinate pair and date, from coordinate totals; pairs that are no place on earth are left out."""
    on_earth = located.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    totals = on_earth.groupBy(*PLACE, "date").agg(*sum_measures(["confirmed"]))
    return deltas(totals, PLACE, ["confirmed"]).select(
        *PLACE, "date", clamp_nonnegative(F.col("confirmed_change")).alias("new_cases"))


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance by the haversine formula, 0 for equal coordinates."""
    lat1, lon1, lat2, lon2 = (F.radians(c.cast("double")) for c in (lat1, lon1, lat2, lon2))
    half = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def places_within(places: DataFrame, radius_km: float) -> DataFrame:
    """Pairs of places at most ``radius_km`` apart, each with itself too: the place and its neighbour (``near_*``).

    Space is cut into cubes with edges of the radius.  A straight line is no
    longer than the arc above it, so neighbours lie in the same or in touching
    cubes, at the poles and at the date line as well, and meet in an equi-join.
    """
    edge = max(radius_km, 1.0) * 1.000001  # room for rounding
    lat, lon = (F.radians(F.col(c).cast("double")) for c in PLACE)
    xyz = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    cubes = places.select(*PLACE, *[F.floor(v * EARTH_KM / edge).alias(axis) for axis, v in xyz.items()])
    around = cubes.select(*[F.col(c).alias("near_" + c) for c in PLACE], "x", "y", "z")
    for axis in xyz:
        steps = F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)]))
        around = around.withColumn(axis, steps)
    apart = distance_km(*[F.col(c) for c in (*PLACE, "near_latitude", "near_longitude")])
    return cubes.join(around, list(xyz)).where(apart <= radius_km).select(*PLACE, "near_latitude", "near_longitude")


def cases_nearby(changes: DataFrame, radius_km: float = 500.0, days: int = 7) -> DataFrame:
    """Per place and date with a report: new cases of the last ``days`` days there and within ``radius_km``.

    ``changes`` has the rows of :func:`place_changes`.  Each row is first added to
    the ``days`` dates that it counts for, so a neighbour brings one row per date,
    reported then or not.  ``places`` counts the neighbours with a row in these days.
    """
    later = changes.select(*PLACE, "date", "new_cases", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("age"))
    recent = later.groupBy(*[F.col(c).alias("near_" + c) for c in PLACE], F.date_add("date", F.col("age")).alias("date")).agg(
        F.sum("new_cases").alias("new_cases"), F.bool_or(F.col("age") == 0).alias("reported"))
    links = places_within(changes.select(*PLACE).distinct(), radius_km)
    own = (F.col("latitude") == F.col("near_latitude")) & (F.col("longitude") == F.col("near_longitude"))
    sums = links.join(recent, ["near_latitude", "near_longitude"]).groupBy(*PLACE, "date").agg(
        F.max(F.when(own, F.col("new_cases"))).alias("own_7d"), F.count(F.lit(1)).alias("places"),
        F.sum("new_cases").alias("nearby_7d"), F.bool_or(own & F.col("reported")).alias("reported"))
    return sums.where("reported").select(*PLACE, "date", "own_7d", "places", "nearby_7d")
