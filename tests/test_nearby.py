"""Neighbouring places, found by cubes, against comparing all pairs."""

from __future__ import annotations

import math
import random

import pytest

from epipulse.operators import nearby


def arc_km(a, b) -> float:
    """Great-circle distance by the angle between the two directions."""
    def direction(lat, lon):
        lat, lon = math.radians(lat), math.radians(lon)
        return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)

    p, q = direction(*a), direction(*b)
    return 6371 * 2 * math.asin(min(1.0, math.dist(p, q) / 2))


@pytest.mark.parametrize("radius", [0.0, 60.0, 500.0, 9000.0, 30000.0])
def test_places_within_equal_all_pairs(spark, radius):
    rng = random.Random(5)
    places = {(90.0, 0.0), (90.0, 120.0), (-90.0, 7.0), (0.0, 180.0), (0.0, -180.0), (0.25, 179.75), (0.5, -179.5)}
    places |= {(rng.randrange(-360, 361) / 4, rng.randrange(-720, 721) / 4) for _ in range(60)}
    places |= {(50 + rng.randrange(40) / 8, 8 + rng.randrange(40) / 8) for _ in range(60)}
    frame = spark.createDataFrame(sorted(places), "latitude float, longitude float")
    found = [tuple(r) for r in nearby.places_within(frame, radius).collect()]
    pairs = {(*a, *b): arc_km(a, b) for a in places for b in places}
    assert len(found) == len(set(found))
    # Pairs right at the radius may fall on either side by rounding.
    assert {p for p, km in pairs.items() if km < radius - 1e-6} <= set(found)
    assert set(found) <= {p for p, km in pairs.items() if km <= radius + 1e-6}
    assert {(*a, *a) for a in places} <= set(found)


def test_cases_nearby_counts_neighbours_that_did_not_report_that_day(spark):
    rows = [
        ("A", "2020-03-01", 50.0, 8.0, 10), ("A", "2020-03-02", 50.0, 8.0, 15), ("A", "2020-03-08", 50.0, 8.0, 21),
        ("B", "2020-03-01", 50.0, 9.0, 1), ("B", "2020-03-03", 50.0, 9.0, 8), ("B", "2020-03-04", 50.0, 9.0, None),
        ("C", "2020-03-02", -50.0, 9.0, 99), ("C", "2020-03-02", 95.0, 9.0, 5), ("C", "2020-03-02", float("nan"), 9.0, 5),
    ]
    located = spark.createDataFrame(rows, "country string, date string, latitude float, longitude float, confirmed bigint")
    located = located.withColumn("date", located["date"].cast("date"))
    out = nearby.cases_nearby(nearby.place_changes(located)).collect()
    got = {(r["latitude"], r["longitude"], r["date"].day): (r["own_7d"], r["places"], r["nearby_7d"]) for r in out}
    assert got == {
        (50.0, 8.0, 1): (0, 2, 0), (50.0, 8.0, 2): (5, 2, 5), (50.0, 8.0, 8): (11, 2, 18),
        (50.0, 9.0, 1): (0, 2, 0), (50.0, 9.0, 3): (7, 2, 12), (50.0, 9.0, 4): (7, 2, 12), (-50.0, 9.0, 2): (0, 1, 0),
    }
    assert nearby.cases_nearby(nearby.place_changes(located.limit(0))).count() == 0
