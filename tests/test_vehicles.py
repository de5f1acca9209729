"""Fleet need and vehicle balance on small, invented trips, against a count at every moment."""

from __future__ import annotations

import datetime as dt
import random

from farelane.plans.vehicles import FHV_BASE_FLEET_NEED_SQL, ZONE_VEHICLE_BALANCE_SQL, fhv_base_fleet_need, fhv_base_fleet_need_job, zone_vehicle_balance_job
from tests.compare import assert_same

SCHEMA = "affiliated_base_number string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, sr_flag bigint"
MIDNIGHT = dt.datetime(2019, 3, 1)


def _at(minutes):
    return None if minutes is None else MIDNIGHT + dt.timedelta(minutes=minutes)


def _expected(trips):
    result = {}
    for base in {t[0] for t in trips} - {None}:
        own = {t for t in trips if t[0] == base and t[2] is not None and t[2] > t[1]}
        levels = [(-sum(t[1] <= moment < t[2] for t in own), moment) for moment in sorted({t[1] for t in own})]
        if levels:
            fewer, moment = min(levels)
            result[base] = (-fewer, moment)
    return result


def _found(spark, trips):
    return {r[0]: (r[1], r[2]) for r in fhv_base_fleet_need(spark.createDataFrame(trips, SCHEMA)).collect()}


def test_fleet_need_matches_a_count_at_every_moment(spark):
    draw = random.Random(4)
    # Many ties: few distinct moments over several days, trips across midnight and long ones.
    trips = []
    for number in range(1500):
        start = draw.randrange(-3000, 3000, 30)
        length = draw.choice([None, -30, 0, 30, 30, 60, 90, 1440, 4000])
        trips.append((draw.choice(["B1", "B1", "B1", "b1", "B1 ", "B2", None]), _at(start), None if length is None else _at(start + length), number % 40))
    trips += trips[:300]
    assert _found(spark, trips) == _expected(trips)


def test_a_trip_that_ends_as_another_starts_does_not_overlap(spark):
    trips = [("B", _at(0), _at(10), 1), ("B", _at(10), _at(20), 1), ("B", _at(10), _at(20), 1), ("C", _at(5), _at(5), 1), ("D", _at(5), None, 1)]
    assert _found(spark, trips) == {"B": (1, _at(0))}
    assert _found(spark, trips[:0]) == {}


def test_a_night_without_changes_is_carried_over(spark):
    days = 1440
    trips = [("B", _at(-3 * days), _at(5 * days), 1), ("B", _at(0), _at(5), 2), ("B", _at(2 * days), _at(9 * days), 3), ("B", _at(4 * days), _at(4 * days + 1), 4)]
    assert _found(spark, trips) == {"B": (3, _at(4 * days))}


def test_vehicle_questions_match_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(fhv_base_fleet_need_job(spark, folder), folder, FHV_BASE_FLEET_NEED_SQL)
        assert_same(zone_vehicle_balance_job(spark, folder), folder, ZONE_VEHICLE_BALANCE_SQL)
