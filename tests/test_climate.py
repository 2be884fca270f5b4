import datetime as dt

import pytest

from ridelake.operators.climate import fill_gaps, with_normals
from ridelake.plans import climate
from tests.oracle import assert_matches_sql

DAYS = "lat double, lon double, fecha date, tmax double, tmin double, precip double, viento double"


@pytest.mark.parametrize("name", ["weather_gap_fill", "climate_normal_panel"])
def test_climate_jobs_match_reference_sql(spark, sf001, name):
    assert_matches_sql(getattr(climate, name)(spark, sf001), getattr(climate, f"{name.upper()}_SQL"), sf001)


def test_gaps_take_the_nearest_value_of_each_measure(spark):
    monday, tuesday = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    days = spark.createDataFrame([
        (0.0, 0.0, monday, None, 5.0, None, None),
        (0.0, 1.0, monday, 11.0, None, None, None),
        (0.0, -1.0, monday, 12.0, 6.0, None, None),
        (40.0, 170.0, monday, 13.0, 7.0, 1.5, None),
        (0.0, 1.0, tuesday, 21.0, 8.0, 0.0, 3.0)], DAYS)
    points = days.select("lat", "lon").union(spark.createDataFrame([(None, 1.0)], "lat double, lon double"))
    got = {(r.lat, r.lon, r.fecha): tuple(r)[3:] for r in fill_gaps(days, points, monday, tuesday).collect()}
    assert len(got) == 8
    # Two points lie equally near: the smaller longitude gives.  Nobody has wind on Monday.
    assert got[0.0, 0.0, monday] == (12.0, 5.0, 1.5, None, 1)
    # The filled tmin of the point between is not passed on, only its own.
    assert got[0.0, 1.0, monday] == (11.0, 5.0, 1.5, None, 1)
    assert got[40.0, 170.0, tuesday] == (21.0, 8.0, 0.0, 3.0, 0)
    empty = fill_gaps(days.limit(0), points.limit(0), monday, tuesday)
    assert empty.isEmpty()


def test_normals_keep_every_row_of_the_panel(spark):
    days = spark.createDataFrame([
        (1.0, 2.0, dt.date(2022, 5, 1), 10.0, None, 0.0, 1.0), (1.0, 2.0, dt.date(2023, 5, 9), 20.0, None, None, 3.0),
        (1.0, 2.0, dt.date(2024, 5, 1), 30.0, 3.0, 4.0, 5.0)], DAYS)
    places = spark.createDataFrame([("P", "M", 1.0, 2.0)], "provincia string, municipio string, lat double, lon double")
    panel = spark.createDataFrame([
        ("P", "M", dt.date(2024, 5, 1), 7), ("P", "M", dt.date(2024, 5, 2), 8), ("P", "M", dt.date(2024, 6, 1), 9),
        (None, "M", dt.date(2024, 5, 1), 1)], "provincia string, municipio string, fecha date, trips long")
    got = {r.trips: tuple(r)[4:] for r in with_normals(panel, places, days, 2019, 2023).collect()}
    assert got == {7: (30.0, 3.0, 4.0, 5.0, 15.0, None, 0.0, 2.0), 8: (None,) * 4 + (15.0, None, 0.0, 2.0),
                   9: (None,) * 8, 1: (None,) * 8}
