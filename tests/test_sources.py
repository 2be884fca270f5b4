import datetime as dt
import json
import uuid

from pyspark.sql import functions as F

from ridelake.sources.gazetteer_fetch import read_gazetteer
from ridelake.sources.weather_fetch import DAILY_MEASURES, fetch_weather
from ridelake.streaming.weather_feed import failed_days, follow_weather, landed_days


def _made_up_body(days):
    # Invented response for the test: two measure arrays shorter than time.
    return json.dumps({"latitude": 1.0, "longitude": 2.0, "generationtime_ms": 0.1, "timezone": "UTC",
                       "daily": {"time": [f"2024-01-0{d}" for d in range(1, days + 1)],
                                 "temperature_2m_max": [20.0] * days, "temperature_2m_min": [10.0] * (days - 1),
                                 "precipitation_sum": [0.0] * days, "windspeed_10m_max": [5.0] * days}})


def test_failed_fetch_becomes_an_error_row(spark):
    places = spark.createDataFrame([("P", "A", -30.0, -60.0), ("P", "B", -31.0, -61.0), ("P", "C", -32.0, -62.0)],
                                   "provincia string, municipio string, lat double, lon double")

    def transport(params, timeout):
        if params["latitude"] == -31.0:
            raise TimeoutError("read timed out")
        if params["latitude"] == -32.0:
            return 429, None, "HTTP 429: Too Many Requests"
        return 200, _made_up_body(3), None

    out = {r.municipio: r for r in fetch_weather(places, "2024-01-01", "2024-01-03", "UTC", transport,
                                                 partitions=2, pause=0.0).collect()}
    assert out["A"].status == 200 and out["A"].body.daily.time[0] == "2024-01-01"
    assert out["B"].status is None and "timed out" in out["B"].error and out["B"].body is None
    assert out["C"].status == 429 and out["C"].body is None


def test_paged_source_tolerates_short_and_empty_pages(spark):
    entries = [{"id": f"{i:06d}", "nombre": f"Lugar {i}", "provincia": {"id": "1", "nombre": "Norte"},
                "centroide": {"lat": -30.0 - i / 100, "lon": -60.0}} for i in range(23)]

    def transport(offset, limit):
        # A service that returns at most 4 entries per request (short pages),
        # and an empty page at offset 20 although it reports 23 in total.
        if offset >= 20:
            return {"total": 23, "municipios": []}
        return {"total": 23, "municipios": entries[offset:offset + min(limit, 4)]}

    pages = read_gazetteer(spark, transport, page_size=5, partitions=3)
    got = pages.select(F.explode("municipios").alias("e")).select("e.id").collect()
    ids = [r.id for r in got]
    assert len(ids) == len(set(ids)) == 20
    assert set(ids) == {f"{i:06d}" for i in range(20)}


def test_weather_feed_asks_for_each_day_once_over_stops_and_failures(spark, tmp_path):
    points = spark.createDataFrame([("P", "A", -30.0, -60.0), ("P", "B", -31.0, -61.0)],
                                   "provincia string, municipio string, lat double, lon double")
    log = tmp_path / "asked"
    log.mkdir()

    def transport(params, timeout):
        first, last = (dt.date.fromisoformat(params[k]) for k in ("start_date", "end_date"))
        (log / f"{params['latitude']}_{first}_{last}_{uuid.uuid4().hex}").touch()
        if params["latitude"] == -31.0 and first.day == 4:
            return 500, None, "HTTP 500"
        days = [str(first + dt.timedelta(days=i)) for i in range((last - first).days + 1) if (first.day + i) != 2]
        return 200, json.dumps({"daily": {"time": days, **{m: [None] * len(days) for m in DAILY_MEASURES.split(",")}}}), None

    def follow(end, **options):
        follow_weather(spark, points, str(tmp_path), dt.date(2024, 1, 1), dt.date(2024, 1, end), "UTC", transport, pause=0.0, **options)

    assert landed_days(spark, str(tmp_path)).isEmpty()
    for end, size in ((3, 2), (3, 2), (8, 3)):  # up to a day, again without a new one, then on in other steps
        follow(end, days_per_batch=size)
    asked = sorted(name.name.rsplit("_", 1)[0] for name in log.iterdir())
    ranges = [("01", "02"), ("03", "03"), ("04", "06"), ("07", "08")]
    assert asked == sorted(f"{lat}_2024-01-{a}_2024-01-{b}" for lat in (-30.0, -31.0) for a, b in ranges)
    got = sorted((r.lat, r.fecha.day) for r in landed_days(spark, str(tmp_path)).collect())
    assert got == [(-31.0, d) for d in (1, 3, 7, 8)] + [(-30.0, d) for d in (1, 3, 4, 5, 6, 7, 8)]
    assert [(r.lat, r.start_date, r.status) for r in failed_days(spark, str(tmp_path)).collect()] == [(-31.0, "2024-01-04", 500)]
