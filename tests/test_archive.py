import datetime as dt
import math
import tempfile

import pytest

from ridelake.operators.archive import WeatherArchive, archive_days
from ridelake.operators.suggestions import unmatched_place_suggestions
from ridelake.plans import weather_range
from ridelake.sources import versions
from ridelake.sources.tables import Inputs
from tests.oracle import assert_matches_sql, formatted_plan


def test_range_enrichment_matches_reference_sql(spark, sf001):
    assert_matches_sql(weather_range.range_enrichment(spark, sf001), weather_range.RANGE_ENRICHMENT_SQL, sf001)


def test_a_range_limits_the_weather_but_not_the_usage(spark, sf0001):
    run = weather_range.run_range(spark, sf0001, tempfile.mkdtemp(prefix="range-"), dt.date(2024, 3, 1), dt.date(2024, 3, 31))
    assert run.enriched.count() >= Inputs(spark, sf0001).usage_raw.count()
    with_weather = run.enriched.where("coalesce(tmax, tmin, precip, viento) IS NOT NULL")
    assert 0 < with_weather.count() <= run.matches
    assert with_weather.where("month(fecha) != 3").isEmpty()
    plan = archive_days(Inputs(spark, sf0001).weather_archive, dt.date(2024, 3, 1), dt.date(2024, 3, 31), "UTC")
    assert "GreaterThanOrEqual(fecha,2024-03-01)" in formatted_plan(plan)


def _distance(a, b):
    """Great-circle distance of two (lat, lon) pairs in km."""
    (lat, lon), (other_lat, other_lon) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((other_lat - lat) / 2) ** 2 + math.cos(lat) * math.cos(other_lat) * math.sin((other_lon - lon) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def _edits(a, b):
    """Edit distance by the whole table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i, *row[1:]]
        diagonal = i - 1
        for j, y in enumerate(b, 1):
            old = row[j] if i == 1 else last[j]
            row[j] = min(old + 1, row[j - 1] + 1, diagonal + (x != y))
            diagonal = old
        last = row
    return row[-1]


def test_suggestions_equal_a_full_comparison_and_leave_no_place_out(spark):
    official = ["San Martín", "San Marcos", "Ñuñoa", "Río Cuarto", "A", "General José de San Martín del Norte"]
    entries = [(f"{i:02d}", n, "1", "Norte", -30.0, -60.0) for i, n in enumerate(official)]
    pages = spark.createDataFrame([(0, entries)], "inicio int, municipios array<struct<id string, nombre string, provincia_id string, "
                                  "provincia_nombre string, centroide_lat double, centroide_lon double>>")
    typed = ["SAN MARTIM", "san mar", "nunoaa ", "zzzzzzzzzzzz", "RIO  CUARTO", "San Martín", "gral jose de san martin", "B"]
    usage = spark.createDataFrame([("NORTE", t) for t in typed] + [("Nowhere", "x"), (None, "x"), ("Norte", None)],
                                  "provincia string, municipio string")
    found = {(r.provincia, r.municipio): r for r in unmatched_place_suggestions(usage, pages).collect()}
    assert len(found) == 8 and found["Nowhere", "x"].suggested_id is None
    plain = str.maketrans("íñé", "ine")
    for name in set(typed) - {"San Martín"}:
        folded = [o.lower().translate(plain).replace("ó", "o") for o in official]
        distance, i = min((_edits(name.strip().lower(), o), i) for i, o in enumerate(folded))
        row = found["NORTE", name]
        assert (row.distance, row.suggested_id, row.suggested_name) == (distance, f"{i:02d}", official[i])


def _observation(spark, day, tmax, observed, source=1):
    return spark.createDataFrame(
        [(-34.6, -58.4, "UTC", dt.date.fromisoformat(day), tmax, None, None, None, dt.datetime(2025, 1, observed), True, source, 0)],
        WeatherArchive(spark, "").table.schema)


def test_a_stop_while_merging_leaves_the_old_archive_and_repeats_change_nothing(spark, monkeypatch):
    weather = WeatherArchive(spark, tempfile.mkdtemp(prefix="archive-"))
    assert weather.days().isEmpty()
    first = _observation(spark, "2024-01-31", 30.0, 1).union(_observation(spark, "2024-02-01", 31.0, 1))
    weather.merge(first)
    before, folders = sorted(weather.days().collect()), weather.table.parts()
    newer = _observation(spark, "2024-02-01", 25.0, 2)

    def stopped(*args, **kwargs):
        raise KeyboardInterrupt

    monkeypatch.setattr(versions, "_create_marker", stopped)  # after the new month was written
    with pytest.raises(KeyboardInterrupt):
        weather.merge(newer)
    monkeypatch.undo()
    assert sorted(weather.days().collect()) == before

    weather.merge(newer)
    merged = sorted(weather.days().collect())
    assert [r.tmax for r in merged] == [30.0, 25.0]
    assert weather.table.parts()["2024-01"] == folders["2024-01"]  # untouched months keep their files
    for again in (newer, first):
        weather.merge(again)
        assert sorted(weather.days().collect()) == merged
