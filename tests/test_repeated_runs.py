"""What happens when a job is run again after a stop, a failure or a new release."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ridelake import schemas
from ridelake.functions.text import fold_sql
from ridelake.operators.clean import latest_per_key
from ridelake.operators.sizing import bounded_broadcast, released
from ridelake.plans import incremental
from ridelake.plans.incremental import APPLIED, ReleaseMerger
from ridelake.sources.tables import read_table
from ridelake.sources.weather_fetch import resume_fetch
from tests.oracle import formatted_plan


def _release(spark, name, month, rows):
    """A made-up usage release: (line, trips) on one day."""
    return spark.createDataFrame(
        [("2024-01-02", "E", line, "SI", "TREN", "NACIONAL", "P", "M", n, "NO", name, dt.datetime(2024, month, 1))
         for line, n in rows], schemas.USAGE_RAW)


def _trips(merger):
    return {r.linea: r.cantidad for r in merger.current_table().collect()}


def test_applying_an_earlier_release_again_changes_nothing(spark):
    a = _release(spark, "a", 2, [("L1", 10)])
    b = _release(spark, "b", 3, [("L1", 99), ("L2", 5)])
    merger = ReleaseMerger(spark, tempfile.mkdtemp(prefix="merge-"))
    for release, name in ((a, "a"), (b, "b"), (a, "a")):
        merger.merge_batch(release, [name])
        merger.merge_rows(release)
    assert _trips(merger) == {"L1": 99, "L2": 5}


def test_a_merge_stopped_while_applying_is_finished_by_the_next(spark):
    root = tempfile.mkdtemp(prefix="merge-")
    merger = ReleaseMerger(spark, root)
    merger.merge_batch(_release(spark, "a", 2, [("L1", 10), ("L3", 7)]), ["a"])
    # As if the stop came after staging: the marker is missing and the day is gone from the table.
    (stage,) = os.listdir(f"{root}/staging")
    os.rename(f"{root}/staging/{stage}/{APPLIED}", f"{root}/{APPLIED}")
    os.rename(f"{root}/current/fecha=2024-01-02", f"{root}/half-replaced")
    merger.merge_batch(_release(spark, "b", 3, [("L1", 99)]), ["b"])
    assert _trips(merger) == {"L1": 99, "L3": 7}


def test_a_late_revision_leaves_other_stored_rows_where_they_are(spark):
    merger = ReleaseMerger(spark, tempfile.mkdtemp(prefix="merge-"))
    merger.merge_rows(_release(spark, "a", 2, [("L1", 10), ("L3", 7)]))
    late = _release(spark, "b", 3, [("L1", 99)])
    merged = merger._merged(late, {dt.date(2024, 1, 2): 1})
    plan = formatted_plan(merged)
    assert "rangepartitioning" in plan and "hashpartitioning" not in plan and "LeftAnti" in plan
    assert {r.linea: r.cantidad for r in merged.collect()} == {"L1": 99, "L3": 7}


def test_enriched_days_are_written_in_groups_whose_weather_fits(spark, monkeypatch):
    monkeypatch.setattr(incremental, "BROADCAST_MAX_ROWS", 2)
    days = [dt.date(2024, 1, d) for d in (1, 2, 3)]
    weather = spark.createDataFrame([("P", "M", f"r{d.day}", d, float(d.day), 0.0, 0.0, 0.0) for d in days],
                                    "provincia string, municipio string, request_id string, fecha date, tmax double, tmin double, precip double, viento double")
    usage = _release(spark, "a", 2, [("L1", 10)]).drop("dia_transporte").crossJoin(
        spark.createDataFrame([(str(d),) for d in days] + [("no day",)], "dia_transporte string"))
    holidays = spark.createDataFrame([], schemas.HOLIDAYS)
    merger = ReleaseMerger(spark, tempfile.mkdtemp(prefix="merge-"), weather, holidays)
    merger.merge_rows(usage)
    assert len(merger._day_groups([*days, None])) > 1
    assert {r.fecha: r.tmax for r in merger.enriched_table().collect()} == {None: None, **{d: float(d.day) for d in days}}


def test_final_value_beats_one_without_a_flag(spark):
    rows = spark.createDataFrame([("k", 10, "SI"), ("k", 50, None), ("f", 10, "NO"), ("f", 50, None)],
                                 "k string, cantidad long, dato_preliminar string").withColumn(
        "published_at", F.lit(dt.datetime(2024, 1, 1)))
    best = {r.k: r.cantidad for r in latest_per_key(rows, ["cantidad"], ["k"]).collect()}
    assert best == {"k": 50, "f": 10}


def test_sql_fold_keeps_a_final_line_break(spark):
    names = [" Ab \n", " Ñandú ", "Nº 1", "ﬁn"]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, n string")
    assert [r.f for r in df.select("i", fold_sql("n").alias("f")).orderBy("i").collect()] == [
        "ab \n", "nandu", "nº 1", "ﬁn"]


def test_absent_input_column_is_named(spark):
    root = tempfile.mkdtemp(prefix="absent-")
    _release(spark, "a", 2, [("L1", 1)]).drop("cantidad").write.parquet(f"{root}/usage_raw.parquet")
    with pytest.raises(ValueError, match="cantidad"):
        read_table(spark, root, "usage_raw")


def test_resumed_fetch_ends_with_one_good_response_per_place(spark):
    places = spark.createDataFrame([("P", f"M{i}", -30.0 - i, -60.0) for i in range(12)],
                                   "provincia string, municipio string, lat double, lon double")
    landing = tempfile.mkdtemp(prefix="fetch-") + "/w"
    # Made-up responses of a service that first fails and then answers.
    body = json.dumps({"daily": {"time": ["2024-01-01"], "temperature_2m_max": [1.0], "temperature_2m_min": [0.0],
                                 "precipitation_sum": [0.0], "windspeed_10m_max": [2.0]}})
    span = {"start": "2024-01-01", "end": "2024-01-01", "timezone": "UTC", "pause": 0.0}
    resume_fetch(spark, places, landing, transport=lambda p, t: (500, None, "x" * 5000), **span)
    good = resume_fetch(spark, places, landing, transport=lambda p, t: (200, body, None), **span)
    assert sorted((r.municipio, r.status) for r in good.collect()) == sorted((f"M{i}", 200) for i in range(12))


def test_sides_kept_for_a_broadcast_are_released(spark):
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    for _ in range(3):
        with released():
            assert bounded_broadcast(spark.range(10).withColumn("x", F.rand())).count() == 10
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before
    with released():
        plan = bounded_broadcast(spark.range(1000).repartition(3), max_bytes=10)._jdf.queryExecution().analyzed()
        assert "ResolvedHint" not in plan.toString()
