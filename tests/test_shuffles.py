"""How often and how evenly rows move between tasks."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from ridelake import schemas
from ridelake.operators import joins, models
from ridelake.operators.clean import current_usage, value_history
from ridelake.operators.nowcast import arrival_panel
from tests.oracle import formatted_plan


def _usage(spark):
    # Made-up rows: revisions, ties, nulls and two keys that differ only in which name is null.
    early, late = dt.datetime(2024, 1, 3), dt.datetime(2024, 2, 1, 0, 0, 0, 1)
    def row(line, company, province, count, mark, at, day="2024-01-02"):
        return (day, company, line, "NO", None, "NACIONAL", province, "M", count, mark, "f.csv", at)
    return spark.createDataFrame([
        row("A", "X", "P", 5, "SI", early), row("A", "X", "P", -3, "NO", late),
        row("B", "X", "P", 9, "SI", early), row("B", "X", "P", 7, "NO", early),
        row("C", "X", "P", None, "NO", early), row("C", "X", "P", -2**63, "NO", early),
        row("D", "X", None, 1, "NO", early), row("D", None, "X", 2, "NO", early),
        row("E", "X", "P", 4, "NO", early), row("E", "X", "P", None, "NO", late),
        row("F", "X", "P", 4, "NO", late, day="2024-02-30")], schemas.USAGE_RAW)


def test_current_usage_keeps_one_small_row_a_key(spark):
    current = current_usage(_usage(spark), ["linea"])
    assert sorted(map(tuple, current.select("linea", "cantidad").collect()), key=str) == [
        ("A", -3), ("B", 7), ("C", -2**63), ("D", 1), ("D", 2), ("E", None)]
    plan = formatted_plan(current)
    assert "SortAggregate" not in plan
    assert "nombre_empresa" not in plan[plan.index(") Exchange\n"):].split("\n\n")[0]


def test_one_shuffle_serves_the_value_history(spark):
    assert formatted_plan(value_history(_usage(spark))).count(") Exchange\n") == 1


def test_one_shuffle_serves_the_baseline(spark):
    days = spark.createDataFrame([("A", dt.date(2024, 1, 1), 2, 4), ("A", dt.date(2024, 1, 2), 3, 8), ("A", dt.date(2024, 2, 6), 4, 9),
                                  ("B", dt.date(2024, 2, 6), 3, 1)], "linea string, fecha date, dow int, y long")
    based = models.with_baseline(days, dt.date(2024, 2, 1))
    assert formatted_plan(based).count(") Exchange\n") == 1
    assert sorted((r.linea, r.fecha.day, r.baseline) for r in based.collect()) == [("A", 1, 4.0), ("A", 2, 8.0), ("A", 6, 6.0), ("B", 6, 0.0)]


def test_usage_is_shuffled_twice_for_line_days_with_much_weather(spark, monkeypatch):
    # Made-up rows: a revision, a second company and a place without precipitation.
    monkeypatch.setattr(joins, "bounded_broadcast", lambda df: df.hint("merge"))  # as if it were too large to broadcast
    weather = spark.createDataFrame([(1, "P", "M", dt.date(2024, 1, 15), 30.0, 1.0, 2.0, 3.0), (2, "Q", "M", dt.date(2024, 1, 15), 10.0, 1.0, None, 6.0)],
                                    "request_id long, provincia string, municipio string, fecha date, tmax double, tmin double, precip double, viento double")
    usage = spark.createDataFrame([(day, company, "L", "BUS", place, "m ", n, "NO", "r.csv", dt.datetime(2024, 2, release)) for day, company, place, n, release in (
        ("2024-01-15", "X", "P", 1, 1), ("2024-01-15", "X", "P", 5, 2), ("2024-01-15", "Y", "p", 2, 1), ("2024-01-15", "X", "Q", 3, 1))],
        "dia_transporte string, nombre_empresa string, linea string, tipo_transporte string, provincia string, municipio string, "
        "cantidad long, dato_preliminar string, source_file string, published_at timestamp_ntz")
    days = models.with_baseline(models.line_day_features(usage, weather, spark.createDataFrame([], schemas.HOLIDAYS)), dt.date(2024, 2, 1))
    plan = formatted_plan(days)
    [day] = days.collect()
    assert (day.y, day.precip, day.tmax, day.viento, day.region, day.baseline) == (10, 2.0, 70 / 3, 4.0, "p", 10.0)
    shuffles = [part.split("\n\n")[0] for part in plan.split(") Exchange\n")[1:]]
    assert sum("revision" in s or "linea" in s for s in shuffles) == 2, shuffles


def test_nowcast_groups_counts_without_sorting(spark):
    panel = arrival_panel(_usage(spark), dt.date(2024, 1, 1), dt.date(2024, 1, 9), 3)
    assert "SortAggregate" not in formatted_plan(panel)
