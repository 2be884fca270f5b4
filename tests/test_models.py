import datetime as dt

from pyspark.sql import functions as F

from ridelake.operators import models as M
from ridelake.plans import models as P


def test_forecast_beats_weekday_baseline_on_december(spark, sf001):
    days = P._days(spark, sf001).persist()
    _, scored = M.fit_forecast(days, P.FORECAST_START)
    dec = scored.where((F.col("fecha") >= F.lit(P.FORECAST_START)) & (F.col("fecha") < F.lit(P.FORECAST_END)))
    errs = M.mean_absolute_errors(dec, P.FORECAST_START)
    assert errs["test_model"] <= 0.9 * errs["test_baseline"], errs
    out = P.demand_forecast(spark, sf001)
    assert out.count() == dec.count()
    assert out.where(F.col("predicted").isNull()).count() == 0


def test_sensitivity_recovers_known_effects(spark):
    # Made-up line-days: rain cuts trips by 20%, heat by 10%, wind has no effect.
    import math
    import random

    rnd = random.Random(7)
    rows = []
    start = dt.date(2024, 1, 1)
    for line in range(5):
        for d in range(200):
            day = start + dt.timedelta(days=d)
            rain, hot, wind = rnd.random() < 0.3, rnd.random() < 0.2, rnd.uniform(0, 40)
            y = 1000 * (1 + line) * (0.8 if rain else 1.0) * (0.9 if hot else 1.0) * math.exp(rnd.gauss(0, 0.01))
            rows.append((f"L{line}", day, float(round(y)), 5.0 if rain else 0.0, 33.0 if hot else 20.0, wind,
                         "COLECTIVO", "norte", 0.0, (day.isoweekday() % 7) + 1))
    days = spark.createDataFrame(rows, "linea string, fecha date, y double, precip double, tmax double, "
                                       "viento double, tipo_transporte string, region string, holiday double, dow int")
    r = M.weather_sensitivity(days).collect()[0]
    assert abs(r.rain_effect + 0.2) < 0.03 and abs(r.heat_effect + 0.1) < 0.03
    assert abs(r.wind_effect_per_10kmh) < 0.02
    # The same days are too few for a group if more are asked for.
    (few,) = M.weather_sensitivity(days, min_days=r.days + 1).collect()
    assert few.days == r.days and few.rain_effect is few.holiday_effect is few.r2 is None


def test_sensitivity_query_equals_direct_least_squares(spark, sf001):
    # The grouped normal-equation fit must equal an ordinary least-squares fit
    # of each group's own rows.
    import math

    import numpy as np

    out = {(r.tipo_transporte, r.region): r for r in P.weather_sensitivity_model(spark, sf001).collect()}
    assert out
    base = M.with_baseline(P._days(spark, sf001), dt.date.max)
    rows = base.where((F.col("y") > 0) & (F.col("baseline") > 0) & F.col("precip").isNotNull()
                      & F.col("tmax").isNotNull() & F.col("viento").isNotNull()).select(
        "tipo_transporte", "region", "y", "baseline", "precip", "tmax", "viento", "holiday").collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.tipo_transporte, r.region), []).append(r)
    checked = compared = 0
    for key, rs in groups.items():
        if len(rs) < 30:
            assert out.pop(key).rain_effect is None
            continue
        x = np.array([[1.0, float(r.precip >= 1.0), float(r.tmax >= 30.0), r.viento / 10.0, r.holiday] for r in rs])
        t = np.array([math.log(r.y / r.baseline) for r in rs])
        beta = np.linalg.lstsq(x, t, rcond=None)[0]
        got = out[key]
        assert got.days == len(rs)
        for term, i in (("rain_effect", 1), ("heat_effect", 2), ("wind_effect_per_10kmh", 3), ("holiday_effect", 4)):
            if np.linalg.matrix_rank(x) == x.shape[1]:
                assert abs(getattr(got, term) - math.expm1(beta[i])) < 1e-6, (key, term)
                compared += 1
        checked += 1
    assert checked == len(out) and compared > 0
