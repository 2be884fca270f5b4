import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridelake.operators.runs import moment
from ridelake.plans import models, run_diff
from ridelake.sources.tables import Inputs
from tests.oracle import assert_matches_sql, duck


def test_run_diff_matches_reference_sql(spark, sf001):
    assert_matches_sql(run_diff.enriched_run_diff(spark, sf001), run_diff.ENRICHED_RUN_DIFF_SQL, sf001)


def test_runs_of_one_time_do_not_differ(spark, sf0001):
    time = dt.datetime(2024, 6, 1)
    assert run_diff.enriched_run_diff(spark, sf0001, before=time, after=time).isEmpty()
    with pytest.raises(ValueError):
        run_diff.enriched_run_diff(spark, sf0001, before=time, after=dt.datetime(2024, 5, 1))


def test_nowcast_beats_the_week_before(spark, sf001):
    known = {(r[0].date(), r[1]): r[2:] for r in duck(sf001).execute(models.NOWCAST_KNOWN_SQL).df().itertuples(index=False, name=None)}
    rows = models.ridership_nowcast(spark, sf001).collect()
    assert len(rows) == len(known)
    error = baseline = 0
    for r in rows:
        published, week_before, final = known[r.fecha, r.province]
        assert r.published == published
        error += abs(r.estimate - final)
        baseline += abs(week_before - final)
    assert error <= 0.8 * baseline


def test_later_releases_do_not_reach_an_estimate(spark, sf0001):
    raw, start = Inputs(spark, sf0001).usage_raw, dt.date(2024, 8, 1)
    whole = models.nowcast(raw, start, dt.date(2024, 8, 20), 3).where(F.col("fecha") == F.lit(start))
    until_then = models.nowcast(raw.where(F.col("published_at") < moment(dt.datetime(2024, 8, 4))), start, start, 3)
    got, expected = ({r.province: (r.published, r.estimate) for r in df.collect()} for df in (whole, until_then))
    assert got.keys() == expected.keys() and got
    for province, values in got.items():
        assert values == pytest.approx(expected[province])
    nothing = models.nowcast(raw.limit(0), start, start, 3)
    assert nothing.isEmpty()
