import tempfile

from pyspark.sql import functions as F

from ridelake.operators.weather import decode_weather
from ridelake.plans import incremental as P
from ridelake.sources.tables import Inputs
from tests.oracle import assert_matches_sql


def test_upsert_matches_reference_sql(spark, sf001):
    assert_matches_sql(P.usage_incremental_upsert(spark, sf001), P.USAGE_INCREMENTAL_UPSERT_SQL, sf001)


def test_refresh_matches_reference_sql(spark, sf001):
    assert_matches_sql(P.enriched_incremental_refresh(spark, sf001), P.ENRICHED_INCREMENTAL_REFRESH_SQL, sf001)


def test_resume_and_replay_give_the_same_table(spark, sf0001):
    src = Inputs(spark, sf0001)
    raw = src.usage_raw
    root = tempfile.mkdtemp(prefix="upsert-")
    m = P.ReleaseMerger(spark, root, decode_weather(src.weather_responses), src.holidays)
    assert m.run(raw, releases_per_batch=100, max_batches=1) == 1
    # A new merger over the same folder resumes from the first unmerged release.
    m2 = P.ReleaseMerger(spark, root, decode_weather(src.weather_responses), src.holidays)
    m2.run(raw)
    assert m2.pending(raw) == []
    first = sorted(m2.current_table().collect(), key=repr)
    # Replaying an already merged release changes nothing.
    some = raw.select("source_file").first().source_file
    m2.merge_batch(raw, [some])
    assert sorted(m2.current_table().collect(), key=repr) == first
    assert_matches_sql(m2.current_table(), P.USAGE_INCREMENTAL_UPSERT_SQL, sf0001)
    assert m2.enriched_table().count() >= m2.current_table().count()
    assert m2.current_table().groupBy(*P.USAGE_KEY).count().where(F.col("count") > 1).count() == 0
