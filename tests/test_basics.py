import pytest
from ridelake.plans import basics as P
from tests.oracle import assert_matches_sql

CASES = [
    "usage_extract", "holidays_extract", "gazetteer_harvest", "geocode_places", "geocode_places_folded",
    "unmatched_places", "weather_decode", "weather_first_day", "weather_join", "weather_join_all_matches",
    "holiday_join", "distinct_places", "weather_match_count", "describe_measures", "table_profile",
]


@pytest.mark.parametrize("name", CASES)
def test_step_matches_reference_sql(spark, sf001, name):
    out = getattr(P, name)(spark, sf001)
    assert_matches_sql(out, getattr(P, f"{name.upper()}_SQL"), sf001)


def test_sample_keys_are_distinct_pairs_of_each_side(spark, sf001):
    rows = P.sample_keys(spark, sf001).collect()
    for side in ("usage", "weather"):
        keys = [(r.provincia, r.municipio) for r in rows if r.side == side]
        assert len(keys) == 10 and len(set(keys)) == 10
    assert rows == P.sample_keys(spark, sf001).collect()
