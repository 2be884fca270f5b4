import pytest

from ridelake.operators.quality import identical_groups
from ridelake.plans import quality as P
from tests.oracle import assert_matches_sql

CASES = [
    "usage_quality_report", "usage_duplicate_rows", "preliminary_revisions", "holiday_date_conflicts",
    "gazetteer_duplicate_names", "weather_response_errors", "weather_coverage_by_place",
    "unmatched_trip_share", "place_name_folds", "fold_match_comparison",
]


@pytest.mark.parametrize("name", CASES)
def test_report_matches_reference_sql(spark, sf001, name):
    out = getattr(P, name)(spark, sf001)
    assert_matches_sql(out, getattr(P, f"{name.upper()}_SQL"), sf001)


def test_repeats_treat_null_as_equal_and_keep_shifted_values_apart(spark):
    # Nulls leave a row's hash as it is, so the last two rows share one although they differ.
    rows = [("a", "b"), ("a", "b"), ("a", "b"), (None, None), (None, None), ("x", None), (None, "x")]
    groups = identical_groups(spark.createDataFrame(rows, "p string, q string"))
    assert sorted(tuple(r) for r in groups.na.fill("-").collect()) == [("-", "-", 2), ("a", "b", 3)]
