import pytest

from ridelake.plans import analytics as P
from tests.oracle import assert_matches_sql

CASES = [
    "daily_trips_by_province", "monthly_trips_by_line", "holiday_effect_by_line", "rain_effect_by_place",
    "temperature_band_trips", "top_lines_by_province", "weekday_profile_by_type", "line_rolling_7day",
    "line_day_over_day", "operator_share_by_province", "trip_outlier_days", "monthly_climate_by_place",
    "daily_place_panel", "ridership_rollup", "monthly_type_pivot", "line_service_gaps",
    "line_seasonality", "demand_deviation_causes", "usage_value_history",
]


@pytest.mark.parametrize("name", CASES)
def test_analysis_matches_reference_sql(spark, sf001, name):
    out = getattr(P, name)(spark, sf001)
    assert_matches_sql(out, getattr(P, f"{name.upper()}_SQL"), sf001)
