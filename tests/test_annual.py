from ridelake.config import work_dir
from ridelake.plans.annual import ENRICHED_ROWS_SQL, annual_enrichment, run_annual
from ridelake.plans.basics import WEATHER_MATCH_COUNT_SQL
from tests.oracle import assert_matches_sql, duck


def test_annual_enrichment_matches_reference_sql(spark, sf001):
    out = annual_enrichment(spark, sf001)
    assert_matches_sql(out, ENRICHED_ROWS_SQL, sf001)


def test_match_count_observed_during_the_write(spark, sf001):
    run = run_annual(spark, sf001, work_dir(spark, "annual-test"))
    expected = duck(sf001).execute(WEATHER_MATCH_COUNT_SQL).fetchone()[0]
    assert run.matches == expected


def test_sql_enrichment_matches_reference_sql(spark, sf001):
    from ridelake.plans.sql_enrichment import enrichment_sql

    assert_matches_sql(enrichment_sql(spark, sf001), ENRICHED_ROWS_SQL, sf001)


def test_sql_fold_function_keeps_capital_accents(spark):
    from ridelake.plans.sql_enrichment import FOLD_FUNCTION

    spark.sql(FOLD_FUNCTION)
    got = spark.sql(
        "SELECT normalize_text('  CAÑUELAS ') AS a, normalize_text('ENTRE RÍOS') AS b,"
        " normalize_text('\tLanús') AS c, normalize_text(CAST(NULL AS STRING)) AS d"
    ).first()
    assert (got.a, got.b, got.c, got.d) == ("canuelas", "entre ríos", "\tlanus", None)
