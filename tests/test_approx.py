import duckdb

from ridelake import sql_reference as sql
from ridelake.plans import approx as P


def _duck(root):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW usage_raw AS SELECT * FROM read_parquet('{root}/usage_raw.parquet')")
    return con


def test_distinct_lines_within_five_percent(spark, sf001):
    exact = dict(((p, m), n) for p, m, n in _duck(sf001).execute(f"""
        SELECT {sql.ufold('provincia')}, date_trunc('month', {sql.parse_day('dia_transporte')})::DATE,
               count(DISTINCT linea) FROM usage_raw WHERE {sql.parse_day('dia_transporte')} IS NOT NULL
        GROUP BY 1, 2""").fetchall())
    got = {(r.province, r.month): r.lines_est for r in P.approx_distinct_lines_query(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantile_ranks_within_tolerance(spark, sf001):
    con = _duck(sf001)
    daily = con.execute(sql.with_ctes(sql.CURRENT_USAGE) + """
        SELECT tipo_transporte, sum(trips) FROM current_usage GROUP BY tipo_transporte, linea, fecha
        HAVING sum(trips) IS NOT NULL""").fetchall()
    by_type = {}
    for t, v in daily:
        by_type.setdefault(t, []).append(v)
    for r in P.approx_trip_quantiles_query(spark, sf001).collect():
        vals = sorted(by_type[r.tipo_transporte])
        n = len(vals)
        assert r.n == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_top_lines_within_tolerance(spark, sf001):
    totals = dict(_duck(sf001).execute(sql.with_ctes(sql.CURRENT_USAGE) + """
        SELECT linea, sum(trips) FROM current_usage GROUP BY linea HAVING sum(trips) IS NOT NULL""").fetchall())
    ranked = sorted(totals.values(), reverse=True)
    got = {r.linea: r.trips_est for r in P.approx_top_lines_query(spark, sf001).collect()}
    assert len(got) == min(20, len(totals))
    assert all(abs(v - totals[k]) <= 0.01 * totals[k] for k, v in got.items())
    t20, t21 = ranked[19], ranked[20]
    assert all(k in got for k, v in totals.items() if v > 1.01 * t21)
    assert all(totals[k] >= 0.99 * t20 for k in got)
