import unicodedata

from ridelake.operators.graph import connected_components
from ridelake.plans import networks as N
from ridelake.sources.tables import Inputs


class UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)


def test_components_of_a_chain_and_isolated_nodes(spark):
    nodes = spark.createDataFrame([(i,) for i in range(1, 21)], "node int")
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 10)] + [(15, 12), (20, 19)], "a int, b int")
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    uf = UnionFind()
    for i in range(1, 21):
        uf.find(i)
    for a, b in [(i, i + 1) for i in range(1, 10)] + [(15, 12), (20, 19)]:
        uf.union(a, b)
    assert got == {i: uf.find(i) for i in range(1, 21)}


def _u(x):
    return "".join(c for c in unicodedata.normalize("NFKD", x.strip()) if not unicodedata.combining(c)).lower()


def _s(x):
    return x.strip().lower().translate(str.maketrans("áéíóúüñ", "aeiouun"))


def _q(x):
    return _zs(x.translate(str.maketrans("áéíóúüñÑ", "aeiouunn"))).lower()


def _zs(y):
    i, j = 0, len(y)
    while i < j and unicodedata.category(y[i]) == "Zs":
        i += 1
    while j > i and unicodedata.category(y[j - 1]) == "Zs":
        j -= 1
    return y[i:j]


def test_alias_components_match_union_find(spark, sf001):
    src = Inputs(spark, sf001)
    got = {(r.provincia, r.municipio): (r.canon_provincia, r.canon_municipio, r.size)
           for r in N.place_alias_components(src.usage_raw, src.weather_responses).collect()}
    pairs = set()
    for df in (src.usage_raw, src.weather_responses):
        pairs |= {(r.provincia, r.municipio) for r in df.select("provincia", "municipio").distinct().collect()
                  if r.provincia is not None and r.municipio is not None}
    uf = UnionFind()
    for p in pairs:
        uf.find(p)
    for f in (_u, _s, _q):
        groups = {}
        for p in pairs:
            groups.setdefault((f(p[0]), f(p[1])), []).append(p)
        for members in groups.values():
            for m in members[1:]:
                uf.union(members[0], m)
    sizes = {}
    for p in pairs:
        sizes[uf.find(p)] = sizes.get(uf.find(p), 0) + 1
    expected = {p: (*uf.find(p), sizes[uf.find(p)]) for p in pairs}
    assert got == expected


def test_operator_networks_match_union_find(spark, sf001):
    import duckdb

    from ridelake import sql_reference as sql

    con = duckdb.connect()
    con.execute(f"CREATE VIEW usage_raw AS SELECT * FROM read_parquet('{sf001}/usage_raw.parquet')")
    rows = con.execute(sql.with_ctes(sql.CURRENT_USAGE) + f"""
        SELECT {sql.ufold('provincia')}, {sql.ufold('municipio')}, upper({sql.pystrip('nombre_empresa')}), trips
        FROM current_usage WHERE provincia IS NOT NULL AND municipio IS NOT NULL""").fetchall()
    uf = UnionFind()
    trips, by_company = {}, {}
    for p, m, e, t in rows:
        uf.find((p, m))
        trips[(p, m)] = trips.get((p, m), 0) + (t or 0)
        if e is not None:
            by_company.setdefault(e, []).append((p, m))
    for places in by_company.values():
        for q in places[1:]:
            uf.union(places[0], q)
    size, net = {}, {}
    for node in trips:
        r = uf.find(node)
        size[r] = size.get(r, 0) + 1
        net[r] = net.get(r, 0) + trips[node]
    expected = {n: (*uf.find(n), size[uf.find(n)], net[uf.find(n)]) for n in trips}
    got = {(r.province, r.municipio): (r.network_province, r.network_municipio, r.places, r.trips)
           for r in N.operator_place_networks(Inputs(spark, sf001).usage_raw).collect()}
    assert got == expected
