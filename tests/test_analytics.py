"""Analytics checked against brute-force computations on small hand-made inputs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from odflows.operators import graph, models, sketches
from odflows.operators import listings as ls
from odflows.operators.ordering import with_position

ROUTES = [("A", "B", 500000.0), ("B", "C", 200000.0), ("C", "A", 150000.0), ("A", "C", 50000.0),
          ("D", "A", 120000.0), ("B", "B", 9e9), ("E", "D", 0.0), ("C", "F", 100000.0)]


def routes_df(spark, data=ROUTES):
    return spark.createDataFrame(data, "origin string, destination string, migrants double")


def test_pagerank_matches_dense_power_iteration(spark):
    got = {r["state"]: (r["score"], r["rank"]) for r in graph.flow_pagerank(routes_df(spark)).collect()}
    edges = [(o, d, m) for o, d, m in ROUTES if m > 0 and o != d]
    nodes = sorted({n for o, d, _ in edges for n in (o, d)})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    P = np.zeros((n, n))
    for o, d, m in edges:
        P[idx[o], idx[d]] += m
    out = P.sum(axis=1)
    G = np.where(out[:, None] > 0, 0.85 * P / np.where(out > 0, out, 1)[:, None] + 0.15 / n, 1.0 / n)
    x = np.full(n, 1.0 / n)
    for _ in range(2000):
        x = x @ G
    assert set(got) == set(nodes)
    for name in nodes:
        assert got[name][0] == pytest.approx(x[idx[name]], rel=1e-6)
    order = sorted(nodes, key=lambda s: (-x[idx[s]], s))
    assert [got[s][1] for s in order] == list(range(1, n + 1))


def test_reachable_regions_matches_bfs(spark):
    got = {(r["source"], r["target"]): r["hops"] for r in graph.reachable_regions(routes_df(spark), 100000).collect()}
    adj = {}
    for o, d, m in ROUTES:
        if o != d and m >= 100000:
            adj.setdefault(o, set()).add(d)
    want = {}
    for s in {o for o, _, _ in ROUTES} | {d for _, d, _ in ROUTES}:
        seen, frontier, hops = {s}, [s], 0
        while frontier:
            hops += 1
            nxt = []
            for u in frontier:
                for v in adj.get(u, ()):
                    if v not in seen:
                        seen.add(v)
                        nxt.append(v)
                        want[(s, v)] = hops
            frontier = nxt
    assert got == want


def test_gravity_fit_matches_least_squares(spark):
    rng = random.Random(7)
    data = []
    for i in range(60):
        d, o = rng.randint(0, 500), rng.randint(0, 500)
        m = math.exp(1.5 + 0.4 * math.log1p(d) - 0.2 * math.log1p(o) + rng.gauss(0, 0.3))
        data.append((f"o{i}", f"d{i}", m, d, o))
    data.append(("x", "x", 5.0, 1, 1))  # a self-route is left out
    df = spark.createDataFrame(data, "origin string, destination string, migrants double, "
                                     "dest_job_openings bigint, origin_job_openings bigint")
    fit = models.gravity_model_fit(df).first()
    X = np.array([[1, math.log1p(r[3]), math.log1p(r[4])] for r in data[:-1]])
    y = np.array([math.log(r[2]) for r in data[:-1]])
    b, *_ = np.linalg.lstsq(X, y, rcond=None)
    r2 = 1 - ((y - X @ b) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert fit["n"] == 60
    assert (fit["b0"], fit["b1"], fit["b2"], fit["r2"]) == pytest.approx((b[0], b[1], b[2], r2), rel=1e-9)
    flat = df.withColumn("origin_job_openings", F.lit(3).cast("bigint"))
    assert models.gravity_model_fit(flat).first()["b1"] is None


def test_sketches_within_bounds(spark):
    data = [("S", str(i % 3000), "IT", float(i)) for i in range(9000)] + [("T", "1", None, 5.0)]
    df = spark.createDataFrame(data, "state string, listing_id string, category string, salary_max double")
    d = {r["state"]: r["distinct_ids"] for r in sketches.distinct_listings_approx(df).collect()}
    assert abs(d["S"] - 3000) <= 150 and d["T"] == 1
    q = sketches.salary_quantiles_approx(df).first()
    vals = sorted(v for *_, v in data[:9000] if v > 0)
    for p, key in ((0.5, "p50"), (0.9, "p90")):
        exact_rank = math.ceil(p * len(vals))
        assert abs(vals.index(q[key]) + 1 - exact_rank) <= 0.01 * len(vals)


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_position_is_dense_and_ordered(spark, reuse):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("a"), F.col("id").alias("b")).repartition(13)
    before = spark.conf.get("spark.sql.exchange.reuse", "true")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        ranked = with_position(df, [F.col("a").desc(), F.col("b").asc()]).collect()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
    order = sorted(ranked, key=lambda r: r["rank"])
    assert [r["rank"] for r in order] == list(range(1, 5001))
    assert [(r["a"], r["b"]) for r in order] == sorted([(r["a"], r["b"]) for r in ranked], key=lambda t: (-t[0], t[1]))


def test_category_model_held_out_accuracy(spark):
    rng = random.Random(3)
    words = {"IT": ["developer", "engineer", "data"], "Healthcare": ["nurse", "pharmacist", "clinic"],
             "Finance": ["accountant", "audit", "payroll"]}
    rows = []
    for i in range(600):
        cat = rng.choice(sorted(words))
        title = f"{rng.choice(['senior', 'junior', 'lead'])} {rng.choice(words[cat])}"
        rows.append((i, 0, title, f"co{rng.randint(1, 20)}", cat))
    df = spark.createDataFrame(rows, "fetch_id bigint, pos int, title string, company string, category string")
    train, test = df.filter("fetch_id < 450"), df.filter("fetch_id >= 450")
    model = models.train_category_model(train)
    pred = models.predict_category(model, test.drop("category"), ["fetch_id", "pos"])
    scored = test.join(pred, ["fetch_id", "pos"])
    acc = scored.filter(F.col("category") == F.col("predicted_category")).count() / test.count()
    assert acc > 0.95


def test_upsert_is_order_free_and_idempotent(spark):
    from datetime import datetime
    t = [datetime(2026, 1, d) for d in (1, 2, 3)]
    rows = [("L1", t[0], 1, 0, "A", "old"), ("L1", t[2], 3, 0, "A", "new"), ("L1", t[1], 2, 0, "A", "mid"),
            ("L2", t[1], 2, 1, "B", "only"), (None, t[0], 9, 9, "C", "no id")]
    cols = ("listing_id string, requested_at timestamp, fetch_id bigint, pos int, state string, title string")
    df = spark.createDataFrame(rows, cols)
    for c in ("company", "location", "category", "created", "url"):
        df = df.withColumn(c, F.lit("x"))
    df = df.withColumn("salary_min", F.lit(1.0)).withColumn("salary_max", F.lit(2.0))
    a = ls.listings_upsert(ls.listings_upsert(None, df.filter("fetch_id = 3")), df.filter("fetch_id != 3"))
    b = ls.listings_upsert(ls.listings_upsert(None, df), df)
    va = sorted(map(tuple, ls.current_listings_view(a).collect()))
    vb = sorted(map(tuple, ls.current_listings_view(b).collect()))
    assert va == vb and len(va) == 2
    assert {r["listing_id"]: r["title"] for r in ls.current_listings_view(a).collect()} == {"L1": "new", "L2": "only"}


def test_pagerank_of_a_long_ring_with_a_hub(spark):
    """Every node of a ring also sends to one hub, so the scores are known in closed form."""
    n = 3000
    ring = spark.range(n).select(F.col("id").cast("string").alias("origin"),
                                 ((F.col("id") + 1) % n).cast("string").alias("destination"), F.lit(1.0).alias("migrants"))
    hub = ring.select("origin", F.lit("hub").alias("destination"), F.lit(3.0).alias("migrants"))
    got = {r["state"]: r["score"] for r in graph.flow_pagerank(ring.union(hub)).collect()}
    # A ring node gets a quarter of its predecessor's damped score, the hub three quarters of everyone's.
    node = 1 / (1 - 0.85 / 4)
    top = 1 + 0.85 * 0.75 * n * node
    total = n * node + top
    assert len(got) == n + 1 and got.pop("hub") == pytest.approx(top / total, rel=1e-8)
    assert max(abs(x * total / node - 1) for x in got.values()) < 1e-8
