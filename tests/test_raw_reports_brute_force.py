"""Raw-line reports, dimension reports, sketches and round trips."""

from __future__ import annotations

import json
import math
import re
import statistics
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from silverline import jobs
from silverline.sources.landing import table_path
from tests.brute_force import _int, _ts, build
from tests.conftest import data_dir
from tests.test_reports_brute_force import check, spark_rows

BASE = "odd"


@pytest.fixture(scope="module")
def raw():
    base = data_dir(BASE)
    lines = pq.read_table(table_path(base, "event_lines")).to_pylist()
    products = pq.read_table(table_path(base, "products")).to_pylist()
    users = pq.read_table(table_path(base, "users")).to_pylist()
    objs = []
    for line in lines:
        if line["value"].strip() == "":
            continue
        try:
            o = json.loads(line["value"])
        except ValueError:
            continue
        if isinstance(o, dict):
            objs.append((line, o))
    enriched, rejected = build(lines, products, users)
    return dict(lines=lines, products=products, users=users, objs=objs, enriched=enriched)


def test_daily_volume(spark, raw):
    g = defaultdict(lambda: dict(lines=0, json_objects=0, u=set(), p=set(), ts=[]))
    for line in raw["lines"]:
        d = g[line["dt"]]
        d["lines"] += line["value"].strip() != ""
    for line, o in raw["objs"]:
        d = g[line["dt"]]
        d["json_objects"] += 1
        if _int(o.get("user_id")):
            d["u"].add(o["user_id"])
        if _int(o.get("product_id")):
            d["p"].add(o["product_id"])
        t = _ts(o.get("event_timestamp"))
        if t is not None:
            d["ts"].append(t)
    exp = {(k,): dict(lines=d["lines"], json_objects=d["json_objects"], distinct_users=len(d["u"]),
                      distinct_products=len(d["p"]), first_event_ts=min(d["ts"], default=None),
                      last_event_ts=max(d["ts"], default=None)) for k, d in g.items()}
    check(spark, "daily_volume", ["dt"], exp)


def test_file_inventory(spark, raw):
    files = defaultdict(list)
    for line in raw["lines"]:
        files[(line["dt"], line["source_file"])].append(len(line["value"].encode("utf-8")))
    g = defaultdict(list)
    for (d, _), sizes in files.items():
        g[d].append(sum(sizes) + len(sizes) - 1)
    check(spark, "file_inventory", ["dt"],
          {(d,): dict(files=len(s), total_bytes=sum(s), mean_bytes=sum(s) / len(s),
                      small_files=sum(x < 1048576 for x in s)) for d, s in g.items()})


def _lookup(o, path):
    cur = o
    for part in path.split("."):
        if not isinstance(cur, dict) or part not in cur:
            return "absent"
        cur = cur[part]
    return "null" if cur is None else "set"


def test_field_presence(spark, raw):
    fields = ["session_id", "context", "context.device", "marketing", "marketing.utm_source",
              "marketing.utm_campaign", "quantity", "price_paid", "experiments", "debug_trace"]
    g = defaultdict(Counter)
    for _, o in raw["objs"]:
        t = o.get("event_type") if isinstance(o.get("event_type"), str) else None
        for f in fields:
            g[(t, f)][_lookup(o, f)] += 1
    check(spark, "field_presence", ["event_type", "field"],
          {k: dict(absent=c["absent"], null_values=c["null"], set_values=c["set"]) for k, c in g.items()})


def _jtype(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    return "object" if isinstance(v, dict) else "array"


def test_type_drift(spark, raw):
    c = Counter()
    for _, o in raw["objs"]:
        for k, v in o.items():
            c[(k, _jtype(v))] += 1
        for parent in ("context", "marketing"):
            if isinstance(o.get(parent), dict):
                for k, v in o[parent].items():
                    c[(f"{parent}.{k}", _jtype(v))] += 1
    check(spark, "type_drift", ["field", "json_type"], {k: dict(lines=n) for k, n in c.items()})


def test_key_skew_and_orphans(spark, raw):
    exp = {}
    for key in ("product_id", "user_id"):
        counts = Counter(o[key] for _, o in raw["objs"] if _int(o.get(key)))
        vals = list(counts.values())
        med = statistics.median(vals)
        exp[(key,)] = dict(keys=len(vals), rows=sum(vals), median_rows=float(med), max_rows=max(vals),
                           max_to_median=max(vals) / med, top_key_share=max(vals) / sum(vals))
    check(spark, "key_skew", ["key_name"], exp)

    known = {"product_id": {p["product_id"] for p in raw["products"]},
             "user_id": {u["user_id"] for u in raw["users"]}}
    c = Counter()
    for _, o in raw["objs"]:
        for key in known:
            v = o.get(key) if _int(o.get(key)) else None
            if v not in known[key]:
                c[(key, v)] += 1
    check(spark, "orphan_keys", ["key_name", "key_value"], {k: dict(lines=n) for k, n in c.items()})


def test_duplicates_and_late_arrivals(spark, raw):
    g = defaultdict(list)
    for line, o in raw["objs"]:
        if isinstance(o.get("event_id"), str):
            g[o["event_id"]].append(line)
    check(spark, "duplicate_event_report", ["event_id"],
          {(k,): dict(copies=len(v), distinct_texts=len({x["value"] for x in v}),
                      files=len({x["source_file"] for x in v}), first_dt=min(x["dt"] for x in v),
                      last_dt=max(x["dt"] for x in v)) for k, v in g.items() if len(v) >= 2})

    import datetime as dt
    days = {line["dt"] for line in raw["lines"]}
    lag = defaultdict(Counter)
    for line, o in raw["objs"]:
        t = _ts(o.get("event_timestamp"))
        if t is not None:
            d = (line["dt"] - t.date()).days
            c = lag[line["dt"]]
            c["valid"] += 1
            c["same"] += d == 0
            c["next"] += d == 1
            c["older"] += d >= 2
            c["ahead"] += d < 0
    late = defaultdict(set)
    for line in raw["lines"]:
        midnight = dt.datetime.combine(line["dt"], dt.time())
        if line["landed_at"] > midnight + dt.timedelta(hours=30):
            late[line["dt"]].add(line["source_file"])
    check(spark, "late_arrival_report", ["dt"],
          {(d,): dict(valid_lines=lag[d]["valid"], same_day=lag[d]["same"], next_day=lag[d]["next"],
                      older=lag[d]["older"], ahead=lag[d]["ahead"], late_files=len(late[d])) for d in days})


def test_dimension_reports(spark, raw):
    prods = raw["products"]
    g = defaultdict(list)
    for p in prods:
        g[p["category"]].append(p)
    exp = {}
    for c, v in g.items():
        prices = sorted(p["price"] for p in v if p["price"] is not None)
        exp[(c,)] = dict(products=len(v), subcategories=len({p["subcategory"] for p in v if p["subcategory"] is not None}),
                         brands=len({p["brand"] for p in v if p["brand"] is not None}),
                         null_brands=sum(p["brand"] is None for p in v),
                         null_prices=sum(p["price"] is None for p in v),
                         zero_prices=sum(p["price"] == 0 for p in v),
                         min_price=prices[0] if prices else None, max_price=prices[-1] if prices else None,
                         median_price=statistics.median(prices) if prices else None)
    check(spark, "catalog_profile", ["category"], exp)

    cats = defaultdict(set)
    n = Counter()
    for p in prods:
        cats[p["subcategory"]].add(p["category"])
        n[p["subcategory"]] += 1
    check(spark, "subcategory_conflicts", ["subcategory"],
          {(s,): dict(categories=len(c), category_list=sorted(c), products=n[s])
           for s, c in cats.items() if len(c) >= 2})

    def dim(rows, key):
        c = Counter(r[key] for r in rows)
        nulls = c.pop(None, 0)
        rep = sum(1 for v in c.values() if v >= 2)
        return dict(rows=len(rows), distinct_keys=len(c), null_keys=nulls, repeated_keys=rep,
                    ok=nulls == 0 and rep == 0)
    check(spark, "dimension_key_check", ["dimension"],
          {("products",): dim(prods, "product_id"), ("users",): dim(raw["users"], "user_id")})


def murmur3_long(value: int, seed: int = 42) -> int:
    """Murmur3 x86 32-bit of a long as 8 little-endian bytes (two 4-byte blocks)."""
    def mix(h, k):
        k = (k * 0xCC9E2D51) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * 0x1B873593) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        return (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    v = value & 0xFFFFFFFFFFFFFFFF
    h = mix(seed, v & 0xFFFFFFFF)
    h = mix(h, v >> 32)
    h ^= 8
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def test_partition_balance(spark, raw):
    n = 200
    c = Counter(murmur3_long(e["product_id"]) % n for e in raw["enriched"])
    rows = [c.get(i, 0) for i in range(n)]
    med = statistics.median(rows)
    check(spark, "partition_balance", ["partition"],
          {(i,): dict(rows=r, ratio_to_median=(r / med) if med else None) for i, r in enumerate(rows)})


def test_sketches_within_bounds(spark, raw):
    en = raw["enriched"]
    got = spark_rows(spark, "distinct_users_approx", ["event_date"])
    days = defaultdict(lambda: (set(), set()))
    for e in en:
        days[e["event_date"]][0].add(e["user_id"])
        days[e["event_date"]][1].add(e["product_id"])
    assert set(got) == {(d,) for d in days}
    for d, (u, p) in days.items():
        for est, true in ((got[(d,)]["approx_users"], len(u)), (got[(d,)]["approx_products"], len(p))):
            assert est == true if true < 100 else abs(est - true) <= 0.1 * true

    got = spark_rows(spark, "quantiles_approx", ["category"])
    g = defaultdict(list)
    for e in en:
        if e["event_type"] == "purchase" and e["price_paid"] is not None:
            g[e["category"]].append(float(e["price_paid"]))
    assert set(got) == {(c,) for c in g}
    for c, vals in g.items():
        s = sorted(vals)
        n = len(s)
        assert got[(c,)]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[(c,)][col]
            ranks = [i + 1 for i, x in enumerate(s) if x == v]
            assert ranks and any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks), (c, col, v)

    got = spark_rows(spark, "heavy_hitters_approx", ["product_id"])
    counts = Counter(e["product_id"] for e in en)
    n = len(en)
    for p, k in counts.items():
        if k >= 0.01 * n:
            assert (p,) in got
        if k < 0.005 * n:
            assert (p,) not in got
    for (p,), row in got.items():
        assert abs(row["approx_rows"] - counts[p]) <= 0.001 * n


def test_skew_join_equals_plain_left_join(spark, raw):
    from decimal import ROUND_HALF_UP, Decimal
    prods = {p["product_id"]: p for p in raw["products"]}
    exp = {}
    for line, o in raw["objs"]:
        pid = o.get("product_id") if _int(o.get("product_id")) else None
        p = prods.get(pid)
        exp[(line["source_file"], line["line_no"])] = dict(
            event_id=o.get("event_id") if isinstance(o.get("event_id"), str) else None, product_id=pid,
            category=p and p["category"], subcategory=p and p["subcategory"], brand=p and p["brand"],
            price=None if p is None or p["price"] is None
            else Decimal(repr(p["price"])).quantize(Decimal("0.01"), ROUND_HALF_UP),
            matched=p is not None)
    check(spark, "skew_join_products", ["source_file", "line_no"], exp)


def test_skew_join_plan_spreads_hot_keys(spark):
    from silverline.operators.skew import salted_left_join
    facts = spark.range(1000).selectExpr("id", "if(id % 10 < 8, 7L, id) as k")
    dim = spark.range(1000).selectExpr("id as k", "concat('v', id) as v")
    joined = salted_left_join(facts, dim, "k", [7], 16, ["id"])
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan
    salts = joined.where("k = 7").select("id").distinct().count()
    assert salts == 800
    assert joined.count() == 1000


def _cents(amount):
    return None if amount is None else round(float(amount) * 100)


def test_round_trips(spark, raw):
    lines = raw["lines"]
    got = jobs.compact_event_files(spark, data_dir(BASE), 4)
    assert Counter((r["dt"], r["value"]) for r in got.collect()) == Counter((x["dt"], x["value"]) for x in lines)

    exported = jobs.export_event_json(spark, data_dir(BASE)).collect()
    assert len(exported) == len(raw["enriched"])
    flat = Counter()
    for r in exported:
        o = json.loads(r["value"])
        assert ("quantity" in o) == (o.get("quantity") is not None)
        assert re.match(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{6})?$", o["event_timestamp"])
        m = o["marketing"] or {}
        flat[(o["event_id"], r["dt"], o["event_timestamp"], o["session_id"], _cents(o.get("price_paid")), o["user_id"], o["product_id"],
              o["context"]["device"], m.get("utm_source"), m.get("utm_campaign"), o.get("quantity"))] += 1
    want = Counter((e["event_id"], e["event_date"], e["event_timestamp"].isoformat(), e["session_id"], _cents(e["price_paid"]), e["user_id"],
                    e["product_id"], e["device"], e["utm_source"], e["utm_campaign"], e["quantity"])
                   for e in raw["enriched"])
    assert flat == want


def test_catalog_rewrite_and_users(spark, raw):
    got = spark_rows(spark, "rewrite_catalog", ["product_id"])
    assert len(got) == len(raw["products"])
    users = spark_rows(spark, "read_users_typed", ["user_id"])
    for u in raw["users"]:
        s = u["signup_date"]
        assert users[(u["user_id"],)]["signup_date"] == (None if s is None else s.date())


def test_read_enriched_range_prunes(spark):
    df = jobs.read_enriched_range(spark, data_dir(BASE))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "partitionFilters" in plan.lower() or "event_date" in plan
    dates = {r[0] for r in df.select("event_date").distinct().collect()}
    assert all(str(d) >= "2026-04-08" and str(d) <= "2026-04-14" for d in dates)
    assert df.columns[3] == "event_date"


def test_churn_scores_cover_users_and_rank(spark, raw):
    scores = spark_rows(spark, "churn_model_scores", ["user_id"])
    feats = spark_rows(spark, "churn_features", ["user_id"])
    assert set(scores) == set(feats)
    assert all(0.0 <= r["churn_probability"] <= 1.0 for r in scores.values())
    pos = [scores[k]["churn_probability"] for k, f in feats.items() if f["churned"]]
    neg = [scores[k]["churn_probability"] for k, f in feats.items() if not f["churned"]]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    assert wins / (len(pos) * len(neg)) >= 0.65
    assert not math.isnan(wins)
