"""Consumer tables and profiles equal plain-Python computations of their definitions.

Inputs are the small "odd" tables (nulls, repeated rows and keys). The
Python side starts from the line-by-line reading in tests/brute_force.py.
"""

from __future__ import annotations

import datetime as dt
import math
import statistics
from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from silverline import jobs
from silverline.sources.landing import table_path
from tests.brute_force import build, unique_events
from tests.conftest import data_dir

BASE = "odd"
CUTOFF = dt.date(2026, 4, 23)


@pytest.fixture(scope="module")
def raw():
    base = data_dir(BASE)
    lines = pq.read_table(table_path(base, "event_lines")).to_pylist()
    products = pq.read_table(table_path(base, "products")).to_pylist()
    users = pq.read_table(table_path(base, "users")).to_pylist()
    enriched, rejected = build(lines, products, users)
    return dict(lines=lines, products=products, users=users, enriched=enriched,
                rejected=rejected, events=unique_events(enriched))


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return Decimal(v).quantize(Decimal("0.01"))
    if isinstance(v, list):
        return tuple(v)
    return v


def spark_rows(spark, name, key):
    df = getattr(jobs, name)(spark, data_dir(BASE))
    out = {}
    for r in df.collect():
        d = {k: norm(v) for k, v in r.asDict().items()}
        k = tuple(d[c] for c in key)
        assert k not in out, f"{name}: key {k} twice"
        out[k] = d
    return out


def check(spark, name, key, expected: dict):
    got = spark_rows(spark, name, key)
    exp = {k: {c: norm(v) for c, v in row.items()} for k, row in expected.items()}
    assert set(got) == set(exp), f"{name}: keys differ: {sorted(set(got) ^ set(exp), key=str)[:5]}"
    for k in exp:
        for c, v in exp[k].items():
            assert got[k][c] == v, f"{name} {k} {c}: got {got[k][c]!r} want {v!r}"


def money(values):
    return sum((v for v in values if v is not None), Decimal("0.00"))


def test_daily_revenue(spark, raw):
    g = defaultdict(list)
    for e in raw["events"]:
        if e["event_type"] == "purchase":
            g[(e["event_date"], e["category"], e["country"])].append(e)
    exp = {k: dict(purchases=len(v), units=sum(e["quantity"] or 0 for e in v),
                   revenue=money(e["price_paid"] for e in v)) for k, v in g.items()}
    check(spark, "daily_revenue_by_category_country", ["event_date", "category", "country"], exp)


def _slot(ts):
    return (ts.hour * 3600 + ts.minute * 60 + ts.second) // 1800


def test_sessions(spark, raw):
    g = defaultdict(list)
    for e in raw["events"]:
        g[(e["user_id"], e["event_date"], _slot(e["event_timestamp"]))].append(e)
    exp = {k: dict(session_start=min(e["event_timestamp"] for e in v),
                   session_end=max(e["event_timestamp"] for e in v), events=len(v),
                   views=sum(e["event_type"] == "view" for e in v),
                   carts=sum(e["event_type"] == "add_to_cart" for e in v),
                   purchases=sum(e["event_type"] == "purchase" for e in v),
                   amount_paid=money(e["price_paid"] for e in v)) for k, v in g.items()}
    check(spark, "session_summary", ["user_id", "event_date", "slot"], exp)


def _funnel_units(events, extra):
    units = defaultdict(list)
    for e in events:
        units[(e["user_id"], e["event_date"]) + tuple(e[c] for c in extra)].append(e)
    out = {}
    for k, v in units.items():
        def first(t, after):
            ts = [e["event_timestamp"] for e in v if e["event_type"] == t and (after is None or e["event_timestamp"] > after)]
            return min(ts) if ts else None
        view = first("view", None)
        cart = first("add_to_cart", view) if view else None
        buy = first("purchase", cart) if cart else None
        out[k] = (view, cart, buy)
    return out


def _r(a, b):
    return a / b if b else None


def _rates(uv, uc, up):
    r = _r
    return dict(units_view=uv, units_cart=uc, units_purchase=up, view_to_cart=r(uc, uv),
                cart_to_purchase=r(up, uc), view_to_purchase=r(up, uv))


@pytest.mark.parametrize("name,extra", [("conversion_funnel", []), ("funnel_by_device", ["device"]),
                                        ("funnel_by_source", ["utm_source"])])
def test_funnels(spark, raw, name, extra):
    units = _funnel_units(raw["events"], extra)
    g = defaultdict(lambda: [0, 0, 0])
    for k, (v, c, b) in units.items():
        key = tuple(k[2:])
        g[key][0] += v is not None
        g[key][1] += c is not None
        g[key][2] += b is not None
    exp = {k: _rates(*v) for k, v in g.items() if v[0] > 0 or extra == []}
    if extra:
        # a group exists when it has at least one unit
        exp = {k: _rates(*v) for k, v in g.items()}
    check(spark, name, extra, exp)


def test_time_to_purchase(spark, raw):
    units = _funnel_units(raw["events"], [])
    g = defaultdict(list)
    for (u, d), (v, c, b) in units.items():
        if b is not None:
            g[d].append((b - v).total_seconds())
    exp = {(d,): dict(converted_units=len(s), min_seconds=min(s), median_seconds=statistics.median(s),
                      max_seconds=max(s)) for d, s in g.items()}
    check(spark, "time_to_purchase", ["event_date"], exp)


def test_churn_features(spark, raw):
    g = defaultdict(list)
    for e in raw["events"]:
        g[e["user_id"]].append(e)
    exp = {}
    horizon = CUTOFF + dt.timedelta(days=7)
    for u, v in g.items():
        before = [e for e in v if e["event_date"] <= CUTOFF]
        if not before:
            continue
        last = max(e["event_date"] for e in before)
        later = [e for e in v if CUTOFF < e["event_date"] <= horizon and e["event_type"] == "purchase"]
        exp[(u,)] = dict(last_event_date=last, recency_days=(CUTOFF - last).days,
                         active_days=len({e["event_date"] for e in before}), events=len(before),
                         purchases=sum(e["event_type"] == "purchase" for e in before),
                         spend=money(e["price_paid"] for e in before), churned=not later)
    check(spark, "churn_features", ["user_id"], exp)


def test_campaigns_products_and_users(spark, raw):
    ev = raw["events"]
    g = defaultdict(list)
    for e in ev:
        g[(e["utm_source"], e["utm_campaign"])].append(e)
    exp = {k: dict(events=len(v), views=sum(e["event_type"] == "view" for e in v),
                   carts=sum(e["event_type"] == "add_to_cart" for e in v),
                   purchases=sum(e["event_type"] == "purchase" for e in v),
                   users=len({e["user_id"] for e in v}), revenue=money(e["price_paid"] for e in v))
           for k, v in g.items()}
    check(spark, "campaign_performance", ["utm_source", "utm_campaign"], exp)

    g = defaultdict(list)
    for e in ev:
        g[(e["product_id"], e["event_date"])].append(e)
    exp = {k: dict(category=v[0]["category"], views=sum(e["event_type"] == "view" for e in v),
                   carts=sum(e["event_type"] == "add_to_cart" for e in v),
                   purchases=sum(e["event_type"] == "purchase" for e in v),
                   units=sum(e["quantity"] or 0 for e in v if e["event_type"] == "purchase"),
                   revenue=money(e["price_paid"] for e in v), users=len({e["user_id"] for e in v}))
           for k, v in g.items()}
    check(spark, "product_daily_metrics", ["product_id", "event_date"], exp)

    viewers, buyers = defaultdict(set), defaultdict(set)
    for e in ev:
        if e["event_type"] == "view":
            viewers[e["product_id"]].add(e["user_id"])
        if e["event_type"] == "purchase":
            buyers[e["product_id"]].add(e["user_id"])
    exp = {(p,): dict(viewers=len(vs), buyers=len(buyers[p]), viewer_buyers=len(vs & buyers[p]),
                      conversion=len(vs & buyers[p]) / len(vs)) for p, vs in viewers.items()}
    check(spark, "product_conversion", ["product_id"], exp)

    g = defaultdict(list)
    for e in ev:
        g[(e["event_date"], e["country"])].append(e)
    exp = {k: dict(active_users=len({e["user_id"] for e in v}),
                   buyers=len({e["user_id"] for e in v if e["event_type"] == "purchase"}), events=len(v))
           for k, v in g.items()}
    check(spark, "daily_active_users", ["event_date", "country"], exp)


def test_top_products(spark, raw):
    g = defaultdict(lambda: defaultdict(list))
    for e in raw["events"]:
        if e["event_type"] == "purchase":
            g[e["category"]][e["product_id"]].append(e)
    exp = {}
    for cat, prods in g.items():
        ranked = sorted(((money(x["price_paid"] for x in v), len(v), p) for p, v in prods.items()),
                        key=lambda t: (-t[0], -t[1], t[2]))
        for i, (rev, n, p) in enumerate(ranked[:5], 1):
            exp[(cat, i)] = dict(product_id=p, revenue=rev, purchases=n)
    check(spark, "top_products_by_category", ["category", "rank"], exp)


def test_traffic_mix_cohorts_carts_buyers(spark, raw):
    ev = raw["events"]
    g = defaultdict(list)
    for e in ev:
        g[(e["event_timestamp"].hour, e["event_type"], e["device"])].append(e)
    check(spark, "hourly_traffic", ["hour", "event_type", "device"],
          {k: dict(events=len(v), users=len({e["user_id"] for e in v})) for k, v in g.items()})

    day = Counter(e["event_date"] for e in ev)
    g = Counter((e["event_date"], e["event_type"], e["device"]) for e in ev)
    check(spark, "daily_event_mix", ["event_date", "event_type", "device"],
          {k: dict(events=n, day_share=n / day[k[0]]) for k, n in g.items()})

    def week(d):
        return d - dt.timedelta(days=d.weekday())

    first = {}
    for e in ev:
        w = week(e["event_date"])
        first[e["user_id"]] = min(first.get(e["user_id"], w), w)
    size = Counter(first.values())
    act = defaultdict(set)
    for e in ev:
        c = first[e["user_id"]]
        act[(c, (week(e["event_date"]) - c).days // 7)].add(e["user_id"])
    check(spark, "weekly_cohort_activity", ["cohort_week", "week_offset"],
          {k: dict(cohort_users=size[k[0]], active_users=len(u), retention=len(u) / size[k[0]])
           for k, u in act.items()})

    units = defaultdict(list)
    for e in ev:
        units[(e["user_id"], e["event_date"])].append(e)
    g = defaultdict(lambda: [0, 0])
    for (u, d), v in units.items():
        carts = [e["event_timestamp"] for e in v if e["event_type"] == "add_to_cart"]
        if not carts:
            continue
        c = min(carts)
        g[d][0] += 1
        g[d][1] += not any(e["event_type"] == "purchase" and e["event_timestamp"] > c for e in v)
    check(spark, "cart_abandonment", ["event_date"],
          {(d,): dict(cart_units=a, abandoned_units=b, abandonment_rate=b / a) for d, (a, b) in g.items()})

    per = defaultdict(list)
    for e in ev:
        if e["event_type"] == "purchase":
            per[(e["country"], e["user_id"])].append(e["event_date"])
    g = defaultdict(list)
    for (c, u), days in per.items():
        g[c].append(days)
    check(spark, "repeat_buyers", ["country"],
          {(c,): dict(buyers=len(v), repeat_buyers=sum(len(set(d)) >= 2 for d in v),
                      repeat_rate=sum(len(set(d)) >= 2 for d in v) / len(v),
                      mean_purchases=sum(len(d) for d in v) / len(v)) for c, v in g.items()})


def test_enriched_profiles(spark, raw):
    en = raw["enriched"]
    n = len(en)
    cols = ["event_type", "device", "utm_source", "utm_campaign", "country", "age_band", "category",
            "subcategory", "brand"]
    exp = {}
    for c in cols:
        for v, k in Counter(e[c] for e in en).items():
            exp[(c, v)] = dict(rows=k, share=k / n)
    check(spark, "value_counts", ["column_name", "value"], exp)

    exp = {}
    for c in ["event_date", "event_type", "category", "subcategory", "country", "device", "age_band"]:
        counts = sorted(Counter(e[c] for e in en).values())
        exp[(c,)] = dict(distinct_values=len(counts), min_rows=counts[0],
                         median_rows=float(statistics.median(counts)), max_rows=counts[-1])
    check(spark, "partition_key_profile", ["column_name"], exp)

    ids = Counter(e["event_id"] for e in en)
    exp = {(): dict(
        duplicate_event_ids=sum(1 for v in ids.values() if v > 1),
        extra_copies=n - len(ids),
        events_before_signup=sum(1 for e in en if e["dias_desde_signup"] is not None and e["dias_desde_signup"] < 0),
        misplaced_fields=sum(1 for e in en if (e["event_type"] == "view" and e["quantity"] is not None)
                             or (e["event_type"] != "purchase" and e["price_paid"] is not None)),
        unknown_event_types=sum(1 for e in en if e["event_type"] not in ("view", "add_to_cart", "purchase")),
        distinct_session_ids=len({e["session_id"] for e in en if e["session_id"] is not None}),
        placeholder_sessions=sum(1 for e in en if e["session_id"] == "sess_0000000000000000"))}
    check(spark, "anomaly_report", [], exp)

    exp = {}
    for key in ("product_id", "user_id"):
        counts = Counter(e[key] for e in en)
        ranked = sorted(counts.items(), key=lambda t: (-t[1], t[0]))
        for i, (v, k) in enumerate(ranked[:10], 1):
            exp[(key, i)] = dict(key_value=v, rows=k, share=k / n)
    check(spark, "hot_keys", ["key_name", "rank"], exp)

    exp = {}
    for key in ("product_id", "user_id"):
        counts = sorted(Counter(e[key] for e in en).values(), reverse=True)
        for f in (0.01, 0.1):
            top = math.ceil(f * len(counts))
            exp[(key, f)] = dict(top_keys=top, share=sum(counts[:top]) / n)
    check(spark, "key_concentration", ["key_name", "fraction"], exp)


def _quantile(sorted_vals, p):
    pos = p * (len(sorted_vals) - 1)
    lo = math.floor(pos)
    hi = min(lo + 1, len(sorted_vals) - 1)
    return sorted_vals[lo] + (sorted_vals[hi] - sorted_vals[lo]) * (pos - lo)


def test_numeric_profile(spark, raw):
    en = raw["enriched"]
    exp = {}
    for c in ["price", "price_paid", "quantity", "dias_desde_signup"]:
        for t in {e["event_type"] for e in en}:
            vals = [float(e[c]) for e in en if e["event_type"] == t and e[c] is not None]
            rows = [e for e in en if e["event_type"] == t]
            s = sorted(vals)
            exp[(c, t)] = dict(non_null=len(vals), nulls=len(rows) - len(vals),
                               min=s[0] if s else None, max=s[-1] if s else None,
                               mean=(sum(vals) / len(vals)) if vals else None,
                               p25=_quantile(s, 0.25) if s else None, median=_quantile(s, 0.5) if s else None,
                               p75=_quantile(s, 0.75) if s else None)
    got = spark_rows(spark, "numeric_profile", ["column_name", "event_type"])
    assert set(got) == set(exp)
    for k, row in exp.items():
        for c, v in row.items():
            g = got[k][c]
            assert (g is None and v is None) or abs(g - v) <= 1e-6 * max(1.0, abs(v)), (k, c, g, v)


def test_rejections_and_reconcile(spark, raw):
    total = len(raw["enriched"]) + len(raw["rejected"])
    counts = Counter(r["rejection_reason"] for r in raw["rejected"])
    counts[None] = len(raw["enriched"])
    check(spark, "rejection_summary", ["rejection_reason"],
          {(k,): dict(rows=v, share_of_input=v / total) for k, v in counts.items()})
    check(spark, "reconcile_counts", [], {(): dict(
        input_lines=total, enriched_rows=len(raw["enriched"]), rejected_rows=len(raw["rejected"]),
        lost_ids=0, invented_ids=0,
        ids_on_both_sides=len({e["event_id"] for e in raw["enriched"]}
                              & {r["event_id"] for r in raw["rejected"] if r["event_id"]}))})
