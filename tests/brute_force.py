"""Plain-Python reading of the silver acceptance rules, for tests only.

It walks every line one at a time with the standard json module, so it
shares no code with the Spark build it checks.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

TS = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\Z")
DIGITS = re.compile(r"^[0-9]+\Z")
DEC = re.compile(r"^-?[0-9]+(\.[0-9]+)?\Z")
CENT = Decimal("0.01")


def _int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def _money(x: Decimal):
    q = x.quantize(CENT, rounding=ROUND_HALF_UP)
    return q if abs(q) < Decimal(10) ** 10 else None


def _ts(v):
    if not isinstance(v, str) or not TS.match(v):
        return None
    head, _, frac = v.partition(".")
    try:
        t = dt.datetime.strptime(head, "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    if frac:
        t = t.replace(microsecond=int((frac + "000000")[:6]))
    return t


def classify(line: dict, products: dict, users: dict):
    """(enriched_row | None, rejected_row | None) for one landed line."""
    value = line["value"]
    if value.strip() == "":
        return None, None
    try:
        obj = json.loads(value)
    except ValueError:
        obj = None
    base = dict(raw_line=value, source_file=line["source_file"], line_no=line["line_no"], dt=line["dt"])
    if not isinstance(obj, dict):
        return None, dict(event_id=None, event_timestamp=None, event_type=None, user_id=None,
                          product_id=None, rejection_reason="malformed_json", **base)
    eid = obj.get("event_id") if isinstance(obj.get("event_id"), str) else None
    etype = obj.get("event_type") if isinstance(obj.get("event_type"), str) else None
    ts = _ts(obj.get("event_timestamp"))
    q_raw, q_bad, q = obj.get("quantity"), False, None
    if q_raw is not None:
        if _int(q_raw) and -2**31 <= q_raw < 2**31:
            q = q_raw
        elif isinstance(q_raw, str) and DIGITS.match(q_raw) and int(q_raw) < 2**31:
            q = int(q_raw)
        else:
            q_bad = True
    p_raw, p_bad, p = obj.get("price_paid"), False, None
    if p_raw is not None:
        if (_int(p_raw) or isinstance(p_raw, float)):
            p = _money(Decimal(repr(p_raw)) if isinstance(p_raw, float) else Decimal(p_raw))
        elif isinstance(p_raw, str) and DEC.match(p_raw):
            p = _money(Decimal(p_raw))
        p_bad = p is None
    uid = obj.get("user_id") if _int(obj.get("user_id")) else None
    pid = obj.get("product_id") if _int(obj.get("product_id")) else None
    reasons = []
    if eid is None or etype is None or ts is None or q_bad or p_bad:
        reasons.append("invalid_field")
    if ts is not None and (line["dt"] - ts.date()).days not in (0, 1):
        reasons.append("date_mismatch")
    if pid not in products:
        reasons.append("unknown_product")
    if uid not in users:
        reasons.append("unknown_user")
    if reasons:
        return None, dict(event_id=eid, event_timestamp=ts, event_type=etype, user_id=uid,
                          product_id=pid, rejection_reason=",".join(reasons), **base)
    prod, usr = products[pid], users[uid]
    ctx = obj.get("context") if isinstance(obj.get("context"), dict) else {}
    mkt = obj.get("marketing") if isinstance(obj.get("marketing"), dict) else {}

    def text(v):
        if v is None or isinstance(v, (dict, list)):
            return None if v is None else json.dumps(v, separators=(",", ":"))
        if isinstance(v, bool):
            return "true" if v else "false"
        return str(v)

    signup = usr["signup_date"]
    return dict(
        event_id=eid, event_timestamp=ts, event_type=etype, event_date=ts.date(),
        user_id=uid, country=usr["country"], age_band=usr["age_band"],
        dias_desde_signup=None if signup is None else (ts.date() - signup).days,
        product_id=pid, category=prod["category"], subcategory=prod["subcategory"],
        brand=prod["brand"], price=None if prod["price"] is None else _money(Decimal(repr(prod["price"]))),
        device=text(ctx.get("device")), utm_source=text(mkt.get("utm_source")),
        utm_campaign=text(mkt.get("utm_campaign")), quantity=q, price_paid=p,
        session_id=text(obj.get("session_id")),
        _origin=(line["source_file"], line["line_no"]),
    ), None


def build(lines, products, users):
    """(enriched rows, rejected rows) for lists of dicts."""
    prods = {p["product_id"]: p for p in products}
    usrs = {}
    for u in users:
        s = u["signup_date"]
        usrs[u["user_id"]] = dict(u, signup_date=None if s is None else s.date() if isinstance(s, dt.datetime) else s)
    enriched, rejected = [], []
    for line in lines:
        e, r = classify(line, prods, usrs)
        if e is not None:
            enriched.append(e)
        if r is not None:
            rejected.append(r)
    return enriched, rejected


def unique_events(enriched):
    """One row per event_id: the copy from the least (source_file, line_no)."""
    best = {}
    for e in enriched:
        cur = best.get(e["event_id"])
        if cur is None or e["_origin"] < cur["_origin"]:
            best[e["event_id"]] = e
    return list(best.values())
