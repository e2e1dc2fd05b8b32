"""Streaming session windows against a plain reading of the late-data rule.

Landing files are made up for the test: a handful of events per file, with
arrival order fixed by modification times. The rule: a file's events are
judged against W, the greatest accepted event time of files that landed
strictly earlier; an event whose half-hour window ends at or before W - 49
hours is dropped; the first copy of an event to arrive stands for it. The
result does not depend on how files are grouped into micro-batches, and a
restart on the same checkpoint resumes from the saved state.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict
from decimal import Decimal

import pandas as pd
import pytest

from silverline.sources.landing import read_products, read_users
from silverline.streaming.monitors import read_sessions, start_session_stream
from silverline.streaming.silver_stream import tagged_stream

DELAY = dt.timedelta(hours=49)
HALF_HOUR = dt.timedelta(minutes=30)


def _event(eid, ts, user, etype="view", price=None):
    e = {"event_id": eid, "event_timestamp": ts, "event_type": etype, "user_id": user, "product_id": 1}
    if price is not None:
        e.update(quantity=1, price_paid=price)
    return e


# (folder day, landing time, events), in arrival order.
FIRST = [
    ("2026-04-01", "2026-04-01 12:00:00", [_event("a1", "2026-04-01T10:05:00", 1),
                                           _event("a2", "2026-04-01T10:20:00", 1, "purchase", 10.5)]),
    # Moves W to 04-04 00:10, so windows ending by 04-01 23:10 are late from here on.
    ("2026-04-04", "2026-04-04 12:00:00", [_event("b1", "2026-04-04T00:10:00", 2)]),
    ("2026-04-02", "2026-04-04 13:00:00", [_event("c1", "2026-04-01T10:10:00", 1),      # late
                                           _event("c2", "2026-04-01T23:20:00", 3),      # kept
                                           _event("c3", "2026-04-01T22:50:00", 3),      # late
                                           _event("a2", "2026-04-01T10:20:00", 1, "purchase", 10.5)]),
    ("2026-04-04", "2026-04-04 14:00:00", [_event("b1", "2026-04-04T00:10:00", 2),      # copy
                                           _event("d1", "2026-04-04T00:15:00", 2, "add_to_cart")]),
    # Two files that land together: neither moves the mark of the other.
    ("2026-04-06", "2026-04-06 09:00:00", [_event("f1", "2026-04-06T03:00:00", 1)]),
    ("2026-04-02", "2026-04-06 09:00:00", [_event("f2", "2026-04-02T20:00:00", 1),      # kept
                                           _event("f3", "2026-04-01T22:00:00", 1)]),    # late
    # A changed copy of an event, in another window and of another user, adds nothing.
    ("2026-04-06", "2026-04-06 10:00:00", [_event("f1", "2026-04-06T08:00:00", 2, "purchase", 9.0)]),
]
AFTER_RESTART = [
    ("2026-04-05", "2026-04-06 15:00:00", [_event("e1", "2026-04-04T23:25:00", 3, "purchase", 4.25),
                                           _event("d1", "2026-04-05T00:15:00", 2, "add_to_cart"),  # changed copy
                                           _event("e2", "2026-04-01T20:00:00", 3)]),   # late
]


def _land(folder, files, start_index):
    epoch = dt.datetime(1970, 1, 1)
    for i, (day, landed, events) in enumerate(files, start=start_index):
        path = os.path.join(folder, f"dt={day}", f"part-{i:03d}.jsonl")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("\n".join(json.dumps(e) for e in events) + "\n")
        ns = int((dt.datetime.fromisoformat(landed) - epoch).total_seconds()) * 1_000_000_000
        os.utime(path, ns=(ns, ns))


def _expected(files):
    kept, seen = [], set()
    for _, landed, events in files:
        earlier = [dt.datetime.fromisoformat(e["event_timestamp"]) for _, at, es in files if at < landed for e in es]
        for e in events:
            ts = dt.datetime.fromisoformat(e["event_timestamp"])
            start = ts.replace(minute=ts.minute - ts.minute % 30, second=0)
            late = earlier and start + HALF_HOUR <= max(earlier) - DELAY
            if e["event_id"] not in seen and not late:
                kept.append((e, start))
            seen.add(e["event_id"])
    rows = defaultdict(lambda: [0, 0, 0, 0, Decimal("0.00")])
    for e, start in kept:
        r = rows[(e["user_id"], start)]
        r[0] += 1
        r[1] += e["event_type"] == "view"
        r[2] += e["event_type"] == "add_to_cart"
        r[3] += e["event_type"] == "purchase"
        if "price_paid" in e:
            r[4] += Decimal(str(e["price_paid"]))
    return {(u, s, s + HALF_HOUR, *vals) for (u, s), vals in rows.items()}


def _dimensions(spark, folder):
    pd.DataFrame({"product_id": [1], "category": ["toys"], "subcategory": ["blocks"],
                  "brand": ["acme"], "price": [10.5]}).to_parquet(os.path.join(folder, "products.parquet"))
    pd.DataFrame({"user_id": [1, 2, 3], "country": ["BR", "BR", "PT"],
                  "signup_date": pd.to_datetime(["2025-01-01"] * 3).astype("datetime64[us]"),
                  "age_band": ["25-34"] * 3}).to_parquet(os.path.join(folder, "users.parquet"))
    return (read_products(spark, os.path.join(folder, "products.parquet")),
            read_users(spark, os.path.join(folder, "users.parquet")))


def _run(spark, landing, products, users, out, files_per_batch, remember=None):
    build = tagged_stream(spark, landing, products, users, max_files_per_trigger=files_per_batch)
    start_session_stream(build.accepted(), os.path.join(out, "state"), os.path.join(out, "checkpoint"), remember=remember).awaitTermination()
    return {tuple(r) for r in read_sessions(spark, os.path.join(out, "state")).collect()}


@pytest.mark.parametrize("files_per_batch, remember", [(1, None), (3, "10 days"), (None, None)])
def test_late_files_copies_and_restart(spark, tmp_path, files_per_batch, remember):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    products, users = _dimensions(spark, str(tmp_path))
    run = lambda: _run(spark, landing, products, users, out, files_per_batch, remember)
    _land(landing, FIRST, 0)
    assert run() == _expected(FIRST)
    # A restart with nothing new changes nothing; new files continue from the state.
    assert run() == _expected(FIRST)
    _land(landing, AFTER_RESTART, len(FIRST))
    assert run() == _expected(FIRST + AFTER_RESTART)


def test_repeating_a_batch_changes_nothing(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    products, users = _dimensions(spark, str(tmp_path))
    _land(landing, FIRST, 0)
    once = _run(spark, landing, products, users, out, 2)
    # Without its commit the last micro-batch counts as unfinished, as after a crash.
    commits = os.path.join(out, "checkpoint", "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    assert _run(spark, landing, products, users, out, 2) == once
