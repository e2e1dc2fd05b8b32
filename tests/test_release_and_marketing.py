"""Release checks, completeness and marketing reports equal plain-Python readings of their rules."""

from __future__ import annotations

import datetime as dt
import json
import re
import statistics
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from silverline import jobs
from silverline.plans import release
from silverline.schemas import ENRICHED_COLUMNS
from silverline.sources.landing import table_path
from silverline.sources.silver_pair import SilverPair
from tests.brute_force import build, unique_events
from tests.conftest import data_dir
from tests.test_reports_brute_force import check, money

BASE = "odd"
DAY = dt.timedelta(days=1)


def tables(name="event_lines"):
    found = [pq.read_table(table_path(data_dir(BASE), t)).to_pylist() for t in (name, "products", "users")]
    return found[0], *build(*found)


@pytest.fixture(scope="module")
def raw():
    lines, enriched, rejected = tables()
    return dict(lines=lines, enriched=enriched, rejected=rejected, events=unique_events(enriched))


def as_tuples(rows):
    return Counter(tuple(r[c] for c in ENRICHED_COLUMNS) for r in rows)


def verdicts(raw, most_rejected, least_volume):
    rows = Counter(e["event_date"] for e in raw["enriched"])
    landed = Counter(x["dt"] for x in raw["lines"] if x["value"].strip())
    refused = Counter(r["dt"] for r in raw["rejected"])
    out, days = {}, sorted(rows)
    for k, day in enumerate(days):
        usual = statistics.median([rows[d] for d in days[max(0, k - 7) : k]]) if k else None
        share = (refused[day] + refused[day + DAY]) / (landed[day] + landed[day + DAY])
        passes = share <= most_rejected and (usual is None or rows[day] >= least_volume * usual)
        out[(day,)] = dict(rows=rows[day], usual_rows=None if usual is None else float(usual), rejected_share=share, published=passes)
    return out


def test_only_days_that_pass_are_published(spark, raw, tmp_path):
    check(spark, "publish_checked_days", ["event_date"], verdicts(raw, release.MAX_REJECTED_SHARE, release.MIN_VOLUME))
    source = SilverPair(spark, str(tmp_path / "silver"))
    source.write(jobs.silver_of(spark, data_dir(BASE)).tagged)
    published = SilverPair(spark, str(tmp_path / "published"))
    # The second, stricter run takes days back.
    for limits in ((1.0, 0.0), (0.05, 0.9)):
        want = {day for (day,), v in verdicts(raw, *limits).items() if v["published"]}
        release.publish_checked_days(source, jobs.lines_of(spark, data_dir(BASE)), published, max_rejected_share=limits[0], min_volume=limits[1])
        assert as_tuples(published.enriched().collect()) == as_tuples(e for e in raw["enriched"] if e["event_date"] in want)
    assert 0 < len(want) < len({e["event_date"] for e in raw["enriched"]})


def test_day_completeness(spark, raw):
    landed = {(x["source_file"], x["line_no"]): x["landed_at"] for x in raw["lines"]}
    known = {}
    for e in raw["enriched"]:
        known[e["event_id"]] = min(known.get(e["event_id"], dt.datetime.max), landed[e["_origin"]])
    by_delay = defaultdict(list)
    for e in raw["events"]:
        n = 0
        while known[e["event_id"]] > dt.datetime.combine(e["event_date"] + (n + 1) * DAY, dt.time()):
            n += 1
        by_delay[e["event_date"], n].append(e["price_paid"])
    want = {}
    for day, n in by_delay:
        so_far = [p for (d, k), prices in by_delay.items() if d == day and k <= n for p in prices]
        every = [p for (d, _), prices in by_delay.items() if d == day for p in prices]
        want[day, n] = dict(new_events=len(by_delay[day, n]), events_known=len(so_far), events_share=len(so_far) / len(every), revenue_known=money(so_far),
                            revenue_share=float(money(so_far) / money(every)) if money(every) else None)
    check(spark, "day_completeness", ["event_date", "days_after"], want)


def test_consumer_events_are_unique(spark, raw):
    assert as_tuples(jobs.publish_consumer_events(spark, data_dir(BASE)).collect()) == as_tuples(raw["events"])


def test_compacted_lines_keep_their_outcome(spark, raw):
    found = Counter((r["source_file"], r["line_no"], r["outcome"]) for r in jobs.silver_from_compacted(spark, data_dir(BASE)).collect())
    want = Counter((*e["_origin"], "accepted") for e in raw["enriched"])
    assert found == want + Counter((r["source_file"], r["line_no"], r["rejection_reason"]) for r in raw["rejected"])


def test_purchase_attribution(spark, raw):
    want = {}
    for p in (e for e in raw["events"] if e["event_type"] == "purchase"):
        start = p["event_timestamp"] - 7 * DAY
        touches = [e for e in raw["events"] if e["user_id"] == p["user_id"] and e["utm_source"] is not None and start <= e["event_timestamp"] <= p["event_timestamp"]]
        last = max(touches, key=lambda e: (e["event_timestamp"], e["event_id"]), default=defaultdict(lambda: None))
        want[(p["event_id"],)] = dict(user_id=p["user_id"], price_paid=p["price_paid"], touch_event_id=last["event_id"], touch_timestamp=last["event_timestamp"],
                                      utm_source=last["utm_source"], utm_campaign=last["utm_campaign"])
    check(spark, "purchase_attribution", ["event_id"], want)


def test_products_bought_together(spark, raw):
    baskets = defaultdict(set)
    for e in raw["events"]:
        if e["event_type"] == "purchase":
            baskets[e["user_id"], e["event_date"]].add(e["product_id"])
    single = Counter(p for basket in baskets.values() for p in basket)
    pairs = Counter(pair for basket in baskets.values() for pair in combinations(sorted(basket), 2))
    want = {(a, b): dict(baskets_together=n, baskets_a=single[a], baskets_b=single[b], lift=n * len(baskets) / (single[a] * single[b])) for (a, b), n in pairs.items()}
    assert want
    check(spark, "products_bought_together", ["product_a", "product_b"], want)


def test_session_key_quality(spark, raw):
    texts = {(x["source_file"], x["line_no"]): x["value"] for x in raw["lines"]}
    sessions, versions = defaultdict(list), defaultdict(list)
    for e in raw["events"]:
        agent = (json.loads(texts[e["_origin"]]).get("context") or {}).get("user_agent")
        versions[agent and re.sub(r"(?i) build/[0-9]+\Z", "", agent)].append(e)
        sessions[e["session_id"]].append(e)
    placeholder = "sess_0000000000000000"
    reused = set()
    for key, events in sessions.items():
        times = [e["event_timestamp"] for e in events]
        if key not in (None, placeholder) and (len({e["user_id"] for e in events}) > 1 or max(times) - min(times) > dt.timedelta(minutes=30)):
            reused.add(key)
    want = {}
    for version, events in versions.items():
        counts = [sum(test(e["session_id"]) for e in events) for test in (lambda s: s == placeholder, lambda s: s in reused, lambda s: s is None)]
        want[(version,)] = dict(events=len(events), placeholder_events=counts[0], reused_events=counts[1], missing_events=counts[2],
                                placeholder_share=counts[0] / len(events), reused_share=counts[1] / len(events))
    check(spark, "session_key_quality", ["client_version"], want)


def test_redelivery_impact(spark, raw):
    def outcomes(enriched, rejected, side):
        units = {}
        for row in [*enriched, *rejected]:
            origin = row["_origin"] if "_origin" in row else (row["source_file"], row["line_no"])
            key = row["event_id"] if row["event_id"] is not None else (side, *origin)
            found = (origin, row.get("rejection_reason", "accepted"), row.get("price_paid"))
            units[key] = min(units.get(key, found), found, key=lambda x: x[0])
        return units

    start, end = map(dt.date.fromisoformat, (jobs.REDELIVERED_START, jobs.REDELIVERED_END))
    products, users = (pq.read_table(table_path(data_dir(BASE), t)).to_pylist() for t in ("products", "users"))
    before = outcomes(*build([x for x in raw["lines"] if start <= x["dt"] <= end], products, users), "before")
    after = outcomes(*tables("redelivered_lines")[1:], "after")
    none = (None, "missing", None)
    groups = defaultdict(list)
    for key in before.keys() | after.keys():
        old, new = before.get(key, none), after.get(key, none)
        groups[old[1], new[1]].append((old[2], new[2]))
    want = {pair: dict(units=len(x), revenue_before=money(a for a, _ in x), revenue_after=money(b for _, b in x)) for pair, x in groups.items()}
    check(spark, "redelivery_impact", ["outcome_before", "outcome_after"], want)
