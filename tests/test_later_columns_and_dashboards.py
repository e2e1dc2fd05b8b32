"""A column added to an existing table, dashboard tables after a re-delivery, and carts over late events."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from silverline import build_silver, jobs
from silverline.plans import loads
from silverline.plans.consumers import conversion_funnel, product_daily_metrics
from silverline.plans.dashboards import DashboardTables
from silverline.plans.loads import add_experiments, run_silver
from silverline.schemas import EXPERIMENTS
from silverline.sources.landing import read_event_lines_table, table_path
from silverline.sources.silver_pair import EVENT_DAY, SilverPair
from silverline.streaming.carts import last_moves, read_open_carts
from tests.conftest import data_dir


def bag(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def landed(spark):
    base = data_dir("odd")
    return base, jobs.lines_of(spark, base), jobs.products_of(spark, base), jobs.users_of(spark, base)


def test_experiments_join_an_existing_table(spark, landed, tmp_path):
    _, lines, products, users = landed
    old = SilverPair(spark, str(tmp_path))
    run_silver(lines, products, users, old)
    before, rows, rejected = old.runs_by_day()[1], bag(old.enriched()), bag(old.rejected())
    new = SilverPair(spark, str(tmp_path), added=[EXPERIMENTS])
    days = add_experiments(lines, new)
    assert days and bag(old.enriched()) == rows and bag(old.rejected()) == rejected

    def sent(raw):
        found = json.loads(raw).get("experiments")
        return tuple(found) if isinstance(found, list) and all(isinstance(x, str) for x in found) else None

    accepted = build_silver(lines, products, users).accepted().select("event_id", "event_date", "raw_line").collect()
    want = [(r["event_id"], r["event_date"], sent(r["raw_line"])) for r in accepted]
    assert bag(new.enriched().select("event_id", "event_date", "experiments")) == Counter(want)
    assert days == sorted({day for _, day, found in want if found is not None})
    after = new.runs_by_day()[1]
    assert {day for day in before if after[day] != before[day]} == {(EVENT_DAY, day) for day in days}
    assert add_experiments(lines, new) == [] and new.runs_by_day()[1] == after


def test_only_lists_of_strings_are_experiments(spark, landed, tmp_path):
    _, lines, products, users = landed
    good = build_silver(lines, products, users).accepted().select("source_file", "line_no", "dt", "raw_line").first()
    sent = [["b", "a", "a", " A "], [], [1, "a"], ["a", None], [None], "a", None, {"a": "b"}, [["a"]]]
    made = [(good["source_file"], n, good["dt"], json.dumps(json.loads(good["raw_line"]) | {"experiments": x})) for n, x in enumerate(sent)]
    odd = spark.createDataFrame(made, "source_file string, line_no int, dt date, value string")
    tables = SilverPair(spark, str(tmp_path), added=[EXPERIMENTS])
    run_silver(odd, products, users, tables)
    got = {r["line_no"]: r["experiments"] for r in tables.enriched(origin=True).collect()}
    assert got == {0: ["b", "a", "a", " A "], 1: []} | dict.fromkeys(range(2, len(sent)))


def test_dashboards_follow_a_redelivery(spark, landed, tmp_path):
    base, lines, products, users = landed
    resent = read_event_lines_table(spark, table_path(base, "redelivered_lines"))
    start, end = dt.date(2026, 4, 10), dt.date(2026, 4, 12)
    corrected = lines.where(~F.col("dt").between(F.lit(start), F.lit(end))).unionByName(resent)
    tables = DashboardTables(spark, str(tmp_path))
    first, second = (build_silver(x, products, users).events() for x in (lines, corrected))
    assert tables.funnel().count() == 0
    tables.refresh(first)
    before = tables.days()[1]
    changed = tables.refresh(second)
    after = tables.days()[1]
    by_day = [{}, {}]
    for found, events in zip(by_day, (first, second)):
        for r in events.collect():
            found.setdefault(r["event_date"], Counter())[tuple(r)] += 1
    assert changed == sorted(d for d in by_day[0].keys() | by_day[1].keys() if by_day[0].get(d) != by_day[1].get(d))
    assert changed and all(after[day] == before[day] for day in after if day not in changed)
    assert bag(tables.funnel()) == bag(conversion_funnel(second, ["event_date"]))
    assert bag(tables.products()) == bag(product_daily_metrics(second))
    assert tables.refresh(second) == [] and tables.days()[1] == after
    gone = changed[0]
    assert tables.refresh(second.where(F.col("event_date") != F.lit(gone))) == [gone]
    assert tables.funnel().where(F.col("event_date") == F.lit(gone)).isEmpty()


def test_a_late_purchase_empties_a_cart(spark, tmp_path):
    at = dt.datetime(2026, 4, 1, 12)
    batches = [
        [(1, 1, at, "add_to_cart", 2), (1, 2, at, "add_to_cart", None), (1, 3, at, "add_to_cart", 1), (1, 4, at, "purchase", 1)],
        [(1, 1, at, "add_to_cart", 3), (1, 2, at, "purchase", None), (1, 3, at - dt.timedelta(hours=1), "remove_from_cart", None),
         (1, 4, at + dt.timedelta(hours=1), "add_to_cart", None), (1, 5, at, "view", None)],
    ]
    for order in (batches, batches[::-1], batches + batches[:1]):
        path = f"{tmp_path}/{id(order)}"
        for n, rows in enumerate(order):
            events = spark.createDataFrame(rows, "user_id long, product_id long, event_timestamp timestamp_ntz, event_type string, quantity int")
            last_moves(events).write.parquet(f"{path}/batch_id={n}")
        assert bag(read_open_carts(spark, path)) == Counter([(1, 1, at, 3), (1, 3, at, 1), (1, 4, at + dt.timedelta(hours=1), None)])


def test_only_lines_that_may_name_experiments_are_parsed_for_them(spark, tmp_path, monkeypatch):
    base, seen = data_dir("odd"), []
    lines = jobs.lines_of(spark, base)
    loads.run_silver(lines, jobs.products_of(spark, base), jobs.users_of(spark, base), SilverPair(spark, str(tmp_path)))
    monkeypatch.setattr(loads, "json_objects", lambda named, plain=loads.json_objects: seen.append(named.count()) or plain(named))
    # A made-up line whose key is written with an escape.
    escaped = lines.limit(1).selectExpr("source_file", "line_no", "dt", "landed_at", r"""'{"\\u0065xperiments": ["a"]}' AS value""")
    plain = lines.where("NOT contains(value, 'experiments') AND NOT contains(value, '\\\\u')")
    loads.add_experiments(plain.unionByName(escaped), SilverPair(spark, str(tmp_path), added=[EXPERIMENTS]))
    assert seen == [1]


def test_refresh_works_events_out_once(spark, tmp_path):
    events = jobs.events_of(spark, data_dir("odd"))
    rows, worked_out = events.count(), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            worked_out.add(batch.num_rows)
            yield batch

    assert DashboardTables(spark, str(tmp_path)).refresh(events.mapInArrow(counted, events.schema))
    assert worked_out.value == rows
