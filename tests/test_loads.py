"""Jobs that change the pair of silver tables, against a full build over the same lines."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from silverline import build_silver, jobs
from silverline.plans.loads import reload_days, replay_quarantine, run_day, run_silver
from silverline.sources.landing import read_event_lines_table, table_path
from silverline.sources.silver_pair import EVENT_DAY, FOLDER_DAY, SilverPair
from tests.conftest import data_dir

START, END = dt.date(2026, 4, 10), dt.date(2026, 4, 12)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module", params=["odd"])
def landed(spark, request):
    base = data_dir(request.param)
    return base, jobs.lines_of(spark, base), jobs.products_of(spark, base), jobs.users_of(spark, base)


def assert_equals_build(tables, lines, products, users):
    want = build_silver(lines, products, users)
    assert bag(tables.enriched()) == bag(want.enriched())
    assert bag(tables.rejected()) == bag(want.rejected())


def redelivered(spark, base, lines):
    resent = read_event_lines_table(spark, table_path(base, "redelivered_lines"))
    return lines.where(~F.col("dt").between(F.lit(START), F.lit(END))).unionByName(resent)


def test_full_build_replaces_both_tables_whole(spark, landed, tmp_path):
    _, lines, products, users = landed
    tables = SilverPair(spark, str(tmp_path))
    assert tables.enriched().count() == tables.rejected().count() == 0
    run_silver(lines, products, users, tables)
    assert_equals_build(tables, lines, products, users)
    later = lines.where("dt >= DATE'2026-04-15'")
    run_silver(later, products, users, tables)
    assert_equals_build(tables, later, products, users)
    assert len(tables.unused_runs()) == 1
    day = "2026-04-20"
    assert bag(tables.enriched(day, day)) == bag(build_silver(later, products, users).enriched().where(f"event_date = DATE'{day}'"))


def test_one_day_joins_the_tables(spark, landed, tmp_path):
    _, lines, products, users = landed
    tables, day = SilverPair(spark, str(tmp_path)), dt.date(2026, 4, 20)
    run_silver(lines.where(F.col("dt") < F.lit(day)), products, users, tables)
    before = tables.runs_by_day()[1]
    for _ in range(2):
        run_day(lines.where(F.col("dt") <= F.lit(day)), products, users, tables, day)
        assert_equals_build(tables, lines.where(F.col("dt") <= F.lit(day)), products, users)
    changed = {key for key, runs in tables.runs_by_day()[1].items() if before.get(key) != runs}
    assert changed <= {(EVENT_DAY, day), (EVENT_DAY, day - dt.timedelta(days=1)), (FOLDER_DAY, day)}


def test_reload_equals_build_over_new_lines(spark, landed, tmp_path):
    base, lines, products, users = landed
    tables = SilverPair(spark, str(tmp_path))
    run_silver(lines, products, users, tables)
    before = tables.runs_by_day()[1]
    now = redelivered(spark, base, lines)
    for _ in range(2):
        reload_days(now, products, users, tables, START, END)
        assert_equals_build(tables, now, products, users)
    after = tables.runs_by_day()[1]
    lag = dt.timedelta(days=1)
    for (col, day), runs in before.items():
        if not START - (lag if col == EVENT_DAY else 0 * lag) <= day <= END:
            assert after[col, day] == runs


def test_a_stopped_reload_leaves_the_old_state(spark, landed, tmp_path, monkeypatch):
    base, lines, products, users = landed
    tables = SilverPair(spark, str(tmp_path))
    run_silver(lines, products, users, tables)

    def stop(*_):
        raise RuntimeError("stopped after the data was written")

    with monkeypatch.context() as patch:
        patch.setattr(SilverPair, "_publish", stop)
        with pytest.raises(RuntimeError):
            reload_days(redelivered(spark, base, lines), products, users, tables, START, END)
    assert len(os.listdir(tmp_path / "data")) == 2
    assert_equals_build(tables, lines, products, users)


def test_replay_moves_what_the_catalog_now_allows(spark, landed, tmp_path):
    _, lines, products, users = landed
    tables = SilverPair(spark, str(tmp_path))
    without_toys = products.where("category <> 'toys'")
    run_silver(lines, without_toys, users, tables)
    old, held = tables.runs_by_day()[1], build_silver(lines, without_toys, users).tagged
    moved = replay_quarantine(products, users, tables)
    tagged = build_silver(lines, products, users)
    want = tagged.accepted().join(held.where("rejection_reason is not null").select("source_file", "line_no"), ["source_file", "line_no"], "left_semi")
    assert bag(moved) == bag(want.select(*moved.columns)) and moved.count() > 0
    assert_equals_build(tables, lines, products, users)

    # Days without a moved or changed line keep their files; event days only gain some.
    now = tables.runs_by_day()[1]
    reasons = held.select("source_file", "line_no", F.col("rejection_reason").alias("before"))
    changed = tagged.tagged.join(reasons, ["source_file", "line_no"]).where("not rejection_reason <=> before")
    touched = {r[0] for r in changed.select("dt").distinct().collect()}
    for (col, day), runs in old.items():
        if col == EVENT_DAY:
            assert now[col, day][:len(runs)] == runs
        elif day not in touched:
            assert now[col, day] == runs

    assert replay_quarantine(products, users, tables).count() == 0
    assert tables.runs_by_day()[1] == now


def test_one_write_reads_the_lines_once(spark, landed, tmp_path):
    _, lines, products, users = landed
    read = spark.sparkContext.accumulator(0)

    def counted(rows):
        for row in rows:
            read.add(1)
            yield row

    seen = spark.createDataFrame(lines.rdd.mapPartitions(counted), lines.schema)
    run_silver(seen, products, users, SilverPair(spark, str(tmp_path)))
    assert read.value == lines.count()
