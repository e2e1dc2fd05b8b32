"""The Spark silver build equals a line-by-line Python reading of its rules."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from silverline import build_silver
from silverline.sources.landing import read_event_lines_table, read_products, read_users, table_path
from tests.brute_force import build
from tests.conftest import data_dir


def _key(row: dict, cols):
    return tuple(row[c] for c in cols)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_outputs_match_brute_force(spark, name):
    base = data_dir(name)
    lines = pq.read_table(table_path(base, "event_lines")).to_pylist()
    products = pq.read_table(table_path(base, "products")).to_pylist()
    users = pq.read_table(table_path(base, "users")).to_pylist()
    want_e, want_r = build(lines, products, users)

    silver = build_silver(read_event_lines_table(spark, table_path(base, "event_lines")),
                          read_products(spark, table_path(base, "products")),
                          read_users(spark, table_path(base, "users")))
    got_e = [r.asDict() for r in silver.enriched().collect()]
    got_r = [r.asDict() for r in silver.rejected().collect()]

    cols_e = list(silver.enriched().columns)
    cols_r = list(silver.rejected().columns)
    assert Counter(_key(r, cols_e) for r in got_e) == Counter(_key(r, cols_e) for r in want_e)
    assert Counter(_key(r, cols_r) for r in got_r) == Counter(_key(r, cols_r) for r in want_r)
    non_blank = sum(1 for line in lines if line["value"].strip())
    assert len(got_e) + len(got_r) == non_blank
