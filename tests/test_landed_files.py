"""Lines of landed files, read whole and in splits."""

from __future__ import annotations

import pytest

from silverline.sources.landing import read_landed_files

# Made up for the test: blank lines, a carriage return, long and multi-byte lines, no final line feed.
FILES = {
    "dt=2026-04-01/events-a.jsonl": "".join(f'{{"n": {i}, "text": "{"é" * (i % 90)}"}}\n' for i in range(3000)),
    "dt=2026-04-01/events-b.jsonl": "\n\n first \r\n" + "x" * 40_000 + "\n" + "\n" * 500 + "last",
    "dt=2026-04-02/events-c.jsonl": "one line",
    "dt=2026-04-02/events-d.jsonl": "\n",
    "dt=2026-04-02/events-e.jsonl": "short\n" * 20_000,
}


@pytest.fixture
def landing(tmp_path):
    for name, text in FILES.items():
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(text.encode())
    return str(tmp_path)


def expected():
    for name, text in FILES.items():
        lines = text.split("\n")
        for k, line in enumerate(lines[:-1] if text.endswith("\n") else lines, 1):
            yield name, k, name[3:13], line


@pytest.mark.parametrize("whole_file_bytes", [1 << 30, 1000, 0])
def test_rows_and_numbers_do_not_depend_on_splits(spark, landing, whole_file_bytes):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
    try:
        got = read_landed_files(spark, landing, whole_file_bytes=whole_file_bytes).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    rows = sorted((r.source_file, r.line_no, str(r.dt), r.value) for r in got)
    assert rows == sorted(expected())


def test_day_range(spark, landing):
    got = read_landed_files(spark, landing, "2026-04-02", "2026-04-02", whole_file_bytes=1000)
    assert {r[0] for r in got.select("source_file").distinct().collect()} == {name for name in FILES if "04-02" in name}
