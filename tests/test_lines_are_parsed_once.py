"""Costly steps run once per line: the plan of a query names the JSON parser once for each pass over the lines."""

import pytest

from silverline import jobs
from tests.conftest import data_dir


def parses(frame, capsys) -> int:
    capsys.readouterr()
    frame.explain()
    return capsys.readouterr().out.count("parseJson")


@pytest.mark.parametrize("job", [jobs.late_arrival_report, jobs.skew_join_products])
def test_reports_parse_each_line_once(spark, capsys, job):
    assert parses(job(spark, data_dir("odd")), capsys) == 1
