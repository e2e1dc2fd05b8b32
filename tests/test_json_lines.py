"""Which lines count as one JSON object. All lines are made up for the test."""

import json

from pyspark.sql import functions as F

from silverline.functions.json_fields import lenient_int, lenient_money, parse_object, valid_timestamp

LINES = [
    '{"a": 1}', ' {"a": 1}\r', '{"a": {"b": [1, "]"]}}', "{}", '{"a": 1} x', '{"a": 1}{"b": 2}', '{"a": 1}}', '{"a": 1},{"b": 1}',
    '{"a": 1}]', '{"a": 1', "[1]", "1", "null", '"{"', '{"a": 1},"x"]',
]


def test_only_whole_objects_parse(spark):
    table = spark.createDataFrame([(x,) for x in LINES], "value string")
    for value, parsed in table.select("value", parse_object(F.col("value")).cast("string")).collect():
        try:
            want = json.loads(value)
        except ValueError:
            want = None
        assert (None if parsed is None else json.loads(parsed)) == (want if isinstance(want, dict) else None), value


def test_repeated_key_is_malformed(spark):
    table = spark.createDataFrame([('{"a": 1, "a": 2}',)], "value string")
    assert table.select(parse_object(F.col("value"))).first()[0] is None


def test_final_line_feed_spoils_a_value(spark):
    table = spark.createDataFrame([(json.dumps({"n": "3\n", "m": "12.5\n"}), "2026-04-01T10:00:00\n")], "value string, at string")
    obj = parse_object(F.col("value"))
    found = table.select(lenient_int(obj, "$.n")[1], lenient_money(obj, "$.m")[1], valid_timestamp(F.col("at"))).first()
    assert tuple(found) == (True, True, None)
