"""Values at the edge of what the parsers accept. All messages and lines are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from eddy.functions.text import tokens
from eddy.sources.status import parse_status
from eddy.sources.trades import classify_trade_lines


@pytest.mark.parametrize("value, corrupt, fields", [
    ('{"id":1,"text":"a","user":{"id":"abc","screen_name":"x"}}', False, (1, "a", None, "x")),
    ('{"id":1,"text":"a","user":{"id":7,"screen_name":123}}', False, (1, "a", 7, None)),
    ('{"id":1,"text":"a","user":"abc"}', False, (1, "a", None, None)),
    ('{"id":"1","text":5,"user":null}', False, (None, None, None, None)),
    ("{'id':1,'text':'a'}", True, (None,) * 4),
    ("", True, (None,) * 4),
    ("[1]", True, (None,) * 4),
    ('{"id":1,"text":"a"', True, (None,) * 4),
    ('{"id":1,"text":"a"} x', True, (None,) * 4),
    ('{"id":1,"text":"a"}}', True, (None,) * 4),
    ('{"id":1,"text":"a"},{"id":2}', True, (None,) * 4),
    (' {"id":1,"text":"a","user":{"id":1,"id":2,"screen_name":"x"}}\n', False, (1, "a", 2, "x")),
    ('{"id":1,"text":"a","place":7,"entities":{"urls":3},"user":{"id":2,"screen_name":"x"}}', False, (1, "a", 2, "x")),
    ('{"id":1,"te\\u0078t":["a"]}', False, (1, None, None, None)),
    ('{"id":1,"text":"\\u00e9\\u0041"}', False, (1, "éA", None, None)),
])
def test_a_field_of_another_type_is_null_alone(spark, value, corrupt, fields):
    row = parse_status(spark.createDataFrame([(value,)], "value string")).select(
        "corrupt", "status_id", "text", "s.user.id", "s.user.screen_name").first()
    assert (row[0] is not None) == corrupt
    assert tuple(row[1:]) == fields


def test_only_trailing_empty_pieces_are_dropped(spark):
    df = spark.createDataFrame([("foo \n",), ("a  ",)], "s string")
    assert [r[0] for r in df.select(tokens("s", "drop_trailing")).collect()] == [["foo", "\n"], ["a"]]


def test_trade_fields_are_not_trimmed(spark):
    lines = ["2026-03-02 01:00:00,X,1.5,100", "2026-03-02 01:00:00,X,1.5,100\r", "2026-03-02 01:00:00,X,1.5\n,100", "2026-03-02 01:00:00\n,X,1.5,100"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string").withColumn("file_name", F.lit("f"))
    assert [r[0] for r in classify_trade_lines(df).orderBy("line_no").select("reason").collect()] == [None, "bad_shares", "bad_price", "bad_date"]
