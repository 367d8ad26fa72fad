"""The data dictionary of hand-made tables."""

import datetime

from eyeflow.plans.audit import profile_columns


def test_columns_are_described_by_their_own_type(spark):
    day = datetime.date(2020, 1, 9)
    first = spark.createDataFrame([(10, 2.0, "b", day, True), (9, -0.0, "", None, None), (9, 0.0, None, day, False), (None, None, "a|b", day, True)],
                                  "n int, x double, `odd name` string, day date, flag boolean")
    many = spark.range(11).selectExpr("id", "cast(null as string) as gone")
    found = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in profile_columns({"first": first, "many": many, "none": first.filter("false")}).collect()}
    assert len(found) == 12
    # Numbers are ordered as numbers, and both zeros are one value.
    assert found["first", "n"] == ("int", 4, 1, 2, "9", "10", "9|10")
    assert found["first", "x"] == ("double", 4, 1, 2, "0.0", "2.0", "0.0|2.0")
    assert found["first", "odd name"] == ("string", 4, 1, 3, "", "b", "|a|b|b")
    assert found["first", "day"] == ("date", 4, 1, 1, "2020-01-09", "2020-01-09", "2020-01-09")
    assert found["first", "flag"] == ("boolean", 4, 1, 2, "false", "true", "false|true")
    assert found["many", "id"] == ("bigint", 11, 0, 11, "0", "10", None)
    assert found["many", "gone"] == ("string", 11, 11, 0, None, None, None)
    assert found["none", "n"] == ("int", 0, 0, 0, None, None, None)
