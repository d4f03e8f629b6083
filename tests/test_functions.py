from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.functions.calendar import calendar_columns, parse_time, to_whole_second
from ledgerflow.functions.jsonf import canonical_json, money, parse_strict, whole_number
from ledgerflow.functions.keys import object_key


def test_strict_json_rejects_cut_off_and_trailing_text(spark):
    df = spark.createDataFrame([('{"a":1}',), ('{"a":1',), ('{"a":1} junk',), ("[1,2]",),
                                ("  {\"b\": [1]}  ",), ("",)], "s string")
    got = [r[0] for r in df.select(parse_strict("s").isNotNull()).collect()]
    assert got == [True, False, False, True, True, False]


def test_a_text_is_parsed_once_for_its_check_and_its_value(spark, capsys):
    spark.createDataFrame([("[1]",)], "s string").select(parse_strict("s")).explain()
    assert capsys.readouterr().out.lower().count("parsejson") == 1


def test_canonical_json_changes_only_named_times(spark):
    docs = {'{"date":"2022-01-03T06:04:36"}': '{"date":"2022-01-03 06:04:36"}',
            '{"date":"2022-01-03 06:04:36."}': '{"date":"2022-01-03 06:04:36"}',
            '{"date":"2022-01-03 06:04:36"}': '{"date":"2022-01-03 06:04:36"}',
            '{"other":"2022-01-03T06:04:36.5"}': '{"other":"2022-01-03T06:04:36.5"}',
            '{"a":"\\"date\\":\\"2022-01-03T06:04:36\\""}': '{"a":"\\"date\\":\\"2022-01-03T06:04:36\\""}'}
    df = spark.createDataFrame([(d,) for d in docs], "doc string")
    got = df.select("doc", canonical_json(parse_strict("doc"), ["date"])).collect()
    assert {doc: text for doc, text in got} == docs


def test_canonical_json_sorts_members_keeps_unicode_and_cuts_times(spark):
    doc = ('{"z":1,"name":"Борщ","update_ts":"2022-01-03T06:04:36.123",'
           '"nested":{"b":2,"a":{"d":1,"c":2}},"statuses":[{"status":"OPEN",'
           '"dttm":"2022-01-01 10:00:00.5"}],"note":"update_ts","n":null}')
    df = spark.createDataFrame([(doc,)], "doc string")
    text = df.select(canonical_json(parse_strict("doc"), ["update_ts", "dttm"])).first()[0]
    assert text == ('{"n":null,"name":"Борщ","nested":{"a":{"c":2,"d":1},"b":2},'
                    '"note":"update_ts","statuses":[{"dttm":"2022-01-01 10:00:00",'
                    '"status":"OPEN"}],"update_ts":"2022-01-03 06:04:36","z":1}')


def test_measures_truncate_quantity_and_round_money_half_up(spark):
    rows = ['{"q":"2","m":0.125}', '{"q":2.9,"m":"1.005"}', '{"q":-2.9,"m":-0.125}',
            '{"q":"x","m":"abc"}', '{"q":3,"m":44.4651}']
    df = spark.createDataFrame([(r,) for r in rows], "s string").select(F.parse_json("s").alias("v"))
    got = df.select(whole_number(F.col("v"), "$.q"), money(F.col("v"), "$.m")).collect()
    assert [tuple(r) for r in got] == [
        (2, Decimal("0.13")), (2, Decimal("1.01")), (-2, Decimal("-0.13")),
        (None, None), (3, Decimal("44.47"))]


def test_object_key_prefers_non_empty_id(spark):
    rows = ['{"_id":"a","delivery_id":"d1"}', '{"_id":"","delivery_id":"d2"}',
            '{"delivery_id":"d3"}', '{"_id":" ","delivery_id":"d4"}', '{"x":1}']
    df = spark.createDataFrame([(r,) for r in rows], "s string")
    got = [r[0] for r in df.select(object_key(F.parse_json("s"))).collect()]
    assert got == ["a", "d2", "d3", " ", None]


def test_calendar_parts_from_either_text_form(spark):
    df = spark.createDataFrame([("2022-03-01 12:00:05",), ("2022-03-01T12:00:05.999",),
                                ("not a time",)], "s string")
    ts = to_whole_second(parse_time(F.col("s")))
    parts = calendar_columns(ts)
    got = df.select(ts.alias("ts"), parts["year"], parts["month"], parts["day"],
                    parts["time"], parts["date"]).collect()
    assert got[0][1:] == got[1][1:]
    assert str(got[1][0]) == "2022-03-01 12:00:05"
    assert got[0][4] == "12:00:05"
    assert got[2][0] is None


def test_json_truth_values_are_no_numbers(spark):
    df = spark.createDataFrame([('{"q": true, "m": false}',), ('{"q": 1, "m": null}',), ("{}",)],
                               "s string").select(F.parse_json("s").alias("v"))
    got = df.select(whole_number(F.col("v"), "$.q"), money(F.col("v"), "$.m")).collect()
    assert [tuple(r) for r in got] == [(None, None), (1, None), (None, None)]
