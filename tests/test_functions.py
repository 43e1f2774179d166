"""Tests for timestamp, money and JSON functions. The malformed inputs are synthetic."""

import json
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.functions import col, concat, isnotnull, lit

from tests.samples import make_df
from tests.support import collect_sorted
from tillhouse.functions import json_text, money, open_json, times


def collect_results(df, column):
    return dict(df.select("text", column).collect())


def make_text_df(spark, cases):
    return make_df(spark, [(text,) for text in cases], "text string")


def collect_field_results(spark, cases, parse_field):
    df = make_text_df(spark, cases).withColumn(
        "json", concat(lit('{"value": '), "text", lit("}"))
    )
    return collect_results(
        json_text.with_json_object(df, "doc", "json", "value variant"),
        parse_field(col("doc.value")),
    )


def test_parses_timestamps_without_timezone_conversion(spark):
    cases = {
        "2024-02-29": "2024-02-29 00:00:00",
        "2024-03-10 02:30:00": "2024-03-10 02:30:00",
        "2024-03-01T23:30:00-05:00": "2024-03-01 23:30:00",
        "2024-03-01T10:00:00.123456789Z": "2024-03-01 10:00:00.123456",
    }
    cases |= dict.fromkeys(
        [
            "",
            None,
            "2023-02-29",
            "2024-3-1",
            "2024-03-01Z",
            "2024-03-01 10:00",
            "0000-01-01",
        ]
    )
    cases |= dict.fromkeys(
        [
            "2024-03-01 24:00:00",
            "2024-03-01 10:00:60",
            " 2024-03-01",
            "2024-03-01\n",
            "01.03.2024",
        ]
    )
    assert (
        collect_results(
            make_text_df(spark, cases), times.parse_timestamp_ntz("text").cast("string")
        )
        == cases
    )


def test_timestamp_arithmetic_ignores_dst_gap(spark):
    gap_ts = times.timestamp_ntz_literal("2024-03-10 02:30:00.5")
    later_ts = times.timestamp_ntz_literal("2024-03-10 04:30:00")
    df = spark.range(1).select(
        times.calendar_parts(gap_ts)["time"],
        times.seconds_between(gap_ts, later_ts),
        times.seconds_between(later_ts, gap_ts),
        times.truncate_to_week(gap_ts),
        times.truncate_to_month(gap_ts),
    )
    assert collect_sorted(df) == [
        ("02:30:00", 7199, -7200, date(2024, 3, 4), date(2024, 3, 1))
    ]


def test_parses_only_single_well_formed_json_object(spark):
    cases = dict.fromkeys(
        ["{}", ' {"a": 1}\n', '{"a": 1, "a": 2}', '{"a": {"wrong": "shape"}}'], True
    )
    cases |= dict.fromkeys(
        [
            "",
            None,
            "null",
            "[]",
            '[{"a": 1}]',
            '"{}"',
            '{"a": 1',
            "{'a': 1}",
            '{"a": NaN}',
        ],
        False,
    )
    cases |= dict.fromkeys(
        ["{} x", "{}{}", "{},{}", "{}]", "{},0]", '{"a": 1,}'], False
    )
    parsed_df = json_text.with_json_object(
        make_text_df(spark, cases), "doc", "text", "a array<string>"
    )
    assert collect_results(parsed_df, isnotnull("doc")) == cases


def test_json_parsing_accepts_deep_nesting_and_long_numbers(spark):
    nested_json = "[" * 1100 + '{"]": "\\"["}' + "]" * 1100
    long_number = "1" * 1100
    values = {
        nested_json: 7,
        long_number: 7,
        f"0.{long_number}e-5": 7,
        f'"{long_number}"': 7,
        '{"a":' * 30_000 + "1" + "}" * 30_000: 7,
    }
    values |= dict.fromkeys(
        [
            nested_json[:-1],
            nested_json + "]",
            nested_json.replace(":", ""),
            nested_json.replace("}", "]"),
        ]
    )
    values |= dict.fromkeys([f"0{long_number}", f'"{long_number}'])
    cases = {
        f'{{"unrelated": {value}, "n": 7}}': expected
        for value, expected in values.items()
    }
    parsed_df = json_text.with_json_object(
        make_text_df(spark, cases), "doc", "text", "n int"
    )
    assert collect_results(parsed_df, "doc.n") == cases
    canonical = collect_results(
        parsed_df, open_json.canonicalize_document("text")["canonical_json"]
    )
    assert [text is not None for text in map(canonical.get, cases)] == [
        expected is not None for expected in cases.values()
    ]


def test_json_parsing_leaves_spark_conf_unchanged(spark, configure):
    configure({"spark.sql.variant.allowDuplicateKeys": "false"})
    json_text.with_json_object(
        make_text_df(spark, ["{}"]), "doc", "text", "a int"
    ).collect()
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_parses_amounts_without_floating_point_error(spark):
    valid_cases = {
        "1.000005": "1.00001",
        "-1.000005": "-1.00001",
        '"12.50"': "12.5",
        "1e2": "100",
        "null": "0",
    }
    valid_cases |= {
        "99999999999999.99999": "99999999999999.99999",
        "1.0000049999999999999999": "1",
    }
    cases = {text: Decimal(value) for text, value in valid_cases.items()}
    cases |= dict.fromkeys(
        [
            '"free"',
            '""',
            '"null"',
            '"1,5"',
            '"NaN"',
            "true",
            "[1]",
            "{}",
            "100000000000000",
        ]
    )
    assert collect_field_results(spark, cases, json_text.json_amount) == cases


def test_quantities_are_truncated_toward_zero(spark):
    cases = {
        "2.9": 2,
        "-2.9": -2,
        '"3"': 3,
        "2.9999999999999999999999": 2,
        "null": 0,
        "2147483647.5": 2147483647,
    }
    cases |= dict.fromkeys(["2147483648", "1e30", '"two"', "false"])
    assert collect_field_results(spark, cases, json_text.json_quantity) == cases


def test_json_extractors_return_null_on_type_mismatch(spark):
    integer_cases = {
        "7": 7,
        '"7"': None,
        "7.5": None,
        "true": None,
        "null": None,
        "9223372036854775808": None,
    }
    string_cases = {'"7"': "7", '""': "", "7": None, "null": None, '["a"]': None}
    assert (
        collect_field_results(spark, integer_cases, json_text.json_integer)
        == integer_cases
    )
    assert (
        collect_field_results(spark, string_cases, json_text.json_string)
        == string_cases
    )


def test_percent_of_rounds_only_once(spark):
    rows = [
        map(Decimal, pair)
        for pair in (("0.00001", "49.99999"), ("-0.00001", 50), (10**20, 3))
    ]
    df = make_df(spark, rows, f"amount {money.TOTAL_TYPE}, rate {money.AMOUNT_TYPE}")
    result_df = df.select(money.percent_of(col("amount"), col("rate")))
    assert collect_sorted(result_df) == [(Decimal("-0.00001"),), (0,), (3 * 10**18,)]


def test_fee_reward_and_bonuses_sum_to_sales_total(spark):
    sales, bonuses = (
        lit(Decimal(value)).cast(money.TOTAL_TYPE)
        for value in ("100.00001", "33.33333")
    )
    rate = Decimal("0.17555")
    total = (
        money.processing_fee(sales, rate) + money.reward(sales, bonuses, rate) + bonuses
    )
    assert collect_sorted(spark.range(1).select(total)) == [(Decimal("100.00001"),)]


def test_serializes_typed_documents_to_json_with_sorted_keys(spark):
    schema = "z array<struct<b timestamp_ntz, a string>>, m map<string, int>, n struct<x int>"
    structs = [{"b": datetime(2024, 3, 10, 2, 30, 0, 999), "a": "щи"}, None]
    df = make_df(spark, [(structs, [("y", 1), ("x", None)], None)], schema)
    expected_json = '{"m":{"x":null,"y":1},"n":null,"z":[{"a":"щи","b":"2024-03-10 02:30:00"},null]}'
    assert collect_sorted(df.select(json_text.to_document_json(df.schema))) == [
        (expected_json,)
    ]


def test_canonicalizes_schemaless_documents(spark):
    long_number = "0." + "1234567890" * 5 + "1"
    cases = {
        '{"b": 1e2, "a": [100.0, -0.0, 0.50, true, null]}': '{"a":[100,0,0.5,true,null],"b":100}',
        '{"🍜": 1, "\\uff52": "\\u0449\\n"}': '{"ｒ":"щ\\n","🍜":1}',
        '{"a": [{"$oid": "x"}, {"$oid": 5}, {"$oid": "x", "b": 1}]}': '{"a":["x",{"$oid":5},{"$oid":"x","b":1}]}',
        '{"a": {"$date": "2024-03-18T10:58:53.120+03:00"}}': '{"a":"2024-03-18 10:58:53"}',
        '{"a": {"$date": "2023-02-29T00:00:00Z"}}': '{"a":{"$date":"2023-02-29T00:00:00Z"}}',
        '{"a": {"$oid": {"$oid": "x"}}}': '{"a":{"$oid":"x"}}',
        '{"a": "\\ud83d"}': '{"a":"\\ud83d"}',
        f'{{"a": {long_number}0}}': f'{{"a":{long_number}}}',
        '{"a":' * 900 + "1" + "}" * 900: '{"a":' * 900 + "1" + "}" * 900,
    }
    cases |= dict.fromkeys(["", None, "[]", "{} x", '{"a": NaN}'])
    assert (
        collect_results(
            make_text_df(spark, cases),
            open_json.canonicalize_document("text")["canonical_json"],
        )
        == cases
    )


def test_counts_values_and_lines_per_json_path(spark):
    documents = [
        json.dumps({"a": [[1, "2"], [3]], "b": {"c": None}}),
        json.dumps({"a": False}),
        "[1]",
    ]
    df = make_text_df(spark, documents).withColumn("kind", lit("x")).repartition(3)
    assert collect_sorted(open_json.count_paths(df, "kind", "text").drop("kind")) == [
        ("a", "array", 1, 1),
        ("a", "boolean", 1, 1),
        ("a[]", "array", 2, 1),
        ("a[][]", "number", 2, 1),
        ("a[][]", "string", 1, 1),
        ("b", "object", 1, 1),
        ("b.c", "null", 1, 1),
    ]
