"""Edge case tests for column expressions. Malformed values are synthetic."""

import datetime

import pytest
from pyspark.sql.functions import col, date_from_unix_date, lit, weekday

from signalbox.functions import csv_text, day_bits, geo, numbers, text, times
from signalbox.functions.fingerprints import set_fingerprint
from signalbox.operators.relational import literal_rows
from tests.support.compare import collect_rows

TEXT_CASES = {
    numbers.parse_integer: {
        **dict.fromkeys(["1", "01", "+1", "1.0", " 1.000 "], 1),
        **dict.fromkeys(["1.5", "1e2", "n/a", "", "1\n", "١", str(2**63), None]),
        str(-(2**63)): -(2**63),
    },
    numbers.parse_real: {
        **dict.fromkeys(["4.5", " 45e-1 ", "+.45E1"], 4.5),
        **dict.fromkeys(["4,5", "NaN", "Infinity", "1e999", "4.5d", "0x1p3", None]),
    },
    times.parse_time: {
        "7:05:00": 25_500,
        "25:10:01": 90_601,
        **dict.fromkeys(
            [" 9:05:00", "12:61:00", "100:00:00", "10:15", "07:00:00\n", None]
        ),
    },
    times.lenient_hour: {
        "25:10:00": 1,
        "7:05:00": 7,
        " 9:05": 9,
        "xx": 0,
        "-1:30": -1,
        None: None,
    },
    times.parse_date: {
        "20240229": datetime.date(2024, 2, 29),
        **dict.fromkeys(
            ["20230229", "2024-01-08", " 20240108", "2024011", "00000101", None]
        ),
    },
    text.blank_as_null: {"": None, " ": " ", "NULL": "NULL"},
    text.fold_ascii: {"LIÈGE": "liÈge", "\N{KELVIN SIGN}": "\N{KELVIN SIGN}"},
    csv_text.fields: {
        "a,, b ,": ["a", "", " b ", ""],
        '"say ""hi"", ok","",5" pipe,"x\ny"': ['say "hi", ok', "", '5" pipe', "x\ny"],
    },
    csv_text.lines: {
        '\N{BOM}h\r\n\r\n"a\r\n\nb"\n \nc': ["h", '"a\r\n\nb"', " ", "c"],
        "\nh\na\n": [],
        "": [],
    },
    csv_text.ends_quoted: {
        'a,"b': True,
        '"a","b ""c"", d': True,
        'a,5" pipe': False,
        'end",x': False,
    },
}


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_string_function_returns_expected_values(spark, function):
    cases = TEXT_CASES[function]
    input_df = literal_rows(spark, ([value] for value in cases), "value string")
    assert dict(collect_rows(input_df.select("value", function(col("value"))))) == cases


def test_csv_regexes_handle_very_long_fields_and_records(spark):
    fields = ['"quoted",\n' * 20_000, *["x"] * 20_000]
    record = ",".join('"{}"'.format(field.replace('"', '""')) for field in fields)
    content_df = literal_rows(spark, [[f"header\n{record}\n"]], "content string")
    line_df = content_df.select(csv_text.lines(col("content"))[1].alias("line"))
    assert line_df.select(csv_text.fields(col("line"))).first()[0] == fields


def test_percent_rounds_half_away_from_zero(spark):
    cases = {
        (1, 32): 3.13,
        (-1, 32): -3.13,
        (23, 4000): 0.58,
        (2**62, 2**61): 200.0,
        (1, 0): None,
    }
    input_df = literal_rows(spark, cases, "part bigint, whole bigint")
    result_df = input_df.withColumn(
        "percent", numbers.percent(col("part"), col("whole"))
    )
    assert {row[:2]: row[2] for row in collect_rows(result_df)} == cases


def test_distance_is_null_for_invalid_coordinates(spark):
    points_df = literal_rows(
        spark, [(0, -90), (0, 0), (91, 0), (None, 5)], "lat double, lon double"
    )
    start = geo.valid_position(lit(0.0), lit(90.0))
    result_df = points_df.select(
        geo.distance_m(start, geo.valid_position(col("lat"), col("lon")))
    )
    assert [row[0] for row in result_df.collect()] == [
        pytest.approx(20_015_086.8),
        None,
        None,
        None,
    ]


def test_date_encoding_round_trips_before_and_after_unix_epoch(spark):
    df = spark.range(-200, 200).select(
        date_from_unix_date(col("id").cast("int")).alias("d")
    )
    date = col("d")
    decoded = day_bits.date_from_offset(
        day_bits.period_index(date), day_bits.day_offset(date)
    )
    assert df.filter(
        (decoded != date) | (day_bits.day_offset(date) % 7 != weekday(date))
    ).isEmpty()


def test_fingerprint_ignores_row_order_but_not_null_position(spark):
    rows = [
        ("a", 1, None),
        ("a", 2, 2),
        ("b", 2, 2),
        ("b", 1, None),
        ("c", None, 1),
        ("c", 2, 2),
    ]
    grouped = literal_rows(spark, rows, "name string, x int, y int").groupBy("name")
    fingerprints = dict(collect_rows(grouped.agg(set_fingerprint("x", "y"))))
    assert fingerprints["a"] == fingerprints["b"] != fingerprints["c"]
