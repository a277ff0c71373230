import json
import math
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import get_json_object, lit, struct

from tests.rows import INF, NAN, create_df
from tilth.functions.clock import (
    truncate_to_hour,
    timestamp_ntz_literal,
    seconds_between,
    truncate_to_week,
)
from tilth.functions.geo import great_circle_km, has_position, grid_cell_columns
from tilth.functions.noise import uniform_noise
from tilth.functions.numbers import finite_or_null, format_one_decimal
from tilth.functions.strict_json import is_json_object, extract_number_text
from tilth.functions.text import normalise_crop_name, parse_date, parse_number, render


def evaluate(spark, data_type, values, column):
    return [
        row[0]
        for row in create_df(spark, f"x {data_type}", [(value,) for value in values])
        .select(column)
        .collect()
    ]


def assert_maps(spark, data_type, column, cases):
    assert (
        dict(zip(cases, evaluate(spark, data_type, cases, column), strict=True))
        == cases
    )


def test_non_finite_values_become_null(spark):
    assert_maps(
        spark,
        "double",
        finite_or_null("x"),
        {1.5: 1.5, -1e308: -1e308, NAN: None, INF: None, -INF: None, None: None},
    )


def test_format_one_decimal_rounds_half_away_from_zero_despite_float_error(spark):
    cases = {
        0.25: "0.3",
        2.35: "2.4",
        2.3499999999: "2.4",
        2.34999: "2.3",
        -0.05: "-0.1",
        -0.04: "0.0",
        None: None,
    }
    assert_maps(
        spark, "double", format_one_decimal("x"), cases | {1e12: "1000000000000.0"}
    )


def test_normalise_crop_name_trims_only_spaces(spark):
    cases = {
        " Rice ": "rice",
        "JALAPEÑO": "jalapeño",
        "\tRice ": "\trice ",
        "  ": "",
        None: None,
    }
    assert_maps(spark, "string", normalise_crop_name("x"), cases)


def test_parse_number_accepts_only_plain_decimals(spark):
    invalid_cases = dict.fromkeys(
        ["NaN", "1e3", "7d", ".5", "5.", "6,5", "1\n", "\t1", "١", "", None]
    )
    assert_maps(
        spark, "string", parse_number("x"), {" +1.50 ": 1.5, "-3": -3.0} | invalid_cases
    )
    assert_maps(
        spark,
        "string",
        parse_number("x", "int"),
        {"007": 7, "2147483648": None, "1.0": None} | invalid_cases,
    )


def test_parse_date_accepts_only_valid_dates(spark):
    leap_day_cases = dict.fromkeys(
        ["2024-02-29", " 2024-02-29T1", "2024-02-29 at\nnoon"], date(2024, 2, 29)
    )
    invalid_cases = dict.fromkeys(
        [
            "2025-02-29",
            "2025-6-1",
            "2025-06",
            "2025-06-011",
            "0000-01-01",
            "01.06.2025",
            "",
            None,
        ]
    )
    assert_maps(spark, "string", parse_date("x"), leap_day_cases | invalid_cases)


def test_render_shows_null_as_na_and_inserts_values_verbatim(spark):
    assert_maps(
        spark,
        "string",
        render("<{x}|{y}%>", y=lit(1)),
        {"{y} %s": "<{y} %s|1%>", None: "<N/A|1%>"},
    )


def test_timestamp_functions_ignore_session_timezone_dst_gap(spark):
    dst_gap_ts = datetime(2025, 3, 9, 2, 30, 0, 1)
    assert_maps(
        spark,
        "timestamp_ntz",
        truncate_to_hour("x"),
        {dst_gap_ts: datetime(2025, 3, 9, 2), None: None},
    )
    assert_maps(
        spark, "timestamp_ntz", truncate_to_week("x"), {dst_gap_ts: date(2025, 3, 3)}
    )
    seconds_since_midnight = seconds_between(
        timestamp_ntz_literal(datetime(2025, 3, 9)), "x"
    )
    assert_maps(
        spark,
        "timestamp_ntz",
        seconds_since_midnight,
        {dst_gap_ts: Decimal("9000.000001")},
    )


def test_coordinate_validation_and_grid_cells(spark):
    coordinates = create_df(
        spark,
        "lat double, lon double",
        [(-0.1, 180.0), (0.0, 0.0), (NAN, 1.0), (1e300, 1.0)],
    )
    assert [
        tuple(row)
        for row in coordinates.select(
            has_position(), *grid_cell_columns().values()
        ).collect()
    ] == [
        (True, -1, 720),
        (False, 0, 0),
        (False, None, None),
        (False, None, None),
    ]


def test_distance_across_the_date_line(spark):
    east, west = (
        struct(lit(0.0).alias("lat"), lit(lon).alias("lon")) for lon in (179.5, -179.5)
    )
    assert spark.range(1).select(great_circle_km(east, west)).first()[
        0
    ] == pytest.approx(6371 * math.pi / 180)


def test_noise_is_uniform_independent_and_partition_invariant(spark):
    def generate_noise(num_partitions):
        ids = spark.range(20_000).repartition(num_partitions).orderBy("id")
        return ids.select(
            uniform_noise(2, "a", "id").alias("a"),
            uniform_noise(2, "b", "id").alias("b"),
        ).toPandas()

    noise = generate_noise(1)
    assert noise.equals(generate_noise(7))
    assert noise.abs().max().max() <= 2
    assert np.histogram(noise.a, bins=10, range=(-2, 2))[0] == pytest.approx(
        2000, rel=0.1
    )
    assert abs(noise.a.corr(noise.b)) < 0.03


def test_is_json_object_matches_strict_parser_on_malformed_input(spark):
    # Mutate a valid body at every position by truncating it, deleting a character or inserting one.
    valid_body = '{"id":[1,{"a":"x\\n"}],"main":{"temp":-2.5e1,"ok":true},"weather":[{"description":"a,b"}]}'
    bodies = [
        valid_body,
        f" {valid_body}\n",
        valid_body + valid_body,
        f"{valid_body},{valid_body}",
        '{"id":1,"id":2}',
        '{"main":NaN}',
        "[]",
        "1",
    ]
    for offset in range(len(valid_body) + 1):
        head, tail = valid_body[:offset], valid_body[offset:]
        bodies += [
            head,
            head + tail[1:],
            *(head + char + tail for char in ",\"'}]{0\\\t"),
        ]

    def parses_to_object(body):
        try:
            return isinstance(json.loads(body, parse_constant=int), dict)
        except ValueError:
            return False

    assert_maps(
        spark,
        "string",
        is_json_object("x"),
        {body: parses_to_object(body) for body in bodies},
    )


def test_extract_number_text_preserves_original_formatting(spark):
    cases = {
        '{"main":{"temp":25.10}}': "25.10",
        '{"temp":1,"main":{"temp":25.10}}': "25.10",
        '{"temp":25.1,"main":{"temp":25.100}}': "25.100",
        '{"temp":1,"main":{"t\\u0065mp":2}}': "2",
        '{"note":"\\"temp\\": 9","main":{"temp" :\n-1E+2}}': "-1E+2",
        '{"temp":1,"main":{}}': None,
        '{"main":{}}': None,
    }
    parsed_value = get_json_object("x", "$.main.temp").cast("double")
    assert_maps(
        spark, "string", extract_number_text("x", "$.main.temp", parsed_value), cases
    )
