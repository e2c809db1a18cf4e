"""Tests for payload parsing and encoding. The inputs are synthetic, and most are deliberately malformed."""

import math
import random
import re
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from furrow.families import CLIMATE, FAMILIES, GAS, SOIL
from furrow.functions import wire
from furrow.operators.encoding import encode_readings, get_unpublishable_readings
from furrow.operators.joins import Lookup
from furrow.operators.validation import (
    validate_messages,
    identify_senders,
    parse_valid_readings,
)
from furrow.sources.tables import OUTGOING_SCHEMA
from tests.comparing import assert_same_rows, collect_rows
from tests.fleets import known_sensors

RECORDED_TIME = datetime(2025, 4, 11, 12)
DEVICE_TIME = datetime(2025, 4, 11, 11, 58, 30)

VALID_NUMBERS = {
    **{
        "5": 5.0,
        "5.": 5.0,
        ".5": 0.5,
        "+5e-1": 0.5,
        "-0x1p3": -8.0,
        "0X.8P1f": 1.0,
        "21.5d": 21.5,
        "21.5F": 21.5,
    },
    **{
        " \t21.5\r\n": 21.5,
        "\x007": 7.0,
        "1e999": math.inf,
        "-Infinity": -math.inf,
        "NaN": math.nan,
        "-NaN": math.nan,
    },
}
INVALID_NUMBERS = [
    *(
        "",
        " ",
        ".",
        "-",
        "e5",
        "5e",
        "0x1",
        "1_000",
        "21.5C",
        "21.5ff",
        "2 1",
        "n/a",
        "--5",
        None,
    ),
    *(
        "nan",
        "NAN",
        "inf",
        "-Inf",
        "infinity",
        "INFINITY",
        "NaNd",
        "\N{FULLWIDTH DIGIT FIVE}",
        "\N{NO-BREAK SPACE}5",
    ),
]
VALID_TIMESTAMPS = {
    "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
    " 2025-1-2 3:4:5\r\n": datetime(2025, 1, 2, 3, 4, 5),
    "2025-01-02 03:04:05.123456789": datetime(2025, 1, 2, 3, 4, 5, 123456),
    "1582-10-10 00:00:00.5": datetime(1582, 10, 10, 0, 0, 0, 500000),
}
INVALID_TIMESTAMPS = [
    *(
        "2025-02-30 00:00:00",
        "2025-01-02 24:00:00",
        "2025-01-02 03:04:60",
        "2025-13-02 03:04:05",
        "25-01-02 03:04:05",
    ),
    *(
        "2025-01-02T03:04:05",
        "2025-01-02 03:04:05Z",
        "2025-01-02 03:04:05.",
        "2025-01-02 03:04:05.1234567890",
    ),
    *("2025-01-02 03:04", "2025-01-02", "2025", "now", "", None),
]
CLIMATE_OUTCOMES = {
    "ok": [
        "sensor4,21.5,40,never",
        "sensor4,21.5,40,x,,",
        "sensor4,-999,250, ",
        "sensor4,NaN,Infinity,x",
    ],
    "bad_arity": [
        "sensor4",
        "sensor4,21.5,40",
        "sensor4,21.5,40,",
        "sensor4,n/a,40,x,y",
        'sensor4,"21,5",40,x',
    ],
    "bad_number": ["sensor4,,40,x", "sensor4,21.5,n/a,x", "sensor4,nan,inf,x"],
    "unknown_sensor": [
        "Sensor4,21.5,40,x",
        "sensor4 ,21.5,40,x",
        "sensor10,21.5,40,x",
        "rogue,n/a",
        "",
        ",,,",
        None,
    ],
}


@pytest.fixture(scope="module")
def known(spark):
    return Lookup(
        spark.createDataFrame(known_sensors(9), "wire_id string, sensor_id string"),
        "wire_id",
    )


def envelopes(spark, payloads):
    df = spark.createDataFrame(
        [(text, RECORDED_TIME.replace(tzinfo=UTC)) for text in payloads],
        "text string, at timestamp",
    )
    return df.selectExpr("text", "binary(text) AS payload", "at AS record_time")


def test_parses_numbers(spark):
    expected = {**VALID_NUMBERS, **dict.fromkeys(INVALID_NUMBERS)}
    parsed_df = envelopes(spark, expected).select(
        "text", wire.parse_number(F.col("text")), wire.is_number(F.col("text"))
    )
    assert_same_rows(
        parsed_df.fillna(False),
        [(text, value, value is not None) for text, value in expected.items()],
    )


def test_parses_timestamps(spark):
    expected = {**VALID_TIMESTAMPS, **dict.fromkeys(INVALID_TIMESTAMPS)}
    assert_same_rows(
        envelopes(spark, expected).select("text", wire.parse_time(F.col("text"))),
        expected.items(),
    )


def number_in_python(text: str) -> float | None:
    if re.fullmatch(r"[+-]?(NaN|Infinity)", text):
        return float(text)
    if decimal_match := re.fullmatch(r"([0-9.eE+-]+)[dDfF]?", text):
        return float(decimal_match[1])
    hex_match = re.fullmatch(r"([+-]?0[xX][0-9a-fA-F.]+[pP][+-]?[0-9]+)[dDfF]?", text)
    return hex_match and float.fromhex(hex_match[1])


def time_in_python(text: str) -> datetime | None:
    match = re.fullmatch(
        r"(\d{4})-(\d\d?)-(\d\d?) (\d\d?):(\d\d?):(\d\d?)(?:\.(\d{1,9}))?",
        text,
        re.ASCII,
    )
    return match and datetime(
        *map(int, match.groups()[:6]), int((match[7] or "").ljust(6, "0")[:6])
    )


@pytest.mark.parametrize(
    "valid, parse, in_python",
    [
        (VALID_NUMBERS, wire.parse_number, number_in_python),
        (VALID_TIMESTAMPS, wire.parse_time, time_in_python),
    ],
    ids=["numbers", "times"],
)
def test_parser_matches_python_reference_on_fuzzed_input(
    spark, valid, parse, in_python
):
    rng, expected = random.Random(0), {}
    noise = [
        "",
        "",
        *"0123456789+-.:eExXpPdDfFnNTZ_ \t\x00\x7f\x85",
        "\N{ARABIC-INDIC DIGIT FIVE}",
    ]
    for text in rng.choices(list(valid), k=30_000):
        for _ in range(2):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(noise)
                + text[position + rng.randint(0, 1) :]
            )
        try:
            expected[text] = in_python(text.strip("".join(map(chr, range(0x21)))))
        except ValueError:
            expected[text] = None
    assert_same_rows(
        envelopes(spark, expected).select("text", parse(F.col("text"))),
        expected.items(),
    )


def test_invalid_bytes_decode_to_replacement_character(spark):
    payloads_df = spark.createDataFrame(
        [(b"a\xffb",), (b"\xef\xbb\xbfa",), (b"a\xe2\x82",), (None,)], "payload binary"
    )
    decoded = [
        text
        for (text,) in collect_rows(payloads_df.select(wire.decode(F.col("payload"))))
    ]
    assert decoded == [
        "a\N{REPLACEMENT CHARACTER}b",
        "\N{BYTE ORDER MARK}a",
        "a\N{REPLACEMENT CHARACTER}",
        None,
    ]


def test_formats_numbers_in_shortest_form(spark):
    expected = {
        21.0: "21.0",
        -3.25: "-3.25",
        1e7: "1.0E7",
        2.5e-4: "2.5E-4",
        2e23: "2.0E23",
        -math.inf: "-Infinity",
    }
    values_df = spark.createDataFrame([(value,) for value in expected], "value double")
    assert_same_rows(
        values_df.select("value", wire.format_number(F.col("value"))), expected.items()
    )


def test_first_failing_check_determines_outcome(spark, known):
    expected = {
        text: outcome
        for outcome, payloads in CLIMATE_OUTCOMES.items()
        for text in payloads
    }
    messages_df = envelopes(spark, expected)
    validated_df = validate_messages(messages_df, CLIMATE, known)
    assert_same_rows(validated_df.select("text", "outcome"), expected.items())
    assert (
        validated_df.filter("outcome != 'ok'")
        .dropna("all", subset=["event_time", "temperature", "humidity"])
        .isEmpty()
    )
    expected_known = [
        (text, outcome != "unknown_sensor") for text, outcome in expected.items()
    ]
    assert_same_rows(
        identify_senders(messages_df, known).select("text", "known"), expected_known
    )


def test_climate_readings_use_record_time_as_event_time(spark, known):
    readings_df = parse_valid_readings(
        envelopes(spark, [f"sensor1,17.25,61.5,{DEVICE_TIME}"]), CLIMATE, known
    )
    assert collect_rows(readings_df.select(CLIMATE.reading_columns)) == [
        ("Sensor1", RECORDED_TIME, 17.25, 61.5)
    ]


@pytest.mark.parametrize("family", [GAS, SOIL], ids=lambda family: family.topic)
def test_gas_and_soil_readings_use_device_time_as_event_time(spark, known, family):
    payloads = [
        f"sensor1,31.5,{DEVICE_TIME}.0",
        "sensor1,31.5,never",
        "sensor1,n/a,never",
    ]
    validated_df = validate_messages(envelopes(spark, payloads), family, known).select(
        "outcome", *family.reading_columns
    )
    assert collect_rows(validated_df) == [
        ("ok", "Sensor1", DEVICE_TIME, 31.5),
        ("bad_timestamp", "Sensor1", None, None),
        ("bad_number", "Sensor1", None, None),
    ]


def test_unpublishable_readings_include_failure_reason(spark):
    rows = [
        (1, "co2", "sensor1", 1.0, None, RECORDED_TIME),
        (2, "temperature_humidity", "sensor1", 1.0, None, RECORDED_TIME),
        (3, "CO2", "sensor1", 1.0, 1.0, RECORDED_TIME),
        (4, None, None, None, None, None),
    ]
    failures_df = get_unpublishable_readings(
        spark.createDataFrame(rows, OUTGOING_SCHEMA)
    ).select("reading_id", "failure")
    assert_same_rows(
        failures_df, [(2, "null_field"), (3, "invalid_topic"), (4, "invalid_topic")]
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.sampled_from(FAMILIES),
    st.lists(st.tuples(st.floats(), st.floats(), st.datetimes()), min_size=30),
)
def test_encode_parse_round_trip_is_lossless(spark, known, family, readings):
    rows = [
        (0, family.topic, "sensor1", first, second, time.replace(tzinfo=UTC))
        for first, second, time in readings
    ]
    parsed_df = parse_valid_readings(
        encode_readings(spark.createDataFrame(rows, OUTGOING_SCHEMA)), family, known
    )
    expected = [
        ("Sensor1", time.replace(fold=0), *values[: len(family.measures)])
        for *values, time in readings
    ]
    assert repr(collect_rows(parsed_df.select(family.reading_columns))) == repr(
        expected
    )
