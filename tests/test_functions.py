"""Validate column expressions against reference values computed in Python."""

import hashlib
import math
from datetime import date
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from spanledger.functions import hexadecimal, money, time
from spanledger.functions.keccak import keccak256
from tests.rows import utc_time, values, word


@pytest.fixture
def evaluate(spark):
    def apply(column_fn, data_type, inputs):
        df = spark.createDataFrame(
            list(enumerate(inputs)), f"place int, value {data_type}"
        )
        return [
            result
            for _, result in values(df.select("place", column_fn(F.col("value"))))
        ]

    return apply


def test_word_to_digits_preserves_full_precision(evaluate):
    rng = Random(0)
    boundaries = [
        base**power + offset
        for base, power in ((2, 64), (2, 124), (10, 38), (10, 52))
        for offset in (-1, 0)
    ]
    numbers = [
        0,
        2**256 - 1,
        *boundaries,
        *(rng.getrandbits(bits) for bits in range(1, 257)),
    ]
    assert evaluate(hexadecimal.word_to_digits, "string", map(word, numbers)) == list(
        map(str, numbers)
    )


def test_malformed_or_out_of_range_hex_returns_null(evaluate):
    malformed = [None, "", "0x", "1a", "0X1a", "0xg", " 0x1", "0x1\n", "-0x1"]
    in_range = ["0x0", "0xFf", "0x" + "0" * 80 + "1", hex(2**63 - 1)]
    inputs = [
        *malformed,
        *in_range,
        hex(2**63),
        hex(10**38 - 1),
        hex(10**38),
        hex(2**128),
    ]
    expected_prefix = [None] * len(malformed) + [0, 255, 1, 2**63 - 1]
    assert evaluate(hexadecimal.hex_to_integer, "string", inputs) == [
        *expected_prefix,
        None,
        None,
        None,
        None,
    ]
    assert evaluate(hexadecimal.hex_to_decimal, "string", inputs) == [
        *expected_prefix,
        2**63,
        10**38 - 1,
        None,
        None,
    ]


def test_out_of_range_timestamps_are_null(evaluate):
    assert evaluate(hexadecimal.hex_to_timestamp, "string", ["0x3c", hex(2**62)]) == [
        utc_time("1970-01-01 00:01"),
        None,
    ]


def test_time_functions_use_utc_regardless_of_session_timezone(evaluate):
    timestamps = [
        utc_time("1969-12-31 23:59:59.5"),
        utc_time("2024-01-01"),
        utc_time("2024-03-10 05:45"),
    ]
    assert evaluate(time.utc_hour, "timestamp", timestamps) == [
        utc_time("1969-12-31 23:00"),
        timestamps[1],
        utc_time("2024-03-10 05:00"),
    ]
    assert evaluate(time.utc_date, "timestamp", timestamps) == [
        ts.date() for ts in timestamps
    ]
    assert evaluate(time.utc_week, "timestamp", timestamps) == [
        date(1969, 12, 29),
        date(2024, 1, 1),
        date(2024, 3, 4),
    ]
    shifted = evaluate(
        lambda ts: time.shift_timestamp(ts, -time.DAY), "timestamp", timestamps
    )
    assert shifted == [ts - time.DAY for ts in timestamps]


def test_to_cents_rounds_half_away_from_zero(evaluate):
    rounded = evaluate(
        money.to_cents, "double", [0.125, -0.125, 1.005, 0.004, 1e300, math.inf, None]
    )
    assert rounded == [0.13, -0.13, 1.01, 0.0, 1e300, math.inf, None]


def test_to_token_units_handles_extreme_decimals(evaluate):
    amounts = evaluate(
        lambda decimals: money.to_token_units(F.lit(Decimal(1500)), decimals),
        "int",
        [2, None, 9999, -9999],
    )
    assert amounts == [15.0, None, 0.0, None]


def test_keccak_matches_known_transfer_topic():
    topic = keccak256(b"Transfer(address,address,uint256)")
    assert topic == "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"


@pytest.mark.parametrize("length", [0, 1, 135, 136, 137, 500])
def test_keccak_differs_from_sha3_only_in_padding(length):
    message = Random(length).randbytes(length)
    assert (
        keccak256(message, padding=0x06) == "0x" + hashlib.sha3_256(message).hexdigest()
    )
