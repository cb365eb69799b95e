"""Column expression tests on hand-picked values. Malformed inputs and bank details are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.functions import (
    invoice_numbers,
    numbers,
    payments,
    people,
    players,
    text,
    times,
)
from tests.builders import make_df

CASES = {
    numbers.parse_price: {
        "6,40": Decimal("6.40"),
        " +2.5 ": Decimal("2.50"),
        "1,005": Decimal("1.01"),
        "-1,005": Decimal("-1.01"),
        "0,004" + "9" * 50: Decimal("0.00"),
        "0" * 50 + "1": Decimal("1.00"),
        "9999999999999999,994": Decimal("9999999999999999.99"),
        **dict.fromkeys(
            ["9999999999999999,995", "9" * 50, "1.234,50", "2,", "1e2", "2\n", ""]
        ),
    },
    numbers.parse_quantity: {
        "2": 2,
        " 2.0 ": 2,
        "-1.9999999999": -1,
        "-0.5": 0,
        "+" + "0" * 50 + "7": 7,
        "-2147483648.9": -(2**31),
        **dict.fromkeys(
            ["2147483648", "1,5", "x", ".5", "\t2", "٣", " ", "+", "-", ".", None]
        ),
    },
    numbers.comparable_text: {
        "2.0": "2",
        " +02.50 ": "2.5",
        "100": "100",
        "100.00": "100",
        "-0.0": "0",
        "-00.010": "-0.01",
        **{value: value for value in ["2,0", "2.", "1.2.0", " a ", "2.0\n", "", None]},
    },
    times.parse_purchase_time: {
        "17.08.2024 19:05": datetime(2024, 8, 17, 19, 5),
        "1.2.2024 3:4": datetime(2024, 2, 1, 3, 4),
        "31.03.2024 02:30": datetime(2024, 3, 31, 2, 30),
        "10.10.1582 00:00": datetime(1582, 10, 10),
        **dict.fromkeys(
            ["31.02.2024 09:05", "1.1.2024 24:00", "1.1.2024 1:60", "1.1.0000 1:00"]
        ),
        **dict.fromkeys(
            ["2024-08-17 19:30", "1.1.2024", "1.1.2024 1:00:00", " 1.1.2024 1:00"]
        ),
    },
    times.parse_clock_time: {
        "18:30 Uhr": "18:30:00",
        "7:5 Uhr": "07:05:00",
        **dict.fromkeys(["24:00 Uhr", "18:60 Uhr", "18:30", "18:30 Uhr ", "18:30 uhr"]),
    },
    times.first_printed_day: {
        "Getränke vom 16.04.2023 und 17.04.2023": date(2023, 4, 16),
        **dict.fromkeys(
            ["31.04.2023 oder 30.04.2023", "6.4.2023", "01.01.0000", "Beitrag", None]
        ),
    },
    people.clean_postcode: {
        "01067": "01067",
        " 80331.0 ": "80331",
        "1.0.0": "1.0",
        None: None,
    },
    people.clean_phone: {"000 / 12-34": "00012-34", "0001234": "0001234"},
    people.salutation: {"Männlich": "Herr", "männlich": "Frau", None: "Frau"},
    people.fold_name: {"JÖRG von Groß-Süd": "joergvongrosssued", "Émile": "émile"},
    players.given_name: {
        "Kim von Groß": "Kim",
        "Kim\N{NO-BREAK SPACE}Groß": "Kim",
        **dict.fromkeys(["Kim", "Kim  ", " Kim Groß", ""]),
    },
    players.family_name: {
        "Kim von Groß ": "von Groß ",
        "A  B- C": "B-C",
        "A B\nC": "B\nC",
    },
    invoice_numbers.sequence_of: {
        "2025-1": 1,
        "2024-100000": 100000,
        "2024-0630-S": 630,
        "2024-000": 0,
        "2024-0" + "9" * 18: 10**18 - 1,
        **dict.fromkeys(["2024-1" + "0" * 18, " 2024-1", "R-9999", "2024/1", None]),
    },
    payments.compact_iban: {"gb82 west 1234": "GB82WEST1234", "ß ä": "ßä", " ": None},
    payments.is_sound_iban: {
        "GB82WEST12345698765432": True,
        **dict.fromkeys(
            ["GB82WEST12345698765433", "GB82WEST-12345698765432", "AA75", None], False
        ),
    },
}


def evaluate(spark, function, values) -> list:
    df = make_df(spark, [(value,) for value in values], "value string")
    return (
        df.select(function(F.col("value")).alias("result"))
        .toArrow()["result"]
        .to_pylist()
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", CASES)
def test_expression(spark, configure, function, ansi):
    configure(
        {"spark.sql.ansi.enabled": ansi, "spark.sql.session.timeZone": "Europe/Berlin"}
    )
    expected = CASES[function]
    assert (
        dict(zip(expected, evaluate(spark, function, expected), strict=True))
        == expected
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.from_regex(r" ?[+-]?[019]{1,3}(\.[019]{1,3})? ?", fullmatch=True),
        min_size=40,
    )
)
def test_normalized_numbers_match_iff_values_are_equal(spark, numeric_strings):
    normalized = evaluate(spark, numbers.comparable_text, numeric_strings)
    assert list(map(Decimal, normalized)) == list(map(Decimal, numeric_strings))
    assert len(set(normalized)) == len(set(map(Decimal, numeric_strings)))


def test_fingerprint_distinguishes_field_boundaries_and_nulls(spark):
    pairs = [
        ("ab", "c"),
        ("a", "bc"),
        ("abc", ""),
        ("abc", None),
        (None, "abc"),
        ("þ", "abc"),
    ]
    df = make_df(spark, pairs * 2, "a string, b string")
    assert df.select(text.fingerprint(df.a, df.b)).distinct().count() == len(pairs)
