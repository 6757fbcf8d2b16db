import math

import pytest
from pyspark.sql import functions as F

from sievefold.functions import numbers, text, vectors
from sievefold.session import create_local_dataframe


@pytest.fixture
def apply(spark):
    def run(function, values, column_type="string"):
        df = create_local_dataframe(
            spark, enumerate(values), f"place int, x {column_type}"
        )
        return [
            result
            for _, result in sorted(df.select("place", function(F.col("x"))).collect())
        ]

    return run


def test_extract_serial_number(apply):
    expected = {
        "1000": 1000,
        "B/7 250": 250,
        "XY/Z 2. 4500": 4500,
        "7 A B 9": 7,
        "77.": 77,
        "-2.5e3": -2500,
        "A\N{NO-BREAK SPACE}8": 8,
        "OPEN": None,
        "12D": None,
        "NaN": None,
        "1e999": None,
        " ": None,
        None: None,
    }
    assert apply(
        lambda x: text.extract_serial_number(text.split_on_whitespace(x)), expected
    ) == list(expected.values())


def test_letter_tokens_are_distinct_lower_case_ascii(apply):
    tickets = ["K.k.M. 12", "FÖRV 1", "\N{KELVIN SIGN}", None]
    assert apply(text.letter_tokens, tickets) == [["k", "m"], ["f", "rv"], [], []]


def test_leading_field_is_not_trimmed(apply):
    assert apply(text.leading_field, [" van Poe , D, E", "Solo", ",x", None]) == [
        " van Poe ",
        "Solo",
        "",
        None,
    ]


def test_first_character_is_a_whole_code_point(apply):
    non_bmp_char = "\N{GOTHIC LETTER AHSA}"
    assert apply(text.first_character, [f"{non_bmp_char}1", " C", "", None]) == [
        non_bmp_char,
        " ",
        None,
        None,
    ]


def test_equality_flag_is_exact_and_never_null(apply):
    assert apply(
        lambda x: text.equality_flag(x, "male"), ["male", "Male", "male ", None]
    ) == [1, 0, 0, 0]


def test_parse_integer_returns_null_for_decimals_and_overflow(apply):
    assert apply(
        lambda x: text.parse_integer(x, "int"), ["+7", "2.0", "3000000000"]
    ) == [7, None, None]


def test_finite_and_positive_log10(apply):
    values = [1000.0, 0.0, -1.0, math.nan, math.inf, -math.inf, None]
    assert apply(numbers.finite, values, "double") == [
        1000,
        0,
        -1,
        None,
        None,
        None,
        None,
    ]
    assert apply(numbers.positive_log10, values[:3], "double") == [3, None, None]


@pytest.mark.parametrize(
    ("f_value", "between", "within", "p_value"),
    [
        (4.9646, 1, 10, 0.05),
        (3.4928, 2, 20, 0.05),
        (2.5586, 9, 120, 0.01),
        (3.8415, 1, 10**9, 0.05),
        (0.4549, 1, 10**9, 0.5),
        (3.8415, 1, 10**12, 0.05),
        (0.0, 1, 5, 1.0),
        (math.inf, 1, 5, 0.0),
    ],
)
def test_f_tail_matches_published_critical_values(
    apply, f_value, between, within, p_value
):
    actual = apply(
        lambda x: numbers.f_tail_probability(x, F.lit(between), F.lit(within)),
        [f_value, None],
        "double",
    )
    assert actual == [pytest.approx(p_value, rel=2e-4), None]


def test_vector_functions(apply):
    logits = [[1.0, 3.0, 3.0], [2000.0, 0.0, -2000.0]]
    assert apply(vectors.argmax, logits, "array<float>") == [1, 0]
    losses = apply(lambda x: vectors.cross_entropy(x, F.lit(2)), logits, "array<float>")
    assert losses == pytest.approx([math.log(2 + math.exp(-2)), 4000])
    assert apply(lambda x: vectors.scale_vector(x, 4), [[0, 1, 4]], "array<int>") == [
        [0, 0.25, 1]
    ]
    validity_cases = [
        [1.0, 2.0],
        [1.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        None,
    ]
    assert (
        apply(lambda x: vectors.is_valid_vector(x, 2), validity_cases, "array<float>")
        == [True] + [False] * 5
    )
