from siltflow.functions.numbers import parse_as
from tests.support import create_df, collect_tuples

INVALID_NUMBERS = dict.fromkeys(
    [
        None,
        "",
        " 5",
        "5\n",
        "5d",
        "0x10",
        "12,50",
        "n/a",
        "true",
        "NaN",
        "Infinity",
        "５",
    ]
)


def read(spark, texts, data_type):
    df = create_df(spark, "text string", [(text,) for text in texts])
    return dict(collect_tuples(df.select("text", parse_as("text", data_type))))


def test_parse_bigint_rejects_overflow_decimal_points_and_exponents(spark):
    expected = {
        "7": 7,
        "-7": -7,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "7.0": None,
        "7e0": None,
    } | INVALID_NUMBERS
    assert read(spark, expected, "bigint") == expected


def test_parse_double_accepts_only_finite_decimals(spark):
    expected = {
        "7": 7.0,
        "-12.5": -12.5,
        "1e2": 100.0,
        ".5": 0.5,
        "1e999": None,
    } | INVALID_NUMBERS
    assert read(spark, expected, "double") == expected
