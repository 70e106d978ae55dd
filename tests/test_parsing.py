"""Parser tests using synthetic input strings, many of them deliberately malformed."""

from datetime import date
from decimal import Decimal

import pytest

from tillwise.functions import parsing


def parse_texts(spark, parser, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", parser("text")).collect())


def test_parse_date_requires_full_match_and_valid_date(spark):
    valid = {
        "2020-03-04": date(2020, 3, 4),
        " 04/03/2020  ": date(2020, 3, 4),
        "29-02-2020": date(2020, 2, 29),
        "1582-10-10": date(1582, 10, 10),
    }
    invalid = (
        "31/02/2020",
        "29-02-1900",
        "4/3/2020",
        "2020-03-04 10:00",
        "2020-03-04\n",
        "0000-01-01",
    )
    expected = valid | dict.fromkeys([*invalid, "2020-00-10", "२०२०-०३-०४", "", None])
    assert parse_texts(spark, parsing.parse_date, expected) == expected


def test_matched_date_format_returns_first_valid_format(spark):
    def match_format(col_name):
        return parsing.matched_date_format(col_name, ["MM.dd.yyyy", "dd.MM.yyyy"])

    expected = {
        "03.04.2020": "MM.dd.yyyy",
        "13.04.2020": "dd.MM.yyyy",
        "03x04x2020": None,
    }
    assert parse_texts(spark, match_format, expected) == expected


@pytest.mark.parametrize("date_format", ["d/M/yyyy", "dd MMM yyyy", "yyyy-MM"])
def test_parse_date_rejects_unsupported_formats(spark, date_format):
    with pytest.raises(ValueError, match="exactly once"):
        parsing.parse_date("text", [date_format])


def test_parse_amount_preserves_sign_and_rounds_half_away_from_zero(spark):
    valid = {
        "₹1,25,000.50": "125000.50",
        "Rs. 499": "499",
        "-₹250": "-250",
        "+1.005 INR": "1.01",
        "-1.005": "-1.01",
        "0." + "4" * 60: "0.44",
        "999999999999999.995": "1000000000000000",
    }
    invalid = (
        "on request",
        "NaN",
        "1e3",
        "(12.00)",
        "₹\u00a0499",
        "४९९",
        "rs. 4",
        "1" * 16,
        "5.",
        "7\n",
    )
    expected = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        [*invalid, None]
    )
    assert parse_texts(spark, parsing.parse_amount, expected) == expected


def test_parse_whole_number_accepts_only_digits(spark):
    expected = {"007": 7, "9" * 18: 10**18 - 1} | dict.fromkeys(
        ["9" * 19, " 4", "-4", "4.0", ""]
    )
    assert parse_texts(spark, parsing.parse_whole_number, expected) == expected


def test_normalize_label_changes_only_case_and_ascii_spaces(spark):
    expected = {
        "  next   day ": "NEXT DAY",
        "exprès\t": "EXPRÈS\t",
        "straße": "STRASSE",
        " ": None,
    }
    assert parse_texts(spark, parsing.normalize_label, expected) == expected
