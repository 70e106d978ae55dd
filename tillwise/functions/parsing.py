"""Strict parsers for manually entered text. Invalid values return null instead of raising."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.functions.measures import AMOUNT, as_column

# Date formats used by sellers, in order of precedence.
DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy", "dd-MM-yyyy")

# Currency symbols used by sellers for rupee amounts.
CURRENCY_SYMBOLS = ("₹", "Rs.", "INR")

# Regex for each date format field. Year 0000 is invalid.
_DATE_FIELD_PATTERNS = {"yyyy": "(?!0000)[0-9]{4}", "MM": "[0-9]{2}", "dd": "[0-9]{2}"}


def _anchor_pattern(pattern: str) -> str:
    return rf"\A{pattern}\z"


def _parse_date_with_format(text: Column | str, date_format: str) -> Column:
    pattern = re.escape(date_format)
    for field, field_pattern in _DATE_FIELD_PATTERNS.items():
        if date_format.count(field[0]) != len(field) or field not in date_format:
            raise ValueError(
                f"{date_format!r} must have each of yyyy, MM and dd exactly once"
            )
        pattern = pattern.replace(field, field_pattern)
    # Reordering the fields and casting is several times faster than Spark's pattern parser.
    trimmed = F.trim(text)
    fields = [
        trimmed.substr(date_format.index(field) + 1, len(field))
        for field in _DATE_FIELD_PATTERNS
    ]
    return F.when(
        trimmed.rlike(_anchor_pattern(pattern)),
        F.concat_ws("-", *fields).try_cast("date"),
    )


def parse_date(text: Column | str, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a date using the first format that matches the whole string and gives a valid date."""
    return F.coalesce(
        *[_parse_date_with_format(text, date_format) for date_format in formats]
    )


def matched_date_format(
    text: Column | str, formats: Sequence[str] = DATE_FORMATS
) -> Column:
    """Return the format that :func:`parse_date` uses to parse the text."""
    return F.coalesce(
        *[
            F.when(_parse_date_with_format(text, fmt).isNotNull(), fmt)
            for fmt in formats
        ]
    )


def parse_amount(text: Column | str, marks: Sequence[str] = CURRENCY_SYMBOLS) -> Column:
    """Parse a signed amount, rounding half up to two decimal places.

    Commas, spaces and the currency symbols in ``marks`` are stripped. Symbols are removed as whole
    tokens: dropping every non-digit would read ``Rs. 499`` as 0.499 and lose the sign of ``-250``.
    """
    cleaned = F.regexp_replace(text, "|".join([*map(re.escape, marks), "[, ]"]), "")
    return F.regexp_extract(
        cleaned, _anchor_pattern(r"[+-]?[0-9]{1,15}(\.[0-9]+)?"), 0
    ).try_cast(AMOUNT)


def parse_whole_number(text: Column | str) -> Column:
    """Parse an ID or count consisting of 1 to 18 ASCII digits as a bigint."""
    digits = as_column(text)
    return F.when(
        digits.rlike(_anchor_pattern("[0-9]{1,18}")), digits.try_cast("bigint")
    )


def normalize_label(text: Column | str) -> Column:
    """Trim, collapse repeated spaces and convert to uppercase. Empty results become null."""
    return F.nullif(F.upper(F.regexp_replace(F.trim(text), " {2,}", " ")), F.lit(""))
