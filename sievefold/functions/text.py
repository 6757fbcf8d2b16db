"""Expressions that extract features from free text."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from sievefold.functions.numbers import finite

NON_WHITESPACE_PATTERN = r"\P{IsWhite_Space}+"
LETTERS_PATTERN = "[a-z]+"
# Stricter than Spark's casts, which also accept forms such as '12D', '0x1p3' and 'NaN'.
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"


def equality_flag(text: Column, value: str) -> Column:
    """Return 1 if the text equals `value`, otherwise 0 (including for null)."""
    return text.eqNullSafe(value).cast("int")


def fill_constant(text: Column, value: str) -> Column:
    """Replace null text with `value`."""
    return F.coalesce(text, F.lit(value))


def leading_field(text: Column, separator: str = ",") -> Column:
    """Return the untrimmed text before the first separator, or the whole text if there is none."""
    return F.substring_index(text, separator, 1)


def first_character(text: Column) -> Column:
    """Return the first code point, even if it is whitespace, or null for empty text."""
    return F.when(text != "", F.substring(text, 1, 1))


def split_on_whitespace(text: Column) -> Column:
    """Split the text into non-empty tokens on Unicode whitespace."""
    return F.regexp_extract_all(text, F.lit(NON_WHITESPACE_PATTERN), 0)


def letter_tokens(text: Column) -> Column:
    """Extract the distinct lowercased runs of ASCII letters. Null text yields an empty array."""
    # Unlike `lower`, this does not map non-ASCII characters, such as the Kelvin sign, to ASCII.
    lowercased = F.translate(fill_constant(text, ""), ascii_uppercase, ascii_lowercase)
    return F.array_distinct(F.regexp_extract_all(lowercased, F.lit(LETTERS_PATTERN), 0))


def parse_double(text: Column) -> Column:
    """Parse an ASCII decimal number as a double, returning null if it is malformed or not finite."""
    return finite(F.when(text.rlike(DECIMAL_PATTERN), text).cast("double"))


def parse_integer(text: Column, integer_type: str) -> Column:
    """Parse the text as `integer_type`, returning null if it is malformed or out of range."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(integer_type))


def extract_serial_number(tokens: Column) -> Column:
    """Extract the serial number from a code tokenized by `split_on_whitespace`, such as 250 from 'B/7 250'.

    With two or three tokens, the number is the last token, after a prefix. Otherwise it is the first.
    """
    num_tokens = F.size(tokens)
    return parse_double(
        F.get(tokens, F.when(num_tokens.isin(2, 3), num_tokens - 1).otherwise(0))
    )
