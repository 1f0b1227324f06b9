"""Free-text cleaning, and normalisation of contact details for matching."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
    when,
)

# The 29 code points treated as whitespace. Java's \s would match only six of them.
WHITE_SPACE = (
    r"\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# Characters allowed by each cleaning rule, in addition to whitespace.
LETTERS = string.ascii_letters
LETTERS_AND_DIGITS = string.ascii_letters + string.digits
ADDRESS_CHARACTERS = string.ascii_letters + string.digits + ".,"

MIN_PHONE_NUMBER_LENGTH = 7


def clean_letters(text: Column | str) -> Column:
    """Keep only ASCII letters and whitespace, preserving case, spacing and nulls."""
    return _filter_characters(text, LETTERS)


def clean_alphanumeric(text: Column | str) -> Column:
    """Keep only ASCII letters, ASCII digits and whitespace."""
    return _filter_characters(text, LETTERS_AND_DIGITS)


def clean_address(text: Column | str) -> Column:
    """Keep only ASCII letters, ASCII digits, full stops, commas and whitespace."""
    return _filter_characters(text, ADDRESS_CHARACTERS)


def comparable_email(email: Column | str) -> Column:
    """Trim spaces from an email address and lowercase its ASCII letters; return null if empty."""
    normalised = translate(trim(email), string.ascii_uppercase, string.ascii_lowercase)
    return nullif(normalised, lit(""))


def comparable_phone_number(phone_number: Column | str) -> Column:
    """Normalise a phone number to its ASCII digits; return null if there are too few."""
    digits = regexp_replace(phone_number, "[^0-9]+", "")
    return when(length(digits) >= MIN_PHONE_NUMBER_LENGTH, digits)


def words(text: Column | str) -> Column:
    """Tokenise text into lowercase runs of Unicode letters. Null text yields an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{M}]+"), 0)


def _filter_characters(text: Column | str, allowed_chars: str) -> Column:
    """Remove all characters except ``allowed_chars`` and whitespace.

    Java matches an enumerated character class with one bit lookup, but checks ranges one by one.
    Rare whitespace is therefore checked in a lookbehind, only for characters outside the allowed
    set. This is about ten times faster than a single character class.
    """
    return regexp_replace(text, f"[^{allowed_chars} ](?<![{WHITE_SPACE}])", "")
