"""Spark SQL expressions for keyed surrogates that preserve an entity's type, script and format."""

import hashlib
import hmac
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    create_map,
    element_at,
    format_string,
    get,
    initcap,
    left,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    repeat,
    reverse,
    rtrim,
    sha2,
    split,
    substr,
    substring_index,
    transform,
    try_element_at,
    unhex,
    upper,
    when,
    xxhash64,
    year,
    zip_with,
)

from nightmart.llm.birth_dates import permute_date_within_year, format_date_like
from nightmart.llm.expressions import case_when, let, prefix_sums, total
from nightmart.llm.personal_data import STREET_WORD, Gazetteer, is_separator


def _character_range(first: str, last: str) -> str:
    return "".join(map(chr, range(ord(first), ord(last) + 1)))


# A character is replaced from the first alphabet whose pattern it matches; vowels map to vowels.
_ALPHABETS = {
    r"\p{Nd}": string.digits,
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    r"\p{IsLatin}": "bcdfghklmnprstvz",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфхш",
    "[αεηιουωάέήίόύώ]": "αεηιο",
    r"\p{IsGreek}": "βγδθκλμνπρτφχ",
    r"\p{IsHebrew}": _character_range("א", "י"),
    r"\p{IsArabic}": _character_range("ت", "غ"),
    r"[\p{IsDevanagari}&&\p{L}]": _character_range("क", "न"),
    r"[\p{IsThai}&&\p{L}]": _character_range("ก", "ฮ"),
    r"\p{IsHiragana}": _character_range("か", "も"),
    r"\p{IsKatakana}": _character_range("カ", "モ"),
    r"\p{IsHan}": _character_range("一", "仿"),
    r"\p{IsHangul}": _character_range("가", "곿"),
    r"\p{L}": string.ascii_lowercase,
}
_HEX_ALPHABETS = {"[0-9]": string.digits, "[a-f]": "abcdef"}
# Name suffixes that indicate gender.
_GENDERED_ENDING = (
    "(?<=..)(?:dóttir|son|ová|sk[ai]|[ое]ва?|ина?|ская|ский|ου|ος|ης|[aoаяαη])$"
)
_ATTEMPTS_PER_FORMAT = 4


def keyed_hash(key: bytes, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA-256 of a string column."""
    padded_key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    digest = unhex(sha2(concat(inner_key, message.cast("binary")), 256))
    return sha2(concat(outer_key, digest), 256)


def build_given_name_swaps(key: bytes, given_names: Gazetteer) -> dict[str, str]:
    """Map each lowercased given name to the next in its list, ordered cyclically by keyed hash."""
    swaps = {}
    for names in given_names.values():
        cycle = sorted(
            map(str.lower, names), key=lambda n: hmac.digest(key, n.encode(), "sha256")
        )
        swaps |= zip(cycle, cycle[1:] + cycle[:1])
    if len(swaps) < sum(map(len, given_names.values())) or any(
        a == b for a, b in swaps.items()
    ):
        raise ValueError(
            "Every list needs two names or more, and no name may come twice"
        )
    return swaps


def permute_entity(
    key: bytes, kind: Column, entity: Column, name_swaps: dict[str, str]
) -> Column:
    """Return the surrogate for a known given name or a valid date, or null for any other entity.

    A large corpus contains all of these values, leaving none unused, so they are permuted instead.
    A date stays within its year, which preserves the person's age.
    """
    name_map = create_map(*(lit(name) for pair in name_swaps.items() for name in pair))
    date = entity.try_cast("date")
    permuted_date = permute_date_within_year(
        date, keyed_hash(key, concat_ws(" ", kind, year(date)))
    )
    return case_when(
        [
            (
                kind == "name",
                try_element_at(name_map.cast("map<string, string>"), entity),
            ),
            (kind == "birth_date", permuted_date.cast("string")),
        ]
    )


def propose_surrogate(key: bytes, kind: Column, entity: Column, attempt: int) -> Column:
    """Generate a candidate surrogate for an entity, with a different seed for each ``attempt``.

    A format can run out of unused values, so it grows by one character after every fourth attempt.
    """
    extra_length = attempt // _ATTEMPTS_PER_FORMAT

    def left_pad(value: Column) -> Column:
        return concat(repeat(left(value, lit(1)), extra_length), value)

    def generate_candidate(seed: Column) -> Column:
        local_part, domain = (substring_index(entity, "@", side) for side in (1, -1))
        candidates_by_kind = {
            "email": concat(
                _randomize_characters(
                    concat(local_part, lit("0" * extra_length)), seed
                ),
                lit("@"),
                let(
                    keyed_hash(key, domain),
                    lambda domain_seed: _randomize_stem(
                        r"\.[^.]+$", domain, domain_seed
                    ),
                ),
            ),
            "name": _randomize_stem(_GENDERED_ENDING, left_pad(entity), seed),
            "credential": when(
                entity.rlike("^[0-9a-f]+$"),
                _randomize_characters(left_pad(entity), seed, _HEX_ALPHABETS),
            ).otherwise(
                _randomize_characters(concat(entity, lit("0" * extra_length)), seed)
            ),
            "ip_address": _generate_ip_address(
                entity, seed, keep_widths=not extra_length
            ),
            "ipv6_address": _generate_device_address(
                concat(entity, lit("0" * extra_length)), seed
            ),
            "mac_address": _generate_device_address(entity, seed),
            "street_address": _generate_street_address(key, entity, seed, extra_length),
            "card": _generate_card_number(left_pad(entity), seed),
            "iban": _generate_iban(
                left(entity, lit(2)), left_pad(substr(entity, lit(5))), seed
            ),
        }
        cases = ((kind == name, value) for name, value in candidates_by_kind.items())
        return case_when(cases, _generate_phone_number(left_pad(entity), seed))

    return let(
        keyed_hash(key, concat_ws(" ", kind, lit(attempt), entity)), generate_candidate
    )


def format_surrogate(kind: Column, original: Column, surrogate: Column) -> Column:
    """Format a surrogate to match the field order, grouping and case of the original value."""

    def match_case(old: Column, new: Column) -> Column:
        cases = [(old == lower(old), new), (old == upper(old), upper(new))]
        return case_when(cases, initcap(new))

    case_matched = array_join(
        zip_with(split(original, " "), split(surrogate, " "), match_case), " "
    )
    cases = [
        (kind == "birth_date", format_date_like(original, surrogate)),
        (kind == "street_address", case_matched),
    ]
    return case_when(cases, _format_by_character(kind, original, surrogate))


def _format_by_character(kind: Column, original: Column, surrogate: Column) -> Column:
    def apply_format(old_chars: Column, new_chars: Column) -> Column:
        def format_character(char: Column, position: Column) -> Column:
            replacement = coalesce(get(new_chars, position - 1), lit(""))
            cases = [
                (is_separator(kind, char), char),
                (char != lower(char), upper(replacement)),
            ]
            return case_when(cases, replacement)

        def build_string(positions: Column) -> Column:
            extra_chars = substr(surrogate, element_at(positions, -1) + 1)
            return concat(
                array_join(zip_with(old_chars, positions, format_character), ""),
                extra_chars,
            )

        is_replaceable = transform(
            old_chars, lambda char: (~is_separator(kind, char)).cast("int")
        )
        return let(prefix_sums(is_replaceable), build_string)

    return let(
        split(original, ""),
        lambda old: let(split(surrogate, ""), lambda new: apply_format(old, new)),
    )


def _random_int(
    upper_bound: Column | int, seed: Column, position: Column | int
) -> Column:
    return pmod(xxhash64(seed, lit(position)), lit(upper_bound)).cast("int")


def _random_character(alphabet: str, seed: Column, position: Column | int) -> Column:
    return substr(lit(alphabet), _random_int(len(alphabet), seed, position) + 1, lit(1))


def _randomize_characters(
    value: Column, seed: Column, alphabets: dict[str, str] = _ALPHABETS
) -> Column:
    """Randomize every letter and digit, preserving punctuation."""

    def replace_character(char: Column, position: Column) -> Column:
        cases = (
            (char.rlike(pattern), _random_character(alphabet, seed, position))
            for pattern, alphabet in alphabets.items()
        )
        return case_when(cases, char)

    return array_join(transform(split(value, ""), replace_character), "")


def _randomize_stem(suffix_pattern: str, value: Column, seed: Column) -> Column:
    stem = regexp_replace(value, suffix_pattern, "")
    return concat(
        _randomize_characters(stem, seed), regexp_extract(value, suffix_pattern, 0)
    )


def _randomize_digits(value: Column, seed: Column) -> Column:
    return _randomize_characters(value, seed, {"[0-9]": string.digits})


def _generate_phone_number(digits: Column, seed: Column) -> Column:
    """Randomize a phone number, keeping a leading zero but never adding a prefix such as 0 or 1."""
    first_digit = when(digits.startswith("0"), "0").otherwise(
        _random_character("2345678", seed, -1)
    )
    return concat(first_digit, _randomize_digits(substr(digits, lit(2)), seed))


def _generate_ip_address(address: Column, seed: Column, keep_widths: bool) -> Column:
    def randomize_octet(octet: Column, position: Column) -> Column:
        width = length(octet) if keep_widths else lit(0)
        min_value = get(lit([0, 0, 10, 100]), width)
        range_size = get(lit([256, 10, 90, 156]), width)
        return (min_value + _random_int(range_size, seed, position)).cast("string")

    return array_join(transform(split(address, r"\."), randomize_octet), ".")


def _generate_device_address(address: Column, seed: Column) -> Column:
    """Randomize an IPv6 or MAC address, preserving the first group, which identifies its type."""
    prefix = substring_index(address, ":", 1)
    return concat(
        prefix,
        _randomize_characters(
            substr(address, length(prefix) + 1), seed, _HEX_ALPHABETS
        ),
    )


def _generate_street_address(
    key: bytes, address: Column, seed: Column, extra_length: int
) -> Column:
    """Randomize a street address, preserving the street type.

    The new street name is seeded by the original name alone, so neighbours stay on the same street.
    """

    def randomize_word(word: Column) -> Column:
        padded_tail = concat(lit("0" * extra_length), substr(word, lit(2)))
        house_number = concat(
            _random_character("123456789", seed, -1),
            _randomize_characters(padded_tail, seed, _HEX_ALPHABETS),
        )
        name = rtrim(word, lit(","))
        street = let(
            keyed_hash(key, name),
            lambda name_seed: _randomize_stem(STREET_WORD, word, name_seed),
        )
        return when(word.rlike(r"^\d"), house_number).otherwise(street)

    return array_join(transform(split(address, " "), randomize_word), " ")


def _generate_card_number(number: Column, seed: Column) -> Column:
    """Randomize a card number, preserving its network and whether it passes the Luhn check."""
    middle_digits = _randomize_digits(substr(number, lit(3)), seed)

    def append_check_digit(payload: Column) -> Column:
        check_digit = pmod(
            _luhn_sum(number) - _luhn_sum(concat(payload, lit("0"))), lit(10)
        )
        return concat(payload, check_digit.cast("int").cast("string"))

    return let(concat(left(number, lit(1)), middle_digits), append_check_digit)


def _luhn_sum(number: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        value = digit.cast("int") * (1 + position % 2)
        return value - when(value > 9, 9).otherwise(0)

    return total(transform(reverse(split(number, "")), weight_digit))


def _generate_iban(country: Column, account: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country code and bank letters, and valid mod-97 check digits."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    def build_iban(bban: Column) -> Column:
        remainder = aggregate(
            split(concat(bban, country, lit("00")), ""), lit(0), update_remainder
        )
        return concat(country, format_string("%02d", 98 - remainder), bban)

    return let(_randomize_digits(account, seed), build_iban)
