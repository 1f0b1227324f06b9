"""Detect mentions of personal data (PII) in text using only native Spark expressions."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    coalesce,
    concat,
    flatten,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
)

from nightmart.llm.birth_dates import DATE_PATTERN, to_iso_date
from nightmart.llm.expressions import case_when, let

Gazetteer = Mapping[str, Sequence[str]]

# Common given names by gender and script. Surrogates are drawn from the original name's list.
GIVEN_NAMES: Gazetteer = {
    "female, Latin": (
        "Aisha Alice Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily Emma Fatima"
        " Hannah Isabel Jane Jennifer Jessica Julia Laura Linda Lucía Maria María Marie Mary Olivia"
        " Patricia Priya Sabine Sarah Sofia Sophie Susan Ursula"
    ).split(),
    "male, Latin": (
        "Ahmed Andreas Antonio Bob Carlos Charles Daniel David Diego François George Hans Jacques"
        " James Javier John José Joseph Juan Jürgen Klaus Louis Luis Michael Miguel Mohammed Paul"
        " Peter Pierre Rahul Richard Robert Stefan Thomas William"
    ).split(),
    "female, Cyrillic": "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    "male, Cyrillic": "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Павел Сергей".split(),
    "female, Greek": "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία".split(),
    "male, Greek": "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Χρήστος".split(),
}
# Honorifics indicate that a name follows, but are not replaced themselves.
_TITLES = (
    "Dr|Frau|Herr|Madame|Miss|Mme|Monsieur|Mr|Mrs|Ms|Prof|Señor|Señora|Sr|Sra|Srta"
)

_EMAIL_LOCAL_CHARACTER = r"[\p{L}\p{M}\p{N}._%+-]"
_EMAIL = rf"(?<!{_EMAIL_LOCAL_CHARACTER}){_EMAIL_LOCAL_CHARACTER}++@(?:[\p{{L}}\p{{N}}-]++\.){{1,8}}\p{{L}}{{2,24}}"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_CREDENTIAL_NAME = "(?i:password|passwd|secret|token|api_?key)"
_ASSIGNED = r"""["']? *[:=] *["']?"""
_KEY_CHARACTER = r"[\w+/.=-]"
_CREDENTIAL_LABEL = f"{_CREDENTIAL_NAME}{_ASSIGNED}"
# Any long labelled value is a credential, unless it is only punctuation, an email address (which
# is replaced as an email), or another credential label, as in `token: AccessToken = "..."`.
_LABELLED_CREDENTIAL = (
    rf"{_CREDENTIAL_LABEL}(?=[+/_.=-]*+\w)(?!{_EMAIL}){_KEY_CHARACTER}{{12,}}+"
    rf"(?!(?<={_CREDENTIAL_NAME}){_ASSIGNED}{_KEY_CHARACTER}{{12}})"
    rf"""(?!(?<={_CREDENTIAL_NAME}=) *["']?{_KEY_CHARACTER}{{12}})"""
)
# Vendor prefixes that identify an access key even without a label.
_KEY_PREFIXES = ("AKIA", "ghp_", "sk_live_", "xoxb-")
_KEY_PREFIX = f"(?:{'|'.join(_KEY_PREFIXES)})"
_COUNTRY_CODE = r"\+(?:[17]|\d\d)"
_NAME_WORD = r"\p{Lu}\p{Ll}[\p{L}\p{M}]*+"
_WORD_START = r"(?<![\p{L}\p{M}])"
_WORD_END = r"(?![\p{L}\p{M}])"

# Keywords that precede a date of birth. Other dates are not treated as PII.
_BIRTH_LABEL = (
    r"(?i:born(?: on)?|date of birth|birth ?date|dob|geboren(?: am)?|geburtsdatum"
    r"|n[éÉ]e? le|date de naissance|nacid[ao] el|fecha de nacimiento)(?: ?: ?| )"
)
# Street types by position (after the name, as its suffix, or before it), and connecting particles.
_STREET_TYPE_ENGLISH = "Ave|Avenue|Blvd|Boulevard|Lane|Rd|Road|Street|Terrace"
_STREET_SUFFIX_GERMAN = "allee|gasse|platz|strasse|straße|weg"
_STREET_FRENCH = "avenue|boulevard|chemin|rue"
_STREET_SPANISH = "Avenida|Calle|Paseo|Plaza"
_PARTICLE = "de|del|des|du|la|los"
# Matches the non-identifying part of a word in a street address.
STREET_WORD = f"(?i:^(?:{_STREET_TYPE_ENGLISH}|{_STREET_FRENCH}|{_STREET_SPANISH}|{_PARTICLE})|{_STREET_SUFFIX_GERMAN})$"
_HOUSE_NUMBER = r"[1-9]\d{0,4}[A-Za-z]?"
_STREET_NAME = rf"(?:(?:{_PARTICLE}) ){{0,2}}{_NAME_WORD}(?:[ -]{_NAME_WORD}){{0,2}}"
_STREET_ADDRESS = (
    r"(?=[\d\p{Lu}])(?<![\p{L}\p{N}.,-])"
    rf"(?:{_HOUSE_NUMBER} {_STREET_NAME} (?:{_STREET_TYPE_ENGLISH})"
    rf"|{_HOUSE_NUMBER},? (?i:{_STREET_FRENCH}) {_STREET_NAME}"
    rf"|\p{{Lu}}\p{{Ll}}{{2,40}}+(?<={_STREET_SUFFIX_GERMAN}) {_HOUSE_NUMBER}(?![ .-]\d{{3}})"
    rf"|(?:{_STREET_SPANISH}) {_STREET_NAME},? {_HOUSE_NUMBER}(?![ .-]\d{{3}}))"
    r"(?![\p{L}\p{N}]|[.:-]\w|@)"
)

_HEXTET = r"\p{XDigit}{1,4}"
# Full form, or compressed form starting with a global or local network prefix.
_IPV6 = (
    rf"{_HEXTET}(?::{_HEXTET}){{7}}"
    rf"|(?i:[23]\p{{XDigit}}|fd|fe)\p{{XDigit}}{{2}}(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}}"
)
_DEVICE_PATTERNS = {
    "ipv6_address": _IPV6,
    "mac_address": r"\p{XDigit}{2}(?::\p{XDigit}{2}){5}",
}
_ANY_DEVICE = (
    rf"(?<!\w)(?=\p{{XDigit}}++:)(?:{'|'.join(_DEVICE_PATTERNS.values())})(?!:?\w)"
)

_NUMBER_PATTERNS = {
    "iban": r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
    "ip_address": rf"{_OCTET}(?:\.{_OCTET}){{3}}",
    "card": r"\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "social_security": r"\d{3}-\d\d-\d{4}",
    # North American, international and local formats. Excludes round ranges such as 500-1000.
    "phone": r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}"
    r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){6,11}"
    r"|(?!\d\d0-\d\d00)[2-9]\d\d-\d{4}",
}
PATTERNS = {
    "email": _EMAIL,
    "credential": rf"{_LABELLED_CREDENTIAL}|(?<!\w){_KEY_PREFIX}[\w-]{{14,}}",
    "birth_date": rf"{_WORD_START}{_BIRTH_LABEL}{DATE_PATTERN}",
    "street_address": _STREET_ADDRESS,
    **_DEVICE_PATTERNS,
    **_NUMBER_PATTERNS,
}
_ANY_NUMBER = rf"(?=[\d(+A-Z])(?<!\w)(?<!\d[.-])(?:{'|'.join(_NUMBER_PATTERNS.values())})(?!\w|[.-]\d)"
_ANY_STRUCTURED_PII = "|".join(
    (
        PATTERNS["credential"],
        _ANY_NUMBER,
        _ANY_DEVICE,
        PATTERNS["birth_date"],
        _STREET_ADDRESS,
    )
)

# PII kinds written in digit groups, where the same number may be formatted in different ways.
_GROUPED_KINDS = ("iban", "card", "social_security", "phone")
_SEPARATORS = " .-()"


def has_mentions(text: Column, given_names: Gazetteer) -> Column:
    """Check if `split_at_mentions` would find PII. Prefilters usually skip the costly regexes."""
    has_digit_or_key_prefix = reduce(
        or_, map(text.contains, _KEY_PREFIXES), text.rlike(r"\d")
    )
    has_credential = (text.contains("=") | text.contains(":")) & text.rlike(
        _LABELLED_CREDENTIAL
    )
    return text.isNotNull() & (
        text.contains("@") & text.rlike(PATTERNS["email"])
        | when(has_digit_or_key_prefix, text.rlike(_ANY_STRUCTURED_PII)).otherwise(
            has_credential
        )
        | text.rlike(_build_person_pattern(given_names))
    )


def split_at_mentions(text: Column, given_names: Gazetteer) -> Column:
    """Split text into a struct of PII ``mentions`` and the ``gaps`` before, between and after them.

    A person's name is a known given name followed by capitalised words, or capitalised words after
    a title. Every occurrence of those words counts as a mention, so a standalone surname is found.
    """
    full_names = regexp_extract_all(text, lit(_build_person_pattern(given_names)), 1)
    name_parts = array_distinct(
        flatten(transform(full_names, lambda name: split(name, "[ -]")))
    )
    pattern = concat(
        lit(f"{PATTERNS['email']}|{_ANY_STRUCTURED_PII}"),
        lit(rf"|(?=\p{{Lu}}){_WORD_START}(?iu:"),
        array_join(array_append(name_parts, "(?!)"), "|"),
        lit(f"){_WORD_END}"),
    )
    return let(
        pattern,
        lambda regex: struct(
            regexp_extract_all(text, regex, 0).alias("mentions"),
            split(text, regex).alias("gaps"),
        ),
    )


def parse_mention(mention: Column) -> Column:
    """Parse a mention into a struct of ``kind``, ``label``, ``value`` and ``entity``.

    The label is the non-sensitive prefix: a country code, the keywords before a date of birth, or a
    credential's name and vendor prefix. The entity is the normalised value (lowercase without group
    separators, or an ISO date), so it is the same however the value is formatted.
    """
    label_pattern = (
        f"^(?:{_COUNTRY_CODE}|{_BIRTH_LABEL}|(?:{_CREDENTIAL_LABEL})?{_KEY_PREFIX}?)"
    )
    kind_cases = (
        (mention.rlike(rf"^(?:{pattern})\z"), kind)
        for kind, pattern in PATTERNS.items()
    )

    def build_struct(kind: Column) -> Column:
        label = regexp_extract(mention, label_pattern, 0)
        label = when(kind.isin("phone", "birth_date", "credential"), label).otherwise(
            ""
        )
        value = substr(mention, length(label) + 1)
        canonical = when(kind.isin(*_GROUPED_KINDS), translate(value, _SEPARATORS, ""))
        canonical = canonical.when(kind == "birth_date", to_iso_date(value))
        return struct(
            kind.alias("kind"),
            label.alias("label"),
            value.alias("value"),
            lower(coalesce(canonical, value)).alias("entity"),
        )

    return let(case_when(kind_cases, "name"), build_struct)


def is_separator(kind: Column, character: Column) -> Column:
    """Check whether a character is a group separator, which is excluded from the entity."""
    return kind.isin(*_GROUPED_KINDS) & character.isin(*_SEPARATORS)


def _build_person_pattern(given_names: Gazetteer) -> str:
    known_names = (
        "|".join(rf"\Q{name}\E" for names in given_names.values() for name in names)
        or "(?!)"
    )
    return (
        rf"(?=\p{{Lu}}){_WORD_START}(?=\p{{L}}++\.?[ -]\p{{Lu}})"
        rf"(?:(?:(?:{_TITLES})\.? ){{1,3}}+|(?=(?:{known_names})[ -]{_NAME_WORD}))"
        rf"({_NAME_WORD}(?:[ -]{_NAME_WORD}){{0,2}})"
    )
