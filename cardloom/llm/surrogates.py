"""Column expressions that generate a surrogate value for each type of PII.

Each takes the original value, a secret ``seed`` that is its only source of randomness, and ``extra``, the number of
characters to add. ``extra`` is 0 unless the surrogates of the original length are exhausted.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    concat_ws,
    conv,
    floor,
    get,
    greatest,
    initcap,
    left,
    length,
    lit,
    lpad,
    overlay,
    pmod,
    regexp_count,
    repeat,
    reverse,
    sequence,
    split,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
)

from cardloom.llm.documents import bind_value, extract_matches
from cardloom.llm.person_names import SURNAME_RULES_BY_SCRIPT, SurnameRules

# Lowercase alphabets of the scripts whose letters are replaced with letters of the same script.
_LETTERS = (
    string.ascii_lowercase,
    "абвгдежзийклмнопрстуфхцчшщъыьэюя",
    "αβγδεζηθικλμνξοπρστυφχψω",
)
_ALPHABETS = (string.digits, *_LETTERS, *(letters.upper() for letters in _LETTERS))
# Reserved for examples by RFC 2606, so a generated address never reaches a real recipient.
_MAIL_DOMAINS = ("example.com", "example.net", "example.org")


def scrambled(value: Column, seed: Column, extra: Column) -> Column:
    """Randomize digits and letters, preserving character class, script and case. Hexadecimal stays hexadecimal."""
    padded = concat(value, repeat(lit("0"), extra))

    def replace_char(char: Column, index: Column, alphabets: Column) -> Column:
        fallback = when(char.rlike(r"[\p{L}\p{N}]"), string.ascii_lowercase).otherwise(
            char
        )
        alphabet = coalesce(
            get(F.filter(alphabets, lambda chars: chars.contains(char)), 0), fallback
        )
        return bind_value(
            alphabet,
            lambda chars: substr(
                chars, _random_index(seed, index, length(chars)) + 1, lit(1)
            ),
        )

    def replace_all_chars(alphabets: Column) -> Column:
        return concat_ws(
            "",
            transform(
                _split_characters(padded),
                lambda char, index: replace_char(char, index, alphabets),
            ),
        )

    hex_alphabets = lit([string.digits, "abcdef", "ABCDEF"])
    return bind_value(
        when(value.rlike(r"^[\p{XDigit}:-]{12,}$"), hex_alphabets).otherwise(
            lit(list(_ALPHABETS))
        ),
        replace_all_chars,
    )


def email_address(value: Column, seed: Column, extra: Column) -> Column:
    """Generate an email address at a reserved domain, preserving the format of the local part."""
    local_part = scrambled(substring_index(value, "@", 1), seed, extra)
    return concat(local_part, lit("@"), _random_choice(_MAIL_DOMAINS, seed, lit(-1)))


def phone_number(value: Column, seed: Column, extra: Column) -> Column:
    """Generate a phone number of the same length, keeping the first digit because it may be a trunk prefix."""
    return concat(left(value, lit(1)), scrambled(substr(value, lit(2)), seed, extra))


def social_security_number(value: Column, seed: Column, extra: Column) -> Column:
    """Generate a nine-digit SSN with an area number that is never issued."""
    return phone_number(overlay(value, lit("9"), 1), seed, extra)


def card_number(value: Column, seed: Column, extra: Column) -> Column:
    """Generate a card number with the same length and network digit, and a valid Luhn check digit."""

    def append_check_digit(payload: Column) -> Column:
        weighted_digits = transform(
            _split_characters(reverse(payload)),
            lambda digit, index: digit.cast("int") * (2 - index % 2),
        )
        total = aggregate(
            weighted_digits,
            lit(0),
            lambda acc, digit: acc + digit - when(digit > 9, 9).otherwise(0),
        )
        return concat(payload, pmod(-total, lit(10)).cast("string"))

    return bind_value(
        phone_number(left(value, length(value) - 1), seed, extra), append_check_digit
    )


def bank_account(value: Column, seed: Column, extra: Column) -> Column:
    """Generate an IBAN with the same country code and format, and valid check digits."""
    country = left(value, lit(2))

    def build_iban(account: Column) -> Column:
        numbers = transform(
            _split_characters(concat(account, country, lit("00"))),
            lambda char: conv(char, 36, 10),
        )
        remainder = aggregate(
            numbers, lit(0), lambda acc, number: concat(acc, number).cast("int") % 97
        )
        return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)

    return bind_value(scrambled(substr(value, lit(5)), seed, extra), build_iban)


def ipv4_address(value: Column, seed: Column, extra: Column) -> Column:
    """Generate a valid IPv4 address, preserving each octet's digit count unless such addresses are exhausted."""

    def generate_octet(original: Column, index: Column) -> Column:
        num_digits = when(extra > 0, 0).otherwise(length(original))
        min_value = lit([0, 1, 10, 100])[num_digits]
        num_values = lit([256, 9, 90, 155])[num_digits]
        return (min_value + _random_index(seed, index, num_values)).cast("string")

    return concat_ws(".", transform(split(value, r"\."), generate_octet))


def surname(value: Column, seed: Column, extra: Column) -> Column:
    """Generate a synthetic surname of similar length in the same script, feminine if the original is."""

    def generate_surname(rules: SurnameRules) -> Column:
        syllables = [
            consonant + vowel
            for consonant in rules.consonants
            for vowel in rules.vowels
        ]
        num_syllables = (
            greatest(floor(length(value) / 2).cast("int") - 1, lit(2)) + extra
        )
        stem = transform(
            sequence(lit(1), num_syllables),
            lambda index: _random_choice(syllables, seed, index),
        )
        ending = when(
            value.rlike(rules.feminine),
            _random_choice(rules.feminine_endings, seed, lit(0)),
        )
        return initcap(
            concat_ws(
                "", stem, ending.otherwise(_random_choice(rules.endings, seed, lit(0)))
            )
        )

    cases = [
        when(value.rlike(rf"^\p{{Is{script}}}"), generate_surname(rules))
        for script, rules in SURNAME_RULES_BY_SCRIPT.items()
    ]
    return coalesce(*cases, initcap(scrambled(value, seed, extra)))


def apply_mention_format(mention: Column, surrogate: Column) -> Column:
    """Replace the alphanumeric characters of ``mention`` with those of ``surrogate``, appending any left over."""

    def count_alphanumerics(text: Column) -> Column:
        return regexp_count(text, lit(r"\p{Alnum}"))

    def replace_char(char: Column, index: Column) -> Column:
        replacement = substr(
            surrogate, count_alphanumerics(left(mention, index + 1)), lit(1)
        )
        return when(char.rlike(r"\p{Alnum}"), replacement).otherwise(char)

    return concat_ws(
        "",
        transform(_split_characters(mention), replace_char),
        substr(surrogate, count_alphanumerics(mention) + 1),
    )


def _split_characters(text: Column) -> Column:
    return extract_matches(text, "(?s).")


def _random_index(seed: Column, position: Column, num_choices: Column) -> Column:
    return pmod(xxhash64(seed, position), num_choices).cast("int")


def _random_choice(options: Sequence[str], seed: Column, position: Column) -> Column:
    return split(lit(" ".join(options)), " ")[
        _random_index(seed, position, lit(len(options)))
    ]
