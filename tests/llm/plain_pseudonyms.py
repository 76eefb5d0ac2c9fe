"""Pure-Python reference implementation for pseudonymizing a single value of a known PII type."""

import hashlib
import re
from datetime import date, timedelta
from functools import cache

ALL_DAYS = [date(1900, 1, 1) + timedelta(offset) for offset in range(73_049)]


def sha256_hex(*parts):
    return hashlib.sha256("|".join(map(str, parts)).encode()).hexdigest()


def derive_key(secret, pii_type):
    return f"pseudonym-key-{sha256_hex(secret)}|{pii_type}"


def permute(values, alphabets, key):
    state = [
        alphabet.index(value) for value, alphabet in zip(values, alphabets, strict=True)
    ]
    for round_number in range(1, 11):
        round_hash = sha256_hex(
            key, round_number, len(state), *state[1 - round_number % 2 :: 2]
        )
        for index in range(round_number % 2, len(state), 2):
            state[index] = (
                state[index] + int(sha256_hex(round_hash, index)[:15], 16)
            ) % len(alphabets[index])
    return [
        alphabet[position] for position, alphabet in zip(state, alphabets, strict=True)
    ]


def replace_matches(value, pattern, replacements):
    remaining = iter(replacements)
    return re.sub(pattern, lambda _: str(next(remaining)), value)


def permute_alphanumerics(value, key):
    chars = re.findall("[0-9A-Za-z]", value)
    alphabets = (
        "0123456789",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        "abcdefghijklmnopqrstuvwxyz",
    )
    return replace_matches(
        value,
        "[0-9A-Za-z]",
        permute(
            chars,
            [alphabet for char in chars for alphabet in alphabets if char in alphabet],
            key,
        ),
    )


def email(value, key):
    local_part, domain = value.split("@")
    *labels, tld = domain.split(".")
    new_labels = (permute_alphanumerics(label, f"{key}|domain") for label in labels)
    return (
        permute_alphanumerics(local_part, f"{key}|local")
        + "@"
        + ".".join([*new_labels, tld])
    )


def extract_digits(value):
    return [int(digit) for digit in re.findall(r"\d", value)]


def card(value, key):
    first_digit, *middle_digits, _ = extract_digits(value)
    payload = [
        first_digit,
        *permute(middle_digits, [range(10)] * len(middle_digits), key),
    ]
    luhn_sum = sum(
        sum(divmod(digit * (2 - position % 2), 10))
        for position, digit in enumerate(reversed(payload))
    )
    return replace_matches(value, r"\d", [*payload, -luhn_sum % 10])


def iban(value, key):
    account = permute_alphanumerics(value[4:], key)
    checksum_input = int(
        "".join(
            str(int(char, 36)) for char in account.replace(" ", "") + value[:2] + "00"
        )
    )
    return f"{value[:2]}{98 - checksum_input % 97:02}{account}"


def ssn(value, key):
    valid_ranges = [
        [area for area in range(1, 900) if area != 666],
        range(1, 100),
        range(1, 10_000),
    ]
    return "{:03}-{:02}-{:04}".format(
        *permute(list(map(int, value.split("-"))), valid_ranges, key)
    )


def phone(value, key):
    valid_ranges = [range(2 if position in (0, 3) else 0, 10) for position in range(10)]
    return replace_matches(
        value,
        r"\d",
        extract_digits(value)[:-10]
        + permute(extract_digits(value)[-10:], valid_ranges, key),
    )


def international_phone(value, key):
    code_length = 1 if value[1] in "17" else 2
    country_code = extract_digits(value)[:code_length]
    national_number = extract_digits(value)[code_length:]
    return replace_matches(
        value,
        r"\d",
        country_code
        + permute(national_number, [range(10)] * len(national_number), key),
    )


def ip_address(value, key):
    octets = list(map(int, value.split(".")))
    octet_ranges = [
        span
        for octet in octets
        for span in (range(10), range(10, 100), range(100, 256))
        if octet in span
    ]
    return replace_matches(value, r"\d+", permute(octets, octet_ranges, key))


@cache
def other_days(key):
    """Map every date in ``ALL_DAYS`` to its pseudonymized date."""
    days_by_column_count, pseudonyms = {}, {}
    for day in ALL_DAYS:
        days_by_column_count.setdefault(
            7 if (day.month, day.day) == (2, 29) else 144 if day.day <= 12 else 221, []
        ).append(day)
    for column_count, days in days_by_column_count.items():
        for index, day in enumerate(days):
            row, column = permute(
                divmod(index, column_count),
                [range(len(days) // column_count), range(column_count)],
                key,
            )
            pseudonyms[day] = days[row * column_count + column]
    return pseudonyms


REFERENCE_RULES = {
    rule.__name__: rule
    for rule in (email, card, iban, ssn, phone, international_phone, ip_address)
}
