"""Pure-Python reference for pseudonymizing cards, phone numbers, IBANs and dates by scanning every text offset."""

import hashlib
import re
from datetime import date, datetime, timedelta
from functools import cache

from tests.llm.brute_force import passes_luhn

IBAN_LENGTHS = {"BE": 16, "DE": 22, "GB": 22, "NO": 15}


def feistel_encrypt(
    key: str, tweak: str, numbers: list[int], domains: list[range]
) -> list[int]:
    def digest(*parts: object) -> str:
        return hashlib.sha256(":".join(map(str, parts)).encode()).hexdigest()

    for round_no in range(10):
        seed = digest(
            key, tweak, len(numbers), round_no, *numbers[1 - round_no % 2 :: 2]
        )
        numbers = [
            (
                domain[(domain.index(n) + int(digest(seed, i)[:15], 16)) % len(domain)]
                if i % 2 == round_no % 2
                else n
            )
            for i, (n, domain) in enumerate(zip(numbers, domains))
        ]
    return numbers


def extract_digits(value: str) -> list[int]:
    return list(map(int, re.findall(r"\d", value)))


def replace_digits(value: str, digits: list[int]) -> str:
    return re.sub(r"\d", "{}", value).format(*digits)


def card(key: str, value: str) -> str | None:
    first, *body, _ = extract_digits(value)
    encrypted = feistel_encrypt(
        key, "card", [first, *body], [range(first, first + 1)] + [range(10)] * len(body)
    )
    candidates = (
        replace_digits(value, [*encrypted, check_digit]) for check_digit in range(10)
    )
    return next(filter(passes_luhn, candidates)) if passes_luhn(value) else None


def phone(key: str, value: str) -> str:
    digits = extract_digits(value)
    domains = [
        (range(2) if n < 2 else range(2, 10)) if i in (0, 3) else range(10)
        for i, n in enumerate(digits)
    ]
    return replace_digits(value, feistel_encrypt(key, "phone", digits, domains))


def iban(key: str, value: str) -> str | None:
    def is_valid(number: str) -> bool:
        return (
            int(
                "".join(
                    str(int(char, 36))
                    for char in (number[4:] + number[:4]).replace(" ", "")
                )
            )
            % 97
            == 1
        )

    account = extract_digits(value[4:])
    encrypted = feistel_encrypt(key, "iban", account, [range(10)] * len(account))
    candidates = (
        replace_digits(value, [*divmod(checksum, 10), *encrypted])
        for checksum in range(2, 99)
    )
    return next(filter(is_valid, candidates)) if is_valid(value) else None


@cache
def days_of_kind(is_early: bool) -> list[date]:
    days = (date(1800, 1, 1) + timedelta(offset) for offset in range(146_097))
    return [day for day in days if (day.day <= 12) == is_early]


def day(key: str, value: str) -> str | None:
    for date_format in ("%Y-%m-%d", "%m/%d/%Y", "%d/%m/%Y"):
        try:
            parsed = datetime.strptime(value, date_format).date()
        except ValueError:
            continue
        days = days_of_kind(parsed.day <= 12)
        width = 240 if parsed.day <= 12 else 9833
        domains = [range(len(days) // width), range(width)]
        row, column = feistel_encrypt(
            key, "date", list(divmod(days.index(parsed), width)), domains
        )
        return days[row * width + column].strftime(date_format)
    return None


PII_TYPES = [
    (r"\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}", day),
    (r"\d{16}|\d{4}([ -]\d{4}){3}", card),
    (r"\d{3} \d{3} \d{4}", phone),
    *(
        (rf"{country}\d\d( ?[A-Z0-9]){{{length - 4}}}", iban)
        for country, length in IBAN_LENGTHS.items()
    ),
]


def precedes_card(text: str) -> bool:
    match = re.match(r"(\d{4})[ -]([2-6]\d{3}([ -]\d{4}){3})\b", text)
    return bool(match) and not 2100 <= int(match[1]) < 7000 and passes_luhn(match[2])


def pseudonymize_text(key: str, text: str) -> str:
    result = ""
    while len(result) < len(text):
        pii_types = [] if precedes_card(text[len(result) :]) else PII_TYPES
        matches = (
            (re.compile(rf"\b({pattern})\b").match(text, len(result)), encrypt)
            for pattern, encrypt in pii_types
        )
        result += next(
            filter(
                None, (encrypt(key, match[0]) for match, encrypt in matches if match)
            ),
            text[len(result)],
        )
    return result
