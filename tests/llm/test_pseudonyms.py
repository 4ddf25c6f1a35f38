"""Tests for consistent, format-preserving pseudonymization. All numbers, addresses and secrets are fictitious."""

import random
import re
import unicodedata
from datetime import date, datetime

from pyspark.sql import functions as F

from tests.llm.brute_force import passes_luhn
from tests.llm.corpora import documents, generate_text
from tests.llm.plain_pseudonyms import pseudonymize_text
from tidecast.llm.pseudonyms import Feistel, pseudonymize

VALID_PII = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "+1 (415) 555-0132": "american_phone",
    "415.555.0132": "american_phone",
    "+44 20 7946 0958": "international_phone",
    "219-09-9999": "social_security",
    "192.0.2.17": "ip_address",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "Jo.Doe42@example.com": "email",
    "2020-02-29": "date",
    "29.02.2020": "date",
    "02/29/2020": "date",
    "February 29, 2020": "date",
}
INVALID_PII = [
    "4111111111111112",
    "666-12-3456",
    "192.0.2.256",
    "1.2.3.4.5",
    "GB83 WEST 1234 5698 7654 32",
    "2021-02-29",
    "id4111111111111111",
    "Version 2.0, 3 @ 4",
    "",
    None,
]


def shape(value: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", value)))


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def test_pseudonyms_are_consistent_reversible_and_format_preserving(spark):
    combined_text = (
        f"{generate_text(1, 30_000)} ({'; '.join(VALID_PII)}) on 2020-02-29T10:00."
    )
    texts = [*VALID_PII, *INVALID_PII, combined_text]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[0])]
    result = pseudonymize(documents(spark, rows), "one secret").collect()
    assert len(result) == len(rows)
    rows_by_text = {texts[row.doc_id or 0]: row for row in result}
    pseudonymized = {text: row.text for text, row in rows_by_text.items()}

    for text in INVALID_PII:
        assert rows_by_text[text][1:] == (text, 0, [])
    for text, kind in VALID_PII.items():
        assert rows_by_text[text].kinds == [kind] and pseudonymized[text] != text
        assert shape(pseudonymized[text]) == shape(text) or text.startswith("February")
    assert (
        pseudonymized[combined_text]
        == f"{generate_text(1, 30_000)} ({'; '.join(map(pseudonymized.get, VALID_PII))}) on {pseudonymized['2020-02-29']}T10:00."
    )

    assert extract_digits(pseudonymized["4111111111111111"]) == extract_digits(
        pseudonymized["4111 1111 1111 1111"]
    )
    assert extract_digits(pseudonymized["+1 (415) 555-0132"]) == [
        1,
        *extract_digits(pseudonymized["415.555.0132"]),
    ]
    assert all(
        passes_luhn(pseudonymized[text])
        for text, kind in VALID_PII.items()
        if kind == "card"
    )
    iban = pseudonymized["GB82 WEST 1234 5698 7654 32"].replace(" ", "")
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )
    for text, date_format in {
        "29.02.2020": "%d.%m.%Y",
        "02/29/2020": "%m/%d/%Y",
        "February 29, 2020": "%B %d, %Y",
    }.items():
        assert datetime.strptime(
            pseudonymized[text], date_format
        ).date() == date.fromisoformat(pseudonymized["2020-02-29"])

    restored_df = pseudonymize(
        documents(spark, enumerate(map(pseudonymized.get, texts))),
        "one secret",
        reverse=True,
    )
    assert [row.text for row in sorted(restored_df.collect())] == texts


def run_pseudonymization(spark, texts, reverse=False):
    rows = pseudonymize(
        documents(spark, enumerate(texts)), "one secret", reverse
    ).collect()
    return [row.text for row in sorted(rows)]


def test_pii_detection_in_free_text_matches_brute_force(spark):
    pii_values = [
        "4111 1111 1111 1111",
        "BE68 5390 0754 7034",
        "BE68539007547034",
        "NO93 8601 1117 947",
        "25/12/1999",
    ]
    distractors = [
        "2024",
        "100",
        "EUR",
        "GEBABEBB",
        "in",
        "0000",
        "4111111111111112",
        "1800-01-01",
        "12/31/2199",
        "😀",
    ]
    rng = random.Random(0)
    texts = [
        f"in 2024 {pii_values[0]}",
        f"{pii_values[1]} 100 EUR",
        f"{pii_values[2]} GEBABEBB",
        "0000 " * 1001,
    ]
    texts += [" ".join(rng.choices(pii_values + distractors, k=12)) for _ in range(60)]
    pseudonymized = run_pseudonymization(spark, texts)
    assert not any(value in text for value in pii_values for text in pseudonymized)
    assert pseudonymized == [
        pseudonymize_text(Feistel.from_secret("one secret").key, text) for text in texts
    ]


def test_preceding_year_is_not_matched_as_part_of_card_number(spark):
    card = "4111 1111 1111 1111"
    years = range(1980, 2040)
    assert any(passes_luhn(f"{year} {card[:14]}") for year in years)
    card_pseudonym, *texts_with_year = run_pseudonymization(
        spark, [card, *(f"in {year} {card}" for year in years)]
    )
    assert texts_with_year == [f"in {year} {card_pseudonym}" for year in years]


def test_slash_separated_dates_do_not_collide_over_400_years(spark):
    text_col = F.date_format(
        F.date_add(F.lit(date(1800, 1, 1)), F.col("id").cast("int")), "dd/MM/yyyy"
    ).alias("text")
    pseudonymized_df = pseudonymize(
        spark.range(146_097).select(F.col("id").alias("doc_id"), text_col), "one secret"
    )
    assert pseudonymized_df.select(
        F.count_distinct("text"), F.sum("n_replaced")
    ).first() == (146_097, 146_097)


def test_email_pseudonyms_preserve_unicode_script_and_case(spark):
    def get_scripts_and_cases(text):
        return [
            (unicodedata.name(character).split()[0], character.isupper())
            for character in text
        ]

    texts = [
        f"{name}@example.com"
        for name in ("иван", "Иван", "Łukasz.Groß7", "Σοφός", "山田たろう", "محمد")
    ]
    pseudonymized = run_pseudonymization(spark, texts)
    assert all(
        after != before
        and get_scripts_and_cases(after) == get_scripts_and_cases(before)
        for before, after in zip(texts, pseudonymized)
    )
    assert (
        pseudonymized[0] == pseudonymized[1].lower()
        and run_pseudonymization(spark, pseudonymized, reverse=True) == texts
    )


def test_feistel_network_is_a_permutation_that_depends_on_key_and_tweak(spark):
    def permute_domain(secret: str, tweak: str) -> list[tuple]:
        digits = F.expr("array(id % 7 + 1, id div 7 % 8 + 1, id div 56 + 1)")
        permuted = Feistel.from_secret(secret).permute(
            digits, tweak, lambda _, position: F.array(F.lit(1), position + 7)
        )
        return [
            tuple(row[0]) for row in spark.range(7 * 8 * 9).select(permuted).collect()
        ]

    baseline = permute_domain("one secret", "a")
    assert set(baseline) == {
        (a, b, c) for a in range(1, 8) for b in range(1, 9) for c in range(1, 10)
    }
    for other in (
        permute_domain("another secret", "a"),
        permute_domain("one secret", "b"),
    ):
        assert sum(a == b for a, b in zip(baseline, other)) < 10
