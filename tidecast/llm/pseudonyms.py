"""Format-preserving pseudonymisation of personal identifiers and dates in text, in pure Spark SQL.

Each value is validated, parsed into its variable numeric components, passed through a keyed permutation and written
back in its original format. A card number therefore stays a valid card number and a date a valid date, distinct values
never share a pseudonym, and equal values stay linked across documents and runs without a lookup table or shuffle.

This is pseudonymisation, not anonymisation: anyone with the secret can reverse it. A key derived from the secret is a
literal in the query plan, so plans and event logs must be protected like the secret itself.
"""

import hashlib
import math
import re
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.functions.arrays import let, index_range, slice_from
from tidecast.functions.values import integer_divide
from tidecast.llm.alphabets import alphabet_bounds, index_to_character, number_of

_ROUNDS = 10
_DIGIT_PATTERN = "[0-9]"
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
# Supported date formats as (regex pattern, field order, matching output format).
_DATE_FORMATS = (
    (r"(\d{4})-(\d\d)-(\d\d)", "ymd", "yyyy-MM-dd"),
    (r"(\d{4})/(\d\d)/(\d\d)", "ymd", "yyyy/MM/dd"),
    (r"(\d\d?)\.(\d\d?)\.(\d{4})", "dmy", "dd.MM.yyyy"),
    (r"(\d\d?)/(\d\d?)/(\d{4})", "mdy", "MM/dd/yyyy"),
    (r"(\d\d?)/(\d\d?)/(\d{4})", "dmy", "dd/MM/yyyy"),
    (rf"({'|'.join(_MONTHS)}) (\d\d?), (\d{{4}})", "mdy", "MMMM d, yyyy"),
    (rf"(\d\d?) ({'|'.join(_MONTHS)}) (\d{{4}})", "dmy", "d MMMM yyyy"),
)
# The years 1800 to 2199 form one Gregorian calendar cycle. It has 240 * 240 "early" dates (day of month up to 12, which
# could also be a month number) and 9 * 9833 "late" dates.
_MIN_DATE = date(1800, 1, 1)
_MAX_DATE = date(2199, 12, 31)
_N_MONTHS = 4800
_EARLY_DAYS = 12
_EARLY_RADICES = (240, 240)
_LATE_RADICES = (9, 9833)
# Countries in the ISO 13616 registry, grouped by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_IBAN_PATTERNS = (
    *(
        rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
    ),
    r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{0,2}\d)?",
)
_FOLD_BLOCK = 128


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the pattern's matches with ``replacements``, in order."""
    return F.concat_ws(
        "",
        F.zip_with(
            F.split(text, pattern),
            replacements,
            lambda gap, value: F.concat_ws("", gap, value),
        ),
    )


def _extract_numbers(text: Column, pattern: str = _DIGIT_PATTERN) -> Column:
    return _extract_matches(text, pattern).cast("array<bigint>")


def _wrap_to_range(number: Column, value_range: Column) -> Column:
    return let(
        value_range,
        lambda bounds: bounds[0]
        + F.pmod(number - bounds[0], bounds[1] - bounds[0] + 1),
    )


@dataclass(frozen=True)
class Feistel:
    """A keyed permutation of integer arrays that keeps each element within its range; ``reverse`` inverts it.

    The elements at even and odd indices form the two halves of the Feistel network. Each round derives a SHA-256
    keystream from one half and adds it to the other, modulo each element's range. Subtracting it undoes the round.
    """

    key: str
    reverse: bool = False

    @classmethod
    def from_secret(cls, secret: str, reverse: bool = False) -> "Feistel":
        """Create a cipher with a derived key, so that the secret itself never reaches Spark."""
        if not secret:
            raise ValueError("Pseudonyms need a secret.")
        return cls(
            hashlib.pbkdf2_hmac(
                "sha256", secret.encode(), b"tidecast pseudonyms", 10_000
            ).hex(),
            reverse,
        )

    def permute(
        self,
        numbers: Column,
        tweak: Column | str,
        get_range: Callable[[Column, Column], Column],
    ) -> Column:
        """Apply the keyed permutation to ``numbers``. Each ``tweak`` selects a different permutation.

        ``get_range(number, index)`` returns an element's inclusive bounds as the array ``[lower, upper]``.
        """

        def apply_round(state: Column, round_index: Column) -> Column:
            def apply_keystream(number: Column, index: Column, seed: Column) -> Column:
                offset = F.conv(
                    F.substring(F.sha2(F.concat_ws(":", seed, index), 256), 1, 15),
                    16,
                    10,
                ).cast("bigint")
                shifted = number - offset if self.reverse else number + offset
                return F.when(
                    (index + round_index) % 2 == 0,
                    _wrap_to_range(shifted, get_range(number, index)),
                ).otherwise(number)

            other_half = F.filter(
                state, lambda _, index: (index + round_index) % 2 == 1
            ).cast("array<string>")
            seed = F.sha2(
                F.concat_ws(
                    ":",
                    F.lit(self.key),
                    F.lit(tweak),
                    F.size(state),
                    round_index,
                    other_half,
                ),
                256,
            )
            return let(
                seed,
                lambda seed: F.transform(
                    state, lambda number, index: apply_keystream(number, index, seed)
                ),
            )

        rounds = F.sequence(F.lit(0), F.lit(_ROUNDS - 1))
        return F.aggregate(
            F.reverse(rounds) if self.reverse else rounds, numbers, apply_round
        )


def _make_range(lower: Column | int, upper: Column | int) -> Column:
    return F.array(F.lit(lower), F.lit(upper))


def _luhn_sum(digits: Column) -> Column:
    weighted = F.transform(
        F.reverse(digits), lambda digit, index: digit * (1 + index % 2)
    )
    return F.aggregate(
        weighted,
        F.lit(0).cast("bigint"),
        lambda acc, n: acc + n - F.when(n > 9, 9).otherwise(0),
    )


def _pseudonymize_card(value: Column, cipher: Feistel) -> Column:
    """Permute a card number, preserving the first digit (the industry identifier) and recomputing the check digit."""
    digits = _extract_numbers(value)
    payload = cipher.permute(
        F.slice(digits, 1, F.size(digits) - 1),
        "card",
        lambda digit, index: F.when(index == 0, _make_range(digit, digit)).otherwise(
            _make_range(0, 9)
        ),
    )
    new_digits = let(
        payload,
        lambda payload: F.array_append(
            payload, F.pmod(-_luhn_sum(F.array_append(payload, 0)), 10)
        ),
    )
    return F.when(
        _luhn_sum(digits) % 10 == 0, _replace_matches(value, _DIGIT_PATTERN, new_digits)
    )


def _pseudonymize_iban(value: Column, cipher: Feistel) -> Column:
    """Permute an IBAN's digits, preserving the country code and any letters and recomputing the check digits."""

    def compute_check_digits(account: Column) -> Column:
        characters = _extract_matches(
            F.concat(account, F.left(value, F.lit(2)), F.lit("00")), "[0-9A-Z]"
        )
        numbers = F.transform(
            characters, lambda character: F.conv(character, 36, 10).cast("int")
        )
        remainder = F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
        )
        return F.lpad((98 - remainder).cast("string"), 2, "0")

    account = F.substr(value, F.lit(5))
    permuted = _replace_matches(
        account,
        _DIGIT_PATTERN,
        cipher.permute(_extract_numbers(account), "iban", lambda *_: _make_range(0, 9)),
    )
    pseudonym = let(
        permuted,
        lambda permuted: F.concat(
            F.left(value, F.lit(2)), compute_check_digits(permuted), permuted
        ),
    )
    return F.when(F.substring(value, 3, 2) == compute_check_digits(account), pseudonym)


def _pseudonymize_nanp_phone(value: Column, cipher: Feistel) -> Column:
    """Permute the ten national digits, preserving whether the area code and exchange start with 2 to 9."""
    digits = _extract_numbers(value)

    def get_range(digit: Column, index: Column) -> Column:
        return (
            F.when(~index.isin(0, 3), _make_range(0, 9))
            .when(digit < 2, _make_range(0, 1))
            .otherwise(_make_range(2, 9))
        )

    national_digits = cipher.permute(F.slice(digits, -10, 10), "phone", get_range)
    return _replace_matches(
        value,
        _DIGIT_PATTERN,
        F.concat(F.slice(digits, 1, F.size(digits) - 10), national_digits),
    )


def _pseudonymize_international_phone(value: Column, cipher: Feistel) -> Column:
    """Permute all but the first two digits, which identify the country or its region."""

    def get_range(digit: Column, index: Column) -> Column:
        return F.when(index < 2, _make_range(digit, digit)).otherwise(_make_range(0, 9))

    return _replace_matches(
        value,
        _DIGIT_PATTERN,
        cipher.permute(_extract_numbers(value), "international phone", get_range),
    )


def _pseudonymize_ssn(value: Column, cipher: Feistel) -> Column:
    """Permute an SSN within the valid ranges: area 001 to 899 excluding 666, and a nonzero group and serial."""
    area, group, serial = (_extract_numbers(value, r"\d+")[i] for i in range(3))
    ordinals = F.array(area - (area > 666).cast("int"), group, serial)
    permuted = cipher.permute(
        ordinals, "ssn", lambda _, index: _make_range(1, F.lit([898, 99, 9999])[index])
    )
    pseudonym = let(
        permuted,
        lambda n: F.format_string(
            "%03d-%02d-%04d", n[0] + (n[0] >= 666).cast("int"), n[1], n[2]
        ),
    )
    return F.when(
        area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0), pseudonym
    )


def _pseudonymize_ip_address(value: Column, cipher: Feistel) -> Column:
    """Permute an IPv4 address, preserving the number of digits in each octet."""

    def get_range(octet: Column, _: Column) -> Column:
        return (
            F.when(octet < 10, _make_range(0, 9))
            .when(octet < 100, _make_range(10, 99))
            .otherwise(_make_range(100, 255))
        )

    return _replace_matches(
        value, r"\d+", cipher.permute(_extract_numbers(value, r"\d+"), "ip", get_range)
    )


def _pseudonymize_email(value: Column, cipher: Feistel) -> Column:
    """Permute the local part's letters and digits, preserving their script and case. The domain is unchanged."""
    local_part = F.substring_index(value, "@", 1)
    domain = F.substring_index(value, "@", -1)
    characters = _extract_matches(local_part, r"[\p{L}\d]")

    def get_range(number: Column, _: Column) -> Column:
        return F.when(number < 0, _make_range(number, number)).otherwise(
            alphabet_bounds(number)
        )

    def build_pseudonym(encoded: Column) -> Column:
        numbers = F.transform(
            encoded, lambda char: F.coalesce(char["number"], F.lit(-1)).cast("bigint")
        )
        permuted = cipher.permute(numbers, F.lower(domain), get_range)
        decoded = F.zip_with(
            permuted,
            encoded,
            lambda n, char: F.when(n >= 0, index_to_character(n, char["is_capital"])),
        )
        new_local_part = _replace_matches(
            local_part,
            r"[\p{L}\d]",
            F.zip_with(decoded, characters, lambda new, old: F.coalesce(new, old)),
        )
        return F.when(
            F.array_max(numbers) >= 0, F.concat_ws("@", new_local_part, domain)
        )

    return let(F.transform(characters, number_of), build_pseudonym)


def _permute_date(date_col: Column, cipher: Feistel) -> Column:
    """Permute a date, mapping early days of the month (1 to 12) to early days and late days to late days.

    A slash-separated date is parsed day-first only if its day is late, so this prevents collisions between the
    day-first and month-first formats.
    """

    def get_month_start(month_index: Column) -> Column:
        return F.add_months(F.lit(_MIN_DATE), month_index.cast("int"))

    def count_late_days_before(month_index: Column) -> Column:
        return (
            F.datediff(get_month_start(month_index), F.lit(_MIN_DATE))
            - _EARLY_DAYS * month_index
        )

    def to_early_date(ordinal: Column) -> Column:
        return F.date_add(
            get_month_start(integer_divide(ordinal, _EARLY_DAYS)),
            (ordinal % _EARLY_DAYS).cast("int"),
        )

    def to_late_date(ordinal: Column) -> Column:
        approx_month = integer_divide(ordinal * _N_MONTHS, math.prod(_LATE_RADICES))
        month_index = F.array_max(
            F.filter(
                F.sequence(approx_month - 1, approx_month + 1),
                lambda m: count_late_days_before(m) <= ordinal,
            )
        )
        return F.date_add(
            F.lit(_MIN_DATE), (ordinal + _EARLY_DAYS * (month_index + 1)).cast("int")
        )

    month_index = (F.year(date_col) - _MIN_DATE.year) * 12 + F.month(date_col) - 1
    day_index = F.day(date_col).cast("bigint") - 1
    is_early = day_index < _EARLY_DAYS
    radices = F.when(is_early, F.lit(list(_EARLY_RADICES))).otherwise(
        F.lit(list(_LATE_RADICES))
    )
    ordinal = day_index + F.when(is_early, _EARLY_DAYS * month_index).otherwise(
        count_late_days_before(month_index) - _EARLY_DAYS
    )
    digits = let(
        ordinal, lambda n: F.array(integer_divide(n, radices[1]), n % radices[1])
    )
    permuted = cipher.permute(
        digits, "date", lambda _, index: _make_range(0, radices[index] - 1)
    )
    new_ordinal = let(permuted, lambda pair: pair[0] * radices[1] + pair[1])
    return let(
        new_ordinal,
        lambda n: F.when(is_early, to_early_date(n)).otherwise(to_late_date(n)),
    )


def _pseudonymize_date(value: Column, cipher: Feistel) -> Column:
    """Permute a date, using the first format that parses to a valid one. The mapping is the same in every format."""
    candidates = []
    for pattern, field_order, date_format in _DATE_FORMATS:
        year, month, day = (
            F.regexp_extract(value, f"^{pattern}$", field_order.index(field) + 1)
            for field in "ymd"
        )
        month = (
            F.array_position(F.lit(list(_MONTHS)), month)
            if "MMMM" in date_format
            else month
        )
        parsed_date = F.concat_ws("-", year, month, day).try_cast("date")
        candidates.append(
            F.struct(parsed_date.alias("day"), F.lit(date_format).alias("layout"))
        )

    def build_pseudonym(candidate: Column) -> Column:
        return F.call_function(
            "date_format", _permute_date(candidate["day"], cipher), candidate["layout"]
        )

    valid_candidates = F.filter(
        F.array(*candidates),
        lambda candidate: candidate["day"].between(_MIN_DATE, _MAX_DATE),
    )
    return F.get(F.transform(F.slice(valid_candidates, 1, 1), build_pseudonym), 0)


# Maps each PII type to its regex pattern and its pseudonym function, which returns NULL for an invalid value.
PII_TYPES: dict[str, tuple[str, Callable[[Column, Feistel], Column]]] = {
    "email": (
        r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}\.){1,8}\p{L}{2,24}",
        _pseudonymize_email,
    ),
    "date": (
        "|".join(dict.fromkeys(pattern for pattern, _, _ in _DATE_FORMATS)),
        _pseudonymize_date,
    ),
    "ip_address": (
        rf"(?:{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}",
        _pseudonymize_ip_address,
    ),
    "social_security": (r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    "card": (
        r"\d{16}|[2-6]\d{12,18}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymize_card,
    ),
    "american_phone": (
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1 ?\d{10}",
        _pseudonymize_nanp_phone,
    ),
    "international_phone": (
        r"\+[2-9](?:[ .()-]{0,2}\d){7,14}",
        _pseudonymize_international_phone,
    ),
    "iban": (rf"(?=[A-Z]{{2}}\d)(?:{'|'.join(_IBAN_PATTERNS)})", _pseudonymize_iban),
}
# A match must not be part of a longer word or dotted number, but a date may be followed by a T and a time.
_END_BOUNDARY_PATTERN = r"(?:(?=T\d\d:)|(?![\p{L}\d]|\.\d))"
_CANDIDATE_START_PATTERN = rf"(?=[\p{{L}}\d(+])(?<![\p{{L}}\d])(?<!\d\.)(?=(?:{'|'.join(pattern for pattern, _ in PII_TYPES.values())}){_END_BOUNDARY_PATTERN})"
# Only the date patterns have capture groups.
_N_DATE_GROUPS = re.compile(PII_TYPES["date"][0]).groups
# Four digits that cannot start a card number, such as a year, followed by a candidate card number.
_PREFIXED_CARD_PATTERN = rf"\A(?:[017-9]\d|20)\d\d[ -]([2-6]\d{{3}}(?:[ -]\d{{4}}){{3}}){_END_BOUNDARY_PATTERN}"
# Captures enough text from a candidate's start to cover any value and its end boundary.
_MATCH_WINDOW_PATTERN = rf"((?:{PII_TYPES['email'][0]})?(?s:.{{0,72}}))"


def _precedes_card(window: Column) -> Column:
    """Check whether ``window`` starts with four non-card digits followed by a valid card number.

    One time in ten, those digits plus the card's first three groups also pass the Luhn check, which would split it.
    """
    return F.exists(
        F.regexp_extract_all(window, F.lit(_PREFIXED_CARD_PATTERN), 1),
        lambda card: _luhn_sum(_extract_numbers(card)) % 10 == 0,
    )


def _exclusive_scan(
    items: Column, initial_value: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    """Return the accumulator before each item. Appending copies the array, so long arrays are scanned in blocks."""

    def scan(
        elements: Column, start: Column, merge_fn: Callable[[Column, Column], Column]
    ) -> Column:
        def append_state(acc: Column, item: Column) -> Column:
            return F.concat(acc, F.array(merge_fn(F.element_at(acc, -1), item)))

        return F.slice(
            F.aggregate(elements, F.array(start).cast("array<int>"), append_state),
            1,
            F.size(elements),
        )

    def scan_blocks(blocks: Column) -> Column:
        start_states = scan(
            blocks, initial_value, lambda acc, block: F.aggregate(block, acc, merge)
        )
        return F.flatten(
            F.zip_with(
                blocks, start_states, lambda block, start: scan(block, start, merge)
            )
        )

    block_indices = index_range(F.ceil(F.size(items) / _FOLD_BLOCK))
    return let(
        F.transform(
            block_indices, lambda i: slice_from(items, i * _FOLD_BLOCK, _FOLD_BLOCK)
        ),
        scan_blocks,
    )


def pseudonymize_text(text: Column, cipher: Feistel) -> Column:
    """Return a struct of the ``text`` with valid PII values replaced, and their PII types in order as ``kinds``.

    The text is split into segments at every candidate start, even inside another candidate, so that an invalid
    candidate cannot hide a valid one. When valid matches overlap, the first is used, unless it merely precedes a card.
    """

    def match_segment(segment: Column, window: Column) -> Column:
        def match_pii_type(pii_type: str) -> Column:
            pattern, pseudonymize_fn = PII_TYPES[pii_type]

            def build_match(value: Column) -> Column:
                fields = F.lit(pii_type).alias("kind"), F.length(value).alias("length")
                candidate = F.struct(
                    *fields, pseudonymize_fn(value, cipher).alias("new")
                )
                return let(
                    candidate, lambda match: F.when(match["new"].isNotNull(), match)
                )

            return F.get(
                F.transform(
                    _extract_matches(
                        window, rf"\A(?:{pattern}){_END_BOUNDARY_PATTERN}"
                    ),
                    build_match,
                ),
                0,
            )

        value = F.when(
            ~_precedes_card(window), F.coalesce(*map(match_pii_type, PII_TYPES))
        )
        return F.struct(segment.alias("text"), value.alias("value"))

    def get_consumed_length(overlap: Column, segment: Column) -> Column:
        """Return the length consumed from the segment's start by an earlier accepted match, or else by its own."""
        return F.when(overlap > 0, overlap).otherwise(
            F.coalesce(segment["value"]["length"], F.lit(0))
        )

    def rewrite_segment(segment: Column, overlap: Column) -> Column:
        value = F.when(overlap <= 0, segment["value"])
        new_text = F.concat_ws(
            "",
            value["new"],
            F.substr(segment["text"], get_consumed_length(overlap, segment) + 1),
        )
        return F.struct(new_text.alias("text"), value["kind"].alias("kind"))

    def rewrite_segments(segments: Column) -> Column:
        overlaps = _exclusive_scan(
            segments,
            F.lit(0),
            lambda acc, segment: get_consumed_length(acc, segment)
            - F.length(segment["text"]),
        )
        return F.zip_with(segments, overlaps, rewrite_segment)

    def concat_segments(segments: Column) -> Column:
        new_text = F.substr(F.concat_ws("", segments["text"]), F.lit(2))
        return F.struct(
            new_text.alias("text"),
            F.filter(segments["kind"], lambda kind: kind.isNotNull()).alias("kinds"),
        )

    # Prepend a space so that the first segment is never a candidate.
    padded_text = F.concat(F.lit(" "), text)
    windows = F.concat(
        F.lit([""]),
        F.regexp_extract_all(
            padded_text,
            F.lit(f"{_CANDIDATE_START_PATTERN}(?={_MATCH_WINDOW_PATTERN})"),
            _N_DATE_GROUPS + 1,
        ),
    )
    result = let(
        let(
            F.zip_with(
                F.split(padded_text, _CANDIDATE_START_PATTERN), windows, match_segment
            ),
            rewrite_segments,
        ),
        concat_segments,
    )
    # Every PII type contains a digit or an @, and checking for those is far cheaper than matching the full pattern.
    return F.when(text.rlike("[0-9@]"), result).otherwise(
        F.struct(text.alias("text"), F.array().alias("kinds"))
    )


def pseudonymize(docs: DataFrame, secret: str, reverse: bool = False) -> DataFrame:
    """Replace all ``PII_TYPES`` with pseudonyms, returning ``doc_id``, ``text``, ``n_replaced`` and ``kinds`` per row.

    Values that fail validation, such as a wrong check digit or 30 February, are left unchanged. Dates must be in the
    years 1800 to 2199. Numeric dates are output zero-padded, and slash-separated ones are parsed month-first where
    possible. ``reverse`` restores the originals, unless a pseudonym happens to complete a valid value that starts
    before it.

    NULL and empty texts are returned unchanged, with no replacements. Texts of any length are scanned in full. Rows are
    processed independently, even with NULL or duplicate ids. Other columns are dropped; empty input gives empty output.
    """
    result = pseudonymize_text(F.col("text"), Feistel.from_secret(secret, reverse))
    pseudonymized_df = docs.select("doc_id", F.inline(F.array(result)))
    return pseudonymized_df.select(
        "doc_id", "text", F.size("kinds").cast("bigint").alias("n_replaced"), "kinds"
    )
