"""Map letters and digits to integer indices in Spark SQL, with a contiguous range per script and case category.

ASCII digits map to 0-9 and ASCII letters to 10-35. An uppercase letter shares the index of its lowercase form. All
other letters come from the Basic Multilingual Plane of Unicode 3.2, which is frozen, so indices are stable across
Python and Java versions.
"""

import json
from functools import cache
from itertools import groupby
from unicodedata import ucd_3_2_0

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidecast.functions.arrays import let

_N_ASCII = 36
_RANGE_SCHEMA = "struct<code: int, number: int, length: int, alphabet: array<int>>"


def _is_letter(text: str) -> bool:
    return len(text) == 1 and ucd_3_2_0.category(text).startswith("L")


def _has_uppercase(letter: str) -> bool:
    return (
        _is_letter(letter)
        and _is_letter(letter.upper())
        and letter.upper() != letter == letter.upper().lower()
    )


@cache
def _build_code_point_ranges() -> str:
    """Return the ranges of consecutive code points as JSON.

    Each range has its first code point (``code``), first index (``number``), ``length`` and ``alphabet`` bounds.
    """

    def get_alphabet_key(letter: str) -> tuple[str, bool]:
        return ucd_3_2_0.name(letter).split()[0], _has_uppercase(letter)

    letters = filter(_is_letter, map(chr, range(0x80, 0x10000)))
    non_uppercase = (
        char
        for char in letters
        if not (_has_uppercase(char.lower()) and char == char.lower().upper())
    )
    ranges, start_index = [], _N_ASCII
    for _, alphabet in groupby(
        sorted(non_uppercase, key=get_alphabet_key), get_alphabet_key
    ):
        indexed_codes = list(enumerate(map(ord, alphabet), start_index))
        bounds = [start_index, indexed_codes[-1][0]]
        for _, consecutive in groupby(indexed_codes, lambda entry: entry[1] - entry[0]):
            (index, code_point), *rest = consecutive
            ranges.append(
                {
                    "code": code_point,
                    "number": index,
                    "length": len(rest) + 1,
                    "alphabet": bounds,
                }
            )
        start_index += len(indexed_codes)
    return json.dumps(ranges)


def _find_range(value: Column, field: str) -> Column:
    ranges = F.from_json(F.lit(_build_code_point_ranges()), f"array<{_RANGE_SCHEMA}>")
    return F.get(
        F.filter(
            ranges,
            lambda entry: (value >= entry[field])
            & (value < entry[field] + entry["length"]),
        ),
        0,
    )


def number_of(character: Column) -> Column:
    """Return a struct with the character's index (``number``, NULL if unmapped) and an ``is_capital`` flag."""

    def lookup_index(code_point: Column) -> Column:
        return let(
            _find_range(code_point, "code"),
            lambda entry: entry["number"] + code_point - entry["code"],
        )

    def build_result(indices: Column) -> Column:
        return F.struct(
            F.coalesce(indices[0], indices[1]).alias("number"),
            indices[0].isNull().alias("is_capital"),
        )

    lowercase = F.lower(character)
    ascii_result = F.struct(
        F.conv(character, 36, 10).cast("int").alias("number"),
        (character != lowercase).alias("is_capital"),
    )
    non_ascii_result = let(
        F.transform(F.array(F.ascii(character), F.ascii(lowercase)), lookup_index),
        build_result,
    )
    return F.when(F.octet_length(character) == 1, ascii_result).otherwise(
        non_ascii_result
    )


def alphabet_bounds(index: Column) -> Column:
    """Return the minimum and maximum index of the alphabet that contains ``index``."""
    ascii_bounds = F.when(index < 10, F.lit([0, 9])).when(
        index < _N_ASCII, F.lit([10, _N_ASCII - 1])
    )
    return ascii_bounds.otherwise(_find_range(index, "number")["alphabet"])


def index_to_character(index: Column, is_capital: Column) -> Column:
    """Convert an index back to its character. This is the inverse of ``number_of``."""
    code_point = let(
        _find_range(index, "number"),
        lambda entry: entry["code"] + index - entry["number"],
    )
    non_ascii_char = F.decode(F.unhex(F.lpad(F.hex(code_point), 4, "0")), "UTF-16BE")
    lowercase = F.when(
        index < _N_ASCII, F.lower(F.conv(index.cast("string"), 10, 36))
    ).otherwise(non_ascii_char)
    return let(
        lowercase, lambda char: F.when(is_capital, F.upper(char)).otherwise(char)
    )
