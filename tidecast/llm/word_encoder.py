"""Word-level encoding for tokenizers that never merge across whitespace.

Tokenizers spend most of their time on normalisation, pre-tokenization and offset tracking. For words made up of
plain letters, those steps reduce to a per-character mapping, so a fast path applies a translation table and calls the
tokenizer's model directly. Other words go through the full pipeline. Both paths produce the same token ids.
"""

import json
import re
from itertools import batched

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tidecast.llm.texts import Words, offsets_of

# Latin, Greek and Cyrillic letters, which do not compose with each other under Unicode normalisation.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
# Normalisers that transform each of these letters independently.
_LETTERWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# Detects pre-tokenizer patterns whose first alternative, after any English contractions, matches a full run of letters.
_LETTER_RUN_PRETOKENIZER_RE = re.compile(r"('\w+\|)*\[?\\p\{L\}\]?\+\|")
_WORDS_PER_CALL = 512


def _is_letterwise(definition: dict) -> bool:
    """Return whether a run of letters is normalised per character and passed to the model without being split."""
    normalizer = definition["normalizer"] or {"normalizers": []}
    pre_tokenizer = definition["pre_tokenizer"] or {}
    preserves_runs = all(
        step.get("type") == "ByteLevel"
        or _LETTER_RUN_PRETOKENIZER_RE.match(step.get("pattern", {}).get("Regex", ""))
        for step in pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    )
    is_per_char = all(
        step in _LETTERWISE_NORMALIZERS
        for step in normalizer.get("normalizers", [normalizer])
    )
    return (
        preserves_runs
        and is_per_char
        and not any(token["content"].isalpha() for token in definition["added_tokens"])
    )


def _spellings(tokenizer: Tokenizer) -> dict[int, str]:
    """Build a translation table from letters to model input. Return an empty table if it fails on a probe word."""

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text)
            if tokenizer.normalizer is not None
            else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    char_map = {
        ord(letter): pieces[0]
        for letter in _LETTERS
        if len(pieces := pre_tokenize(letter)) == 1
    }
    alphabet = "".join(map(chr, char_map))
    probe = alphabet + alphabet[::-1]
    return char_map if pre_tokenize(probe) == [probe.translate(char_map)] else {}


class WordEncoder:
    """Encodes individual words as token ids. ``definition`` is the JSON that the tokenizer was loaded from."""

    def __init__(self, tokenizer: Tokenizer, definition: str):
        self._tokenizer = tokenizer
        self._spellings = (
            _spellings(tokenizer) if _is_letterwise(json.loads(definition)) else {}
        )
        letters = "".join(map(chr, self._spellings))
        self._is_plain = re.compile(f"[{letters}]+" if letters else "(?!)").fullmatch

    def _by_model(self, words: np.ndarray) -> pa.Array:
        tokenize = self._tokenizer.model.tokenize
        ids = (
            [token.id for token in tokenize(word.translate(self._spellings))]
            for word in words
        )
        return pa.array(ids, pa.list_(pa.uint32()))

    def _by_tokenizer(self, words: np.ndarray) -> pa.Array:
        ids = [np.empty(0, np.uint32)]
        lengths = [np.empty(0, np.int64)]
        for batch in batched(words, _WORDS_PER_CALL):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        return Words(
            pa.array(np.concatenate(ids)), offsets_of(np.concatenate(lengths))
        ).lists()

    def __call__(self, words: pa.Array) -> Words:
        word_array = words.to_numpy(zero_copy_only=False)
        is_plain = np.array([bool(self._is_plain(word)) for word in word_array], bool)
        encoded = pa.concat_arrays(
            [
                self._by_model(word_array[is_plain]),
                self._by_tokenizer(word_array[~is_plain]),
            ]
        )
        ids = encoded.take(
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        return Words(ids.values, ids.offsets.to_numpy())
