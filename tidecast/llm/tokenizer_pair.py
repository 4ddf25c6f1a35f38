"""Batch text encoding with two tokenizers whose tokens map to known byte sequences."""

import json
import os
import re
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import batched, chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidecast.llm.texts import (
    Words,
    CachedWordMapper,
    byte_lengths,
    concat_bytes,
    offsets_of,
)

# Code points with the Unicode White_Space property.
_WHITE_SPACE = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
# Bytes that a byte-level vocabulary maps to themselves. The rest map, in order, to code points starting at 256.
_PRINTABLE_BYTES = frozenset(
    (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
)
_SPACE_PIECE = "▁"
_WORD_CACHE_SIZE = 400_000
_MAX_CACHED_WORD_LENGTH = 64
_WORDS_PER_CALL = 256


class Vocabulary(NamedTuple):
    """A tokenizer's ``tokens`` as bytes, and an ``encode`` function that tokenizes each text with a prefix space.

    ``is_wordwise`` is true if a space after a word always starts a new token and the text on either side of that
    boundary is tokenized independently.
    """

    tokens: pa.Array
    encode: Callable[[Sequence[str]], list[list[int]]]
    is_wordwise: bool


def _load_byte_level_vocabulary(definition: str) -> Vocabulary:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    byte_decoder = dict(
        zip(count(256), (byte for byte in range(256) if byte not in _PRINTABLE_BYTES))
    )
    added_tokens = tokenizer.get_added_tokens_decoder()
    tokens = [b""] * (max(tokenizer.get_vocab().values()) + 1)
    for piece, token_id in tokenizer.get_vocab().items():
        tokens[token_id] = (
            piece.encode()
            if token_id in added_tokens
            else piece.translate(byte_decoder).encode("latin-1")
        )

    def encode(texts: Sequence[str]) -> list[list[int]]:
        prefixed = [f" {text}" for text in texts]
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                prefixed, add_special_tokens=False
            )
        ]

    pre_tokenizer = json.loads(definition)["pre_tokenizer"] or {}
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    is_plain = not tokenizer.normalizer and all(
        token.special for token in added_tokens.values()
    )
    return Vocabulary(pa.array(tokens, pa.binary()), encode, splits_words and is_plain)


def _load_sentencepiece_vocabulary(definition: bytes) -> Vocabulary:
    model = SentencePieceProcessor(model_proto=definition)
    tokens = [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(token_id)
            else piece.replace(_SPACE_PIECE, " ").encode()
        )
        for token_id, piece in enumerate(model.id_to_piece(list(range(len(model)))))
    ]
    is_wordwise = not any(re.search(rb"[^ ] ", token) for token in tokens)
    return Vocabulary(
        pa.array(tokens),
        lambda texts: model.encode(list(texts), num_threads=1),
        is_wordwise,
    )


def _split_before_spaces(texts: pa.Array) -> Words:
    """Split space-prefixed texts before each space that follows a word, unless that space ends the text."""
    data, offsets = concat_bytes(texts)
    padded = np.frombuffer(b"   " + data, np.uint8)
    spaces = np.flatnonzero(padded[3:] == ord(" "))
    prev_bytes = padded[spaces + 2]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = True
    ambiguous = spaces[(prev_bytes <= ord(" ")) | (prev_bytes >= 0x80)]
    lookbehind = sum(
        padded[ambiguous + i].astype(np.int32) << 8 * (2 - i) for i in range(3)
    )
    whitespace = [
        int.from_bytes(chr(code_point).encode()) for code_point in _WHITE_SPACE
    ]
    is_boundary[
        ambiguous[
            np.isin(
                [lookbehind & 0xFF, lookbehind & 0xFFFF, lookbehind], whitespace
            ).any(axis=0)
        ]
    ] = False
    is_boundary[offsets[1:] - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return Words(words, np.searchsorted(boundaries, offsets))


class TokenizerPair:
    """Tokenizers A and B, each loaded from a byte-level ``tokenizers`` definition or a SentencePiece model.

    If both tokenize words independently, each distinct word is encoded once, producing the same ids several times
    faster.
    """

    def __init__(self, *definitions: bytes):
        self._vocabularies = [
            (
                _load_byte_level_vocabulary(definition.decode())
                if definition.startswith(b"{")
                else _load_sentencepiece_vocabulary(definition)
            )
            for definition in definitions
        ]
        self.token_lengths = [
            byte_lengths(vocabulary.tokens) for vocabulary in self._vocabularies
        ]
        self._remembered = CachedWordMapper(self._encode_words, _WORD_CACHE_SIZE)

    def _encode_words(self, words: pa.Array) -> Words:
        """Encode each word as A's token ids followed by the bitwise complements of B's.

        A word that does not round-trip through both tokenizers gets no ids.
        """
        texts = [word[1:] for word in words.to_pylist()]
        sides, is_lossless = [], np.ones(len(words), bool)
        for tokens, encode, _ in self._vocabularies:
            ids = pa.array(
                chain.from_iterable(map(encode, batched(texts, _WORDS_PER_CALL))),
                pa.list_(pa.int32()),
            )
            decoded = pc.binary_join(
                pa.ListArray.from_arrays(ids.offsets, tokens.take(ids.values)), b""
            )
            is_lossless &= pc.equal(decoded, words.cast(pa.binary())).to_numpy(
                zero_copy_only=False
            )
            sides.append(ids)
        lengths = np.column_stack([ids.value_lengths() for ids in sides])
        is_b = np.repeat(np.tile([False, True], len(words)), lengths.ravel())
        merged = np.empty(len(is_b), np.int32)
        merged[~is_b], merged[is_b] = sides[0].values, ~sides[1].values.to_numpy()
        n_ids = lengths.sum(axis=1)
        return Words(
            pa.array(merged[np.repeat(is_lossless, n_ids)]),
            offsets_of(n_ids * is_lossless),
        )

    def _encode_all(self, words: Words) -> Words:
        """Encode words, bypassing the cache for long ones, which rarely repeat and would use too much memory."""
        is_long = byte_lengths(words.values) > _MAX_CACHED_WORD_LENGTH
        if not is_long.any():
            return self._remembered(words)
        short_words = words.values.filter(~is_long)
        long_word_ids = self._encode_words(words.values.filter(is_long))
        parts = (
            self._remembered(Words(short_words, np.arange(len(short_words) + 1))),
            long_word_ids,
        )
        indices = (
            np.where(
                is_long, len(short_words) + np.cumsum(is_long), np.cumsum(~is_long)
            )
            - 1
        )
        id_lists = pa.concat_arrays([part.lists() for part in parts]).take(indices)
        return Words(id_lists.values, id_lists.offsets.to_numpy()[words.offsets])

    def encode(self, texts: pa.Array) -> list[pa.ListArray]:
        """Return A's and B's token ids for each text, encoded with a prefix space.

        A text that is empty or does not round-trip through both tokenizers gets no ids.
        """
        prefixed = pc.binary_join_element_wise(
            "", pc.if_else(pc.equal(texts, ""), None, texts), " "
        ).fill_null("")
        is_wordwise = all(vocabulary.is_wordwise for vocabulary in self._vocabularies)
        encoded = self._encode_all(
            _split_before_spaces(prefixed)
            if is_wordwise
            else Words(prefixed, np.arange(len(texts) + 1))
        )
        merged = encoded.values.to_numpy()
        text_lengths = byte_lengths(prefixed)
        a_indices = np.flatnonzero(merged >= 0)
        a_ids = merged[a_indices]
        a_offsets = np.searchsorted(a_indices, encoded.offsets)
        is_valid = (
            np.diff(offsets_of(self.token_lengths[0][a_ids])[a_offsets]) == text_lengths
        ) & (text_lengths > 0)
        sides = Words(pa.array(a_ids), a_offsets), Words(
            pa.array(~merged[merged < 0]), encoded.offsets - a_offsets
        )
        id_lists = [side.lists() for side in sides]
        return (
            id_lists
            if is_valid.all()
            else [pc.if_else(is_valid, ids, None).fill_null([]) for ids in id_lists]
        )


@lru_cache(maxsize=1)
def tokenizer_pair(definitions: tuple[bytes, bytes]) -> TokenizerPair:
    """Return a cached pair whose tokenizers and word cache are shared by all tasks in a Python worker."""
    return TokenizerPair(*definitions)
