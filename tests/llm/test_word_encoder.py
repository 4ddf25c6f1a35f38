"""Tests that WordEncoder matches the tokenizer's IDs, with or without the fast path that calls its model directly."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

from tidecast.llm.word_encoder import WordEncoder

TOKENIZER_MUTATIONS = {
    "nothing": lambda tokenizer: None,
    "cased": lambda tokenizer: setattr(tokenizer, "normalizer", normalizers.NFC()),
    "replacement": lambda tokenizer: setattr(
        tokenizer, "normalizer", normalizers.Replace("ph", "f")
    ),
    "inner_split": lambda tokenizer: setattr(
        tokenizer, "pre_tokenizer", pre_tokenizers.Split(Regex("ph"), "isolated")
    ),
    "added_word": lambda tokenizer: tokenizer.add_tokens(["phant"]),
}


@pytest.mark.parametrize("change", TOKENIZER_MUTATIONS)
def test_token_ids_match_tokenizer(change):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    )
    TOKENIZER_MUTATIONS[change](tokenizer)
    characters = [chr(code) for code in range(0x21, 0x560)]
    rng = random.Random(0)
    words = [
        "Elephants",
        "camelCase",
        "ΟΔΟΣ",
        "İstanbul",
        "it's",
        "\u1100\u1161",
        "a<|endoftext|>b",
        "x" * 3000,
    ]
    words += [f"a{character}b" for character in characters]
    words += [
        "".join(rng.choices(characters, k=rng.randint(1, 5))) for _ in range(3000)
    ]

    encoder = WordEncoder(tokenizer, tokenizer.to_str())
    assert bool(encoder._is_plain("Größe")) == (change in ("nothing", "cased"))
    expected = [tokenizer.encode(word, add_special_tokens=False).ids for word in words]
    assert encoder(pa.array(words)).lists().to_pylist() == expected
