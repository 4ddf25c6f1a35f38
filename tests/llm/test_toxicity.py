"""Tests for text deobfuscation and toxicity scoring. The insults are synthetic test data."""

import itertools
from fnmatch import fnmatchcase

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import documents, generate_text
from tests.support import assert_same_rows, make_df
from tidecast import limits
from tidecast.llm import deobfuscation, toxicity
from tidecast.llm.deobfuscation import CharacterModel, Deobfuscator, readings
from tidecast.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity

INSULTS = ("idiot", "stupid", "worthless", "loser")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            i,
            f"{generate_text(i, 60)} a good {INSULTS[i % 4] if i % 5 == 0 else 'book'}.",
        )
        for i in range(400)
    ]
    labels = [(i, int(i % 5 == 0)) for i in range(300)] + [
        (0, 1),
        (301, None),
        (None, 1),
        (9999, 1),
        (400, 0),
    ]
    docs = documents(spark, [*rows, rows[0], (400, None), (None, "")])
    return fit_toxicity(docs, make_df(spark, labels, "doc_id bigint, toxic int"))


def test_restores_obfuscated_words_and_preserves_plain_words(model):
    cases = {
        "1d10t": "idiot",
        "$TUP!D, w0rthl3$$": "stupid worthless",
        "good i d i o t book": "good idiot book",
        "l.o.s.e.r s-t-u-p-i-d": "loser stupid",
        "stuuuupid worthlesssss looooser!!!": "stupid worthless loser",
        "5 t u p 1 d.": "stupid",
        "A good book, 2024!": "a good book 2024",
        "": "",
        None: "",
        "... 😀": "",
    }
    assert Deobfuscator(model.characters)(
        pa.array(list(cases))
    ).joined().to_pylist() == list(cases.values())


def cost_of(text: str, char_model: CharacterModel) -> float:
    ngrams = (
        f" {word} "[:end][-5:]
        for word in text.split()
        for end in range(2, len(word) + 3)
    )
    ngram_keys = [
        sum(ord(char) << 12 * offset for offset, char in enumerate(reversed(ngram)))
        for ngram in ngrams
    ]
    return char_model.cost(np.array(ngram_keys, np.int64)).sum()


@pytest.mark.parametrize(
    "word", ["b4n3-t1", "l0$3r", "k@|o.v1", "p3r+1d4n", "x1q6z", "m_u_k_a"]
)
def test_viterbi_finds_minimum_cost_path(model, word):
    costs = {}
    for path in itertools.product(
        *(readings(character, 0, False) for character in word)
    ):
        text = " ".join("".join(chr(code) for code, _ in path if code).split())
        total = sum(cost for _, cost in path) + cost_of(text, model.characters)
        costs[text] = min(total, costs.get(text, np.inf))
    (restored,) = Deobfuscator(model.characters)(pa.array([word])).joined().to_pylist()
    assert costs[restored] == pytest.approx(min(costs.values()))


def test_chunked_decoding_of_long_words_matches_unchunked(model, monkeypatch):
    leet = str.maketrans("aeio", "4310")
    spaced = [" ".join(f"{'good' * 14}{'book'[:extra]}worthless") for extra in range(5)]
    words = [
        word.translate(leet) if len(word) % 3 else word
        for word in generate_text(0, 300).split()
    ]
    joined = ["-".join(words), "".join(words)]

    def decode(chunk_length):
        monkeypatch.setattr(deobfuscation, "_PART_LENGTH", chunk_length)
        return (
            Deobfuscator(model.characters)(
                pa.array([*spaced, *joined, f"idi{'o' * 1_000_000}t"])
            )
            .joined()
            .to_pylist()
        )

    unchunked = decode(1 << 30)
    assert decode(128) == decode(5) == unchunked
    assert (
        all(text.endswith(" worthless") for text in unchunked[:5])
        and unchunked[-1] == "idiot"
    )


def test_score_is_calibrated_noisy_or_of_restored_words(spark, model):
    texts = [
        "idiot",
        f"{generate_text(5, 99)} stupidity stuuupid l0ser",
        generate_text(6, 40),
        "",
    ]
    term_weights, bias, length_exponent = model.lexicon
    for row in score_toxicity(
        documents(spark, enumerate(texts)), model, with_text=True
    ).collect():
        words = row.restored.split()
        matched_weight = sum(
            weight
            for term, weight in term_weights.items()
            for word in words
            if fnmatchcase(word, term)
        )
        raw_score = 1 - np.exp(
            -bias - matched_weight / (len(words) + 30) ** length_exponent
        )
        assert row.score == pytest.approx(
            1 / (1 + np.exp(-model.slope * raw_score - model.intercept))
        )


def test_all_terms_are_considered_when_working_set_grows_in_small_batches(
    spark, monkeypatch
):
    monkeypatch.setattr(toxicity, "_CUES_PER_ROUND", 4)
    slurs = [f"zq{letter}" for letter in "abcdefghij"]
    rows = [
        (i, f"{'a good book ' * (i + 1)}{slurs[i % 10] * (i < 40)}") for i in range(120)
    ]
    labels = make_df(
        spark, [(i, int(i < 40)) for i in range(120)], "doc_id bigint, toxic int"
    )
    assert sorted(fit_toxicity(documents(spark, rows), labels).lexicon.cues) == slurs


def test_detects_obfuscated_toxicity_and_scores_edge_case_rows(spark, model):
    toxic = [
        "you 1d10t",
        f"{generate_text(1000, 50_000)} s t u p i d",
        "l000s3r!!",
        "ab1" * 3000 + " worthless",
    ]
    clean = [generate_text(1001, 50_000), "a good book", "", None, " \n", "\0 �"]
    rows = [*enumerate(toxic + clean), (0, toxic[0]), (None, "a good book")]
    scored = score_toxicity(documents(spark, rows), model, with_text=True).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert sorted(row.doc_id for row in scored if row.score >= THRESHOLD) == [
        0,
        0,
        1,
        2,
        3,
    ]
    assert {row.restored for row in scored if row.doc_id == 2} == {"loser"}


def test_lexicon_contains_only_insults(model):
    assert model.lexicon.cues
    assert all(
        any(insult.startswith(term.rstrip("*")) for insult in INSULTS)
        for term in model.lexicon.cues
    )


def test_rare_insult_is_restored_after_adding_large_unrelated_corpus(spark):
    insult_df = make_df(spark, [("you quizzlewig",)], "text string")
    unrelated_df = spark.range(400).select(F.lit(generate_text(0, 1000)).alias("text"))
    for corpus_df in (insult_df, insult_df.union(unrelated_df)):
        restored = Deobfuscator(CharacterModel.fit(corpus_df))(pa.array(["qu1zz13w1g"]))
        assert restored.joined().to_pylist() == ["quizzlewig"]


@pytest.mark.parametrize("broadcast_bytes", [0, 6000])
def test_results_are_unchanged_when_ngrams_exceed_broadcast_limit(
    spark, model, set_limit, broadcast_bytes
):
    # The obfuscated spellings are synthetic test data.
    leet = str.maketrans("aeiol", "43101")
    rows = [
        (i, f"{generate_text(i, 60)} {generate_text(i, 5).translate(leet)} idiot")
        for i in range(40)
    ]
    rows += [
        (40, "quizzlewig"),
        (41, "qu1zz13w1g"),
        (41, "1d10t"),
        (None, "q u i z z l e w i g"),
        (42, None),
        (43, ""),
    ]
    docs = documents(spark, [*rows, rows[0], (44, "ab1" * 100)])
    full_model = CharacterModel.fit(docs)
    expected = score_toxicity(
        docs, model._replace(characters=full_model), with_text=True
    ).collect()
    assert {row.restored for row in expected if row.doc_id == 41} == {
        "quizzlewig",
        "idiot",
    }

    set_limit(limits.MAX_BROADCAST_BYTES, broadcast_bytes)
    split_model = CharacterModel.fit(docs)
    assert (
        split_model.grams[1:].nbytes + split_model.costs[1:].nbytes <= broadcast_bytes
    )
    assert len(split_model.grams) + split_model.rare.count() == len(full_model.grams)
    np.testing.assert_array_equal(
        split_model.including(split_model.rare.toArrow()).costs, full_model.costs
    )
    assert_same_rows(
        score_toxicity(docs, model._replace(characters=split_model), with_text=True),
        expected,
    )
