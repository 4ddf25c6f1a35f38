"""Tests for conversation repair. All chat turns are synthetic."""

import hashlib
import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import CONFLICTING_COLUMNS
from tests.llm.repairs import summaries
from tests.support import assert_same_rows, make_df, collect_shuffle_stats
from tidecast import limits
from tidecast.llm import conversation_repair
from tidecast.llm.conversation_repair import SEGMENT_ROWS, repair_conversations
from tidecast.llm.survivors import Transition, ViterbiDecoder
from tidecast.session import session_setting

ROLES = ("system", "user", "assistant", "tool")


def conversations(spark, rows):
    extra_columns = dict.fromkeys(
        (*CONFLICTING_COLUMNS, "key", "plan", "code", "fault", "initial", "row_no"),
        F.lit("extra"),
    )
    return make_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    ).withColumns(extra_columns)


def make_random_rows(seed, lengths):
    rng = random.Random(seed)
    roles = [
        *ROLES,
        "user",
        "assistant",
        "user",
        "assistant",
        "admin",
        "User",
        "",
        None,
    ]
    texts = [
        None,
        "",
        " \t\x0b",
        "Same.",
        "Same.",
        "é\xa0",
        *(["{}?\r\n", "{}!", "{}.", "{} and"] * 4),
    ]
    return [
        (
            conv_id,
            rng.choice([None, *range(-1, 2 * length)]),
            rng.choice(roles),
            text and text.format(turn),
        )
        for conv_id, length in lengths.items()
        for turn, text in enumerate(rng.choices(texts, k=length))
    ]


def test_example_conversation_produces_expected_edits(spark):
    turns = [(0, "system", "Be brief."), (1, "assistant", "Hello!")]
    turns += [(4, "user", "Why"), (5, "user", "Why"), (6, "user", "So.")]
    expected = [
        (0, 0, "K", 0, 0, "system", "Be brief.", None, 0, False),
        (1, 0, "I", 2, None, "user", "", None, 0, False),
        (1, 1, "K", 0, 1, "assistant", "Hello!", None, 0, True),
        (2, 0, "K", 1, 4, "user", "Why", "truncated", 2, False),
        (3, 0, "D", 3, 5, "user", "Why", "duplicate", 0, True),
        (4, 0, "R", 2, 6, "assistant", "So.", None, 0, True),
    ]
    edits = repair_conversations(
        conversations(spark, [(1, *turn) for turn in turns])
    ).edits.drop("conv_id")
    assert_same_rows(edits, expected)
    assert_same_rows(edits.filter("row_no = 4").select("edit"), [("R",)])


def test_matches_reference_on_all_short_and_random_conversations(spark):
    turn_variants = list(product(ROLES, ("{}.", "{}", "")))
    short_convs = (
        conv for length in (1, 2, 3) for conv in product(turn_variants, repeat=length)
    )
    rows = [
        (i, turn, role, text.format(turn))
        for i, conv in enumerate(short_convs)
        for turn, (role, text) in enumerate(conv)
    ]
    rows += make_random_rows(0, {None: 9} | {-i: 1 + i % 25 for i in range(1, 600)})
    rows += [(1 << 40, 0, "user", "long " * 1_000_000)] * 2
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 7):
        assert_same_rows(
            repair_conversations(conversations(spark, rows)).summaries, summaries(rows)
        )


def test_segmented_repair_of_long_conversations_matches_reference(
    spark, set_limit, monkeypatch
):
    rows = make_random_rows(1, {None: 300, 1: 401, 2: 3}) + [
        (3, turn, "user", f"{turn}.") for turn in range(301)
    ]
    set_limit(limits.HOT_KEY_ROWS, 10)
    set_limit(SEGMENT_ROWS, 7)
    plan_whole = conversation_repair._plan_whole
    unsegmented_counts = []
    monkeypatch.setattr(
        conversation_repair,
        "_plan_whole",
        lambda df: unsegmented_counts.append(df.count()) or plan_whole(df),
    )
    assert_same_rows(
        repair_conversations(conversations(spark, rows)).summaries, summaries(rows)
    )
    assert unsegmented_counts == [3]


def test_only_complete_original_assistant_turns_are_trainable(spark):
    turns = [
        (3, "assistant", "Hello!"),
        (5, "user", "Why?"),
        (6, "user", "So."),
        (7, "user", " "),
    ]
    turns += [(8, "user", "And?"), (9, "assistant", "Well")]
    expected = [
        (0, "user", "", "I", None, False),
        (1, "assistant", "Hello!", "K", 3, True),
        (2, "user", "Why?", "K", 5, False),
        (3, "assistant", "So.", "R", 6, False),
        (4, "user", "And?", "K", 8, False),
        (5, "assistant", "Well", "K", 9, False),
    ]
    repair = repair_conversations(
        conversations(spark, [(1, *turn) for turn in turns] + [(2, 0, "user", None)])
    )
    assert_same_rows(repair.turns().drop("conv_id"), expected)


def test_repaired_turns_match_summary_digests(spark, set_limit):
    rows = make_random_rows(3, {None: 150, 1: 200, 2: 4, 3: 7})
    set_limit(limits.HOT_KEY_ROWS, 10)
    set_limit(SEGMENT_ROWS, 16)
    turns = sorted(
        repair_conversations(conversations(spark, rows)).turns().collect(),
        key=lambda row: row.turn,
    )
    for conv_id, *_, digest in summaries(rows):
        conv_turns = [row for row in turns if row.conv_id == conv_id]
        assert [row.turn for row in conv_turns] == list(range(len(conv_turns)))
        assert re.fullmatch("(s?(ua)+)?", "".join(row.role[0] for row in conv_turns))
        assert (
            hashlib.sha256(
                "\n".join(f"{row.role}:{row.text}" for row in conv_turns).encode()
            ).hexdigest()
            == digest
        )


def test_texts_are_shuffled_once(spark):
    repair = repair_conversations(
        conversations(spark, make_random_rows(2, {1: 5, 2: 6}))
    )
    assert [n_rows for _, n_rows in collect_shuffle_stats(repair.summaries)] == [11]


def test_empty_input_returns_no_summaries(spark):
    assert repair_conversations(conversations(spark, [])).summaries.collect() == []


def test_decoder_emits_edits_with_bounded_buffering():
    rng = random.Random(0)
    decoder = ViterbiDecoder(0, conversation_repair._COST_MARGIN)
    max_pending = 0
    for turn in range(20_000):
        decoder.advance(
            conversation_repair._candidate_moves(
                rng.randrange(12) if rng.random() < 0.25 else 2 + turn % 2
            )
        )
        max_pending = max(max_pending, len(decoder))
    assert 0 < max_pending < 50


@pytest.mark.parametrize("first", ["ab", "ba"])
def test_decoder_breaks_ties_by_earliest_differing_label(first):
    decoder = ViterbiDecoder(0, slack=1)
    initial_transitions = sorted(
        (Transition(0, state, 1, label) for state, label in enumerate(first)),
        key=lambda t: t.label,
    )
    assert (
        decoder.follow(
            [
                initial_transitions,
                *[[Transition(1, 1, 0, "x"), Transition(0, 0, 0, "y")]] * 5000,
            ]
        )
        == []
    )
    path = decoder.advance([Transition(0, 0, 0, "z"), Transition(1, 0, 0, "z")])
    assert "".join(path) == "a" + "yx"[first.index("a")] * 5000 + "z" and not len(
        decoder
    )
