"""Repair conversations so that each is an optional system turn followed by user/assistant turn pairs.

Each row is kept (K), relabelled with another role (R) or deleted (D), and empty turns may be inserted (I). The
minimum-cost edits are a shortest path through the automaton for ``(s?(ua)+)?``, found by the streaming Viterbi decoder
in ``llm.survivors``. The decoder receives only a small integer code per row, so the text stays in the JVM.

A conversation too long for one task is split into segments. The best path between every pair of states is computed
for each segment, then the same decoder selects one path per segment. Both strategies produce identical edits.
"""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidecast.functions.values import integer_divide
from tidecast.limits import Limit
from tidecast.llm.corpus import map_batches
from tidecast.llm.survivors import Transition, ViterbiDecoder
from tidecast.llm.texts import concat_bytes
from tidecast.operators.ordered import SeriesOrder, with_lookback_columns, with_position
from tidecast.operators.skew import detect_hot_keys
from tidecast.session import checkpoint_to_shared_folder
from tidecast.shipping import ship_package

# Rows per segment when a conversation is larger than a shuffle partition. Does not affect results.
SEGMENT_ROWS = Limit("spark.tidecast.repairSegmentRows", 4096)

FAULT_TYPES = ("blank", "duplicate", "truncated")
EDIT_COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATION_COST = 1
ROLES = {"u": "user", "a": "assistant"}

_START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = _STATES = range(4)
# Maps each state to (expected role initial, next state). Only the start state also accepts a system turn.
_EXPECTED_TRANSITIONS = {
    state: ("a", _AFTER_ASSISTANT) if state == _AFTER_USER else ("u", _AFTER_USER)
    for state in _STATES
}
# Upper bound on the extra cost of being in one state rather than another: two insertions plus deleting a system turn.
_COST_MARGIN = 2 * EDIT_COSTS["I"] + EDIT_COSTS["D"]
# A row's code is the index of its role initial in this string, plus the bit flags below.
_ROLE_INITIALS = "?sua"
_UNWANTED, _TRUNCATED, _LAST = 4, 8, 16
_WHITE_SPACE = " \t\n\v\f\r"
_SORT_COLUMNS = ["turn", "role", "text"]


@cache
def _candidate_moves(code: int) -> list[Transition]:
    """Return the valid transitions for a row code, ordered by their edits.

    A label has two characters per edit: the edit code, then the role initial.

    Turns are only inserted one at a time before a retained row, or at the end. Any other insertion could be deferred
    at no extra cost, and the deferred sequence sorts first. The last row transitions back to the start state, ready
    for the next conversation.
    """
    role_initial = _ROLE_INITIALS[code % len(_ROLE_INITIALS)]
    transitions = []
    for source, edits in product(
        _STATES, ["D"] if code & _UNWANTED else ["D", "IK", "IR", "K", "R"]
    ):
        state, label = source, ""
        for edit in edits:
            role, next_state = (
                ("s", _AFTER_SYSTEM)
                if (edit, role_initial, state) == ("K", "s", _START)
                else _EXPECTED_TRANSITIONS[state]
            )
            if edit == "K" and role != role_initial:
                break
            state, label = (
                (state, "D-") if edit == "D" else (next_state, label + edit + role)
            )
        else:
            while code & _LAST and state in (_AFTER_SYSTEM, _AFTER_USER):
                role, state = _EXPECTED_TRANSITIONS[state]
                label += "I" + role
            cost = sum(map(EDIT_COSTS.get, label[::2])) + TRUNCATION_COST * bool(
                code & _TRUNCATED and edits != "D"
            )
            transitions.append(
                Transition(source, _START if code & _LAST else state, cost, label)
            )
    return transitions


def _best_move_labels(
    steps: Column | str,
    get_transitions: Callable[[object], Sequence[Transition]],
    kind: pa.DataType,
) -> Column:
    """Return each row's transition label on the minimum-cost path.

    Each partition must contain complete conversations in sorted order.
    """

    @F.arrow_udf("string" if kind == pa.string() else "int")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = ViterbiDecoder(_START, _COST_MARGIN)
        for batch in batches:
            if labels := decoder.follow(map(get_transitions, batch.to_pylist())):
                yield pa.array(labels, kind)

    # Each result depends on neighbouring rows, so the optimizer must not filter or reorder the UDF's input.
    return search.asNondeterministic()(steps)


def _previous(window: WindowSpec) -> dict[str, Column]:
    return {
        "previous_turn": F.lag("turn").over(window),
        "previous_initial": F.lag("initial").over(window),
    }


def _add_fault_columns(
    rows: DataFrame, is_duplicate: Column, is_last: Column
) -> DataFrame:
    """Add each row's first matching ``fault`` and the ``code`` passed to the decoder."""
    trimmed = F.rtrim(F.coalesce("text", F.lit("")), F.lit(_WHITE_SPACE))
    has_end_punctuation = (
        trimmed.endswith(".") | trimmed.endswith("!") | trimmed.endswith("?")
    )
    fault = (
        F.when(trimmed == "", "blank")
        .when(is_duplicate, "duplicate")
        .when(~has_end_punctuation, "truncated")
    )
    role_index = F.coalesce(
        *(
            F.when(F.col("initial") == initial, i)
            for i, initial in enumerate(_ROLE_INITIALS)
        ),
        F.lit(0),
    )
    flags = (
        F.when(F.col("fault") == "truncated", _TRUNCATED)
        .when(F.isnotnull("fault"), _UNWANTED)
        .otherwise(0)
    )
    return rows.withColumn("fault", fault).withColumn(
        "code", role_index + flags + F.when(is_last, _LAST).otherwise(0)
    )


def _plan_whole(rows: DataFrame) -> DataFrame:
    conv_window = Window.partitionBy("conv_id").orderBy(*_SORT_COLUMNS)
    duplicate_rank = F.row_number().over(
        Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    )
    ranked = rows.repartition("conv_id").withColumn("copy_no", duplicate_rank)
    position_cols = {
        "row_no": F.row_number().over(conv_window).cast("bigint") - 1,
        "next": F.lead("initial").over(conv_window),
    }
    flagged = _add_fault_columns(
        ranked.withColumns(position_cols | _previous(conv_window)),
        F.col("copy_no") > 1,
        F.isnull("next"),
    )
    return flagged.sortWithinPartitions("conv_id", *_SORT_COLUMNS).withColumn(
        "plan", _best_move_labels("code", _candidate_moves, pa.string())
    )


def _compute_segment_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """For each segment, yield the best path between every pair of states and each path's per-row edit plans."""
    for batch in batches:
        for i, codes in enumerate(batch["codes"]):
            paths, plans = [], []
            for source in _STATES:
                decoder = ViterbiDecoder(source, _COST_MARGIN)
                prefix_labels = decoder.follow(map(_candidate_moves, codes.as_py()))
                for target, cost, suffix_labels in decoder.endings():
                    paths.append(
                        list(Transition(source, target, cost, label=len(paths)))
                    )
                    plans.append(",".join(prefix_labels + suffix_labels))
            yield [
                batch["key"][i : i + 1],
                batch["segment"][i : i + 1],
                [paths],
                [plans],
            ]


def _plan_in_segments(rows: DataFrame) -> DataFrame:
    segment_size = SEGMENT_ROWS.of(rows.sparkSession)
    series_order = SeriesOrder(["key"], ["row_no"], hot=F.lit(True))
    # Wrap the join key in a struct to make it null-safe: unlike a bare NULL, a struct containing NULL equals itself.
    keyed = rows.withColumn("key", F.struct("conv_id"))
    numbered = with_position(
        keyed, SeriesOrder(["key"], _SORT_COLUMNS, series_order.hot), "row_no"
    )
    numbered = checkpoint_to_shared_folder(
        with_lookback_columns(numbered, series_order, 1, _previous)
    )
    first_occurrences = numbered.groupBy("key", "role", F.sha2("text", 256)).agg(
        F.min("row_no").alias("row_no")
    )
    last_rows = numbered.groupBy("key").agg(F.max("row_no").alias("row_no"))
    for flag_name, matches in (("is_first", first_occurrences), ("is_last", last_rows)):
        numbered = numbered.join(
            matches.select("key", "row_no", F.lit(True).alias(flag_name)),
            ["key", "row_no"],
            "left",
        )
    flagged = checkpoint_to_shared_folder(
        _add_fault_columns(numbered, F.isnull("is_first"), F.col("is_last"))
    )

    codes = F.sort_array(F.collect_list(F.struct("row_no", "code")))["code"].alias(
        "codes"
    )
    segments = flagged.groupBy(
        "key", integer_divide("row_no", segment_size).alias("segment")
    ).agg(codes)
    schema = "key struct<conv_id: bigint>, segment bigint, ways array<array<bigint>>, plans array<string>"
    segment_paths = checkpoint_to_shared_folder(
        map_batches(segments, _compute_segment_paths, schema)
    )
    sorted_segments = (
        segment_paths.drop("plans")
        .repartition("key")
        .sortWithinPartitions("key", "segment")
    )
    best_paths = sorted_segments.select(
        "key", "segment", _best_move_labels("ways", list, pa.int32()).alias("way")
    )
    exploded_plans = F.posexplode(F.split(F.col("plans")[F.col("way")], ",")).alias(
        "place", "plan"
    )
    row_plans = segment_paths.join(best_paths, ["key", "segment"]).select(
        "key", "segment", exploded_plans
    )
    return flagged.join(
        row_plans.withColumn(
            "row_no", F.col("segment") * segment_size + F.col("place")
        ),
        ["key", "row_no"],
    )


def _expand_edits(planned_df: DataFrame) -> DataFrame:
    edit_no = F.col("edit_no")
    edit_indices = F.explode(
        F.sequence(F.lit(0), F.shiftright(F.length("plan"), 1) - 1)
    )
    edit, role_initial = (
        F.substr("plan", 2 * edit_no + offset, F.lit(1)) for offset in (1, 2)
    )
    is_input_row = edit != "I"
    new_role = F.coalesce(
        *(F.when(role_initial == initial, role) for initial, role in ROLES.items())
    )
    base_cost = F.coalesce(
        *(F.when(edit == edit_code, cost) for edit_code, cost in EDIT_COSTS.items())
    )
    truncation_penalty = F.when(
        edit.isin("K", "R") & (F.col("fault") == "truncated"), TRUNCATION_COST
    ).otherwise(0)
    is_valid_transition = F.isnull("previous_initial") | F.concat(
        "previous_initial", "initial"
    ).isin("su", "ua", "au")
    return planned_df.withColumn("edit_no", edit_indices).select(
        "conv_id",
        "row_no",
        "edit_no",
        edit.alias("edit"),
        (base_cost + truncation_penalty).alias("cost"),
        F.when(is_input_row, F.col("turn")).alias("turn"),
        F.when(edit.isin("I", "R"), new_role).otherwise(F.col("role")).alias("role"),
        F.when(is_input_row, F.col("text")).otherwise("").alias("text"),
        F.when(is_input_row, F.col("fault")).alias("fault"),
        F.greatest(
            F.when(is_input_row, F.try_subtract("turn", "previous_turn") - 1), F.lit(0)
        ).alias("gap"),
        (is_input_row & ~is_valid_transition).alias("is_illegal"),
    )


class _SummaryAccumulator:
    """Accumulates the totals, audit string and SHA-256 digest for one conversation's edits."""

    def __init__(self, conv_id: int | None):
        self._conv_id = conv_id
        self._totals = 0
        self._audit = bytearray()
        self._digest, self._skip = hashlib.sha256(), 1

    def add(self, totals: np.ndarray, audit: bytes, lines: bytes) -> None:
        """Add a chunk of edits. Every line has a leading newline, which is stripped from the very first line."""
        self._totals += totals
        self._audit += audit
        if lines:
            self._digest.update(lines[self._skip :])
            self._skip = 0

    def row(self) -> tuple:
        return (
            self._conv_id,
            *self._totals.tolist(),
            self._audit.decode(),
            self._digest.hexdigest(),
        )


def _summarize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    accumulator = None
    for batch in batches:
        (lines, offsets), (audit, _) = concat_bytes(batch["line"]), concat_bytes(
            batch["edit"]
        )
        is_conv_start = batch["opens"].to_numpy(zero_copy_only=False)
        starts = np.union1d(np.flatnonzero(is_conv_start), 0)
        totals = np.add.reduceat(
            batch["counts"].flatten().to_numpy().reshape(len(batch), -1), starts
        )
        completed_rows = []
        for (start, stop), conv_totals in zip(
            pairwise([*starts.tolist(), len(batch)]), totals
        ):
            if is_conv_start[start]:
                completed_rows += [accumulator.row()] if accumulator else []
                accumulator = _SummaryAccumulator(batch["conv_id"][start].as_py())
            accumulator.add(
                conv_totals, audit[start:stop], lines[offsets[start] : offsets[stop]]
            )
        if completed_rows:
            yield list(zip(*completed_rows))
    if accumulator:
        yield list(zip(accumulator.row()))


def _summarize_edits(sorted_edits: DataFrame) -> DataFrame:
    """Aggregate edits into one summary per conversation, streaming them without buffering the text.

    The input must already be grouped by conversation and sorted.
    """
    metrics = {
        "gaps": F.col("gap"),
        **{fault: F.col("fault").eqNullSafe(fault) for fault in FAULT_TYPES},
        "illegal": F.col("is_illegal"),
        "cost": F.col("cost"),
    }
    summary_input = sorted_edits.select(
        "conv_id",
        ((F.col("row_no") == 0) & (F.col("edit_no") == 0)).alias("opens"),
        F.array(*(metric.cast("bigint") for metric in metrics.values())).alias(
            "counts"
        ),
        "edit",
        F.when(
            F.col("edit") != "D", F.concat(F.lit("\n"), "role", F.lit(":"), "text")
        ).alias("line"),
    )
    metrics_ddl = "".join(f"{name} bigint, " for name in metrics)
    return map_batches(
        summary_input,
        _summarize_batches,
        f"conv_id bigint, {metrics_ddl}audit string, repaired_sha256 string",
    )


class RepairResult(NamedTuple):
    """The result of ``repair_conversations``.

    ``edits`` has one row per edit, sequenced by ``row_no`` and ``edit_no``, with the ``edit`` code, its ``cost`` and
    the resulting ``turn``, ``role`` and ``text``. The edits other than 'D' form the repaired conversation. Edits of
    input rows also carry the row's ``fault``, the ``gap`` in turn numbers before it, and ``is_illegal``, which flags
    a role that cannot follow the previous one.

    ``summaries`` has one row per ``conv_id``, with totals for ``gaps``, each of the ``FAULT_TYPES``, ``illegal`` roles
    and ``cost``, the concatenated edit codes as ``audit``, and ``repaired_sha256``, the digest of the repaired
    ``role:text`` lines.

    ``is_long`` is a predicate for the conversations that were too long for one task, or None if there were none.
    """

    edits: DataFrame
    summaries: DataFrame
    is_long: Column | None = None

    def turns(self) -> DataFrame:
        """Return the repaired conversations with ``turn`` renumbered from 0, plus ``edit`` and ``given_turn``.

        ``is_trainable`` flags valid training targets: complete assistant turns from the original input. Inserted and
        relabelled turns only preserve the conversation structure. A fully deleted conversation produces no rows.
        """
        retained = self.edits.filter(F.col("edit") != "D")
        numbered = with_position(
            retained, SeriesOrder(["conv_id"], ["row_no", "edit_no"], self.is_long)
        )
        is_trainable = (
            (F.col("edit") == "K") & F.col("role").startswith("a") & F.isnull("fault")
        )
        return numbered.select(
            "conv_id",
            F.col("position").alias("turn"),
            "role",
            "text",
            "edit",
            F.col("turn").alias("given_turn"),
            is_trainable.alias("is_trainable"),
        )


def repair_conversations(turns: DataFrame) -> RepairResult:
    """Edit each ``conv_id`` so its role initials match ``(s?(ua)+)?``, at minimum cost under ``EDIT_COSTS``.

    Ties are broken by the lexicographic order of the edit codes. Only a row's first matching fault applies. A 'blank'
    row (including NULL or empty text) is always deleted, as is a 'duplicate' of an earlier role and text. A
    'truncated' row does not end in ``.``, ``!`` or ``?`` and costs 1 extra if retained.

    Rows are ordered by ``turn``, ``role`` and ``text``, NULLs first. A NULL ``conv_id`` or ``role`` is treated as a
    regular value. Conversations and texts may be of any length. Other columns are dropped, and empty input produces
    empty output.
    """
    ship_package(turns.sparkSession)
    role_initial = F.substring(F.coalesce("role", F.lit("")), 1, 1).alias("initial")
    rows = turns.select(
        *(turns[name].cast("bigint") for name in ("conv_id", "turn")),
        "role",
        "text",
        role_initial,
    )
    is_long = detect_hot_keys(rows, ["conv_id"])
    short_edits = _expand_edits(
        _plan_whole(rows if is_long is None else rows.filter(~is_long))
    )
    if is_long is None:
        return RepairResult(short_edits, _summarize_edits(short_edits))
    long_edits = _expand_edits(_plan_in_segments(rows.filter(is_long)))
    # The digest must be computed sequentially, so for this step only a long conversation streams through one task.
    sorted_long_edits = long_edits.repartition("conv_id").sortWithinPartitions(
        "conv_id", "row_no", "edit_no"
    )
    return RepairResult(
        short_edits.union(long_edits),
        _summarize_edits(short_edits).union(_summarize_edits(sorted_long_edits)),
        is_long,
    )
